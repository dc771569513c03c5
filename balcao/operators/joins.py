"""Joins against a keyed side whose size is checked before it is broadcast."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.session import scratch_path

log = logging.getLogger(__name__)

# Largest keyed side that is shipped whole to every executor (rows).
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and continue from the written copy.

    The copy survives the loss of any executor and cuts the lineage, so a
    later job does not recompute the scan and aggregate behind it. It is
    compressed, later readers take only the columns they need, and it is
    removed when the session's JVM ends.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Materialize ``dim`` and count it; return it hinted for broadcast when it has at most ``max_rows`` rows.

    The boolean tells whether the broadcast hint was applied. Above the bound
    the caller keeps a shuffle join, where AQE splits skewed partitions.
    """
    dim = materialize(dim)
    rows = dim.count()
    small = rows <= max_rows
    log.info("keyed side has %d rows: %s", rows, "broadcast" if small else "shuffle join")
    return (F.broadcast(dim) if small else dim), small
