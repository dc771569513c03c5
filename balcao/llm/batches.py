"""Run plain functions over one column of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows whose values are held as Python objects at once.
SLICE = 500


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as make it differ from every column of ``df``, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def derive(df: DataFrame, source: str, columns: str, start: Callable[[], Callable], binary: bool = False) -> DataFrame:
    """``df`` with ``columns`` (a DDL string) computed from each value of column ``source``.

    ``start`` runs once a task and returns the function of one value (text, or
    its UTF-8 bytes if ``binary``; null comes as None) that gives the tuple of
    new values. Columns of ``df`` with a new column's name, in whatever case,
    are replaced; all others stay as they are.
    """
    added = T.StructType.fromDDL(columns)
    replaced = {name.lower() for name in added.names}
    kept = [c for c in df.columns if c.lower() not in replaced]
    types = [to_arrow_type(f.dataType) for f in added]
    read = source if source in kept else free_name(df, "_source")
    work = df if source in kept else df.withColumn(read, df[source])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for part in (whole.slice(i, SLICE) for whole in parts for i in range(0, whole.num_rows, SLICE)):
            values = part.column(read)
            rows = [apply(v) for v in (values.cast(pa.binary()) if binary else values).to_pylist()]
            new = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], [*kept, *added.names])

    return work.mapInArrow(batches, T.StructType([*(df.schema[c] for c in kept), *added]))
