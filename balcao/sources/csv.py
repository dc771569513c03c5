"""Headed CSV files read as text and cast by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that spreadsheet exports use for a missing value; read as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A")


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    keep_text: tuple[str, ...] = (),
    line_breaks: bool = False,
) -> DataFrame:
    """Read headed CSV files with every column as text, then cast the ``types`` by name.

    Identifiers stay strings, so leading zeros survive. Quotes are doubled
    inside quoted fields, trailing spaces are kept and a byte-order mark is
    dropped by Spark. An empty field is null and a quoted empty field ``""``
    the empty string. Values listed in ``missing_tokens`` become null before
    the cast, except in the ``keep_text`` columns, which stay exactly as sent.
    The file path and an order key that follows the file's line order are
    added as ``_source_file`` and ``_source_order``. With ``line_breaks`` quoted
    fields may hold them; each file is then read by one task.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "\u0000")
        .option("inferSchema", False)
        .option("multiLine", line_breaks)
        .csv(path)
    )
    raw = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_source_file"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        ).alias("_source_order"),
    )
    types = dict(types or {})
    out = []
    for c in raw.columns:
        if c.startswith("_source_"):
            out.append(F.col(c))
            continue
        col = F.col(f"`{c}`")
        if c not in keep_text and missing_tokens:
            col = F.when(~col.isin(list(missing_tokens)), col)
        target = types.get(c)
        out.append((col.try_cast(target) if target else col).alias(c))
    return raw.select(*out)
