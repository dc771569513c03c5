"""Date and time parsing with explicit shapes.

A plain cast accepts a bare year or a month, so every parser checks the shape
with a pattern first and then lets the cast reject impossible dates and times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shape: a calendar date, optionally followed by a time of day at second precision.
DATE_OR_DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def parse_strict_timestamp(col: Column | str, shape: str = DATE_OR_DATETIME_SHAPE) -> Column:
    """Parse text to ``timestamp_ntz`` when it has ``shape`` and names a real instant, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(shape), c.try_cast("timestamp_ntz"))


def require_timestamp(col: Column | str, shape: str = DATE_OR_DATETIME_SHAPE) -> Column:
    """Like :func:`parse_strict_timestamp` but fail the job on a value that does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    failure = F.raise_error(F.concat(F.lit("unparseable timestamp: "), F.coalesce(c, F.lit("NULL"))))
    return F.coalesce(parse_strict_timestamp(c, shape), failure.cast("timestamp_ntz"))


def path_date(path: Column | str) -> Column:
    """The ``YYYY-MM-DD`` folder that directly holds a file, as a date (null when absent or invalid)."""
    c = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1)
    return F.when(text != "", text.try_cast("date"))


def month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` with a zero-padded month."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(y.cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"))


def period_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-M`` without padding, as the best-month report prints it."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(y.cast("string"), F.lit("-"), m.cast("string"))
