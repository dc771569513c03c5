"""Small input tables built inside the tests. All values are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from balcao.sources.tables import PAYMENT_FILES, PAYMENT_ROWS, SALE_RECORDS, STATE_TARGETS, USER_PAGES


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in columns.items())


def frame(spark: SparkSession, columns: dict[str, str], rows: list[dict]) -> DataFrame:
    """A DataFrame with the declared columns; keys missing from a row are null."""
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(data, _ddl(columns))


def sale(**values) -> dict:
    base = {"id_venda": "V1", "data": "2024-01-10 10:00:00", "canal": "Loja", "quantidade": 1, "custo_unitario": 1.0}
    base.update(values)
    return base


def sales_frame(spark, rows):
    return frame(spark, SALE_RECORDS, rows)


def targets_frame(spark, rows):
    return frame(spark, STATE_TARGETS, rows)


def payment_rows_frame(spark, rows):
    return frame(spark, PAYMENT_ROWS, rows)


def payment_files_frame(spark, rows):
    return frame(spark, PAYMENT_FILES, rows)


def user_pages_frame(spark, rows):
    return frame(spark, USER_PAGES, rows)


def page_body(users: list[dict], total: int, skip: int, limit: int = 30) -> str:
    return json.dumps({"users": users, "total": total, "skip": skip, "limit": limit}, ensure_ascii=False)


def write_tables(tmp: str, **tables: DataFrame) -> str:
    """Write each DataFrame as ``<tmp>/<name>.parquet`` and return ``tmp``."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/{name}.parquet")
    return tmp
