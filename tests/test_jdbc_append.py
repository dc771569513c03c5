"""Appending to a database through a staging table. No database is started: writes and statements are recorded."""

import pytest
from pyspark.sql import DataFrameWriter

from balcao.sources import sinks

URL = "jdbc:mysql:none"  # nothing connects to it; its way of quoting names is also Spark's


@pytest.fixture
def recorded(monkeypatch):
    """What was written to each table, where the first task's rows came twice, and the statements that were run."""
    tables, statements = {}, []

    def write(writer, url, table, properties=None):
        rows = writer._df
        again = rows.sparkSession.createDataFrame(rows.limit(3).collect(), rows.schema)
        tables[table] = rows.union(again)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write)
    monkeypatch.setattr(sinks, "run_statements", lambda spark, url, properties, some: statements.extend(some))
    return tables, statements


def test_rows_of_a_repeated_task_are_published_once(spark, recorded):
    tables, statements = recorded
    rows = [(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "c")]
    sinks.append_jdbc(spark.createDataFrame(rows, "id int, `due date` string"), URL, "payments")
    target, staging = tables
    assert target == "payments" and tables[target].count() == 0 and tables[staging].count() == len(rows) + 3
    insert, drop = statements
    head, chosen = insert.split(") ", 1)
    assert head == "INSERT INTO payments (`id`, `due date`" and drop == f"DROP TABLE {staging}"
    tables[staging].createOrReplaceTempView(staging)
    assert sorted(map(str, map(tuple, spark.sql(chosen).collect()))) == sorted(map(str, rows))


def test_a_failed_append_publishes_nothing_and_drops_its_staging_table(spark, recorded, monkeypatch):
    tables, statements = recorded
    plain = DataFrameWriter.jdbc

    def broken(writer, url, table, properties=None):
        plain(writer, url, table, properties)
        if table != "payments":
            raise ConnectionError("lost")

    monkeypatch.setattr(DataFrameWriter, "jdbc", broken)
    with pytest.raises(ConnectionError):
        sinks.append_jdbc(spark.range(3), URL, "payments")
    assert [s.split()[0] for s in statements] == ["DROP"]


def test_statements_need_a_driver_for_the_url(spark):
    with pytest.raises(Exception, match="No suitable driver"):
        sinks.run_statements(spark, "jdbc:none", {"user": "x"}, ["SELECT 1"])
