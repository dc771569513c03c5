"""Table sinks.

* ``replace_table``: full refresh of a Parquet table, optionally partitioned.
* ``replace_partitions``: replace only the partitions present in the data
  (a run date re-run replaces that date and nothing else).
* ``write_dated_csv``: the annotated CSV of one run, in a folder named by date.
* ``append_jdbc``: append to a database table over JDBC, all rows or none.

Writes go straight from the executors to the files; nothing passes through
the Spark driver.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.operators.joins import materialize

log = logging.getLogger(__name__)

# Headed CSV that reads back exactly: quotes are doubled and outer spaces kept.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Partitions that a task of a full table write has files open for at once.
OPEN_FOLDERS = 16


def path_exists(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), written: bool = False) -> str:
    """Fully replace the Parquet table at ``path`` with ``df``; returns ``path``.

    Where there is a table already, the new rows are first computed in full and
    kept in the shared folder. A job that fails on the way leaves the old table
    as it was, and ``df`` may read the table that it replaces. ``written`` says
    that ``df`` is such a copy already.
    """
    if not written and path_exists(df.sparkSession, path):
        df = materialize(df)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.parquet(path)
    return path


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int = OPEN_FOLDERS) -> Iterator[None]:
    """Let each task of a partitioned write keep a file open for up to ``folders`` partitions.

    By default Spark first sorts all rows of a task by partition, in memory that
    grows with the task's input. Now it sorts only the rows that are left once a
    task has met more partitions than this.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], source: str = "parquet") -> str:
    """Replace only the partitions of ``path`` that ``df`` holds rows for; returns ``path``.

    ``source`` is the file format, ``parquet`` or ``csv``.

    Re-running one key (a run date) rewrites that key's folder and leaves every
    other key as it was, so a re-run never adds rows twice.

    Rows are first rebalanced on the partition columns: adaptive execution
    gathers each key into few tasks, splits a key that holds a large share of
    the rows across several, and merges small ones, so each folder gets a few
    files of a reasonable size instead of one file per upstream task.
    """
    if not partition_by:
        raise ValueError("replace_partitions needs at least one partition column")
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .options(**(CSV_OPTIONS if source == "csv" else {}))
        .format(source)
        .save(path)
    )
    return path


def clear_partitions(spark: SparkSession, path: str, column: str, values: Iterable[object], source: str = "parquet") -> None:
    """Replace the folders ``column=value`` of the table at ``path`` with empty ones, where they exist."""
    for value in values:
        folder = posixpath.join(path, f"{column}={value}")
        if path_exists(spark, folder):
            schema = spark.read.parquet(folder).schema if source == "parquet" else "arquivo string"
            spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static").format(source).save(folder)


def write_dated_csv(df: DataFrame, root: str, run_date: str, name: str = "pagamentos_validados") -> str:
    """Write ``df`` as headed CSV under ``root/<name>_<run_date>``, replacing a previous run's output.

    Quotes are doubled, trailing spaces kept, an empty string is written as
    ``""`` and a null as nothing, so the file reads back exactly.
    """
    path = posixpath.join(root.rstrip("/"), f"{name}_{run_date}")
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    log.info("annotated rows written to %s", path)
    return path


# Numbers the rows of a staging table.
STAGED_ROW = "linha_carga"


def staged_rows_sql(staging: str, columns: Sequence[str], row: str = STAGED_ROW) -> str:
    """SQL for the ``columns`` of a staging table, each numbered row once; the names are quoted already."""
    listed = ", ".join(columns)
    return (
        f"SELECT {listed} FROM (SELECT {listed}, ROW_NUMBER() OVER (PARTITION BY {row} ORDER BY {row}) AS copia FROM {staging}) staged"
        " WHERE copia = 1"
    )


def run_statements(spark: SparkSession, url: str, properties: dict[str, str], statements: Sequence[str]) -> None:
    """Run SQL ``statements`` in the database at ``url``, each in a transaction of its own, through Spark's JDBC connections."""
    spark_sql, python = spark._jvm.org.apache.spark.sql, spark._jvm.org.apache.spark.api.python.PythonUtils
    options = spark_sql.execution.datasources.jdbc.JDBCOptions(url, "staging", python.toScalaMap(properties))
    connection = spark_sql.jdbc.JdbcDialects.get(url).createConnectionFactory(options).apply(-1)
    try:
        connection.setAutoCommit(True)
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
    finally:
        connection.close()


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int = 8,
) -> None:
    """Append ``df`` to ``table`` over JDBC: all of its rows once, or none if the job fails.

    Spark commits each task's rows on their own, so a task that runs again
    repeats them. The rows are therefore numbered and written to a staging table
    beside ``table``, from which one statement takes each number once. The
    staging table is dropped afterwards. ``num_partitions`` caps the concurrent
    connections.
    """
    spark, properties = df.sparkSession, properties or {}

    def write(rows: DataFrame, to: str) -> None:
        rows.write.mode("append").option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED").jdbc(url, to, properties=properties)

    # The written copy gives a task that runs again the same numbers.
    numbered = materialize(df.withColumn(STAGED_ROW, F.monotonically_increasing_id()))
    staging = f"{table}_carga_{uuid.uuid4().hex[:8]}"
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns = [quote(c) for c in df.columns]
    write(df.limit(0), table)  # makes the table where there is none
    try:
        write(numbered.repartition(num_partitions, STAGED_ROW), staging)
        chosen = staged_rows_sql(staging, columns, quote(STAGED_ROW))
        run_statements(spark, url, properties, [f"INSERT INTO {table} ({', '.join(columns)}) {chosen}"])
    finally:
        try:
            run_statements(spark, url, properties, [f"DROP TABLE {staging}"])
        except Exception:  # the rows stand, or the first error says why not
            log.warning("staging table %s could not be dropped", staging, exc_info=True)
