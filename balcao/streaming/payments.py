"""Payment files processed as they arrive, with Structured Streaming.

Arrival notices land in an inbox folder as Parquet files with the
``payment_files`` columns (path, arrival time, header, size). The stream reads
the inbox with the file source; each micro-batch takes the lines of the files
it names from the ``payment_rows`` table and runs the daily job's checks and
rules on them, each file with the run date of its path. Files never depend on
each other, so a micro-batch may hold files of many run dates.

Every output is partitioned by run date and micro-batch. If a micro-batch is
replayed after a failure, it rewrites the same folders with the same rows; a
file that arrives once more is first taken out of the folders of earlier
micro-batches. So the outputs never hold a line twice. A ledger, with one row
per file, tells which micro-batch wrote a file to which outputs, so a
micro-batch reads earlier outputs only where it takes a file out of them. The
checkpoint folder records which notices were committed, and a restart resumes
after them.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balcao.operators import payments as rules
from balcao.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, checked_broadcast, materialize
from balcao.plans.payments import log_rejected
from balcao.sources.payment_csv import ingest_payment_csv
from balcao.sources.sinks import path_exists, replace_partitions, replace_table
from balcao.sources.tables import PAYMENT_FILES, PAYMENT_ROWS

log = logging.getLogger(__name__)

NOTICE_SCHEMA = ", ".join(f"`{c}` {t}" for c, t in PAYMENT_FILES.items())

OUTPUT_PARTITIONS = ("run_date", "lote")

OUTPUTS = ("validated", "published", "archived", "rejected")

LEDGER_SCHEMA = "arquivo string, saidas array<string>, run_date date, lote string"

# How Spark names the folder of rows without a value in a partition column.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def stream_paths(out_dir: str) -> dict[str, str]:
    """Folders of the stream's outputs under ``out_dir``."""
    return {name: posixpath.join(out_dir, name) for name in (*OUTPUTS, "ledger")}


def _batch_name(spark: SparkSession, batch_id: int | None) -> str:
    """A name that a replay of the same micro-batch gets again, and no other batch of any stream."""
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream}-{batch_id}" if stream else str(uuid.uuid4())


def process_arrivals(arrivals: DataFrame, rows: DataFrame, out_dir: str, batch_id: int | None = None) -> None:
    """Check, annotate and route the files named by ``arrivals``; replace their outputs.

    A micro-batch holds the notices of one trigger. The lines are joined to its
    files, which are broadcast after a size check.
    """
    paths = stream_paths(out_dir)
    batch = _batch_name(arrivals.sparkSession, batch_id)
    # The batch is bounded by the trigger: keep it in executor memory for this
    # batch only (a lost executor recomputes it from the replayable source).
    arrivals = arrivals.dropDuplicates(["arquivo"]).persist()
    try:
        _process(arrivals, rows, paths, batch)
    finally:
        arrivals.unpersist()


def _process(arrivals: DataFrame, rows: DataFrame, paths: dict[str, str], batch: str) -> None:
    n_files = arrivals.count()
    if n_files == 0:
        return
    names, _ = checked_broadcast(arrivals.select("arquivo"), DEFAULT_MAX_BROADCAST_ROWS)
    lines = rows.join(names, "arquivo", "left_semi").persist()
    checks = rules.file_check(arrivals, lines).persist()
    try:
        _enter(checks, names, paths, batch)
        _route(checks, lines, n_files, paths, batch)
    finally:
        checks.unpersist()
        lines.unpersist()


def _open_ledger(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The ledger; where there is none yet, it is made from the outputs, which may be older than it."""
    if not path_exists(spark, posixpath.join(paths["ledger"], "_SUCCESS")):
        entries = spark.createDataFrame([], LEDGER_SCHEMA)
        for output in OUTPUTS:
            if path_exists(spark, paths[output]):
                written = spark.read.schema("arquivo string, run_date date, lote string").parquet(paths[output])
                entries = entries.union(written.distinct().select("arquivo", F.array(F.lit(output)), "run_date", "lote"))
        by_file = entries.groupBy("arquivo", *OUTPUT_PARTITIONS).agg(F.flatten(F.collect_set("saidas")).alias("saidas"))
        replace_table(by_file, paths["ledger"], OUTPUT_PARTITIONS, written=True)
    return spark.read.schema(LEDGER_SCHEMA).parquet(paths["ledger"])


def _enter(checks: DataFrame, names: DataFrame, paths: dict[str, str], batch: str) -> None:
    """Enter the batch's files in the ledger and take them out of what other micro-batches wrote.

    The entries come before the outputs, and other batches' entries go after
    their rows. If the job fails in between, its replay finds all there is to do.
    """
    ledger = _open_ledger(checks.sparkSession, paths)
    run_dates = [r[0] for r in checks.select("run_date").distinct().collect()]
    same_dates = F.col("run_date").isin([d for d in run_dates if d]) | F.col("run_date").isNull()
    earlier = ledger.where(same_dates & (F.col("lote") != batch)).join(names, "arquivo", "left_semi")
    # At most one row for each file of this batch and each time that it arrived.
    folders = earlier.select(*OUTPUT_PARTITIONS, F.explode("saidas")).distinct().collect()

    ok, way = F.col("verdict") == "ok", rules.route("run_date")
    outputs = {"validated": ok, "published": ok & (way == "load"), "archived": way == "archive", "rejected": ~ok}
    entries = checks.select(
        "arquivo", F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in outputs.items()))).alias("saidas"), "run_date", F.lit(batch).alias("lote")
    )
    replace_partitions(entries, paths["ledger"], OUTPUT_PARTITIONS)
    for run_date, lote, output in folders:
        _take_out(names, paths[output], run_date, lote)
    for run_date, lote in {(run_date, lote) for run_date, lote, _ in folders}:
        _take_out(names, paths["ledger"], run_date, lote)


def _take_out(names: DataFrame, path: str, run_date: date | None, lote: str) -> None:
    """Write one folder of the table at ``path`` again without the named files."""
    spark = names.sparkSession
    folder = posixpath.join(path, f"run_date={run_date or NULL_FOLDER}", f"lote={lote}")
    if path_exists(spark, folder):
        others = materialize(spark.read.parquet(folder).join(names, "arquivo", "left_anti"))
        others.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def _route(checks: DataFrame, lines: DataFrame, n_files: int, paths: dict[str, str], batch: str) -> None:
    # At most six rows: files per verdict and route.
    summary = {
        (r["verdict"], r["route"]): r["n"]
        for r in checks.groupBy("verdict", rules.route("run_date").alias("route")).agg(F.count(F.lit(1)).alias("n")).collect()
    }

    def by_file(df: DataFrame) -> DataFrame:
        # One row per file of this batch at most, and the batch's file count is known.
        return F.broadcast(df) if n_files <= DEFAULT_MAX_BROADCAST_ROWS else df

    def write(df: DataFrame, output: str) -> None:
        replace_partitions(df.withColumn("lote", F.lit(batch)), paths[output], OUTPUT_PARTITIONS)

    n_rejected = sum(n for (verdict, _), n in summary.items() if verdict != "ok")
    if n_rejected:
        rejected = checks.where(F.col("verdict") != "ok")
        log_rejected(n_rejected, paths["rejected"])
        write(rejected, "rejected")

    ok = by_file(checks.where(F.col("verdict") == "ok").select("arquivo", "run_date"))
    annotated = rules.annotate(rules.rule_flags(lines.join(ok, "arquivo", "inner")))
    annotated = annotated.select(*PAYMENT_ROWS, "motivo_validacao", "status_validacao", "run_date")
    write(annotated, "validated")

    if summary.get(("ok", "load")):
        loadable = checks.where((F.col("verdict") == "ok") & (rules.route("run_date") == "load"))
        # The batch is a partition value of the output, so only its own folders are read.
        written = annotated.sparkSession.read.parquet(paths["validated"]).where(F.col("lote") == batch)
        weekday = written.join(by_file(loadable.select("arquivo")), "arquivo", "left_semi")
        write(rules.payment_records(weekday, keep=("run_date", "arquivo", "linha")), "published")
    if any(route == "archive" for _, route in summary):
        weekend_files = by_file(checks.where(rules.route("run_date") == "archive").select("arquivo", "run_date"))
        write(lines.join(weekend_files, "arquivo", "inner"), "archived")


def _named(writer, name: str | None):
    """Name the query when asked; names must be unique among a session's active queries."""
    return writer.queryName(name) if name else writer


def _with_trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def start_payment_stream(
    spark: SparkSession,
    inbox_dir: str,
    rows: DataFrame | Callable[[], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 16,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the stream over the arrival notices in ``inbox_dir``.

    ``rows`` gives the lines table; pass a function that reads it when lines
    keep arriving, so each micro-batch lists the table's files afresh. With
    ``processing_time`` (for example ``"5 minutes"``) the inbox is polled at that
    interval; without it, every notice present is processed and the stream
    stops (``availableNow``), which suits a scheduled run.
    """
    lines = rows if callable(rows) else (lambda: rows)
    notices = (
        spark.readStream.schema(NOTICE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(inbox_dir)
    )
    writer = (
        _named(notices.writeStream, name)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: process_arrivals(batch, lines(), out_dir, batch_id))
    )
    return _with_trigger(writer, processing_time).start()


def process_csv_arrivals(arrived: DataFrame, out_dir: str, batch_id: int | None = None) -> None:
    """Ingest the payment CSV files named in a micro-batch and process them like notices.

    The batch holds at most one trigger's files; their paths are read into
    lines and file records with :func:`ingest_payment_csv`.
    """
    paths = [r[0] for r in arrived.select("path").collect()]
    if not paths:
        return
    rows, files = ingest_payment_csv(arrived.sparkSession, paths)
    process_arrivals(files, rows, out_dir, batch_id)


def start_payment_csv_stream(
    spark: SparkSession,
    landing_glob: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 16,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a stream over payment CSV files landing under ``landing_glob`` (for example ``.../entrada/*/*.csv``).

    Only the file paths are streamed (the content is not read by the file
    source); each micro-batch reads its files as CSV, runs the file checks and
    rules and replaces the outputs of those files. Zero-byte files never reach
    a file stream, so only the batch job reports them.
    """
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_glob)
        .select("path")
    )
    writer = (
        _named(arrivals.writeStream, name)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: process_csv_arrivals(batch, out_dir, batch_id))
    )
    return _with_trigger(writer, processing_time).start()


def read_validated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The annotated lines the stream has written so far."""
    path = stream_paths(out_dir)["validated"]
    return spark.read.parquet(path).select(
        "arquivo",
        "linha",
        "cpf_cliente",
        "id_contrato",
        "data_pagamento",
        "data_vencimento",
        "valor_pago",
        "canal_pagamento",
        "motivo_validacao",
        "status_validacao",
    )
