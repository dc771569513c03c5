"""Payment jobs: check, annotate, route, publish and archive daily payment files.

Inputs are two tables under a source folder: ``payment_files`` (one row per
received file: path, arrival time, header, size) and ``payment_rows`` (one row
per data line, values as sent). The run date of a file is the date folder of
its path, never the arrival day and never today's date.

:func:`run_payments` is the daily job. It processes any set of run dates in
one distributed pass: per-file rules never look across files, so many days
can share one job, and every output is partitioned by run date and replaced
date by date, which makes re-runs and backfills idempotent. The table ``files``
records which file stands in the outputs in which form, so that files can also
be added, corrected and withdrawn one by one: see :func:`sync_inbox`.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from balcao.functions.dates import path_date
from balcao.functions.numeric import money_total, round_half_away
from balcao.operators import payments as rules
from balcao.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, checked_broadcast, materialize
from balcao.session import fresh_path
from balcao.sources.payment_csv import files_alike, ingest_payment_csv, list_files
from balcao.sources.sinks import CSV_OPTIONS, append_jdbc, clear_partitions, path_exists, replace_partitions
from balcao.sources.tables import PAYMENT_ROWS, read_table

log = logging.getLogger(__name__)

# Columns of the annotated output, in order.
ANNOTATED_COLUMNS = (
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

# Columns of the collections table: traceability, then the five business columns.
PUBLISHED_COLUMNS = ("run_date", "arquivo", "linha", *rules.PAYMENT_COLUMNS)

# Columns of the raw archive: the run date and every line column as received.
ARCHIVE_COLUMNS = ("run_date", *PAYMENT_ROWS)


def payment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "payment_rows")


def payment_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "payment_files")


def _dates(run_dates: Iterable[str] | None) -> list[str] | None:
    return None if run_dates is None else [str(d) for d in run_dates]


def checked_files(
    files: DataFrame, rows: DataFrame, run_dates: Iterable[str] | None = None, keep: bool = True
) -> DataFrame:
    """File verdicts, restricted to ``run_dates`` when given.

    Lines are filtered to the same run dates before they are counted per file,
    so a daily run shuffles one day of lines, not the whole history. With ``keep`` the verdicts (one row per file, a fraction of the line count)
    are written once to the shared folder, so every later step reuses them
    without counting lines again.
    """
    dates = _dates(run_dates)
    if dates is not None:
        selected = path_date("arquivo").isin([F.lit(d).cast("date") for d in dates])
        files = files.where(selected)
        rows = rows.where(selected)
    checks = rules.file_check(files, rows)
    return materialize(checks) if keep else checks


def usable_lines(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Lines of files whose verdict is ``ok``, each with its run date.

    The verdicts are broadcast when their checked row count allows; otherwise
    the lines are shuffle-joined to them.
    """
    ok = checks.where(F.col("verdict") == "ok").select("arquivo", "run_date")
    side, _ = checked_broadcast(ok)
    return rows.join(side, "arquivo", "inner")


def flagged_lines(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Every line of every usable file with its six rule flags."""
    return rules.rule_flags(usable_lines(rows, checks))


def annotated_lines(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Every line of every usable file with its reasons and status, columns as ``ANNOTATED_COLUMNS`` plus ``run_date``."""
    return rules.annotate(flagged_lines(rows, checks)).select(*ANNOTATED_COLUMNS, "run_date")


def log_rejected(n_rejected: int, path: str) -> None:
    """Say how many files were rejected and which table names each of them."""
    log.warning("%d payment file(s) rejected; names and reasons are in %s", n_rejected, path)


@dataclass
class PaymentRun:
    """Where one run of the payment job wrote its outputs."""

    validated: str
    published: str
    archived: str
    rejected: str
    files: str
    counts: dict
    annotated_csv: str | None = None


def run_outputs(out_dir: str) -> PaymentRun:
    """The outputs of the payment job under ``out_dir``."""
    return PaymentRun(*(posixpath.join(out_dir, name) for name in ("validated", "published", "archived", "rejected", "files")), counts={})


@dataclass
class JdbcTarget:
    """A database table that weekday payments are appended to, in addition to the Parquet table."""

    url: str
    table: str = "regua_cobranca"
    properties: dict | None = None


def run_payments(
    spark: SparkSession,
    rows: DataFrame,
    files: DataFrame,
    out_dir: str,
    run_dates: Iterable[str] | None = None,
    jdbc: JdbcTarget | None = None,
    keep_others: bool = False,
    withdrawn: DataFrame | None = None,
) -> PaymentRun:
    """The daily payment job for ``run_dates`` (all dates in ``files`` when None).

    1. check every file; rejected files are written with their reason and give no lines;
    2. annotate every line of the other files and write them under ``validated/run_date=…``,
       logging valid, pending and total counts gathered during the write;
    3. Monday-to-Friday run dates: load the five business columns of every line
       into ``published/run_date=…``;
    4. Saturday and Sunday run dates: archive the raw lines, checked or not,
       into ``archived/run_date=…``; they are never loaded;
    5. record the files in ``files/run_date=…``.

    ``files`` lists all files of its run dates: every output is replaced for
    these dates, and for ``run_dates``, even where no file or no row is left.
    With ``keep_others`` it lists new and corrected files only. Then the rows of
    the dates' other files stay, wherever those files are by now, but for those
    that ``withdrawn`` (arquivo) names.

    With ``jdbc``, published files that weren't sent before are also appended to
    that table. Files are recorded in ``sent`` once their append has succeeded,
    so a late file of a run date and the files of a failed append go with the
    next run. A database append is at-least-once per Spark task, and later
    corrections of a file reach the Parquet table alone.
    """
    run = run_outputs(out_dir)
    checks = checked_files(files, rows, run_dates)
    if withdrawn is None:
        withdrawn = checks.select("arquivo").limit(0)
    touched = checks.select("run_date").unionByName(withdrawn.select(path_date("arquivo").alias("run_date"))).distinct()
    dates = {r[0] for r in touched.collect()} - {None} | {dt.date.fromisoformat(d) for d in _dates(run_dates) or ()}  # a calendar's days at most

    stamped = checks.join(files.select("arquivo", "recebido_em", "tamanho_bytes"), "arquivo").select(*FILE_TYPES)
    others = standing_files(spark, run.files).where(F.col("run_date").isin([*dates]) if keep_others else F.lit(False))
    others = materialize(others.join(checks.select("arquivo").unionByName(withdrawn.select("arquivo")), "arquivo", "left_anti"))
    standing = materialize(stamped.unionByName(others))
    small = standing.count() <= DEFAULT_MAX_BROADCAST_ROWS

    def by_file(df: DataFrame) -> DataFrame:
        # One row per file at most, and the file count is known.
        return F.broadcast(df) if small else df

    def with_others(new: DataFrame, path: str, raw_text: bool = False) -> DataFrame:
        """``new`` rows and the stored ones of the dates' other files."""
        stored = _read_dates(spark, path, new.columns, raw_text).where(F.col("run_date").isin([*dates]))
        return new.unionByName(stored.join(by_file(others.select("arquivo")), "arquivo", "left_semi").select(*new.columns)) if keep_others else new

    usable, route = F.col("verdict") == "ok", rules.route("run_date")
    n_rejected = checks.where(~usable).count()
    if n_rejected:
        log_rejected(n_rejected, run.rejected)
    replace_partitions(standing.where(~usable).select(*checks.columns), run.rejected, ("run_date",))

    observation = Observation("payment_validation")
    annotated = (
        rules.annotate(rules.rule_flags(rows.join(by_file(checks.where(usable).select("arquivo", "run_date")), "arquivo", "inner")))
        .select(*ANNOTATED_COLUMNS, "run_date")
        .observe(
            observation,
            F.count_if(F.col("status_validacao") == rules.STATUS_VALID).alias("validos"),
            F.count_if(F.col("status_validacao") == rules.STATUS_PENDING).alias("pendentes"),
            F.count(F.lit(1)).alias("total"),
        )
    )
    replace_partitions(with_others(annotated, run.validated), run.validated, ("run_date",))
    run.counts = dict(observation.get)
    log.info("%s line(s) valid of %s in total (%s pending)", *(run.counts.get(c) for c in ("validos", "total", "pendentes")))

    filled = filled_dates(standing)
    for output in ("validated", "archived", "rejected"):
        clear_partitions(spark, getattr(run, output), "run_date", dates - filled[output])
    if filled["published"]:
        weekday = _read_dates(spark, run.validated, (*ANNOTATED_COLUMNS, "run_date")).where(F.col("run_date").isin([*filled["published"]]))
        replace_partitions(rules.payment_records(weekday, keep=("run_date", "arquivo", "linha")), run.published, ("run_date",))
    clear_partitions(spark, run.published, "run_date", dates - filled["published"])
    if filled["archived"]:
        new = rows.join(by_file(checks.where(route == "archive").select("arquivo", "run_date")), "arquivo", "inner")
        archive_raw(with_others(new.select(*ARCHIVE_COLUMNS), run.archived, raw_text=True), run.archived)

    # Last, so that a run that fails before counts as not done.
    replace_partitions(standing, run.files, ("run_date",))
    clear_partitions(spark, run.files, "run_date", dates - filled["files"])
    if filled["published"] and jdbc is not None:
        send_unsent(spark, run.published, posixpath.join(out_dir, "sent"), [*filled["published"]], jdbc)
    return run


def sync_inbox(spark: SparkSession, rows: DataFrame, files: DataFrame, out_dir: str, jdbc: JdbcTarget | None = None) -> PaymentRun:
    """Bring the payment outputs in line with the inbox, of which ``files`` is the complete listing.

    Files that are new, or whose arrival time or size differs from the form that
    stands in the outputs, are run; those that are gone are taken out of every
    output. Only the run dates of such files are written, and nothing is if the
    inbox hasn't changed. The outputs equal those of one run over all files.
    """
    stored = standing_files(spark, posixpath.join(out_dir, "files"))
    same = [files[c].eqNullSafe(stored[c]) for c in ("arquivo", "recebido_em", "tamanho_bytes")]
    changed = materialize(files.join(stored, same, "left_anti"))
    gone = materialize(stored.join(files, "arquivo", "left_anti").select("arquivo"))
    if changed.isEmpty() and gone.isEmpty():
        return run_outputs(out_dir)
    names, _ = checked_broadcast(changed.select("arquivo"))
    return run_payments(spark, rows.join(names, "arquivo", "left_semi"), changed, out_dir, jdbc=jdbc, keep_others=True, withdrawn=gone)


def standing_files(spark: SparkSession, path: str) -> DataFrame:
    """The record of the files whose rows stand in the outputs; empty before the first run."""
    schema = ", ".join(f"{c} {t}" for c, t in FILE_TYPES.items())
    return spark.read.schema(schema).parquet(path).select(*FILE_TYPES) if path_exists(spark, path) else spark.createDataFrame([], schema)


def filled_dates(standing: DataFrame) -> dict[str, set]:
    """For each output the run dates that it has rows for, given its files."""
    usable, route = F.col("verdict") == "ok", rules.route("run_date")
    found = standing.where("run_date is not null").groupBy("run_date").agg(  # a row for each day of the calendar at most
        F.lit(True).alias("files"),
        F.bool_or(usable).alias("validated"),
        F.bool_or(usable & (route == "load")).alias("published"),
        F.bool_or((F.col("n_lines") > 0) & (route == "archive")).alias("archived"),
        F.bool_or(~usable).alias("rejected"),
    ).collect()
    return {output: {d["run_date"] for d in found if d[output]} for output in ("files", "validated", "published", "archived", "rejected")}


def send_unsent(spark: SparkSession, published: str, record: str, run_dates: list, jdbc: JdbcTarget) -> None:
    """Append the published payments of ``run_dates`` from files that aren't in the table ``record``, then add these files to it."""
    files = _read_dates(spark, published, ("run_date", "arquivo")).where(F.col("run_date").isin(run_dates)).select("arquivo").distinct()
    unsent = materialize(files.join(_read_dates(spark, record, ("arquivo",)), "arquivo", "left_anti"))
    if unsent.isEmpty():
        return
    loaded = spark.read.parquet(published).where(F.col("run_date").isin(run_dates)).join(unsent, "arquivo", "left_semi")
    append_jdbc(loaded.select(*rules.PAYMENT_COLUMNS), jdbc.url, jdbc.table, jdbc.properties)
    unsent.write.mode("append").parquet(record)


def archive_raw(lines: DataFrame, root: str) -> str:
    """Write raw ``lines`` with their ``run_date`` as received, one folder per run date.

    Nothing is parsed or annotated; a re-run of a date replaces that date's
    folder and two weekend days never overwrite each other.
    """
    return replace_partitions(lines.select(*ARCHIVE_COLUMNS), root, ("run_date",))


# The record of processed files: what was received, and what the checks found.
FILE_TYPES = {
    "arquivo": "string",
    "recebido_em": "timestamp_ntz",
    "tamanho_bytes": "bigint",
    "n_lines": "bigint",
    "missing_columns": "array<string>",
    "verdict": "string",
    "run_date": "date",
}

# Types of the written outputs, used to read a run that wrote no rows to an output.
OUTPUT_TYPES = {
    "run_date": "date",
    "arquivo": "string",
    "linha": "bigint",
    "cpf_cliente": "string",
    "id_contrato": "string",
    "data_pagamento": "timestamp_ntz",
    "data_vencimento": "string",
    "valor_pago": "double",
    "canal_pagamento": "string",
    "motivo_validacao": "string",
    "status_validacao": "string",
}


def run_payment_csv(
    spark: SparkSession,
    paths: str | list[str],
    out_dir: str,
    run_dates: Iterable[str] | None = None,
    jdbc: JdbcTarget | None = None,
    withdrawn: Iterable[str] = (),
) -> PaymentRun:
    """The daily job straight from payment CSV files (a path, folder, glob or list of them).

    All files beside the given ones with the same extension are read, too, as
    they are now. The rows of a run date's other files stay, whatever folder or
    extension those have and wherever they are by now; ``withdrawn`` names files
    whose rows are to go. The annotated lines are also written as headed CSV
    under ``annotated_csv/run_date=…``.
    """
    given, withdrawn = list_files(spark, [paths] if isinstance(paths, str) else paths), list(withdrawn)
    beside = [r[0] for r in given.select(files_alike("arquivo")).distinct().collect()]  # one for each run date's folder
    if not beside:
        raise FileNotFoundError(f"no payment files at {paths}")
    rows, files = ingest_payment_csv(spark, alike=beside)
    files = materialize(files.join(spark.createDataFrame([(f,) for f in withdrawn], "arquivo string"), "arquivo", "left_anti"))
    gone = spark.createDataFrame([(f,) for f in withdrawn], "arquivo string")
    run = run_payments(spark, rows, files, out_dir, run_dates, jdbc, keep_others=True, withdrawn=gone)

    named = files.select("arquivo").unionByName(gone).select(path_date("arquivo")).distinct()
    dates = {r[0] for r in named.collect()} - {None}
    if run_dates is not None:
        dates = {d for d in dates if str(d) in _dates(run_dates)}
    annotated = materialize(_read_dates(spark, run.validated, (*ANNOTATED_COLUMNS, "run_date")).where(F.col("run_date").isin([*dates])))
    run.annotated_csv = posixpath.join(out_dir, "annotated_csv")
    replace_partitions(annotated, run.annotated_csv, ("run_date",), source="csv")
    filled = {r[0] for r in annotated.select("run_date").distinct().collect()}
    clear_partitions(spark, run.annotated_csv, "run_date", dates - filled, source="csv")
    return run


def read_annotated(spark: SparkSession, path: str) -> DataFrame:
    """The annotated lines that runs have written to ``path``, with their run dates."""
    return _read_dates(spark, path, ("run_date", *ANNOTATED_COLUMNS))


def read_annotated_csv(spark: SparkSession, path: str) -> DataFrame:
    """The annotated lines read back from the CSV files at ``path``; empty text is null but for the reasons."""
    columns = (*ANNOTATED_COLUMNS, "run_date")
    schema = ", ".join(f"`{c}` {OUTPUT_TYPES[c]}" for c in columns)
    read = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, lineSep="\n").csv(path)
    texts = [c for c in columns if OUTPUT_TYPES[c] == "string"]
    read = read.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
    return read.withColumn("motivo_validacao", F.coalesce("motivo_validacao", F.lit(""))).select("run_date", *ANNOTATED_COLUMNS)


def _read_dates(spark: SparkSession, path: str, columns: Iterable[str], raw_text: bool = False) -> DataFrame:
    """Read a run-date partitioned output; an output that received no rows reads as empty."""
    types = dict(OUTPUT_TYPES)
    if raw_text:
        types.update(PAYMENT_ROWS)
    schema = ", ".join(f"`{c}` {types[c]}" for c in columns)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*columns)


# --------------------------------------------------------------- queries


def payment_file_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structural verdict of every received payment file."""
    return rules.file_check(payment_files(spark, source_dir), payment_rows(spark, source_dir))


def _file_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checked_files(payment_files(spark, source_dir), payment_rows(spark, source_dir), keep=False)


def payment_rule_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six rule flags of every line of every usable file."""
    flagged = flagged_lines(payment_rows(spark, source_dir), _file_verdicts(spark, source_dir))
    return rules.flag_columns(flagged)


def payment_rule_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines each rule marks, per usable file."""
    return rules.rule_hits(flagged_lines(payment_rows(spark, source_dir), _file_verdicts(spark, source_dir)))


def payment_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated payment lines with the first line of their file sharing the key."""
    return rules.duplicate_lines(flagged_lines(payment_rows(spark, source_dir), _file_verdicts(spark, source_dir)))


def payment_validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid, pending and total lines per usable file."""
    annotated = annotated_lines(payment_rows(spark, source_dir), _file_verdicts(spark, source_dir))
    return rules.validation_summary(annotated).select("arquivo", "run_date", "validos", "pendentes", "total")


def payment_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load or archive, per run date."""
    dates = payment_files(spark, source_dir).select(path_date("arquivo").alias("run_date")).distinct()
    return dates.select("run_date", rules.iso_weekday("run_date").alias("weekday"), rules.route("run_date").alias("route"))


def payment_valid_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business columns of the lines that passed every rule, across all usable files."""
    annotated = annotated_lines(payment_rows(spark, source_dir), _file_verdicts(spark, source_dir))
    return rules.payment_records(annotated, only_valid=True, keep=("arquivo", "linha"))


def contract_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid payments per contract over the weekday run dates, for the collections schedule."""
    annotated = annotated_lines(payment_rows(spark, source_dir), _file_verdicts(spark, source_dir))
    loaded = annotated.where(
        (rules.route("run_date") == "load")
        & (F.col("status_validacao") == rules.STATUS_VALID)
        & F.col("id_contrato").isNotNull()
    )
    return loaded.groupBy("id_contrato").agg(
        F.count(F.lit(1)).alias("n_pagamentos"),
        money_total("valor_pago").alias("valor_total"),
        F.min("data_pagamento").alias("primeiro_pagamento"),
        F.max("data_pagamento").alias("ultimo_pagamento"),
    )


def payments_resent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid weekday payments that an earlier file already held, with that file's line."""
    annotated = annotated_lines(payment_rows(spark, source_dir), _file_verdicts(spark, source_dir))
    counted = annotated.where((rules.route("run_date") == "load") & (F.col("status_validacao") == rules.STATUS_VALID))
    return rules.resent_payments(counted, payment_files(spark, source_dir))


def payment_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid weekday payments per run date and lateness band: lines, amount and mean days late."""
    annotated = annotated_lines(payment_rows(spark, source_dir), _file_verdicts(spark, source_dir))
    loaded = annotated.where((rules.route("run_date") == "load") & (F.col("status_validacao") == rules.STATUS_VALID))
    return rules.lateness(loaded).groupBy("run_date", "faixa_atraso").agg(
        F.count(F.lit(1)).alias("linhas"),
        money_total("valor_pago").alias("valor_total"),
        round_half_away(F.avg("dias_atraso"), 2).alias("media_dias_atraso"),
    )


def _run_all(spark: SparkSession, source_dir: str) -> PaymentRun:
    out = fresh_path(spark, "payments")
    return run_payments(spark, payment_rows(spark, source_dir), payment_files(spark, source_dir), out)


def payments_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily job for every run date and return the annotated lines it wrote."""
    run = _run_all(spark, source_dir)
    return _read_dates(spark, run.validated, ANNOTATED_COLUMNS)


def payments_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the lines of every weekday run date to the collections table and return it."""
    loadable = checked_files(payment_files(spark, source_dir), payment_rows(spark, source_dir), keep=False).where(rules.route("run_date") == "load")
    lines = annotated_lines(payment_rows(spark, source_dir), loadable)
    path = posixpath.join(fresh_path(spark, "payments"), "published")
    replace_partitions(rules.payment_records(lines, keep=("run_date", "arquivo", "linha")), path, ("run_date",))
    return _read_dates(spark, path, PUBLISHED_COLUMNS)


def payments_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the raw lines of every weekend run date and return the archive."""
    files = payment_files(spark, source_dir).select("arquivo", path_date("arquivo").alias("run_date"))
    weekend, _ = checked_broadcast(files.where(rules.route("run_date") == "archive"))
    path = posixpath.join(fresh_path(spark, "payments"), "archived")
    archive_raw(payment_rows(spark, source_dir).join(weekend, "arquivo"), path)
    return _read_dates(spark, path, ARCHIVE_COLUMNS, raw_text=True)


def payments_rejected_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the files that the daily runs reject, by run date, and return them with the reason."""
    checks = materialize(payment_file_check(spark, source_dir))
    rejected = checks.where(F.col("verdict") != "ok").select("arquivo", "verdict", "missing_columns", "run_date")
    path = posixpath.join(fresh_path(spark, "payments"), "rejected")
    replace_partitions(rejected, path, ("run_date",))
    return spark.read.schema(rejected.schema).parquet(path).select("run_date", "arquivo", "verdict", "missing_columns")
