"""The payment stream equals the batch job, also across a stop and restart."""

import os
import posixpath

from pyspark.sql import functions as F

from balcao.plans import payments as plans
from balcao.sources.tables import PAYMENT_ROWS
from balcao.streaming.payments import NOTICE_SCHEMA, read_validated, start_payment_stream
from tests.compare import assert_same_rows
from tests.conftest import data_root


def test_stream_resumes_without_repeating_files(spark, scratch):
    source = str(data_root() / "sf0.001")
    files = plans.payment_files(spark, source)
    rows = plans.payment_rows(spark, source)
    cut = files.agg(F.percentile_approx("recebido_em", 0.5)).collect()[0][0]
    inbox = posixpath.join(scratch, "inbox")
    out = posixpath.join(scratch, "out")
    progress = posixpath.join(scratch, "progress")

    files.where(F.col("recebido_em") <= cut).coalesce(3).write.parquet(posixpath.join(inbox, "first"))
    start_payment_stream(spark, f"{inbox}/*", rows, out, progress, max_files_per_trigger=1).awaitTermination()
    half = read_validated(spark, out).count()

    files.where(F.col("recebido_em") > cut).coalesce(3).write.parquet(posixpath.join(inbox, "second"))
    start_payment_stream(spark, f"{inbox}/*", rows, out, progress, max_files_per_trigger=1).awaitTermination()
    streamed = read_validated(spark, out)

    batch = plans.run_payments(spark, rows, files, posixpath.join(scratch, "batch"))
    expected = spark.read.parquet(batch.validated).select(*streamed.columns)
    assert 0 < half < expected.count()
    assert_same_rows(streamed.collect(), expected.collect())
    assert streamed.groupBy("arquivo", "linha").count().where("count > 1").count() == 0


def test_replayed_batch_adds_nothing(spark, scratch):
    from balcao.streaming.payments import process_arrivals

    source = str(data_root() / "sf0.001")
    files = plans.payment_files(spark, source).limit(5)
    rows = plans.payment_rows(spark, source)
    out = posixpath.join(scratch, "out")
    process_arrivals(files, rows, out, 0)
    first = read_validated(spark, out).count()
    process_arrivals(files, rows, out, 0)
    assert read_validated(spark, out).count() == first


def test_file_that_arrives_again_replaces_its_rows_only(spark, scratch):
    from balcao.streaming.payments import process_arrivals

    # Made-up payments: two files of a Monday, one of which is sent again, first corrected and then without a column.
    names = [f"cobranca/entrada/2024-01-22/pagamentos_{i}.csv" for i in range(2)]
    columns = [c for c in PAYMENT_ROWS if c not in ("arquivo", "linha")]
    notice = lambda name, header: spark.createDataFrame([(name, None, header, 9)], NOTICE_SCHEMA)
    line = lambda name, n, paid: (name, n, f"0000000000{n}", "K1", "2024-01-21", None, paid, None)
    schema = ", ".join(f"{c} {t}" for c, t in PAYMENT_ROWS.items())
    out = posixpath.join(scratch, "out")

    def written(name):
        rows = spark.read.parquet(posixpath.join(out, name)).collect()
        return sorted((r.arquivo[-5], r.linha, float(r.valor_pago)) for r in rows)

    sent = spark.createDataFrame([line(names[0], 1, "1.0"), line(names[0], 2, "2.0"), line(names[1], 1, "3.0")], schema)
    process_arrivals(notice(names[0], columns).union(notice(names[1], columns)), sent, out)
    assert written("validated") == [("0", 1, 1.0), ("0", 2, 2.0), ("1", 1, 3.0)]

    corrected = spark.createDataFrame([line(names[0], 1, "5.0")], schema)
    process_arrivals(notice(names[0], columns), corrected, out)
    assert written("validated") == written("published") == [("0", 1, 5.0), ("1", 1, 3.0)]

    process_arrivals(notice(names[0], columns[1:]), corrected, out)
    assert written("validated") == written("published") == [("1", 1, 3.0)]
    assert [r.arquivo for r in spark.read.parquet(posixpath.join(out, "rejected")).collect()] == names[:1]


def test_csv_landing_stream_equals_batch(spark, scratch):
    import os

    from balcao.sources.payment_csv import ingest_payment_csv
    from balcao.streaming.payments import start_payment_csv_stream

    header = "cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago\n"
    # Made-up taxpayer ids and contracts, one file per run date.
    for day in range(22, 29):
        folder = os.path.join(scratch, "entrada", f"2024-01-{day}")
        os.makedirs(folder)
        body = "".join(f"{day:02d}{i:09d},K{i % 3},2024-01-{day - 1},2024-01-30,{i}.50\n" for i in range(5))
        with open(os.path.join(folder, "pagamentos_00000.csv"), "w", encoding="utf-8") as fh:
            fh.write(header + body + body[:40] + "\n")
    landing = os.path.join(scratch, "entrada", "*", "*.csv")
    out = posixpath.join(scratch, "out")
    start_payment_csv_stream(spark, landing, out, posixpath.join(scratch, "progress"), max_files_per_trigger=3).awaitTermination()
    rows, files = ingest_payment_csv(spark, landing)
    batch = plans.run_payments(spark, rows, files, posixpath.join(scratch, "batch"))
    streamed = read_validated(spark, out)
    expected = spark.read.parquet(batch.validated).select(*streamed.columns)
    assert streamed.count() == 7 * 6
    assert_same_rows(streamed.collect(), expected.collect())
    published = spark.read.parquet(posixpath.join(out, "published")).select("run_date").distinct().count()
    assert published == 5


def test_ledger_places_every_file_and_can_be_made_from_older_outputs(spark, scratch):
    import shutil

    from balcao.streaming.payments import process_arrivals, stream_paths

    source = str(data_root() / "sf0.001")
    files = plans.payment_files(spark, source).dropDuplicates(["arquivo"]).orderBy("arquivo").limit(12).cache()
    rows = plans.payment_rows(spark, source)
    again = files.orderBy("arquivo").limit(4)

    def standing(out):
        """(output, file) of every row, and the same as the ledger has it; a ledger may name outputs without rows."""
        paths = stream_paths(out)
        ledger = spark.read.parquet(paths["ledger"])
        assert ledger.count() == ledger.select("arquivo").distinct().count() == files.count()
        named = {(output, r.arquivo, r.lote) for r in ledger.collect() for output in r.saidas}
        found = set()
        for output in set(paths) - {"ledger"}:
            if os.path.exists(paths[output]):
                found |= {(output, r.arquivo, r.lote) for r in spark.read.parquet(paths[output]).select("arquivo", "lote").distinct().collect()}
        assert found <= named
        return {(output, name) for output, name, _ in found}

    one, two = posixpath.join(scratch, "one"), posixpath.join(scratch, "two")
    process_arrivals(files, rows, one)
    first, lines = standing(one), read_validated(spark, one).count()
    shutil.copytree(one, two, ignore=shutil.ignore_patterns("ledger"))
    for out in (one, two):
        process_arrivals(again, rows, out)
        assert read_validated(spark, out).count() == lines
    assert standing(one) == first
    assert {name for _, name in first} >= {r.arquivo for r in again.collect()}
