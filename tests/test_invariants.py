"""Invariants over whole tables: nothing is dropped, counts add up, keys stay unique."""

from pyspark.sql import functions as F

from balcao.operators import payments as rules
from balcao.operators import users as user_ops
from balcao.operators.sales import clean_sales
from balcao.plans import payments, sales, users
from tests.conftest import data_root


def test_validation_keeps_every_line_of_usable_files(spark):
    source = str(data_root() / "odd")
    rows = payments.payment_rows(spark, source)
    checks = payments.checked_files(payments.payment_files(spark, source), rows, keep=False)
    ok = checks.where("verdict = 'ok'")
    expected = rows.join(ok.select("arquivo"), "arquivo", "left_semi").count()
    annotated = payments.annotated_lines(rows, checks)
    assert annotated.count() == expected
    assert annotated.select("arquivo", "linha").distinct().count() == expected
    summary = rules.validation_summary(annotated).where("validos + pendentes != total")
    assert summary.count() == 0
    hits = rules.rule_hits(payments.flagged_lines(rows, checks))
    assert hits.count() == 6 * ok.count()


def test_every_file_gets_one_verdict(spark):
    source = str(data_root() / "odd")
    files = payments.payment_files(spark, source)
    checks = payments.payment_file_check(spark, source)
    assert checks.count() == files.count()
    assert checks.where("verdict = 'ok' and n_lines = 0").count() == 0


def test_cleaning_keeps_every_sales_line(spark):
    source = str(data_root() / "odd")
    raw = sales.raw_sales(spark, source)
    cleaned = clean_sales(raw)
    assert cleaned.count() == raw.count()
    assert cleaned.where("valor_unitario is null and produto is not null").join(
        raw.where("valor_unitario is not null").select("produto").distinct(), "produto", "left_semi"
    ).count() == 0


def test_user_tables_have_one_row_per_user(spark):
    source = str(data_root() / "odd")
    chosen = users.chosen_documents(spark, source)
    ids = chosen.select("id").distinct().count()
    for table in (user_ops.users_table, user_ops.address_table, user_ops.company_table, user_ops.bank_table):
        t = table(chosen)
        key = t.columns[0]
        assert t.count() == ids
        assert t.groupBy(key).count().where("count > 1").count() == 0


def test_publish_rerun_adds_no_rows(spark, scratch):
    source = str(data_root() / "sf0.001")
    rows, files = payments.payment_rows(spark, source), payments.payment_files(spark, source)
    first = payments.run_payments(spark, rows, files, scratch)
    n = spark.read.parquet(first.published).count()
    again = payments.run_payments(spark, rows, files, scratch)
    published = spark.read.parquet(again.published)
    assert published.count() == n
    assert published.groupBy("arquivo", "linha").count().where("count > 1").count() == 0
    weekend = published.where(F.weekday("run_date") >= 5).count()
    assert weekend == 0
