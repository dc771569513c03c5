"""Plan shape: no Python in the hot path, pruned scans, and results that do not depend on partitioning."""

import contextlib
import io

import pytest

from balcao.plans import payments, sales, users
from tests.compare import assert_same_rows
from tests.conftest import data_root

CHECKED = [
    (sales, "revenue_vs_target"),
    (sales, "margin_by_state"),
    (sales, "revenue_forecast"),
    (sales, "single_order_rate"),
    (payments, "payment_rule_flags"),
    (payments, "payment_validation_summary"),
    (users, "users_table"),
    (users, "user_key_violations"),
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", CHECKED)
def test_no_python_and_no_global_window(spark, module, name):
    text = plan_text(getattr(module, name)(spark, str(data_root() / "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
    assert "Partition Spec: []" not in text


def test_indicator_scan_reads_only_needed_columns(spark):
    text = plan_text(sales.revenue_vs_target(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<data:string,produto:string,quantidade:bigint,valor_unitario:double>" in text


def test_product_means_are_broadcast(spark):
    text = plan_text(sales.total_revenue(spark, str(data_root() / "sf0.001")))
    assert "BroadcastHashJoin LeftOuter" in text


@pytest.mark.parametrize("module,name", [(sales, "margin_by_category"), (payments, "payment_rule_hits"), (users, "user_orphans")])
def test_same_result_with_one_or_many_partitions(spark, module, name):
    source = str(data_root() / "sf0.01")
    many = getattr(module, name)(spark, source).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = getattr(module, name)(spark, source).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(many, one, ordered=name == "margin_by_category")


SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def test_hot_repeat_key_is_split_by_adaptive_execution(spark):
    from pyspark.sql import functions as F

    from balcao.operators import payments as rules

    # A third of 60,000 made-up lines share one key (no taxpayer id, contract HOT, same date).
    lines = spark.range(60000).select(
        # Every line of the hot key is in one file; the others come from many.
        F.format_string("cobranca/entrada/2024-01-25/p%d.csv", F.col("id") % 3 * F.col("id")).alias("arquivo"),
        (F.col("id") + 1).alias("linha"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.format_string("%011d", F.col("id"))).alias("cpf_cliente"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.lit("K")).alias("id_contrato"),
        F.lit("2024-01-24").alias("data_pagamento"),
        F.lit("1.00").alias("valor_pago"),
        F.lit("2024-01-25").cast("date").alias("run_date"),
    ).repartition(8)
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        assert rules.rule_flags(lines).where("duplicate").count() == 19999
        keys = {c: F.lit("") for c in ("cpf_cliente", "id_contrato", "data_pagamento")}
        repeats = rules.mark_repeats(lines, keys, max_rows=0).where("_first_linha < linha")
        assert len(repeats.collect()) == 19999
        assert "SortMergeJoin(skew=true)" in plan_text(repeats)
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_product_in_shuffle_price_fill_is_split(spark):
    from pyspark.sql import functions as F

    from balcao.operators.sales import impute_group_mean

    # A third of 60,000 made-up lines belong to one product; every fourth line lacks a price.
    lines = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("P%05d", F.col("id") % 4999)).alias("produto"),
        F.when(F.col("id") % 4 == 0, F.lit(None)).otherwise((F.col("id") % 7).cast("double")).alias("valor_unitario"),
        F.col("id"),
    ).repartition(8)
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        filled = impute_group_mean(lines, max_broadcast_rows=0)
        rows = filled.collect()
        assert len(rows) == 60000 and sum(r["valor_unitario"] is None for r in rows) == 0
        assert "SortMergeJoin(skew=true)" in plan_text(filled)
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
