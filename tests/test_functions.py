"""Column functions: rounding, ratios, money sums, text rules and path dates."""

import datetime as dt

from pyspark.sql import functions as F

from balcao.functions.dates import month_label, parse_strict_timestamp, path_date, period_label, require_timestamp
from balcao.functions.numeric import money_sum, ratio, round_half_away, share_pct
from balcao.functions.text import canonicalize, digit_count, is_one_of, leader_title


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0][0]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.5,), (-2.5,), (0.125,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [1.01, -1.01, 2.5, -2.5, 0.13, None]
    assert [r[0] for r in df.select(round_half_away("x", 0)).collect()][2:4] == [3.0, -3.0]


def test_ratio_and_share_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 2), (3, None)], "a int, b int")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.25, None, None, None]
    assert [r[0] for r in df.select(share_pct(F.col("a"), F.col("b"))).collect()] == [25.0, None, None, None]


def test_money_sum_is_exact_and_order_free(spark):
    values = [0.1] * 10 + [12.345, 12.345]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    total = df.agg(money_sum("x").alias("s")).collect()[0][0]
    assert str(total) == "25.6900000000"
    assert df.agg(round_half_away(money_sum("x"), 1)).collect()[0][0] == 25.7


def test_canonicalize_and_membership(spark):
    df = spark.createDataFrame([("BH",), ("bh",), (None,)], "c string")
    got = [r[0] for r in df.select(canonicalize("c", {"BH": "Belo Horizonte"})).collect()]
    assert got == ["Belo Horizonte", "bh", None]
    got = [r[0] for r in df.select(is_one_of("c", ["bh"])).collect()]
    assert got == [False, True, False]


def test_digit_count_and_titles(spark):
    df = spark.createDataFrame([("012.345.678-90",), ("１２３",), (None,)], "c string")
    assert [r[0] for r in df.select(digit_count("c")).collect()] == [11, 0, None]
    titles = spark.createDataFrame([("Sales MANAGER",), ("chief engineer",), ("Gerente",), (None,), ("Mischief",)], "t string")
    assert [r[0] for r in titles.select(leader_title("t")).collect()] == [True, True, False, False, True]


def test_dates(spark):
    df = spark.createDataFrame([("cobranca/entrada/2024-01-25/p.csv",), ("file:/x/2024-13-01/p.csv",), ("p.csv",)], "p string")
    assert [r[0] for r in df.select(path_date("p")).collect()] == [dt.date(2024, 1, 25), None, None]
    labels = spark.createDataFrame([(2025, 3)], "y int, m int").select(month_label("y", "m"), period_label("y", "m")).collect()[0]
    assert tuple(labels) == ("2025-03", "2025-3")
    assert one(spark, parse_strict_timestamp(F.col("x")), value="2024-01-05") == dt.datetime(2024, 1, 5)
    assert one(spark, require_timestamp(F.col("x")), value="2024-01-05 01:02:03") == dt.datetime(2024, 1, 5, 1, 2, 3)
