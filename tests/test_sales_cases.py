"""Hand-worked cases for the sales cleaning and indicators."""

import datetime as dt

import pytest

from balcao.operators import sales_indicators as indicators
from balcao.operators.sales import clean_sales
from balcao.plans import sales as plans
from tests.builders import sale, sales_frame, targets_frame, write_tables


def cleaned(spark, rows):
    return clean_sales(sales_frame(spark, rows))


def test_price_imputation_counts_outliers_and_repeats(spark):
    rows = [
        sale(produto="P", valor_unitario=10.0, quantidade=1),
        sale(produto="P", valor_unitario=20.0, quantidade=100),
        sale(produto="P", valor_unitario=None, quantidade=2),
    ]
    out = {r["quantidade"]: r for r in cleaned(spark, rows).collect()}
    assert out[2]["valor_unitario"] == 15.0
    assert out[2]["receita"] == 30.0
    assert out[100]["flag_outlier_qtd"] == 1
    assert out[1]["flag_outlier_qtd"] == 0


def test_no_donor_keeps_price_null(spark):
    rows = [
        sale(produto=None, valor_unitario=None, quantidade=3),
        sale(produto=None, valor_unitario=50.0, quantidade=1),
        sale(produto="Q", valor_unitario=None, quantidade=4),
    ]
    out = {r["quantidade"]: r for r in cleaned(spark, rows).collect()}
    assert out[3]["valor_unitario"] is None and out[3]["receita"] is None
    assert out[4]["valor_unitario"] is None and out[4]["margem"] is None
    assert out[1]["receita"] == 50.0


def test_outlier_flag_threshold_and_null(spark):
    rows = [sale(quantidade=99), sale(quantidade=100), sale(quantidade=None)]
    flags = sorted((r["quantidade"] is None, r["quantidade"] or 0, r["flag_outlier_qtd"]) for r in cleaned(spark, rows).collect())
    assert flags == [(False, 99, 0), (False, 100, 1), (True, 0, 0)]


def test_city_aliases_are_whole_value_and_case_sensitive(spark):
    rows = [sale(cidade="BH", id_venda="a"), sale(cidade="bh", id_venda="b"), sale(cidade=None, id_venda="c"),
            sale(cidade=" São Paulo", id_venda="d"), sale(cidade="Sâo Paulo", id_venda="e")]
    out = {r["id_venda"]: r["cidade"] for r in cleaned(spark, rows).collect()}
    assert out == {"a": "Belo Horizonte", "b": "bh", "c": None, "d": " São Paulo", "e": "São Paulo"}


def test_calendar_columns_and_types(spark):
    df = cleaned(spark, [sale(data="2025-06-30 00:00:00")])
    row = df.collect()[0]
    assert row["data"] == dt.datetime(2025, 6, 30, 0, 0, 0)
    assert (row["ano"], row["mes"]) == (2025, 6)
    types = dict(df.dtypes)
    assert types["data"] == "timestamp_ntz" and types["ano"] == "int" and types["flag_outlier_qtd"] == "int"


def test_unparseable_order_time_fails_the_load_and_keeps_old_table(spark, scratch):
    good = write_tables(f"{scratch}/good", sale_records=sales_frame(spark, [sale()]))
    table = f"{scratch}/vendas"
    plans.load_sales(spark, good, table)
    bad = write_tables(f"{scratch}/bad", sale_records=sales_frame(spark, [sale(), sale(data="31/12/2024")]))
    with pytest.raises(ValueError, match="unparseable"):
        plans.load_sales(spark, bad, table)
    assert spark.read.parquet(table).count() == 1


def test_best_month_label_is_not_padded(spark):
    sales = cleaned(spark, [sale(data="2025-03-05 10:00:00", valor_unitario=100.0), sale(data="2025-04-05 10:00:00", valor_unitario=10.0)])
    targets = targets_frame(spark, [
        {"ano": 2025, "mes": 3, "estado": "SP", "meta_faturamento_mensal": 50.0},
        {"ano": 2025, "mes": 4, "estado": "SP", "meta_faturamento_mensal": 50.0},
    ])
    assert [tuple(r) for r in indicators.best_month(sales, targets).collect()] == [("2025-3", 2.0)]
    assert [r["ano_mes"] for r in indicators.revenue_vs_target(sales, targets).collect()] == ["2025-03", "2025-04"]


def test_top_ten_chosen_before_targets_join(spark):
    rows = [sale(estado=f"S{i:02d}", valor_unitario=float(100 + i), id_venda=f"V{i}") for i in range(11)]
    sales = cleaned(spark, rows)
    targets = targets_frame(spark, [
        {"ano": 2024, "mes": 1, "estado": f"S{i:02d}", "meta_faturamento_mensal": 100.0} for i in range(10)
    ])
    out = indicators.top_attainment(sales, targets).collect()
    assert len(out) == 9
    assert "S00" not in {r["estado"] for r in out} and "S10" not in {r["estado"] for r in out}


def test_twelve_month_window_keeps_midnight_of_30_june(spark):
    sales = cleaned(spark, [
        sale(estado="SP", data="2025-06-29 23:59:59", valor_unitario=1000.0),
        sale(estado="SP", data="2025-06-30 00:00:00", valor_unitario=10.0),
    ])
    targets = targets_frame(spark, [
        {"ano": 2025, "mes": 6, "estado": "SP", "meta_faturamento_mensal": 999.0},
        {"ano": 2025, "mes": 7, "estado": "SP", "meta_faturamento_mensal": 20.0},
    ])
    out = indicators.top_attainment(sales, targets, sales_from=plans.WINDOW_SALES_FROM, target_months=plans.WINDOW_TARGET_MONTHS).collect()
    assert [tuple(r) for r in out] == [("SP", 10.0, 20.0, 0.5, 10.0)]


def test_forecast_history_bridge_and_projection(spark):
    sales = cleaned(spark, [
        sale(data="2024-07-10 10:00:00", valor_unitario=100.0),
        sale(data="2025-07-10 10:00:00", valor_unitario=150.0),
        sale(data="2026-06-10 10:00:00", valor_unitario=80.0),
    ])
    out = [tuple(r) for r in indicators.revenue_forecast(sales).collect()]
    assert out == [
        ("2024-07", 100.0, None),
        ("2025-07", 150.0, None),
        ("2026-06", 80.0, 80.0),
        ("2026-07", None, 187.5),
    ]


def test_growth_needs_both_years_and_null_key_is_dropped(spark):
    sales = cleaned(spark, [
        sale(canal="A", data="2024-02-01 00:00:00", valor_unitario=100.0),
        sale(canal="A", data="2025-02-01 00:00:00", valor_unitario=150.0),
        sale(canal="B", data="2025-02-01 00:00:00", valor_unitario=10.0),
        sale(canal=None, data="2024-02-01 00:00:00", valor_unitario=10.0),
        sale(canal=None, data="2025-02-01 00:00:00", valor_unitario=10.0),
    ])
    assert [tuple(r) for r in indicators.yoy_growth(sales, "canal").collect()] == [("A", 0.5)]


def test_single_order_rate_counts_distinct_orders(spark):
    sales = cleaned(spark, [
        sale(canal="Ecomm mono", id_cliente="C1", id_venda="V1"),
        sale(canal="Ecomm mono", id_cliente="C1", id_venda="V1"),
        sale(canal="Ecomm multi", id_cliente="C2", id_venda="V2"),
        sale(canal="Ecomm multi", id_cliente="C2", id_venda="V3"),
        sale(canal="ecomm mono", id_cliente="C3", id_venda="V4"),
        sale(canal="Ecomm mono", id_cliente=None, id_venda="V5"),
    ])
    assert indicators.single_order_rate(sales).collect()[0][0] == 0.5
    empty = cleaned(spark, [sale(canal="Loja", id_cliente="C9")])
    assert indicators.single_order_rate(empty).collect()[0][0] is None


def test_negative_feedback_is_exact_match(spark):
    phrases = ["Suporte não responde.", "suporte não responde.", "Suporte não responde", "Suporte não responde. ", None,
               "Suporte naõ responde."]
    sales = cleaned(spark, [
        sale(canal="Ecomm mono", status_entrega="Atrasado", feedback_cliente=p, id_venda=f"V{i}") for i, p in enumerate(phrases)
    ])
    row = indicators.negative_feedback_rate(sales).collect()[0]
    assert (row["pedidos"], row["feedbacks_negativos"]) == (6, 1)
    assert row["pct_feedback_negativo"] == round(1 / 6, 4)


def test_margin_share_and_null_group(spark):
    sales = cleaned(spark, [
        sale(categoria_produto="X", valor_unitario=30.0, custo_unitario=10.0),
        sale(categoria_produto=None, valor_unitario=10.0, custo_unitario=None),
    ])
    out = {r["categoria_produto"]: r for r in indicators.margin_by(sales, "categoria_produto").collect()}
    assert out["X"]["pct_receita_total"] == 0.75 and out["X"]["pct_margem"] == round(20 / 30, 4)
    assert out[None]["margem"] is None and out[None]["receita"] == 10.0


def test_money_rounds_half_away_from_zero_exactly(spark):
    # Two prices whose mean ends in a half cent.
    sales = cleaned(spark, [
        sale(produto="P", valor_unitario=12.34, id_venda="a"),
        sale(produto="P", valor_unitario=12.35, id_venda="b"),
        sale(produto="P", valor_unitario=None, id_venda="c"),
    ])
    total = indicators.total_revenue(sales).collect()[0][0]
    assert total == 37.04  # 12.34 + 12.35 + 12.345 = 37.035


def test_price_fill_without_broadcast_gives_the_same_lines(spark):
    from tests.compare import assert_same_rows
    from tests.conftest import data_root
    from tests.test_plans import plan_text

    raw = plans.raw_sales(spark, str(data_root() / "odd"))
    broadcast = clean_sales(raw).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = clean_sales(raw, max_broadcast_rows=0)
        assert "SortMergeJoin LeftOuter" in plan_text(shuffled)
        assert_same_rows(shuffled.collect(), broadcast)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_repeat_purchase_rate_counts_distinct_orders_per_channel(spark):
    sales = cleaned(spark, [
        sale(canal="Loja", id_cliente="C1", id_venda="V1"),
        sale(canal="Loja", id_cliente="C1", id_venda="V1"),
        sale(canal="Loja", id_cliente="C2", id_venda="V2"),
        sale(canal="Loja", id_cliente="C2", id_venda="V3"),
        sale(canal="Loja", id_cliente="C3", id_venda="V4", quantidade=100),
        sale(canal="Loja", id_cliente="C3", id_venda="V5"),
        sale(canal="Loja", id_cliente=None, id_venda="V6"),
    ])
    row = indicators.repeat_purchase_rate(sales).collect()[0]
    assert (row["canal"], row["clientes"], row["recorrentes"], row["pct_recorrentes"]) == ("Loja", 3, 1, 0.3333)
