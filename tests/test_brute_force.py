"""Queries without reference SQL, checked against brute-force versions; and hot keys."""

import json
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from balcao.operators import payments as rules
from balcao.operators import sales_indicators as indicators
from balcao.operators.sales import clean_sales
from balcao.plans import sales, users
from tests.builders import payment_rows_frame, sale, sales_frame
from tests.conftest import data_root


def test_active_customers_within_five_percent(spark):
    source = str(data_root() / "sf0.01")
    got = {(r["ano"], r["mes"]): r["clientes"] for r in sales.monthly_active_customers_approx(spark, source).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        SELECT CAST(substr(data, 1, 4) AS INTEGER), CAST(substr(data, 6, 2) AS INTEGER), count(DISTINCT id_cliente)
        FROM read_parquet('{source}/sale_records.parquet')
        WHERE id_cliente IS NOT NULL AND coalesce(quantidade, 0) < 100
        GROUP BY 1, 2
    """).fetchall()
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n


def test_user_documents_match_python_decoding(spark):
    source = str(data_root() / "odd")
    pages = users.user_pages(spark, source).collect()
    latest = {}
    for p in pages:
        if p["page_offset"] not in latest or p["fetched_at"] > latest[p["page_offset"]]["fetched_at"]:
            latest[p["page_offset"]] = p
    expected = []
    for offset, p in latest.items():
        for pos, doc in enumerate(json.loads(p["body"]).get("users") or []):
            expected.append((offset, pos, doc.get("id"), doc.get("firstName"), (doc.get("company") or {}).get("title")))
    docs = users.user_documents(spark, source)
    got = [(r["page_offset"], r["position"], r["id"], r["firstName"], r["company"]["title"] if r["company"] else None)
           for r in docs.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_report_stacks_each_indicator(spark):
    source = str(data_root() / "sf0.001")
    lines = sales.sales_lines(spark, source)
    tg = sales.targets(spark, source)
    report = sales.indicator_report(lines, tg).collect()
    by_name = defaultdict(list)
    for r in sorted(report, key=lambda r: (r["indicador"], r["ordem"])):
        by_name[r["indicador"]].append(json.loads(r["linha"]))
    assert len(by_name) == 13
    forecast = [r.asDict() for r in indicators.revenue_forecast(lines).collect()]
    assert len(by_name["projecao_receita"]) == len(forecast)
    assert [d["periodo"] for d in by_name["projecao_receita"]] == [d["periodo"] for d in forecast]
    top = [r.asDict() for r in indicators.top_attainment(lines, tg).collect()]
    assert [d["estado"] for d in by_name["ranking_estados_grandes_meta"]] == [d["estado"] for d in top]


def test_hot_duplicate_key_in_one_file(spark):
    # A third of the lines share one key (no taxpayer id, same contract and date); made-up values.
    rows = []
    for i in range(1, 3001):
        hot = i % 3 == 0
        rows.append({
            "arquivo": "cobranca/entrada/2024-01-25/p.csv", "linha": i,
            "cpf_cliente": None if hot else f"{i:011d}", "id_contrato": "HOT" if hot else f"K{i % 50}",
            "data_pagamento": "2024-01-24" if hot else f"2024-01-{1 + i % 20:02d}", "valor_pago": "1.00",
        })
    df = payment_rows_frame(spark, rows).withColumn("run_date", F.lit("2024-01-25").cast("date"))
    flags = {r["linha"]: r["duplicate"] for r in rules.rule_flags(df).collect()}
    seen, expected = set(), {}
    for r in rows:
        key = (r["cpf_cliente"], r["id_contrato"], r["data_pagamento"])
        expected[r["linha"]] = key in seen
        seen.add(key)
    assert flags == expected
    assert sum(flags.values()) >= 999


def test_hot_product_price_fill(spark):
    rows = [sale(produto="HOT", valor_unitario=None if i % 4 == 0 else float(i % 7 + 1), id_venda=f"V{i}") for i in range(3000)]
    rows += [sale(produto=f"P{i}", valor_unitario=float(i), id_venda=f"W{i}") for i in range(6000)]
    prices = [r["valor_unitario"] for r in rows if r["produto"] == "HOT" and r["valor_unitario"] is not None]
    mean = sum(prices) / len(prices)
    out = clean_sales(sales_frame(spark, rows)).where("produto = 'HOT'").collect()
    filled = [r["valor_unitario"] for r in out if r["id_venda"] in {f"V{i}" for i in range(0, 3000, 4)}]
    assert len(out) == 3000 and len(filled) == 750
    assert all(abs(v - mean) < 1e-9 for v in filled)


LINE_BASED = {
    "receita_total": lambda s, t: indicators.total_revenue(s),
    "receita_vs_meta": lambda s, t: indicators.revenue_vs_target(s, t),
    "melhor_mes_historico": lambda s, t: indicators.best_month(s, t),
    "ranking_estados_grandes_meta": lambda s, t: indicators.top_attainment(s, t, "estado", 10),
    "ranking_estados_grandes_metas_12m": lambda s, t: indicators.top_attainment(
        s, t, "estado", 10, sales_from=sales.WINDOW_SALES_FROM, target_months=sales.WINDOW_TARGET_MONTHS
    ),
    "crescimento_anual_categoria": lambda s, t: indicators.yoy_growth(s, "categoria_produto"),
    "crescimento_anual_canal": lambda s, t: indicators.yoy_growth(s, "canal"),
    "margem_receita_categoria": lambda s, t: indicators.margin_by(s, "categoria_produto"),
    "projecao_receita": lambda s, t: indicators.revenue_forecast(s),
}


def test_report_from_summary_equals_line_by_line(spark):
    for folder in ("sf0.01", "odd"):
        source = str(data_root() / folder)
        lines = sales.sales_lines(spark, source)
        tg = sales.targets(spark, source)
        report = defaultdict(list)
        for r in sorted(sales.indicator_report(lines, tg).collect(), key=lambda r: (r["indicador"], r["ordem"])):
            report[r["indicador"]].append(json.loads(r["linha"]))
        for name, build in LINE_BASED.items():
            expected = [json.loads(r[0]) for r in build(lines, tg).select(F.to_json(F.struct("*"))).collect()]
            if name in ("crescimento_anual_categoria", "crescimento_anual_canal", "margem_receita_categoria",
                        "ranking_estados_grandes_meta", "ranking_estados_grandes_metas_12m", "receita_vs_meta", "projecao_receita"):
                assert report[name] == expected, (folder, name)
            else:
                assert sorted(map(str, report[name])) == sorted(map(str, expected)), (folder, name)
