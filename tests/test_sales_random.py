"""Sales cleaning and two indicators against a plain-Python version, on generated lines with odd values.

All sales lines are generated for the test.
"""

import random
from decimal import ROUND_HALF_UP, Decimal

from balcao.operators import sales_indicators as indicators
from balcao.operators.sales import CITY_ALIASES, clean_sales
from tests.builders import sale, sales_frame

CITIES = ["BH", "bh", "Belo Horisonte", "Brasilia", " São Paulo", "Sao Paolo", "Recife", None, "Rio de Janeiro/RJ"]
PRODUCTS = ["A", "B", "C", "D", None]
CHANNELS = ["Loja", "Ecomm mono", "ecomm mono", None]


def generate(n, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        product = rnd.choice(PRODUCTS)
        price = None if product == "D" or rnd.random() < 0.3 else round(rnd.uniform(1, 50), 2)
        rows.append(sale(
            id_venda=f"V{i}",
            data=f"{rnd.choice([2024, 2025])}-{rnd.randint(1, 12):02d}-{rnd.randint(1, 28):02d} {rnd.randint(0, 23):02d}:00:00",
            cidade=rnd.choice(CITIES),
            produto=product,
            valor_unitario=price,
            quantidade=rnd.choice([1, 2, 3, 0, 100, 150, None]),
            custo_unitario=rnd.choice([1.5, 2.0, None]),
            canal=rnd.choice(CHANNELS),
        ))
    return rows


def python_clean(rows):
    sums, counts = {}, {}
    for r in rows:
        if r["produto"] is not None and r["valor_unitario"] is not None:
            sums[r["produto"]] = sums.get(r["produto"], 0.0) + r["valor_unitario"]
            counts[r["produto"]] = counts.get(r["produto"], 0) + 1
    out = {}
    for r in rows:
        price = r["valor_unitario"]
        if price is None and r["produto"] in counts:
            price = sums[r["produto"]] / counts[r["produto"]]
        q = r["quantidade"]
        revenue = q * price if q is not None and price is not None else None
        out[r["id_venda"]] = {
            "cidade": CITY_ALIASES.get(r["cidade"], r["cidade"]) if r["cidade"] is not None else None,
            "valor_unitario": price,
            "flag_outlier_qtd": 1 if q is not None and q >= 100 else 0,
            "receita": revenue,
            "ano": int(r["data"][:4]),
        }
    return out


def money(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) if x is not None else None


def test_cleaning_and_indicators_match_plain_python(spark):
    rows = generate(400)
    expected = python_clean(rows)
    cleaned = clean_sales(sales_frame(spark, rows))
    got = {r["id_venda"]: r for r in cleaned.collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert g["cidade"] == e["cidade"] and g["flag_outlier_qtd"] == e["flag_outlier_qtd"] and g["ano"] == e["ano"]
        for col in ("valor_unitario", "receita"):
            assert (g[col] is None and e[col] is None) or abs(g[col] - e[col]) < 1e-9

    kept = [e for e in expected.values() if e["flag_outlier_qtd"] == 0 and e["receita"] is not None]
    total = sum(Decimal(repr(e["receita"])).quantize(Decimal("1e-10")) for e in kept)
    assert indicators.total_revenue(cleaned).collect()[0][0] == money(float(total))

    by_year = {2024: 0.0, 2025: 0.0}
    for e in kept:
        by_year[e["ano"]] += e["receita"]
    growth = indicators.yoy_growth_total(cleaned).collect()[0]
    assert abs(growth["crescimento"] - (by_year[2025] / by_year[2024] - 1)) < 1e-9
