"""The six payment rules against a plain-Python version, on generated files with odd values.

All taxpayer ids, contracts, dates and amounts are generated for the test.
"""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from balcao.operators import payments as rules
from tests.builders import payment_rows_frame

DATES = ["2024-01-24", "2024-01-25", "2024-01-26", "2024-02-30", "2024-01-24 10:00:00", "2024-01-24 24:00:00",
         "24/01/2024", "", None, "ontem", "2024-1-24", "2024-01-24T10:00:00", "2023-12-31 23:59:59"]
AMOUNTS = ["10.00", "0", "-1", "-0.5", "+3.25", "1,50", "NaN", "R$ 10,00", "", None, "1e3", " 5", "7.", ".5", "12"]
CPFS = ["01234567890", "012.345.678-90", "123", "", None, "1234567890a", "98765432100", "١٢٣٤٥٦٧٨٩٠١"]
CONTRACTS = ["A", "B", None, ""]


def parse_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d")
    except ValueError:
        return None


def parse_amount(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    return float(text)


def expected_flags(lines, run_date):
    seen = set()
    out = {}
    for line in lines:
        paid = parse_date(line["data_pagamento"])
        amount = parse_amount(line["valor_pago"])
        key = (line["cpf_cliente"], line["id_contrato"], paid)
        digits = sum(ch in "0123456789" for ch in line["cpf_cliente"]) if line["cpf_cliente"] is not None else None
        out[(line["arquivo"], line["linha"])] = (
            paid is None,
            paid is not None and paid.date() > run_date,
            amount is None,
            amount is not None and amount < 0,
            key in seen,
            digits is None or digits != 11,
        )
        seen.add(key)
    return out


def test_rules_match_plain_python(spark):
    rnd = random.Random(7)
    run_date = dt.date(2024, 1, 25)
    rows, expected = [], {}
    for f in range(40):
        path = f"cobranca/entrada/2024-01-25/pagamentos_{f:05d}.csv"
        lines = []
        for i in range(1, rnd.randint(1, 25) + 1):
            if lines and rnd.random() < 0.25:
                line = dict(rnd.choice(lines), linha=i)
            else:
                line = {"arquivo": path, "linha": i, "cpf_cliente": rnd.choice(CPFS), "id_contrato": rnd.choice(CONTRACTS),
                        "data_pagamento": rnd.choice(DATES), "valor_pago": rnd.choice(AMOUNTS)}
            lines.append(line)
        rows += lines
        expected.update(expected_flags(lines, run_date))
    df = payment_rows_frame(spark, rows).withColumn("run_date", F.lit(run_date))
    flags = [name for name, _ in rules.RULE_REASONS]
    got = {(r["arquivo"], r["linha"]): tuple(r[f] for f in flags) for r in rules.flag_columns(rules.rule_flags(df)).collect()}
    assert got == expected
