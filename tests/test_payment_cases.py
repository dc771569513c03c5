"""Hand-worked cases for the payment checks, rules, routing and re-runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from balcao.operators import payments as rules
from balcao.plans import payments as plans
from tests.builders import payment_files_frame, payment_rows_frame

THURSDAY = "cobranca/entrada/2024-01-25/pagamentos_00000.csv"
SATURDAY = "cobranca/entrada/2024-01-27/pagamentos_00000.csv"
HEADER_ONLY = "cobranca/entrada/2024-01-25/pagamentos_00001.csv"
NO_DUE_DATE = "cobranca/entrada/2024-01-25/pagamentos_00002.csv"
ALL_COLUMNS = ["cpf_cliente", "id_contrato", "data_pagamento", "data_vencimento", "valor_pago"]

# Eight lines of one file, in file order: (cpf, contract, paid on, amount), taxpayer ids made up for the test.
CASES = [
    ("01234567890", "A", "2024-01-24", "10.00"),
    ("01234567890", "A", "2024-01-24", "99.00"),
    ("012.345.678-90", "A", "2024-01-24", "0"),
    ("01234567890", "A", "2024-01-25", "5"),
    ("01234567890", "B", "2024-01-26", "-1"),
    ("123", "C", "xx", "abc"),
    ("123", "C", "", "1"),
    (None, "D", "2024-01-24", "1"),
]
EXPECTED_MOTIVES = [
    "",
    "pagamento duplicado| ",
    "",
    "",
    "data_pagamento no futuro| valor_pago negativo| ",
    "data_pagamento ausente ou invalida| valor_pago ausente ou invalido| cpf com formato estranho| ",
    "data_pagamento ausente ou invalida| pagamento duplicado| cpf com formato estranho| ",
    "cpf com formato estranho| ",
]


def case_rows(spark, path=THURSDAY):
    return payment_rows_frame(spark, [
        {"arquivo": path, "linha": i + 1, "cpf_cliente": c, "id_contrato": k, "data_pagamento": d,
         "data_vencimento": "2024-02-01", "valor_pago": v}
        for i, (c, k, d, v) in enumerate(CASES)
    ])


def files(spark, *entries):
    return payment_files_frame(spark, [
        {"arquivo": path, "recebido_em": dt.datetime(2024, 1, 25, 5, 0), "colunas": cols, "tamanho_bytes": 100}
        for path, cols in entries
    ])


def test_rules_collect_reasons_in_order(spark):
    rows = case_rows(spark).withColumn("run_date", F.lit("2024-01-25").cast("date"))
    out = rules.annotate(rules.rule_flags(rows)).orderBy("linha").collect()
    assert [r["motivo_validacao"] for r in out] == EXPECTED_MOTIVES
    assert [r["status_validacao"] for r in out].count("valido") == 3
    assert out[0]["cpf_cliente"] == "01234567890"
    assert out[2]["valor_pago"] == 0.0
    assert out[6]["data_pagamento"] is None


def test_file_checks(spark):
    f = files(spark, (THURSDAY, ALL_COLUMNS), (HEADER_ONLY, ALL_COLUMNS), (NO_DUE_DATE, [c for c in ALL_COLUMNS if c != "data_vencimento"]),
              ("cobranca/entrada/2024-01-25/vazio.csv", []))
    rows = case_rows(spark).unionByName(case_rows(spark, NO_DUE_DATE))
    out = {r["arquivo"]: r for r in rules.file_check(f, rows).collect()}
    assert out[THURSDAY]["verdict"] == "ok" and out[THURSDAY]["n_lines"] == 8
    assert out[HEADER_ONLY]["verdict"] == "empty" and out[HEADER_ONLY]["n_lines"] == 0
    assert out[NO_DUE_DATE]["verdict"] == "missing_columns"
    assert out[NO_DUE_DATE]["missing_columns"] == ["data_vencimento"]
    assert out["cobranca/entrada/2024-01-25/vazio.csv"]["verdict"] == "empty"
    assert out[THURSDAY]["run_date"] == dt.date(2024, 1, 25)


def test_single_file_checks_raise(spark):
    with pytest.raises(rules.PaymentFileError, match="empty"):
        rules.require_rows(case_rows(spark).limit(0), "f.csv")
    with pytest.raises(rules.PaymentFileError, match="data_vencimento"):
        rules.require_columns(case_rows(spark).drop("data_vencimento"), "f.csv")


def test_run_routes_by_run_date_and_reruns_add_nothing(spark, scratch):
    rows = case_rows(spark).unionByName(case_rows(spark, SATURDAY)).unionByName(case_rows(spark, NO_DUE_DATE))
    f = files(spark, (THURSDAY, ALL_COLUMNS), (SATURDAY, ALL_COLUMNS), (HEADER_ONLY, ALL_COLUMNS),
              (NO_DUE_DATE, [c for c in ALL_COLUMNS if c != "data_vencimento"]))
    for _ in range(2):
        run = plans.run_payments(spark, rows, f, scratch)
        assert run.counts == {"validos": 6, "pendentes": 10, "total": 16}
    validated = spark.read.parquet(run.validated)
    published = spark.read.parquet(run.published)
    archived = spark.read.parquet(run.archived)
    rejected = spark.read.parquet(run.rejected)
    assert validated.count() == 16
    assert published.count() == 8
    assert {r["run_date"] for r in published.collect()} == {dt.date(2024, 1, 25)}
    assert set(published.columns) == {"run_date", "arquivo", "linha", *rules.PAYMENT_COLUMNS}
    assert archived.count() == 8 and {r["run_date"] for r in archived.collect()} == {dt.date(2024, 1, 27)}
    assert archived.where("data_pagamento = 'xx'").count() == 1
    assert {r["arquivo"] for r in rejected.collect()} == {HEADER_ONLY, NO_DUE_DATE}


def test_run_of_one_date_leaves_other_dates(spark, scratch):
    rows = case_rows(spark).unionByName(case_rows(spark, SATURDAY))
    f = files(spark, (THURSDAY, ALL_COLUMNS), (SATURDAY, ALL_COLUMNS))
    plans.run_payments(spark, rows, f, scratch)
    run = plans.run_payments(spark, rows, f, scratch, run_dates=["2024-01-25"])
    assert spark.read.parquet(run.validated).count() == 16
    assert run.counts["total"] == 8


def test_weekday_numbers(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(22, 29)], "d date")
    out = [(r[0], r[1]) for r in df.select(rules.iso_weekday("d"), rules.route("d")).collect()]
    assert out == [(1, "load"), (2, "load"), (3, "load"), (4, "load"), (5, "load"), (6, "archive"), (7, "archive")]


def test_amount_and_date_shapes(spark):
    values = ["12.50", "-3", "+4.0", "12,50", "NaN", "R$ 10,00", "", " 5", "5.", ".5", "1e3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(rules.parse_amount("v")).collect()]
    assert got == [12.5, -3.0, 4.0, None, None, None, None, None, None, None, None]
    dates = ["2024-01-05", "2024/01/05", "05/01/2024", "2024-02-30", "2024-01-05 10:11:12", "2024-01-05T10:11:12", "2024", "ontem"]
    df = spark.createDataFrame([(v,) for v in dates], "v string")
    got = [r[0] for r in df.select(rules.parse_payment_date("v")).collect()]
    assert got == [dt.datetime(2024, 1, 5), None, None, None, dt.datetime(2024, 1, 5, 10, 11, 12), None, None, None]


def test_lateness_bands(spark):
    df = spark.createDataFrame(
        [("2024-01-10", "2024-01-10"), ("2024-01-17", "2024-01-10"), ("2024-01-18", "2024-01-10"),
         ("2024-02-09", "2024-01-10"), ("2024-02-10", "2024-01-10"), ("2024-01-05", "2024-01-10"),
         ("2024-01-05", "10/01/2024"), ("2024-01-05", None)],
        "p string, data_vencimento string",
    ).withColumn("data_pagamento", F.col("p").cast("timestamp_ntz"))
    got = [(r["dias_atraso"], r["faixa_atraso"]) for r in rules.lateness(df).collect()]
    assert got == [
        (0, "em_dia"), (7, "1_a_7_dias"), (8, "8_a_30_dias"), (30, "8_a_30_dias"), (31, "mais_de_30_dias"),
        (-5, "em_dia"), (None, "sem_vencimento"), (None, "sem_vencimento"),
    ]
