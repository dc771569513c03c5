"""The command line runs jobs in the current session."""

import os

from balcao.__main__ import main
from tests.conftest import data_root


def test_cli_jobs(spark, scratch):
    source = str(data_root() / "sf0.001")
    assert main(["sales-load", "--source", source, "--out", scratch]) == 0
    assert spark.read.parquet(os.path.join(scratch, "vendas")).count() == spark.read.parquet(f"{source}/sale_records.parquet").count()
    assert main(["payments", "--source", source, "--out", os.path.join(scratch, "cobranca"), "--run-date", "2024-01-25"]) == 0
    assert spark.read.parquet(os.path.join(scratch, "cobranca", "validated")).select("run_date").distinct().count() == 1
    assert main(["users-load", "--source", source, "--out", os.path.join(scratch, "usuarios")]) == 0
    assert spark.read.parquet(os.path.join(scratch, "usuarios", "indicadores")).count() == 4
    assert main(["query", "total_target", "--source", source]) == 0
    assert main(["query", "no_such_query", "--source", source]) == 2


def test_cli_report_and_csv_payments(spark, scratch):
    source = str(data_root() / "sf0.001")
    assert main(["sales-report", "--source", source, "--out", scratch]) == 0
    report = spark.read.parquet(os.path.join(scratch, "relatorio_indicadores"))
    assert report.select("indicador").distinct().count() == 13
    folder = os.path.join(scratch, "entrada", "2024-01-25")
    os.makedirs(folder)
    # Made-up taxpayer ids and contracts.
    with open(os.path.join(folder, "pagamentos_00000.csv"), "w", encoding="utf-8") as fh:
        fh.write("cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago\n")
        fh.write("01234567890,A,2024-01-24,2024-01-30,10.00\n01234567890,A,2024-01-24,2024-01-30,10.00\n")
    out = os.path.join(scratch, "cobranca")
    assert main(["payments-csv", "--files", os.path.join(scratch, "entrada", "*", "*.csv"), "--out", out]) == 0
    statuses = sorted(r["status_validacao"] for r in spark.read.parquet(os.path.join(out, "validated")).collect())
    assert statuses == ["pendente", "valido"]
