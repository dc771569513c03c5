"""CSV readers and writers: sales export headers, targets bound by position, dated CSV output."""

import os

import pytest

from balcao.operators.sales import clean_sales
from balcao.plans import sales as plans
from balcao.sources.csv import read_csv
from balcao.sources.sinks import replace_table, write_dated_csv

EXPORT_HEADER = (
    "ID venda,Data,Canal,Tipo_pagamento,Estado,Cidade,Produto,Quantidade,Valor_Unitario,Custo_Unitario,"
    "Categoria_Produto,ID_Parceiro,ID_Cliente,Genero_Cliente,Data_Nascimento_Cliente,Feedback_Cliente,"
    "Status_Entrega,Cupom_Utilizado,Flag_Primeira_Compra,Extra\n"
)


def test_sales_export_reads_with_renames_and_types(spark, scratch):
    path = os.path.join(scratch, "vendas.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(EXPORT_HEADER)
        fh.write('V000000000001,2024-01-05 10:00:00,Loja,Pix,SP,BH,"Perfume, 50ml",2,,10.5,Perfumaria,P0001,C0000000001,F,1990-01-01,"Disse ""ótimo""",,Não,Sim,x\n')
        fh.write("V000000000002,2024-01-06 11:00:00,Loja,Pix,SP,SP,\"Perfume, 50ml\",1,30.0,10.5,Perfumaria,P0001,0012,F,NA,,,Não,Sim,y\n")
    raw = plans.read_sales_export(spark, path)
    assert raw.columns == list(plans.SALE_RECORDS)
    rows = {r["id_venda"]: r for r in raw.collect()}
    assert rows["V000000000001"]["produto"] == "Perfume, 50ml"
    assert rows["V000000000001"]["feedback_cliente"] == 'Disse "ótimo"'
    assert rows["V000000000001"]["valor_unitario"] is None and rows["V000000000001"]["quantidade"] == 2
    assert rows["V000000000002"]["id_cliente"] == "0012"
    assert rows["V000000000002"]["data_nascimento_cliente"] is None
    cleaned = {r["id_venda"]: r for r in clean_sales(raw).collect()}
    assert cleaned["V000000000001"]["valor_unitario"] == 30.0 and cleaned["V000000000001"]["cidade"] == "Belo Horizonte"


def test_targets_bind_by_position_with_bom(spark, scratch):
    path = os.path.join(scratch, "metas.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write("Ano,Mês,Estado,Meta_Faturamento_Mensal\n2024,1,SP,16472.99\n2024,2,SP,\n")
    t = plans.read_targets_csv(spark, path)
    assert t.columns == ["ano", "mes", "estado", "meta_faturamento_mensal"]
    assert sorted(tuple(r) for r in t.collect()) == [(2024, 1, "SP", 16472.99), (2024, 2, "SP", None)]


def test_dated_csv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(
        [("a", "x| y| ", 1.5), ("b", "", None), ("c", 'say "hi", ok', 2.0)], "k string, motivo string, v double"
    )
    path = write_dated_csv(df, scratch, "2024-01-25")
    assert path.endswith("pagamentos_validados_2024-01-25")
    back = read_csv(spark, path, {"v": "double"}, missing_tokens=("",), keep_text=("motivo",)).drop("_source_file", "_source_order")
    assert sorted(tuple(r) for r in back.collect()) == [("a", "x| y| ", 1.5), ("b", "", None), ("c", 'say "hi", ok', 2.0)]
    write_dated_csv(df.limit(1), scratch, "2024-01-25")
    assert read_csv(spark, path).count() == 1


def test_sales_job_from_csv_files(spark, scratch):
    export = os.path.join(scratch, "vendas.csv")
    with open(export, "w", encoding="utf-8") as fh:
        fh.write(EXPORT_HEADER)
        fh.write("V1,2024-01-05 10:00:00,Loja,Pix,SP,SP,P,2,10.0,1.0,Cat,P1,C1,F,1990-01-01,,,Não,Sim,x\n")
        fh.write("V2,2025-01-05 10:00:00,Loja,Pix,SP,SP,P,1,,1.0,Cat,P1,C1,F,1990-01-01,,,Não,Sim,x\n")
    targets = os.path.join(scratch, "metas.csv")
    with open(targets, "w", encoding="utf-8-sig") as fh:
        fh.write("Ano,Mês,Estado,Meta_Faturamento_Mensal\n2024,1,SP,40\n")
    paths = plans.load_sales_from_csv(spark, export, targets, os.path.join(scratch, "lake"))
    sales = spark.read.parquet(paths["vendas"])
    assert sorted(r["ano"] for r in sales.collect()) == [2024, 2025]
    assert {r["id_venda"]: r["receita"] for r in sales.collect()} == {"V1": 20.0, "V2": 10.0}
    assert os.path.isdir(os.path.join(paths["vendas"], "ano=2024"))
    assert spark.read.parquet(paths["metas"]).count() == 1


def test_failed_refresh_leaves_the_old_table(spark, scratch):
    path = os.path.join(scratch, "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="too many"):
        replace_table(spark.range(5).selectExpr("if(id > 3, raise_error('too many'), id) as id"), path)
    assert spark.read.parquet(path).count() == 3
    replace_table(spark.read.parquet(path).where("id > 0"), path)  # reads the table that it replaces
    assert spark.read.parquet(path).count() == 2
