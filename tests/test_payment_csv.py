"""Payment CSV files read into lines and file records. Taxpayer ids and contracts are made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from balcao.plans import payments as plans
from balcao.sources.payment_csv import ingest_payment_csv, list_files


def write(folder, date, name, text):
    d = os.path.join(folder, "entrada", date)
    os.makedirs(d, exist_ok=True)
    path = os.path.join(d, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_ingest_binds_columns_by_each_header(spark, scratch):
    write(scratch, "2024-01-25", "a.csv",
          "cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago\n"
          "01234567890,A,2024-01-24,2024-02-01,10.00\n"
          "012.345.678-90,\"A,1\",,2024-02-01,\"1,5\"\n")
    write(scratch, "2024-01-25", "b.csv",
          "valor_pago,data_pagamento,id_contrato,cpf_cliente,data_vencimento,canal_pagamento\n"
          "5,2024-01-20,B,98765432100,2024-01-30,pix\n")
    write(scratch, "2024-01-25", "c.csv", "cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago\n")
    write(scratch, "2024-01-25", "d.csv", "")
    write(scratch, "2024-01-27", "e.csv", "cpf_cliente,id_contrato,data_pagamento,valor_pago\n1,C,2024-01-26,3\n")
    rows, files = ingest_payment_csv(spark, os.path.join(scratch, "entrada", "*", "*.csv"))
    got = {(os.path.basename(r["arquivo"]), r["linha"]): r for r in rows.collect()}
    assert set(got) == {("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("e.csv", 1)}
    assert got[("a.csv", 1)]["cpf_cliente"] == "01234567890"
    assert got[("a.csv", 2)]["id_contrato"] == "A,1" and got[("a.csv", 2)]["data_pagamento"] == ""
    assert got[("a.csv", 2)]["valor_pago"] == "1,5" and got[("a.csv", 2)]["canal_pagamento"] is None
    b = got[("b.csv", 1)]
    assert (b["cpf_cliente"], b["id_contrato"], b["valor_pago"], b["canal_pagamento"]) == ("98765432100", "B", "5", "pix")
    assert got[("e.csv", 1)]["data_vencimento"] is None
    by_name = {os.path.basename(r["arquivo"]): r for r in files.collect()}
    assert set(by_name) == {"a.csv", "b.csv", "c.csv", "d.csv", "e.csv"}, sorted(by_name)
    assert by_name["d.csv"]["colunas"] == [] and by_name["d.csv"]["tamanho_bytes"] == 0
    assert by_name["b.csv"]["colunas"][-1] == "canal_pagamento"
    assert isinstance(by_name["a.csv"]["recebido_em"], dt.datetime)

    run = plans.run_payments(spark, rows, files, os.path.join(scratch, "out"))
    rejected = {os.path.basename(r["arquivo"]): r["verdict"] for r in spark.read.parquet(run.rejected).collect()}
    assert rejected == {"c.csv": "empty", "d.csv": "empty", "e.csv": "missing_columns"}
    assert run.counts["total"] == 3
    archived = spark.read.parquet(run.archived).collect()
    assert [os.path.basename(r["arquivo"]) for r in archived] == ["e.csv"]


def test_line_numbers_follow_file_order_across_splits(spark, scratch):
    header = "cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago\n"
    body = "".join(f"{i:011d},K{i},2024-01-24,2024-02-01,{i}.00\n" for i in range(1, 3001))
    path = write(scratch, "2024-01-25", "big.csv", header + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows, _ = ingest_payment_csv(spark, path)
        got = [(r["linha"], r["id_contrato"]) for r in rows.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == [(i, f"K{i}") for i in range(1, 3001)]


def test_quoted_line_breaks_folders_and_spaces_in_paths(spark, scratch):
    write(scratch, "2024-01-25", "a+b c.csv",
          "id_contrato,extra,valor_pago\r\n"
          "\"K\n1\",x,1.0\r\n"
          "\" K2 \",,2.0\r\n"
          "K3\r\n")
    rows, files = ingest_payment_csv(spark, os.path.join(scratch, "entrada", "2024-01-25"))
    assert [(r["linha"], r["id_contrato"], r["valor_pago"]) for r in rows.orderBy("linha").collect()] == [
        (1, "K\n1", "1.0"), (2, " K2 ", "2.0"), (3, "K3", "")
    ]
    file = files.first()
    assert os.path.basename(file["arquivo"]) == "a+b c.csv" and file["colunas"] == ["id_contrato", "extra", "valor_pago"]
    assert rows.select("arquivo").distinct().first()["arquivo"] == file["arquivo"]


def test_lines_stay_when_the_parallelism_changes(spark, scratch):
    header = "cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago\n"
    for name in ("a.csv", "b.csv"):
        write(scratch, "2024-01-25", name, header + "".join(f"1,K{i},2024-01-24,2024-02-01,1\n" for i in range(1, 15001)))
    settings = {"spark.sql.files.openCostInBytes": "1k", "spark.sql.leafNodeDefaultParallelism": "4"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows, _ = ingest_payment_csv(spark, os.path.join(scratch, "entrada", "*", "*.csv"))
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "10")
        got = rows.selectExpr("count(*)", "count(distinct arquivo, linha)", "count_if(id_contrato = concat('K', linha))").first()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert tuple(got) == (30000, 30000, 30000)


def test_csv_job_keeps_earlier_files_and_clears_rejected_dates(spark, scratch):
    header = "cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago\n"
    out = os.path.join(scratch, "out")
    lines = lambda run: sorted((os.path.basename(r["arquivo"]), r["id_contrato"]) for r in plans.read_annotated_csv(spark, run.annotated_csv).collect())
    first = write(scratch, "2024-01-25", "a.csv", header + "01234567890,\"A,\n \"\"1\",2024-01-24,2024-02-01,10.00\n")
    assert lines(plans.run_payment_csv(spark, first, out)) == [("a.csv", 'A,\n "1')]
    late = write(scratch, "2024-01-25", "b.csv", header + "01234567890,B,2024-01-24,2024-02-01,10.00\n")
    run = plans.run_payment_csv(spark, late, out)
    assert lines(run) == [("a.csv", 'A,\n "1'), ("b.csv", "B")] and spark.read.parquet(run.published).count() == 2
    for name in ("a.csv", "b.csv"):  # both arrive again without lines
        write(scratch, "2024-01-25", name, header)
    assert lines(plans.run_payment_csv(spark, late, out)) == []


def test_csv_job_keeps_rows_of_files_elsewhere_until_they_are_withdrawn(spark, scratch):
    text = lambda contract: f"cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago\n01234567890,{contract},2024-01-24,2024-02-01,10.00\n"
    out, date = os.path.join(scratch, "out"), "2024-01-25"
    found = lambda run: sorted(r["id_contrato"] for r in plans.read_annotated_csv(spark, run.annotated_csv).collect())
    first = write(os.path.join(scratch, "one"), date, "a.csv", text("A"))
    plans.run_payment_csv(spark, first, out)
    other = write(os.path.join(scratch, "two"), date, "b.csv", text("B"))
    assert found(plans.run_payment_csv(spark, other, out)) == ["A", "B"]
    os.rename(other, os.path.join(scratch, "done.csv"))  # moved away after its run
    run = plans.run_payment_csv(spark, write(os.path.join(scratch, "two"), date, "c.txt", text("C")), out)
    assert found(run) == ["A", "B", "C"] and spark.read.parquet(run.published).count() == 3
    names = {r.id_contrato: r.arquivo for r in spark.read.parquet(run.validated).collect()}
    again = plans.run_payment_csv(spark, first, out, withdrawn=[names["B"]])
    assert found(again) == ["A", "C"] and spark.read.parquet(run.published).count() == 2


def test_csv_job_lists_folders_not_single_files(spark, scratch, monkeypatch):
    header = "cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago\n"
    line = "01234567890,{},2024-01-24,2024-02-01,10.00\n"
    names = [f"a{i}.csv" for i in range(40)] + ["é [1] +%20.csv"]
    for name in names:
        write(os.path.join(scratch, "x[1]"), "2024-01-25", name, header + line.format(name))
    folder = os.path.dirname(write(os.path.join(scratch, "x[1]"), "2024-01-25", "empty.csv", ""))
    write(folder, "parte=1", "nested.csv", header + line.format("nested"))
    write(os.path.join(scratch, "x[1]"), "2024-01-25", "notes.txt", header + line.format("notes"))
    given = os.path.join(scratch, "x?1?", "entrada", "2024-01-25", "a1.csv")

    listed = {os.path.basename(r.arquivo): r for r in list_files(spark, [os.path.dirname(given)]).collect()}
    assert sorted(listed) == sorted([*names, "empty.csv", "notes.txt"])
    assert all(r.tamanho_bytes == os.path.getsize(os.path.join(folder, name)) for name, r in listed.items())
    assert all(r.recebido_em is not None for r in listed.values())

    read, reader = [], type(spark.read)
    text = reader.text
    monkeypatch.setattr(reader, "text", lambda self, paths, *a, **k: read.append(paths) or text(self, paths, *a, **k))
    run = plans.run_payment_csv(spark, given, os.path.join(scratch, "out"))
    assert read and all(len(paths) == 1 and "*" not in paths[0] for paths in read)  # however many files there are
    got = plans.read_annotated_csv(spark, run.annotated_csv).collect()
    assert sorted(r.id_contrato for r in got) == sorted(names)
    rejected = spark.read.parquet(run.rejected).collect()
    assert [os.path.basename(r.arquivo) for r in rejected] == ["empty.csv"]


def test_files_split_among_tasks_read_like_whole_ones(spark, scratch):
    from balcao.sources.payment_csv import _records

    header = "cpf_cliente,id_contrato,data_pagamento,data_vencimento,valor_pago,extra\n"
    odd = ['1,"K,{i}",,"",5', '2,"say ""{i}""","""",x,"1,5",', '3, K{i} ,é,"a b",7,""', "", '4,K"{i},5"6,7,8', "5,K{i}"]
    closed = "".join(odd[i % 6 if i % 6 != 4 else 0].format(i=i) + "\n" for i in range(3000))
    # The last line of the second file holds a line break, so one task reads it; in the third, a quote opens after a plain one.
    texts = {"a.csv": closed, "b.csv": closed + '9,"last\nline"\n', "c.csv": 'x"y,"K\n0"\n' + "".join(odd[4].format(i=i) + "\n" for i in range(9))}
    for name, text in texts.items():
        write(scratch, "2024-01-25", name, header + text)
        write(scratch, "2024-01-26", name, (header + text).replace("\n", "\r\n"))
    pattern = os.path.join(scratch, "entrada", "*", "*.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        parts = {r.arquivo[-16:]: r.n for r in _records(spark, [pattern]).groupBy("arquivo").agg(F.count_distinct("_block").alias("n")).collect()}
        rows = ingest_payment_csv(spark, pattern)[0].collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in sorted(rows, key=lambda r: (r.arquivo, r.linha)):
        by_file.setdefault(r.arquivo[-16:], []).append(tuple(r)[1:])
    for date in ("2024-01-25", "2024-01-26"):
        assert parts[f"{date}/a.csv"] > 1 and parts[f"{date}/b.csv"] == parts[f"{date}/c.csv"] == 1
        split, whole = by_file[f"{date}/a.csv"], by_file[f"{date}/b.csv"]
        assert len(split) == 2500 and split == whole[:-1] and whole[-1][2] == "last\nline"
        assert [r[2] for r in by_file[f"{date}/c.csv"]][:2] == ["K\n0", 'K"0']
    assert by_file["2024-01-25/a.csv"] == by_file["2024-01-26/a.csv"]
