"""Tables that jobs load again: they are replaced or extended in place. All values are made up for the tests."""

import datetime as dt
import os

from balcao.operators.sales_patterns import growth_drivers, label_variants, products_bought_together
from balcao.plans import sales, users
from balcao.session import shared_path
from balcao.sources.sinks import replace_table
from tests.builders import page_body, sale, sales_frame, targets_frame, user_pages_frame, write_tables


def fetch(hour, offset, *listed):
    documents = [{"id": i, "firstName": name, "lastName": "B"} for i, name in listed]
    return {"page_offset": offset, "page_limit": 30, "fetched_at": dt.datetime(2024, 1, 1, hour), "body": page_body(documents, 60, offset)}


def test_history_takes_pages_in_any_order_and_again(spark, scratch):
    # The name changes and changes back; the user also moves to another page.
    pages = [fetch(1, 0, (1, "Ana"), (2, "Bia")), fetch(2, 0, (1, "Ana")), fetch(3, 0, (1, "Eva")), fetch(3, 30, (1, "Ivo")), fetch(4, 30, (1, "Ivo"), (2, "Bia")), fetch(5, 0, (1, "Ana"))]
    rows = lambda df: sorted(map(tuple, df.select("id", "first_name", "valid_from", "valid_to").collect()))
    want = rows(users.user_ops.user_versions(user_pages_frame(spark, pages)))
    assert [(r[0], r[1]) for r in want] == [(1, "Ana"), (1, "Ana"), (1, "Ivo"), (2, "Bia")]
    path = os.path.join(scratch, "history")
    for part in (pages[4:], pages[:1], pages[2:3], pages[1:4], pages):
        got = users.load_history(user_pages_frame(spark, part), path)
    assert rows(got) == want


def test_second_load_replaces_the_first_where_others_read_it(spark, scratch):
    raw = lambda folder, n: write_tables(os.path.join(scratch, folder), sale_records=sales_frame(spark, [sale(id_venda=f"V{i}") for i in range(n)]), state_targets=targets_frame(spark, []))
    assert sales.sales_load(spark, raw("first", 3)).count() == 3
    assert sales.sales_load(spark, raw("second", 2)).count() == 2
    assert sales.read_sales_table(spark, shared_path(spark, "tables", "vendas")).count() == 2


def test_labels_differ_by_more_than_case_and_accents(spark):
    values = ["m2"] * 3 + ["m²", "M2 ", "A1", "A1", "A①", "São Paulo", "São Paulo", "SAO PAULO", "São Paulo", "ﬁo", "fio"]
    lines = spark.createDataFrame([(v, 0, 1.0) for v in values], "cidade string, flag_outlier_qtd int, receita double")
    found = {r.valor: r.valor_principal for r in label_variants(lines, ("cidade",)).collect()}
    assert found == {"M2 ": "m2", "SAO PAULO": "São Paulo", "São Paulo": "São Paulo"}


def test_pairs_of_a_large_basket(spark):
    lines = spark.range(1500).selectExpr("'V1' as id_venda", "format_string('p%04d', id) as produto", "0 as flag_outlier_qtd")
    pairs = products_bought_together(lines.unionByName(lines.limit(5)))
    got = pairs.selectExpr("count(*)", "count_if(produto_a < produto_b)", "count(distinct produto_a, produto_b)", "max(pedidos_juntos)", "max(lift)").first()
    assert tuple(got) == (1500 * 1499 // 2,) * 3 + (1, 1.0)


def test_growth_drivers_add_up(spark):
    rows = [
        (2024, "A", "x", 10, 100.0, 0), (2025, "A", "x", 15, 180.0, 0),  # 5 more units at 10.00, 15 units 2.00 dearer
        (2024, "A", "gone", 1, 7.0, 0), (2025, "A", None, 2, 9.0, 0), (2024, "A", "x", 500, 5000.0, 1),
        (2025, None, "x", 1, 3.0, 0), (2023, "B", "x", 1, 3.0, 0), (2025, "B", "x", 1, None, 0),
    ]
    lines = spark.createDataFrame(rows, "ano int, categoria_produto string, produto string, quantidade int, receita double, flag_outlier_qtd int")
    got = {tuple(r) for r in growth_drivers(lines, 2024, 2025).collect()}
    assert got == {("A", 107.0, 189.0, 50.0, 30.0, 2.0), (None, 0.0, 3.0, 0.0, 0.0, 3.0)}
    assert growth_drivers(lines.limit(0), 2024, 2025).count() == 0


def test_full_write_needs_no_sort_by_partition(spark, scratch, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)
    rows = spark.range(4000).selectExpr("id", "cast(id % 40 as int) as ano")  # more years than a task has files open for
    writer = type(rows.write)
    parquet = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get(setting)), parquet(self, *a, **k))[1])
    path = replace_table(rows, os.path.join(scratch, "vendas"), partition_by=("ano",))
    assert [int(n) > 0 for n in seen] == [True]  # with 0, each task sorts all of its rows in memory
    assert spark.conf.get(setting) == before
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("id", "ano").collect()) == [(i, i % 40) for i in range(4000)]
