"""Re-runs of the payment job replace their dates; odd values, headers and pages are handled as documented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from balcao.functions.numeric import money_total
from balcao.operators import payments as rules
from balcao.operators import users as user_ops
from balcao.plans import payments, users
from tests.builders import page_body, payment_files_frame, payment_rows_frame, user_pages_frame

FETCHED = dt.datetime(2024, 1, 1)
COLUMNS = list(rules.REQUIRED_COLUMNS)
WEEKDAY, WEEKEND = "cobranca/entrada/2024-01-25/a.csv", "cobranca/entrada/2024-01-27/a.csv"


def line(path, n=1, amount="10.0"):
    return {"arquivo": path, "linha": n, "cpf_cliente": "1" * 11, "id_contrato": "C1", "data_pagamento": "2024-01-24", "valor_pago": amount}


def run(spark, out, lines, columns=COLUMNS, **options):
    files = payment_files_frame(spark, [{"arquivo": p, "colunas": columns} for p in (WEEKDAY, WEEKEND)])
    return payments.run_payments(spark, payment_rows_frame(spark, lines), files, out, **options)


def count(spark, path):
    return spark.read.parquet(path).count()


def test_rejected_and_repaired_files_and_empty_archive_dates(spark, scratch):
    done = run(spark, scratch, [line(WEEKDAY), line(WEEKEND)])
    assert [count(spark, p) for p in (done.validated, done.published, done.archived)] == [2, 1, 1]
    run(spark, scratch, [])  # both files arrive again without lines
    assert [count(spark, p) for p in (done.validated, done.published, done.archived, done.rejected)] == [0, 0, 0, 2]
    run(spark, scratch, [line(WEEKDAY), line(WEEKEND)])  # repaired
    assert [count(spark, p) for p in (done.validated, done.published, done.archived, done.rejected)] == [2, 1, 1, 0]


def stored(spark, path):
    return sorted((r.arquivo, r.linha) for r in spark.read.parquet(path).collect())


def test_requested_dates_without_files_are_cleared(spark, scratch):
    done = run(spark, scratch, [line(WEEKDAY), line(WEEKEND)])
    none = payment_files_frame(spark, [])
    payments.run_payments(spark, payment_rows_frame(spark, []), none, scratch, run_dates=["2024-01-25"])
    assert stored(spark, done.validated) == [(WEEKEND, 1)] and stored(spark, done.archived) == [(WEEKEND, 1)]
    assert count(spark, done.published) == 0 and [r.arquivo for r in spark.read.parquet(done.files).collect()] == [WEEKEND]


def inbox(spark, *listed):
    """Files and lines of an inbox: (path, hour of arrival, number of lines) each."""
    files = [{"arquivo": p, "colunas": COLUMNS, "recebido_em": dt.datetime(2024, 1, 28, hour), "tamanho_bytes": 100 * n} for p, hour, n in listed]
    return payment_rows_frame(spark, [line(p, i + 1) for p, _, n in listed for i in range(n)]), payment_files_frame(spark, files)


def test_inbox_with_late_corrected_and_withdrawn_files(spark, scratch):
    late, archive = "other/2024-01-25/b.txt", WEEKEND.replace("a.csv", "b.csv")
    sync = lambda *listed: payments.sync_inbox(spark, *inbox(spark, *listed), scratch)
    done = sync((WEEKDAY, 1, 3), (WEEKEND, 1, 2))
    sync((WEEKDAY, 1, 3), (WEEKEND, 1, 2), (late, 5, 1), (archive, 5, 1))
    assert stored(spark, done.published) == [(WEEKDAY, 1), (WEEKDAY, 2), (WEEKDAY, 3), (late, 1)]
    assert stored(spark, done.archived) == [(WEEKEND, 1), (WEEKEND, 2), (archive, 1)]
    sync((WEEKDAY, 6, 2), (WEEKEND, 1, 2), (late, 5, 1), (archive, 6, 0))  # one corrected, one now without lines
    assert stored(spark, done.published) == [(WEEKDAY, 1), (WEEKDAY, 2), (late, 1)]
    assert stored(spark, done.archived) == [(WEEKEND, 1), (WEEKEND, 2)]
    assert [r.arquivo for r in spark.read.parquet(done.rejected).collect()] == [archive]
    sync((late, 5, 1), (archive, 6, 0))  # two withdrawn
    assert stored(spark, done.validated) == stored(spark, done.published) == [(late, 1)]
    assert count(spark, done.archived) == 0 and count(spark, done.rejected) == 1


def test_an_unchanged_inbox_writes_nothing(spark, scratch):
    done = payments.sync_inbox(spark, *inbox(spark, (WEEKDAY, 1, 2)), scratch)
    before = {r[0] for r in spark.read.parquet(done.validated).select("_metadata.file_path").collect()}
    payments.sync_inbox(spark, *inbox(spark, (WEEKDAY, 1, 2)), scratch)
    assert {r[0] for r in spark.read.parquet(done.validated).select("_metadata.file_path").collect()} == before


def test_database_gets_each_run_date_once(spark, scratch, monkeypatch):
    sent = []
    monkeypatch.setattr(payments, "append_jdbc", lambda df, url, table, properties: sent.append((df.columns, df.count())))
    target = payments.JdbcTarget("jdbc:none")  # nothing connects to it: the call is recorded above
    for _ in range(2):
        run(spark, scratch, [line(WEEKDAY), line(WEEKEND)], jdbc=target)
    assert sent == [(list(rules.PAYMENT_COLUMNS), 1)]


def test_late_files_and_failed_appends_reach_the_database(spark, scratch, monkeypatch):
    late, sent, broken = WEEKDAY.replace("a.csv", "b.csv"), [], [True]

    def append(df, url, table, properties):
        if broken:
            raise ConnectionError(broken.pop())
        sent.append(sorted(r.valor_pago for r in df.collect()))

    monkeypatch.setattr(payments, "append_jdbc", append)
    target = payments.JdbcTarget("jdbc:none")  # nothing connects to it: the call is recorded above

    def load(*names):
        files = payment_files_frame(spark, [{"arquivo": p, "colunas": COLUMNS} for p in names])
        rows = payment_rows_frame(spark, [line(p, amount="20.0" if p == late else "10.0") for p in names])
        payments.run_payments(spark, rows, files, scratch, jdbc=target)

    with pytest.raises(ConnectionError):
        load(WEEKDAY)
    load(WEEKDAY)
    load(WEEKDAY, late)
    load(WEEKDAY, late)
    assert sent == [[10.0], [20.0]]


def test_line_breaks_after_dates_and_amounts_are_invalid(spark):
    row = spark.range(1).select(rules.parse_amount(F.lit("10.0\n")).alias("a"), rules.parse_payment_date(F.lit("2024-01-24\n")).alias("d")).first()
    assert (row.a, row.d) == (None, None)


def test_null_header_names_dont_hide_missing_columns(spark):
    files = payment_files_frame(spark, [{"arquivo": WEEKDAY, "colunas": [*COLUMNS[:-1], None]}])
    found = rules.file_check(files, payment_rows_frame(spark, [line(WEEKDAY)])).first()
    assert (found.verdict, found.missing_columns) == ("missing_columns", ["valor_pago"])


def test_huge_amounts_are_summed(spark):
    total = lambda *v: spark.createDataFrame([(x,) for x in v], "v double").select(money_total("v")).first()[0]
    assert total(1.005, 2.0) == 3.01
    assert total(1e30, 2.0) == 1e30
    assert total(None) is None


def test_malformed_page_stops_the_load(spark, scratch):
    user = {"id": 1, "firstName": "A", "lastName": "B"}
    good = {"page_offset": 0, "page_limit": 30, "fetched_at": FETCHED, "body": page_body([user], 1, 0)}
    paths = users.load_users(user_pages_frame(spark, [good]), scratch)
    with pytest.raises(users.UserPageError, match="30"):
        users.load_users(user_pages_frame(spark, [good, {"page_offset": 30, "page_limit": 30, "fetched_at": FETCHED, "body": '{"users": [{"id"'}]), scratch)
    assert count(spark, paths["users"]) == 1


def test_incomplete_documents(spark):
    listed = [{"id": 1, "firstName": "A", "lastName": "B"}, {"firstName": None, "lastName": " ", "extra": [1]}, {"id": 3, "lastName": "C"}]
    pages = user_pages_frame(spark, [{"page_offset": 0, "page_limit": 30, "fetched_at": FETCHED, "body": page_body(listed, 3, 0)}])
    rows = user_ops.incomplete_documents(user_ops.kept_pages(pages)).orderBy("position").collect()
    assert [(r.position, r.id, r.reason) for r in rows] == [(1, None, "id, firstName"), (2, 3, "firstName")]
    assert '"extra":[1]' in rows[0].document.replace(" ", "")
