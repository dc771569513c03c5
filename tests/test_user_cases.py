"""Hand-worked cases for the user pages, tables and indicators. All people are made up for the test."""

import datetime as dt

import pytest

from balcao.operators import users as user_ops
from balcao.plans import users as plans
from tests.builders import page_body, user_pages_frame, write_tables


def person(i, title="Analyst", card="Visa", age=30, city="Recife", work_city="Olinda", **extra):
    doc = {
        "id": i,
        "firstName": f"Nome{i}",
        "lastName": f"Sobrenome{i}",
        "age": age,
        "address": {"address": f"Rua {i}", "city": city, "state": "PE", "coordinates": {"lat": -8.0, "lng": -34.9}},
        "company": {"title": title, "address": {"city": work_city, "state": "PE"}},
        "bank": {"cardType": card, "cardNumber": "0012345678901234"},
        "password": "not-a-real-secret",
    }
    doc.update(extra)
    return doc


def pages(spark, *bodies):
    return user_pages_frame(spark, [
        {"page_offset": off, "page_limit": 30, "fetched_at": dt.datetime(2024, 3, 4, 2, 0, sec), "body": body}
        for off, sec, body in bodies
    ])


def test_latest_fetch_and_largest_offset_win(spark):
    first = page_body([person(1, age=16), person(2)], total=3, skip=0)
    again = page_body([person(1, age=17), person(2)], total=3, skip=0)
    second = page_body([person(2, age=99), person(3)], total=3, skip=30)
    p = pages(spark, (0, 1, first), (0, 5, again), (30, 2, second))
    kept = user_ops.kept_pages(p)
    assert kept.count() == 2
    docs = user_ops.documents(kept)
    assert docs.count() == 4
    users = {r["id"]: r for r in user_ops.users_table(user_ops.latest_documents(docs)).collect()}
    assert users[1]["age"] == 17 and users[2]["age"] == 99 and len(users) == 3
    violations = {(r["table_name"], r["key_value"], r["violation"]) for r in user_ops.key_violations(docs).collect()}
    assert violations == {(t, 2, "duplicate_key") for t in ("users", "address", "company", "bank")}


def test_missing_struct_still_gives_a_row(spark):
    body = page_body([{"id": 7, "firstName": "A", "lastName": "B"}], total=1, skip=0)
    docs = user_ops.latest_documents(user_ops.documents(user_ops.kept_pages(pages(spark, (0, 1, body)))))
    address = user_ops.address_table(docs).collect()
    assert len(address) == 1 and address[0]["user_id"] == 7 and address[0]["city"] is None and address[0]["lat"] is None
    bank = user_ops.bank_table(docs).collect()
    assert bank[0]["card_type"] is None


def test_card_number_keeps_leading_zeros(spark):
    body = page_body([person(1)], total=1, skip=0)
    docs = user_ops.latest_documents(user_ops.documents(user_ops.kept_pages(pages(spark, (0, 1, body)))))
    assert user_ops.bank_table(docs).collect()[0]["card_number"] == "0012345678901234"


def test_indicators(spark):
    docs_list = [
        person(1, title="chief engineer", age=40, card="American Express"),
        person(2, title="Analyst", age=20, card="American Express", city="Olinda"),
        person(3, title="Sales MANAGER", age=None, card="american express"),
        person(4, title="Gerente", age=50, card="Visa"),
    ]
    body = page_body(docs_list, total=4, skip=0)
    docs = user_ops.latest_documents(user_ops.documents(user_ops.kept_pages(pages(spark, (0, 1, body)))))
    users, company, bank, address = user_ops.users_table(docs), user_ops.company_table(docs), user_ops.bank_table(docs), user_ops.address_table(docs)
    assert user_ops.leader_mean_age(users, company).collect()[0][1] == 40.0
    assert user_ops.leader_premium_share(company, bank).collect()[0][1] == 25.0
    assert user_ops.young_premium_share(users, bank).collect()[0][1] == 25.0
    assert user_ops.same_city_share(address, company).collect()[0][1] == 25.0
    nobody = user_ops.bank_table(docs).withColumn("card_type", user_ops.F.lit("Visa"))
    assert user_ops.leader_premium_share(company, nobody).collect()[0][1] is None


def test_page_plan(spark):
    body = page_body([person(i) for i in range(30)], total=61, skip=0)
    plan = [r[0] for r in user_ops.page_plan(user_ops.kept_pages(pages(spark, (0, 1, body)))).orderBy("request_offset").collect()]
    assert plan == [0, 30, 60]
    empty = page_body([], total=0, skip=0)
    assert [r[0] for r in user_ops.page_plan(user_ops.kept_pages(pages(spark, (0, 1, empty)))).collect()] == [0]


def test_load_quarantines_nameless_users_and_reports_orphans(spark, scratch):
    body = page_body([person(1), {**person(2), "firstName": None}, {k: v for k, v in person(3).items() if k != "lastName"}], 3, 0)
    source = write_tables(f"{scratch}/src", user_pages=pages(spark, (0, 1, body)))
    paths = plans.load_users(plans.user_pages(spark, source), f"{scratch}/out")
    assert [r["id"] for r in spark.read.parquet(paths["users"]).collect()] == [1]
    assert spark.read.parquet(paths["address"]).count() == 3
    quarantine = {r["id"]: r["motivo"] for r in spark.read.parquet(paths["users_quarantine"]).collect()}
    assert quarantine == {2: "missing first name", 3: "missing last name"}
    tables = plans.read_user_tables(spark, paths)
    orphans = user_ops.orphans(tables["users"], {k: tables[k] for k in ("address", "company", "bank")})
    assert orphans.count() == 6
    indicators = plans.load_indicators(spark, tables, f"{scratch}/indicadores")
    assert [r[0] for r in indicators.collect()] == list(user_ops.INDICATOR_NAMES)


def test_versions_of_a_user_over_fetches(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    # Made-up users: one changes its age and back, is repeated within a fetch, and one lacks an id.
    fetch = lambda d, offset, *users: {"page_offset": offset, "page_limit": 30, "fetched_at": day(d), "body": page_body(list(users), 2, offset)}
    pages = user_pages_frame(spark, [
        fetch(1, 0, {"id": 1, "age": 30}, {"id": 1, "age": 31}),
        fetch(2, 0, {"id": 1, "age": 31}, {"age": 9}),
        fetch(3, 0, {"id": 1, "age": 32}, {"id": 2}),
        fetch(4, 0, {"id": 1, "age": 32}),
        fetch(4, 30, {"id": 1, "age": 31}),
        fetch(5, 30),
    ])
    rows = user_ops.user_versions(pages).orderBy("id", "valid_from").collect()
    assert [(r.id, r.age, r.valid_from, r.valid_to) for r in rows] == [
        (1, 31, day(1), day(3)), (1, 32, day(3), day(4)), (1, 31, day(4), None), (2, None, day(3), None)
    ]
    broken = user_pages_frame(spark, [{"page_offset": 0, "fetched_at": day(1), "body": '{"users": [{'}])
    with pytest.raises(Exception, match="unreadable page at offset 0"):
        user_ops.user_versions(broken).collect()
    with pytest.raises(Exception, match="unreadable page at offset 0"):
        user_ops.documents(broken).collect()
