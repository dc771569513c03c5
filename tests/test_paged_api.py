"""The paged API source, served from page files through file URLs. All users are made up for the test."""

import json
import posixpath

import pytest

from balcao.operators import users as user_ops
from balcao.plans import users
from balcao.sources.paged_api import OffsetRange, PagedJsonReader, page_url, read_paged


def write_pages(folder, n_users, page_size=30, total=None):
    total = n_users if total is None else total
    for skip in range(0, max(n_users, 1), page_size):
        users = [{"id": i + 1, "firstName": f"N{i}", "lastName": f"S{i}"} for i in range(skip, min(skip + page_size, n_users))]
        body = {"users": users, "total": total, "skip": skip, "limit": page_size}
        with open(posixpath.join(folder, f"page_{skip}.json"), "w", encoding="utf-8") as fh:
            json.dump(body, fh)
    return "file://" + posixpath.join(folder, "page_{skip}.json")


def test_page_url_forms():
    assert page_url("https://api.example/users", 30, 60) == "https://api.example/users?limit=30&skip=60"
    assert page_url("https://api.example/users?x=1", 30, 0) == "https://api.example/users?x=1&limit=30&skip=0"
    assert page_url("file:///p/page_{skip}.json", 30, 30) == "file:///p/page_30.json"


def test_partitions_cover_offsets(scratch):
    url = write_pages(scratch, 61)
    parts = PagedJsonReader({"url": url, "max_partitions": "2"}).partitions()
    offsets = [o for p in parts for o in range(p.start, p.stop, p.step)]
    assert offsets == [0, 30, 60]
    assert all(isinstance(p, OffsetRange) for p in parts)


def test_read_all_users(spark, scratch):
    url = write_pages(scratch, 61)
    pages = read_paged(spark, url, page_size=30, max_partitions=2)
    assert sorted(r["page_offset"] for r in pages.collect()) == [0, 30, 60]
    docs = user_ops.documents(user_ops.kept_pages(pages))
    assert docs.count() == 61
    assert docs.select("id").distinct().count() == 61


def test_empty_listing_still_requests_once(spark, scratch):
    url = write_pages(scratch, 0)
    pages = read_paged(spark, url)
    assert [r["page_offset"] for r in pages.collect()] == [0]


def test_users_job_from_api(spark, scratch):
    from balcao.plans.users import load_users_from_api

    url = write_pages(scratch, 45)
    paths = load_users_from_api(spark, url, posixpath.join(scratch, "lake"))
    assert spark.read.parquet(paths["users"]).count() == 45
    assert spark.read.parquet(paths["bank"]).count() == 45


@pytest.mark.parametrize("broken", ["", "[]", '{"users": [{"id"', '{"total": 61}', '{"users": [], "total": "61"}'])
def test_a_broken_later_answer_fails_the_job(spark, scratch, broken):
    url = write_pages(scratch, 61)
    with open(posixpath.join(scratch, "page_30.json"), "w", encoding="utf-8") as fh:
        fh.write(broken)
    with pytest.raises(Exception, match="page_30.json"):
        read_paged(spark, url, page_size=30).collect()


def test_answers_with_their_users(spark, scratch):
    rows = users.listing_answers(spark, write_pages(scratch, 61)).orderBy("page_offset").collect()
    assert [(r.page_offset, r.page_limit, r.total, r.n_users) for r in rows] == [(0, 30, 61, 30), (30, 30, 61, 30), (60, 30, 61, 1)]
    assert [i for r in rows for i in r.user_ids] == list(range(1, 62))


def test_an_empty_listing_has_one_answer(spark, scratch):
    assert [tuple(r)[:5] for r in users.listing_answers(spark, write_pages(scratch, 0)).collect()] == [(0, 30, 0, 0, [])]
