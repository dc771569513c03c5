"""A paged JSON API read as a Spark data source.

The API answers ``limit``/``skip`` requests with a body such as
``{"users": [...], "total": n, "skip": k, "limit": 30}``. Reading it:

1. the first page is requested while the scan is planned, for ``total``;
2. the offsets ``0, page_size, 2*page_size, ...`` below ``total`` (at least
   one) are split into ranges, one input partition per range;
3. executors fetch their ranges and yield one row per page:
   ``page_offset, page_limit, fetched_at, body`` — the ``user_pages`` shape.

Every answer must be a JSON object with a list of items and a total; any other
fails the task, so a broken page never passes for an empty one.

The request rate is bounded by ``max_partitions``: at most that many
executors fetch at the same time, each one page after another. Offsets
advance by the page size, not by the users received, and an HTTP error fails
the task (Spark retries it). Decoding and flattening the bodies is left to the
JVM (``from_json``), so no per-user Python runs.

``url`` is a template with ``{limit}`` and ``{skip}`` placeholders, or a plain
URL to which ``?limit=…&skip=…`` is appended.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "page_offset bigint, page_limit int, fetched_at timestamp_ntz, body string"


def page_url(url: str, limit: int, skip: int) -> str:
    """The request URL for one page."""
    if "{limit}" in url or "{skip}" in url:
        return url.format(limit=limit, skip=skip)
    sep = "&" if urllib.parse.urlparse(url).query else "?"
    return f"{url}{sep}{urllib.parse.urlencode({'limit': limit, 'skip': skip})}"


def fetch_page(url: str, limit: int, skip: int, timeout: float) -> str:
    """Fetch one page body as text; an HTTP error raises."""
    with urllib.request.urlopen(page_url(url, limit, skip), timeout=timeout) as response:
        return response.read().decode("utf-8")


class PageError(ValueError):
    """An answer that isn't a page of the listing."""


def page_total(body: str, items_key: str, total_key: str) -> int:
    """The listing's total as the page ``body`` reports it; fails if the body isn't a page."""
    try:
        page = json.loads(body)
    except ValueError as error:
        raise PageError(f"not JSON: {error}") from error
    if not isinstance(page, dict) or not isinstance(page.get(items_key), list):
        raise PageError(f"no list {items_key!r}")
    if type(page.get(total_key)) is not int:
        raise PageError(f"no whole number {total_key!r}")
    return page[total_key]


@dataclass
class OffsetRange(InputPartition):
    """Page offsets ``start, start + step, ...`` below ``stop``."""

    start: int
    stop: int
    step: int


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        if "url" not in options:
            raise ValueError("option 'url' is required")
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 30))
        self.timeout = float(options.get("timeout", 30))
        self.items_key = options.get("items_key", "users")
        self.total_key = options.get("total_key", "total")
        self.max_partitions = max(1, int(options.get("max_partitions", 8)))
        self.start = int(options.get("start", 0))

    def fetch(self, offset: int) -> tuple[str, int]:
        """The page at ``offset`` and the total it reports."""
        body = fetch_page(self.url, self.page_size, offset, self.timeout)
        try:
            return body, page_total(body, self.items_key, self.total_key)
        except PageError as error:
            raise PageError(f"unreadable answer from {page_url(self.url, self.page_size, offset)}: {error}") from error

    def partitions(self) -> list[OffsetRange]:
        _, total = self.fetch(self.start)
        stop = self.start + max(total, 1)
        pages = -(-(stop - self.start) // self.page_size)
        per_partition = -(-pages // self.max_partitions)
        span = per_partition * self.page_size
        return [
            OffsetRange(lo, min(lo + span, stop), self.page_size)
            for lo in range(self.start, stop, span)
        ]

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        for offset in range(partition.start, partition.stop, partition.step):
            body, _ = self.fetch(offset)
            yield (offset, self.page_size, dt.datetime.now(), body)


class PagedJsonSource(DataSource):
    """``spark.read.format("paged_json").option("url", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> PagedJsonReader:
        return PagedJsonReader(dict(self.options))


def read_paged(
    spark: SparkSession,
    url: str,
    page_size: int = 30,
    timeout: float = 30,
    max_partitions: int = 8,
) -> DataFrame:
    """Read every page of the listing at ``url``, one row per page."""
    spark.dataSource.register(PagedJsonSource)
    return (
        spark.read.format("paged_json")
        .option("url", url)
        .option("page_size", page_size)
        .option("timeout", timeout)
        .option("max_partitions", max_partitions)
        .load()
    )
