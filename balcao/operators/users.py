"""User records from a paged JSON API: pages, documents, four tables and four indicators.

A page body is ``{"users": [...], "total": n, "skip": k, "limit": 30}``. The
latest fetch of each page offset is kept, every element of its ``users`` array
is one document, and a user listed on several pages takes the document from
the largest offset. Documents are split into the ``users``, ``address``,
``company`` and ``bank`` tables, one row per user id each.

All steps are aggregates (``max_by`` per page or per id, combined on each
executor before the shuffle), explodes and projections; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balcao.functions.numeric import round_half_away, share_pct
from balcao.functions.text import leader_title

# Fields of one user document; others in the JSON are ignored.
ADDRESS_TYPE = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("stateCode", T.StringType()),
        T.StructField("postalCode", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField(
            "coordinates",
            T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())]),
        ),
    ]
)
COMPANY_TYPE = T.StructType(
    [
        T.StructField("department", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField(
            "address",
            T.StructType(
                [
                    T.StructField("address", T.StringType()),
                    T.StructField("city", T.StringType()),
                    T.StructField("state", T.StringType()),
                    T.StructField("country", T.StringType()),
                ]
            ),
        ),
    ]
)
BANK_TYPE = T.StructType(
    [
        T.StructField("cardExpire", T.StringType()),
        T.StructField("cardNumber", T.StringType()),
        T.StructField("cardType", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)
USER_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("birthDate", T.StringType()),
        T.StructField("university", T.StringType()),
        T.StructField("address", ADDRESS_TYPE),
        T.StructField("company", COMPANY_TYPE),
        T.StructField("bank", BANK_TYPE),
    ]
)
PAGE_TYPE = T.StructType(
    [
        T.StructField("users", T.ArrayType(USER_TYPE)),
        T.StructField("total", T.LongType()),
        T.StructField("skip", T.LongType()),
        T.StructField("limit", T.IntegerType()),
    ]
)

USER_FIELDS = [f.name for f in USER_TYPE.fields]

# Document paths of each table's columns, in table order.
USERS_COLUMNS = {
    "id": "id",
    "first_name": "firstName",
    "last_name": "lastName",
    "age": "age",
    "gender": "gender",
    "email": "email",
    "phone": "phone",
    "username": "username",
    "birth_date": "birthDate",
    "university": "university",
}
ADDRESS_COLUMNS = {
    "user_id": "id",
    "address": "address.address",
    "city": "address.city",
    "state": "address.state",
    "state_code": "address.stateCode",
    "postal_code": "address.postalCode",
    "country": "address.country",
    "lat": "address.coordinates.lat",
    "lng": "address.coordinates.lng",
}
COMPANY_COLUMNS = {
    "user_id": "id",
    "department": "company.department",
    "name": "company.name",
    "title": "company.title",
    "city": "company.address.city",
    "state": "company.address.state",
    "country": "company.address.country",
}
BANK_COLUMNS = {
    "user_id": "id",
    "card_expire": "bank.cardExpire",
    "card_number": "bank.cardNumber",
    "card_type": "bank.cardType",
    "currency": "bank.currency",
}
TABLE_COLUMNS = {
    "users": USERS_COLUMNS,
    "address": ADDRESS_COLUMNS,
    "company": COMPANY_COLUMNS,
    "bank": BANK_COLUMNS,
}
TABLE_KEYS = {"users": "id", "address": "user_id", "company": "user_id", "bank": "user_id"}

# Card type that counts as premium, matched exactly.
PREMIUM_CARD = "American Express"
YOUNG_AGE_BELOW = 35

# Names of the four indicators, in the order the indicator table lists them.
INDICATOR_NAMES = (
    "percentual_usuarios_lideranca_cartao_premium",
    "idade_media_usuarios_lideranca",
    "percentual_usuarios_mesmo_cidade_empresa",
    "percentual_usuarios_jovens_cartao_premium",
)


def parse_page(body: Column | str) -> Column:
    """The page envelope parsed from its JSON text; a malformed body gives null."""
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(c, PAGE_TYPE)


# ------------------------------------------------------------------- pages


def kept_pages(pages: DataFrame) -> DataFrame:
    """One row per page offset: the latest fetch, as ``page_offset, fetched_at, body``."""
    latest = pages.groupBy("page_offset").agg(
        F.max_by(F.struct("fetched_at", "body"), "fetched_at").alias("_latest")
    )
    return latest.select("page_offset", "_latest.fetched_at", "_latest.body")


def page_bodies(kept: DataFrame) -> DataFrame:
    """Kept pages with the number of users in each body and the total it reports."""
    page = parse_page("body")
    return kept.select(
        "page_offset",
        "fetched_at",
        "body",
        F.array_size(page.getField("users")).cast("int").alias("n_users"),
        page.getField("total").alias("total"),
    )


def refetched_pages(pages: DataFrame) -> DataFrame:
    """Page offsets fetched more than once, with the number of fetches."""
    return pages.groupBy("page_offset").agg(F.count(F.lit(1)).alias("fetches")).where("fetches > 1")


def page_plan(pages: DataFrame, page_size: int = 30) -> DataFrame:
    """The requests that read the whole listing, from the total that the latest fetch of the first page reports.

    Offsets start at the first page's offset and advance by ``page_size`` while
    below that offset plus the total; at least one request is always made. Each
    task passes on one page at most, and offsets are made a thousand at a time.
    """
    first = pages.agg(
        F.min_by(F.struct("page_offset", "body"), F.struct("page_offset", -F.unix_micros(F.col("fetched_at").cast("timestamp")))).alias("_first")
    ).where(F.col("_first").isNotNull())
    total = F.coalesce(parse_page("_first.body").getField("total"), F.lit(0))
    ranges = first.select(F.col("_first.page_offset").alias("start"), (F.col("_first.page_offset") + F.greatest(total - 1, F.lit(0))).alias("stop"))
    step = F.lit(page_size).cast("bigint")
    parts = ranges.select("stop", F.explode(F.sequence("start", "stop", step * 1000)).alias("start"))
    last = F.least("stop", F.col("start") + step * 999)
    return parts.select(F.explode(F.sequence("start", last, step)).alias("request_offset"), F.lit(page_size).cast("int").alias("request_limit"))


# --------------------------------------------------------------- documents


def decode_pages(pages: DataFrame, item_type: T.StructType = USER_TYPE, items: str = "users") -> DataFrame:
    """One row per element of each page body's ``items`` array, with ``page_offset`` and 0-based ``position``.

    The body is parsed by ``from_json`` against an envelope holding an array of
    ``item_type``; fields not in ``item_type`` are ignored and missing ones are null.
    A body without a readable array fails the job, which names the page.
    """
    listed = lambda kind: F.from_json("body", T.StructType([T.StructField(items, T.ArrayType(kind))])).getField(items)
    # A page is readable if it has the array, whatever its elements are.
    unreadable = F.raise_error(F.concat(F.lit("unreadable page at offset "), F.col("page_offset").cast("string")))
    checked = F.coalesce(listed(item_type), F.when(listed(T.StringType()).isNull(), unreadable.cast(T.ArrayType(item_type))))
    exploded = pages.select("page_offset", F.posexplode(checked).alias("position", "_item"))
    return exploded.select(
        "page_offset",
        F.col("position").cast("int").alias("position"),
        *[F.col(f"_item.{f.name}").alias(f.name) for f in item_type.fields],
    )


def unreadable_pages(kept: DataFrame) -> DataFrame:
    """Offsets of kept pages whose body isn't a page with a ``users`` array."""
    return kept.where(parse_page("body").getField("users").isNull()).select("page_offset")


def incomplete_documents(kept: DataFrame) -> DataFrame:
    """Documents without an id, a first or a last name: where they stand, what they lack, and their JSON text.

    A body without a readable ``users`` array fails the job.
    """
    texts = F.from_json("body", "users array<string>").getField("users")
    unreadable = F.raise_error(F.concat(F.lit("unreadable page at offset "), F.col("page_offset").cast("string")))
    elements = kept.select("page_offset", F.posexplode(F.coalesce(texts, unreadable.cast("array<string>"))).alias("position", "document"))
    fields = F.from_json("document", "id long, firstName string, lastName string")
    parsed = elements.withColumn("_f", fields)
    lacking = F.array_compact(F.array(*(F.when(F.col(f"_f.{name}").isNull(), name) for name in ("id", "firstName", "lastName"))))
    return parsed.withColumn("reason", F.array_join(lacking, ", ")).where("reason <> ''").select(
        "page_offset", F.col("position").cast("int"), F.col("_f.id").alias("id"), "reason", "document"
    )


def documents(kept: DataFrame) -> DataFrame:
    """One row per element of each kept page's ``users`` array, located by ``page_offset`` and ``position``."""
    return decode_pages(kept, USER_TYPE, "users")


def latest_documents(docs: DataFrame) -> DataFrame:
    """One document per user id: the one from the largest page offset (then the last position)."""
    chosen = docs.groupBy("id").agg(
        F.max_by(F.struct(*USER_FIELDS), F.struct("page_offset", "position")).alias("_doc")
    )
    return chosen.select(*[F.col(f"_doc.{f}").alias(f) for f in USER_FIELDS])


def user_sightings(pages: DataFrame) -> DataFrame:
    """Every document with an id on ``pages``, as ``user`` (the columns of the users table), and when and where it was listed.

    A body without a readable ``users`` array fails the job.
    """
    unreadable = F.raise_error(F.concat(F.lit("unreadable page at offset "), F.col("page_offset").cast("string")))
    listed = F.coalesce(parse_page("body").getField("users"), unreadable.cast(PAGE_TYPE["users"].dataType))
    read = pages.select("page_offset", "fetched_at", F.size(listed).alias("n"), "body").where("n > 0")
    items = F.from_json("body", T.StructType([T.StructField("users", T.ArrayType(USER_TYPE))])).getField("users")
    docs = read.select("page_offset", "fetched_at", F.posexplode(items).alias("position", "doc")).where("doc.id is not null")
    return docs.select(F.struct(*(F.col(f"doc.{path}").alias(name) for name, path in USERS_COLUMNS.items())).alias("user"), F.struct("fetched_at", "page_offset", "position").alias("seen"))


def versions(sightings: DataFrame) -> DataFrame:
    """Each user's versions in ``sightings``, with the time each was valid and all its sightings (``seen``).

    valid_to is null for the current version. Of a user's documents in one
    fetch, that from the largest page offset, then the last in its page, counts.
    """
    latest = sightings.groupBy("user.id", "seen.fetched_at").agg(F.max_by("user", "seen").alias("user"), F.max("seen").alias("seen"))
    by_time = Window.partitionBy("id").orderBy("fetched_at")
    new = latest.withColumn("new", (~F.col("user").eqNullSafe(F.lag("user").over(by_time))).cast("int"))
    spans = new.withColumn("version", F.sum("new").over(by_time)).groupBy("id", "version").agg(
        F.min_by("user", "seen").alias("user"), F.min("fetched_at").alias("valid_from"), F.sort_array(F.collect_list("seen")).alias("seen")
    )
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return spans.select("user.*", "valid_from", until.alias("valid_to"), "seen")


def user_versions(pages: DataFrame) -> DataFrame:
    """Every version of each user over all fetches of ``pages``, with the time it was valid; see ``versions``."""
    return versions(user_sightings(pages)).drop("seen")


def stored_sightings(history: DataFrame) -> DataFrame:
    """The sightings that a table of ``versions`` was made from."""
    return history.select(F.struct(*USERS_COLUMNS).alias("user"), F.explode("seen").alias("seen"))


def flatten(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Project document paths to table columns. A missing parent object gives nulls, not a lost row."""
    return docs.select(*[F.col(path).alias(name) for name, path in columns.items()])


def users_table(docs: DataFrame) -> DataFrame:
    return flatten(docs, USERS_COLUMNS)


def address_table(docs: DataFrame) -> DataFrame:
    return flatten(docs, ADDRESS_COLUMNS)


def company_table(docs: DataFrame) -> DataFrame:
    return flatten(docs, COMPANY_COLUMNS)


def bank_table(docs: DataFrame) -> DataFrame:
    return flatten(docs, BANK_COLUMNS)


def loadable_users(users: DataFrame) -> DataFrame:
    """Users rows that satisfy the table's constraints: id, first and last name present."""
    return users.where(F.col("id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull())


def quarantined_users(users: DataFrame) -> DataFrame:
    """Users rows kept out of the table, with the reason."""
    reason = F.concat_ws(
        ", ",
        F.when(F.col("id").isNull(), F.lit("missing id")),
        F.when(F.col("first_name").isNull(), F.lit("missing first name")),
        F.when(F.col("last_name").isNull(), F.lit("missing last name")),
    )
    return users.withColumn("motivo", reason).where(F.col("motivo") != "")


# ------------------------------------------------------------------ checks


def key_violations(docs: DataFrame) -> DataFrame:
    """Rows that would break a primary-key or not-null constraint, over all documents.

    ``duplicate_key`` is reported for each of the four tables when an id has
    more than one document; ``null_first_name`` and ``null_last_name`` for the
    users table, counting the offending documents.
    """
    per_id = docs.groupBy("id").agg(
        F.count(F.lit(1)).alias("_docs"),
        F.count_if(F.col("firstName").isNull()).alias("_no_first"),
        F.count_if(F.col("lastName").isNull()).alias("_no_last"),
    )
    tables = F.array(*[F.lit(t) for t in TABLE_COLUMNS])
    duplicate = per_id.where(F.col("_docs") > 1).select(
        F.explode(tables).alias("table_name"),
        F.col("id").alias("key_value"),
        F.lit("duplicate_key").alias("violation"),
        F.col("_docs").alias("n_rows"),
    )
    no_first = per_id.where(F.col("_no_first") > 0).select(
        F.lit("users").alias("table_name"),
        F.col("id").alias("key_value"),
        F.lit("null_first_name").alias("violation"),
        F.col("_no_first").alias("n_rows"),
    )
    no_last = per_id.where(F.col("_no_last") > 0).select(
        F.lit("users").alias("table_name"),
        F.col("id").alias("key_value"),
        F.lit("null_last_name").alias("violation"),
        F.col("_no_last").alias("n_rows"),
    )
    return duplicate.unionByName(no_first).unionByName(no_last)


def repeated_keys(table: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once, or are null, in ``table``."""
    return table.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(
        (F.col("n_rows") > 1) | F.col(key).isNull()
    )


def orphans(users: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose ``user_id`` has no row in ``users``, as ``(table_name, user_id)``."""
    parents = users.select(F.col("id").alias("user_id"))
    parts = [
        child.select("user_id").join(parents, "user_id", "left_anti").select(
            F.lit(name).alias("table_name"), "user_id"
        )
        for name, child in children.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -------------------------------------------------------------- indicators


def _indicator(name: str, value: Column) -> list[Column]:
    return [F.lit(name).alias("nm_indicador"), value.cast("double").alias("vlr_indicador")]


def _matches(cond: Column) -> Column:
    """Count of rows meeting ``cond``; null, not 0, when none does."""
    return F.sum(F.when(cond, F.lit(1)))


def leader_premium_share(company: DataFrame, bank: DataFrame) -> DataFrame:
    """Percentage of users with both company and bank rows who lead and hold the premium card."""
    joined = company.join(bank, "user_id", "inner")
    cond = leader_title("title") & (F.col("card_type") == PREMIUM_CARD)
    return joined.agg(*_indicator(INDICATOR_NAMES[0], share_pct(_matches(cond), F.count(F.lit(1)))))


def leader_mean_age(users: DataFrame, company: DataFrame) -> DataFrame:
    """Mean age of users with a leadership title, rounded to 2 places."""
    joined = users.join(company.withColumnRenamed("user_id", "id"), "id", "inner").where(leader_title("title"))
    return joined.agg(*_indicator(INDICATOR_NAMES[1], round_half_away(F.avg("age"), 2)))


def same_city_share(address: DataFrame, company: DataFrame) -> DataFrame:
    """Percentage of users whose home city equals their company's city (state ignored)."""
    joined = address.select("user_id", F.col("city").alias("_home")).join(
        company.select("user_id", F.col("city").alias("_work")), "user_id", "inner"
    )
    cond = F.col("_home") == F.col("_work")
    return joined.agg(*_indicator(INDICATOR_NAMES[2], share_pct(_matches(cond), F.count(F.lit(1)))))


def young_premium_share(users: DataFrame, bank: DataFrame, age_below: int = YOUNG_AGE_BELOW) -> DataFrame:
    """Percentage of all users with a bank row who are under ``age_below`` and hold the premium card."""
    joined = users.join(bank.withColumnRenamed("user_id", "id"), "id", "inner")
    cond = (F.col("age") < age_below) & (F.col("card_type") == PREMIUM_CARD)
    return joined.agg(*_indicator(INDICATOR_NAMES[3], share_pct(_matches(cond), F.count(F.lit(1)))))


def user_indicators(users: DataFrame, address: DataFrame, company: DataFrame, bank: DataFrame) -> DataFrame:
    """The four indicators stacked, one ``(nm_indicador, vlr_indicador)`` row each."""
    return (
        leader_premium_share(company, bank)
        .unionByName(leader_mean_age(users, company))
        .unionByName(same_city_share(address, company))
        .unionByName(young_premium_share(users, bank))
    )
