"""Users jobs: extract the paged listing, load the four user tables and the indicator table.

The input is ``user_pages`` (one row per fetched page: offset, limit, fetch
time, JSON body) under a source folder; :mod:`balcao.sources.paged_api` builds
the same table from a live API.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.operators import users as user_ops
from balcao.operators.joins import materialize
from balcao.session import fresh_path, shared_path
from balcao.sources.paged_api import read_paged
from balcao.sources.sinks import path_exists, replace_table
from balcao.sources.tables import read_table

log = logging.getLogger(__name__)


class UserKeyError(ValueError):
    """A user table would break its primary key."""


def user_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "user_pages")


def _kept(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_ops.kept_pages(user_pages(spark, source_dir))


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_ops.documents(_kept(spark, source_dir))


def chosen_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One document per user id, latest page wins."""
    return user_ops.latest_documents(_documents(spark, source_dir))


class UserPageError(ValueError):
    """A fetched page can't be read; its users would be missing from the tables."""


def load_users(pages: DataFrame, out_dir: str) -> dict[str, str]:
    """Decode the pages once and fully replace the four user tables under ``out_dir``.

    The decoded documents and the one chosen per user are written once to the
    shared checkpoint folder; every table, check and report reads those copies.

    Pages fetched twice and ids listed twice are reported; documents without
    an id, a first name or a last name are kept out of ``users`` and written to
    ``users_quarantine`` with the reason. Every table's primary key is checked
    before anything is replaced. Returns the path of each written table.
    """
    refetched = user_ops.refetched_pages(pages).count()
    if refetched:
        log.warning("%d page offset(s) fetched more than once; the latest fetch is kept", refetched)
    kept = user_ops.kept_pages(pages)
    unreadable = user_ops.unreadable_pages(kept).limit(5).collect()
    if unreadable:
        raise UserPageError(f"pages without a readable list of users, for example at offsets {[r[0] for r in unreadable]}")
    docs = materialize(user_ops.documents(kept))
    violations = user_ops.key_violations(docs)
    repeated = violations.where(F.col("violation") == "duplicate_key").select("key_value").distinct().count()
    if repeated:
        log.warning("%d user id(s) listed on more than one page; the largest offset wins", repeated)

    chosen = materialize(user_ops.latest_documents(docs))
    everyone = user_ops.users_table(chosen)
    tables = {
        "users": user_ops.loadable_users(everyone),
        "address": user_ops.address_table(chosen).where(F.col("user_id").isNotNull()),
        "company": user_ops.company_table(chosen).where(F.col("user_id").isNotNull()),
        "bank": user_ops.bank_table(chosen).where(F.col("user_id").isNotNull()),
    }
    for name, table in tables.items():
        bad = user_ops.repeated_keys(table, user_ops.TABLE_KEYS[name])
        if not bad.isEmpty():
            raise UserKeyError(f"table {name} would repeat primary keys, for example {bad.limit(5).collect()}")

    paths = {name: posixpath.join(out_dir, name) for name in (*tables, "users_quarantine", "key_violations")}
    replace_table(user_ops.quarantined_users(everyone), paths["users_quarantine"])
    replace_table(violations, paths["key_violations"])
    for name, table in tables.items():
        replace_table(table, paths[name])
    log.info("user tables replaced under %s", out_dir)
    return paths


def load_users_from_api(spark: SparkSession, url: str, out_dir: str, page_size: int = 30) -> dict[str, str]:
    """Read every page of the users API once, keep the copy, and load the four tables from it."""
    pages = materialize(read_paged(spark, url, page_size=page_size))
    return load_users(pages, out_dir)


def listing_answers(spark: SparkSession, url: str, page_size: int = 30) -> DataFrame:
    """Every answer of the users API, with the total it reports and the ids of its users in order."""
    pages = read_paged(spark, url, page_size=page_size)
    read = pages.withColumn("page", F.from_json("body", "users array<struct<id: bigint>>, total bigint"))
    return read.select("page_offset", "page_limit", "page.total", F.size("page.users").alias("n_users"), F.col("page.users.id").alias("user_ids"), "body")


def load_history(pages: DataFrame, path: str) -> DataFrame:
    """Add the fetches in ``pages`` to the history of users at ``path`` and return it.

    The table keeps when and where each version was seen. So pages may come in
    any order, and those that are loaded again change nothing.
    """
    spark, sightings = pages.sparkSession, user_ops.user_sightings(pages)
    if path_exists(spark, path):
        sightings = sightings.unionByName(user_ops.stored_sightings(spark.read.parquet(path)))
    replace_table(user_ops.versions(sightings), path)
    return spark.read.parquet(path).drop("seen")


def read_user_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(paths[name]).select(*user_ops.TABLE_COLUMNS[name]) for name in user_ops.TABLE_COLUMNS}


def load_indicators(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Replace the indicator table at ``path`` with the four indicators; fail if a name repeats."""
    indicators = user_ops.user_indicators(tables["users"], tables["address"], tables["company"], tables["bank"])
    indicators = materialize(indicators)
    if not user_ops.repeated_keys(indicators, "nm_indicador").isEmpty():
        raise UserKeyError("indicator names repeat")
    replace_table(indicators, path)
    return spark.read.parquet(path).select("nm_indicador", "vlr_indicador")


# --------------------------------------------------------------- queries


def user_page_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page requests that read the whole listing, from the first page's total."""
    return user_ops.page_plan(user_pages(spark, source_dir), page_size=30)


def user_page_bodies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest fetch of each page offset, with its user count and reported total."""
    return user_ops.page_bodies(_kept(spark, source_dir))


def load_quarantine(kept: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with the documents of the ``kept`` pages that lack an id or a name; return it."""
    replace_table(user_ops.incomplete_documents(kept), path)
    return kept.sparkSession.read.parquet(path)


def user_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents that lack an id or a name as a table and return it."""
    return load_quarantine(_kept(spark, source_dir), shared_path(spark, "tables", "quarentena_usuarios"))


def users_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every version of each user in the stored fetches, with the time it was valid, as a table and return it."""
    return load_history(user_pages(spark, source_dir), fresh_path(spark, "users_history"))


def user_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested user record per array element of the kept pages."""
    return _documents(spark, source_dir)


def users_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users table before constraints: one row per distinct id."""
    return user_ops.users_table(chosen_documents(spark, source_dir))


def user_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """The address table: one row per user, home address two levels deep."""
    return user_ops.address_table(chosen_documents(spark, source_dir))


def user_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company table: one row per user, city, state and country from the company's address."""
    return user_ops.company_table(chosen_documents(spark, source_dir))


def user_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bank table: one row per user, card number kept as text."""
    return user_ops.bank_table(chosen_documents(spark, source_dir))


def user_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key and not-null violations over all documents."""
    return user_ops.key_violations(_documents(spark, source_dir))


def _lazy_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    # Each table projects the same aggregate; Spark reuses its shuffle across them.
    chosen = chosen_documents(spark, source_dir)
    return {
        "users": user_ops.loadable_users(user_ops.users_table(chosen)),
        "address": user_ops.address_table(chosen),
        "company": user_ops.company_table(chosen),
        "bank": user_ops.bank_table(chosen),
    }


def user_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of address, company or bank whose user is missing from the loaded users table."""
    t = _lazy_tables(spark, source_dir)
    return user_ops.orphans(t["users"], {"address": t["address"], "company": t["company"], "bank": t["bank"]})


def leader_premium_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of users with company and bank rows who lead and hold the premium card."""
    t = _lazy_tables(spark, source_dir)
    return user_ops.leader_premium_share(t["company"], t["bank"])


def leader_mean_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean age of users with a leadership title."""
    t = _lazy_tables(spark, source_dir)
    return user_ops.leader_mean_age(t["users"], t["company"])


def same_city_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of users whose home city equals their company's city."""
    t = _lazy_tables(spark, source_dir)
    return user_ops.same_city_share(t["address"], t["company"])


def young_premium_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of users with a bank row who are under 35 and hold the premium card."""
    t = _lazy_tables(spark, source_dir)
    return user_ops.young_premium_share(t["users"], t["bank"])


def users_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four user tables into the shared folder and return the users table."""
    paths = load_users(user_pages(spark, source_dir), shared_path(spark, "tables", "usuarios"))
    return spark.read.parquet(paths["users"]).select(*user_ops.USERS_COLUMNS)


def user_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the user tables, then replace the indicator table from them and return it."""
    paths = load_users(user_pages(spark, source_dir), shared_path(spark, "tables", "usuarios"))
    tables = read_user_tables(spark, paths)
    return load_indicators(spark, tables, shared_path(spark, "tables", "indicadores"))
