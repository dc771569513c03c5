"""Every query with reference SQL gives the same rows in Spark as in DuckDB.

Runs at sf0.001, sf0.01 and on the odd tables (nulls, repeated rows and keys).
"""

import duckdb
import pytest

from balcao.plans import payments, sales, users
from balcao.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_root

TABLES = ("sale_records", "state_targets", "payment_rows", "payment_files", "user_pages")

# Queries whose rows come in a defined order.
ORDERED = {
    "revenue_vs_target",
    "top_attainment",
    "top_attainment_12m",
    "yoy_growth_category",
    "yoy_growth_channel",
    "yoy_growth_state",
    "margin_by_category",
    "margin_by_channel",
    "margin_by_state",
    "top_states_by_revenue",
}


def query_function(name):
    for module in (sales, payments, users):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duckdb_rows(source_dir, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(reference_sql(name)).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, name, folder):
    source_dir = str(data_root() / folder)
    df = query_function(name)(spark, source_dir)
    expected = duckdb_rows(source_dir, name)
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
