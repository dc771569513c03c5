"""Shared folder and lineage cuts follow the session's checkpoint setting."""

from balcao.operators.joins import checked_broadcast, materialize
from balcao.session import fresh_path, shared_path, shared_root


def test_shared_paths_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_path(spark, "tables", "vendas") == f"{root}/balcao/tables/vendas"
    a, b = fresh_path(spark, "payments"), fresh_path(spark, "payments")
    assert a != b and a.startswith(f"{root}/balcao/payments/run-")


def test_materialize_and_checked_broadcast(spark):
    df = spark.range(10).selectExpr("id % 3 AS k", "id AS v").groupBy("k").count()
    kept = materialize(df)
    assert sorted(tuple(r) for r in kept.collect()) == [(0, 4), (1, 3), (2, 3)]
    _, small = checked_broadcast(df, max_rows=3)
    _, large = checked_broadcast(df, max_rows=2)
    assert small and not large
