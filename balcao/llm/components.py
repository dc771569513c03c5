"""Connected components of a graph given as an edge table, and of small ones in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.operators.joins import materialize


# Edges whose components a task finds in memory.
TASK_EDGES = 1_000_000


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (one node index each) after joining the components of nodes ``a[i]`` and ``b[i]``.

    Every node of a component ends up with the smallest index in it.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node reachable from it.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the longest path; each round's edges are
    written to the shared folder.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = materialize(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))


def _stars(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, root) for the components that a task's edges (a, b) form on their own."""
    ends = [np.stack([p.column("a").to_numpy(), p.column("b").to_numpy()]) for p in parts if p.num_rows]
    if ends:
        nodes, at = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
        a, b = at.reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes[merge_labels(np.arange(len(nodes)), a, b)]})


def merged_components(edges: DataFrame) -> DataFrame:
    """``connected_components`` of ``edges`` (a, b: long), after tasks have merged ``TASK_EDGES`` of them each.

    Whatever paths the edges of one task form become stars, so few rounds are
    left for the rest, and none if one task is enough.
    """
    edges = materialize(edges)
    tasks = -(-edges.count() // TASK_EDGES)
    stars = edges.repartition(max(tasks, 1)).mapInArrow(_stars, "node long, root long")
    return stars if tasks <= 1 else connected_components(stars.select(F.col("node").alias("a"), F.col("root").alias("b")))
