"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is one or more words of 64 bits. It is cut into m segments of 16 bits,
four for each word, each with an index of its own. If two codes differ in fewer
than m * (r + 1) bits, they differ in at most r bits in one segment. So the search
goes by radius: for r = 0, 1, 2, ... every query is joined with the codes that have
a segment r bits from its own, and is settled as soon as its k-th smallest distance is
below m * (r + 1): nothing closer can be missing then. Only queries that are still open
go on to the next radius.

Codes and queries meet by the leading bits of a segment, its region. There are as many
regions as keep one near ``REGION_CODES`` codes; where values crowd into one, its codes
and its queries are dealt out in parts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balcao.operators.joins import materialize

NEIGHBOURS = 10
WORD, BITS = 64, 16

# Distinct codes and distinct queries that one call compares, about.
REGION_CODES, REGION_QUERIES = 200_000, 20_000


def sign_code(vector: str = "embedding") -> Column:
    """A code of the signs of all of a vector's numbers, 64 to a word, null for a null or empty vector."""
    zero = F.lit(0).cast("long")

    def word(at: Column) -> Column:
        bits = F.transform(F.slice(vector, at * WORD + 1, F.lit(WORD)), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(zero))
        return F.aggregate(bits, zero, lambda a, b: a.bitwiseOR(b))

    last = F.floor((F.greatest(F.size(vector), F.lit(1)) - 1) / WORD).cast("int")
    return F.when(F.size(vector) > 0, F.transform(F.sequence(F.lit(0), last), word))


@cache
def _masks(bits: int, radius: int) -> np.ndarray:
    """All values of ``bits`` bits with ``radius`` of them set."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), radius)], np.int64)


def _segments(codes: pa.ChunkedArray) -> np.ndarray:
    """A row of 16-bit segments for each code, the lowest bits of the first word first."""
    return codes.combine_chunks().flatten().to_numpy().reshape(len(codes), -1).astype("<i8").view("<u2")


def _comparer(radius: int, k: int, leading: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """The search of one region: for each query, the ``k`` nearest codes with this segment ``radius`` bits away.

    A code is left to the segment where it is nearest, the first of several, so it
    meets a query once in all regions and radii.
    """
    trailing = BITS - leading

    def search(key: tuple, theirs: pa.Table, ours: pa.Table) -> pa.Table:
        segment, region = key[0].as_py(), key[1].as_py()
        # In the order of ids, so that the smaller position wins a tie.
        theirs = theirs.take(pc.sort_indices(theirs["id"], null_placement="at_start"))
        asked_at, found_at, found_distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(theirs) and len(ours):
            codes, low = _segments(theirs["code"]), (1 << trailing) - 1
            values = codes[:, segment].astype(np.int64) & low
            order, starts = np.argsort(values, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(values, minlength=low + 1))])
            for i, query in enumerate(_segments(ours["query"])):
                value = int(query[segment])
                near = value & low ^ _masks(trailing, radius - (value >> trailing ^ region).bit_count())
                first, sizes = starts[near], starts[near + 1] - starts[near]
                # The positions first[i], first[i] + 1, ... of every value, one after the other.
                at = order[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]
                bits = np.bitwise_count(codes[at] ^ query)
                own = (bits[:, :segment] > radius).all(axis=1) & (bits[:, segment:] >= radius).all(axis=1)
                at, distances = at[own], bits[own].sum(axis=1, dtype=np.int64)
                best = np.lexsort((at, distances))[:k]
                asked_at.append(np.full(len(best), i))
                found_at.append(at[best])
                found_distances.append(distances[best])
        found = theirs.take(pa.array(np.concatenate(found_at)))
        query = ours["query"].take(pa.array(np.concatenate(asked_at)))
        return pa.table({"query": query, "code": found["code"], "id": found["id"], "distance": np.concatenate(found_distances)})

    return search


def _by_region(df: DataFrame, code: str, width: int, leading: int) -> DataFrame:
    """``df`` once for every ``segment`` of its codes of ``width`` words, with the segment's ``region``."""

    def region(segment: int) -> Column:
        word, part = divmod(segment * BITS, WORD)
        shifted = F.shiftrightunsigned(F.col(code)[word], part + BITS - leading) if leading else F.lit(0)
        return shifted.bitwiseAND(F.lit((1 << leading) - 1)).cast("int")

    return df.select("*", F.posexplode(F.array(*map(region, range(width * WORD // BITS)))).alias("segment", "region"))


def _found_within(index: DataFrame, asked: DataFrame, radius: int, k: int, leading: int) -> DataFrame:
    """(query, code, id, distance): what the regions of ``index`` hold for ``asked`` with a segment ``radius`` bits away."""
    place, cell = ["segment", "region"], ["segment", "region", "part", "turn"]
    flips = F.filter(F.sequence(F.lit(0), F.lit((1 << leading) - 1)), lambda flip: F.bit_count(flip) <= radius)
    probes = asked.withColumn("flip", F.explode(flips)).withColumn("region", F.col("region").bitwiseXOR(F.col("flip"))).drop("flip")
    in_parts = lambda df, size, name: df.groupBy(place).agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    crowds = in_parts(index, REGION_CODES, "parts").join(in_parts(probes, REGION_QUERIES, "turns"), place)
    # Its size is bound: a segment has 65,536 regions at most.
    crowds = F.broadcast(materialize(crowds))
    dealt = lambda value, n: F.pmod(F.xxhash64(value), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    codes = index.join(crowds, place).select(*place, dealt("code", "parts").alias("part"), each("turns").alias("turn"), "code", "id")
    queries = probes.join(crowds, place).select(*place, each("parts").alias("part"), dealt("query", "turns").alias("turn"), "query")
    schema = T.StructType([T.StructField("query", T.ArrayType(T.LongType())), *index.select("code", "id").schema, T.StructField("distance", T.LongType())])
    return codes.groupBy(cell).cogroup(queries.groupBy(cell)).applyInArrow(_comparer(radius, k, leading), schema)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` rows of ``codes`` (id, code) nearest to each of ``queries`` (id, code).

    Distances are in bits; of equally near rows the smallest ids come first. A
    query that is itself among the codes finds itself. Null codes are neither
    found nor searched for. Rows with equal ids and codes count as one. A code is
    an array of 64-bit words or one such word; missing last words count as zero.
    """

    def worded(df: DataFrame) -> DataFrame:
        single = isinstance(df.schema["code"].dataType, T.LongType)
        return df.where("code is not null").select("id", (F.array("code") if single else F.col("code")).alias("code"))

    codes, queries = worded(codes), worded(queries)
    width = max(1, *(df.agg(F.max(F.size("code"))).first()[0] or 0 for df in (codes, queries)))
    word = lambda i: F.coalesce(F.get("code", F.lit(i)), F.lit(0).cast("long"))
    codes, queries = (df.withColumn("code", F.array(*map(word, range(width)))) for df in (codes, queries))

    # Of equal codes only the k smallest ids can be in a result, and the first stands for all in the search.
    by_code = Window.partitionBy("code").orderBy("id")
    classes = materialize(codes.distinct().withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k))
    distinct = classes.where("n = 1").select("code", "id")
    total = distinct.count()
    leading = min(BITS, (total // REGION_CODES).bit_length())
    index = materialize(_by_region(distinct, "code", width, leading))
    asked = materialize(queries.select(F.col("code").alias("query")).distinct())

    by_query = Window.partitionBy("query")
    settled, earlier = [], None
    for radius in range(BITS + 1 if total else 1):
        found = _found_within(index, _by_region(asked, "query", width, leading), radius, k, leading)
        if earlier is not None:
            found = found.unionByName(earlier)
        best = found.withColumn("n", F.row_number().over(by_query.orderBy("distance", "id"))).where(F.col("n") <= k).drop("n")
        covered = (F.max("distance").over(by_query) < width * WORD // BITS * (radius + 1)) | F.lit(total <= k)
        best = materialize(best.withColumn("settled", (F.count("*").over(by_query) == min(k, total)) & covered))
        settled.append(best.where("settled").drop("settled"))
        earlier = best.where("not settled").drop("settled")
        asked = materialize(asked.join(settled[-1].select("query").distinct(), "query", "left_anti"))
        if asked.isEmpty():
            break

    near = reduce(DataFrame.unionByName, settled).drop("id")
    ranked = near.join(classes.drop("n"), "code").withColumn("rank", F.row_number().over(by_query.orderBy("distance", "id"))).where(F.col("rank") <= k)
    asking = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    return asking.join(ranked, "query").select("query_id", "rank", "id", "distance")
