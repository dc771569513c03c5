"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits that differ in at most three bits share at least five
of their eight bytes, each in its place. An inverted index on single positional
bytes would put 1/256 of all fingerprints in each list, so the lists are those
of three positional bytes from one half of the fingerprint: five shared bytes
always include three in one half. For every pair that meets in a list the
shared positional bytes are tallied; pairs with fewer than five are dropped,
the others verified bit by bit.

Equal fingerprints count once, and from each list only the links that connect
its components go on, so large groups of copies cost neither pairs nor rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from balcao.llm.batches import derive
from balcao.llm.components import connected_components, merge_labels
from balcao.operators.joins import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Fingerprints of one index list that a task compares with each other at once; longer lists are dealt out in blocks.
BLOCK = 1000


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the ``words``-word shingles of UTF-8 ``text``, A-Z in lower case; 0 without words.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(bits * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint`` (its 64 bits as a signed long); a null text has no words."""
    return derive(docs, text, "fingerprint long", lambda: lambda t: (fingerprint(t, words),), binary=True)


def _index_keys(max_bits: int) -> list:
    """Columns of list keys such that fingerprints within ``max_bits`` share one: positional bytes of one half."""
    from_half = {0: 4, 1: 4, 2: 3, 3: 3, 4: 2, 5: 2, 6: 1, 7: 1}[max_bits]  # ceil of half the bytes they share
    sets = [s for half in (range(4), range(4, 8)) for s in combinations(half, from_half)]
    masks = [sum(0xFF << 8 * i for i in s) for s in sets]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return [F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)]


def _links_in_lists(parts: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between fingerprints of one list; rows come sorted by list, and a list may span batches."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        labels = np.arange(len(prints))
        positional = prints.view(np.uint8).reshape(-1, 8)
        at = np.arange(len(prints))
        step = 0
        while len(at):
            step += 1
            at = at[at + step < len(prints)]
            at = at[keys[at] == keys[at + step]]
            for start in range(0, len(at), 1 << 18):
                i = at[start : start + (1 << 18)]
                tally = (positional[i] == positional[i + step]).sum(axis=1)
                i = i[tally >= 8 - max_bits]
                i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
                labels = merge_labels(labels, i, i + step)
        joined = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_pydict({"a": prints[joined].view(np.int64), "b": prints[labels[joined]].view(np.int64)})

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for part in parts:
        keys = np.concatenate([keys, part.column("cell").to_numpy()])
        prints = np.concatenate([prints, part.column("fingerprint").to_numpy().view(np.uint64)])
        if len(keys):
            whole = np.searchsorted(keys, keys[-1])  # the last list may go on
            yield linked(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    yield linked(keys, prints)


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``max_bits`` bits.

    Not every such pair gets a row, but any two are connected by the rows.
    """
    posts = prints.select("fingerprint", F.explode(F.array(*_index_keys(max_bits))).alias("key"))
    sizes = posts.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = posts.join(sizes.drop("n"), "key").withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
    # Each fingerprint of a list of several blocks meets those of every block in a cell of their own.
    cells = dealt.select("fingerprint", "key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cell = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    placed = cells.select(cell, "fingerprint").repartition("cell").sortWithinPartitions("cell")
    return placed.mapInArrow(lambda parts: _links_in_lists(parts, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id among the documents that a chain of
    links reaches; null ids don't count, and it is null if there are no others.
    Texts without words share the fingerprint zero and are linked like any other.
    """
    source = docs.select("doc_id", text)
    prints = materialize(fingerprints(source, words, text).select("doc_id", "fingerprint"))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(similar_fingerprints(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of every group of near duplicates: that with the smallest doc_id.

    Of rows that repeat this doc_id one stays, whichever. Documents without an
    id all stay, as nothing tells them apart.
    """
    groups = near_duplicates(docs, words, max_bits)
    kept = materialize(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("times")))
    chosen = lambda which: docs.join(kept.where(which).select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    once, repeated = chosen("times = 1"), chosen("times > 1").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null"))
