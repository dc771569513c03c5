"""Near-duplicate documents by an exact join on the Jaccard similarity of their word shingles.

Documents link when they share at least ``percent`` per cent of the shingles
that either has. Such a pair lacks few of each other's shingles, so in any one
order of all shingles both must have one in common among their first few. With
the rarest first, these prefixes hardly meet by chance. The steps:

1. Documents with equal sets form one class; the steps below see classes.
2. A class in which too many shingles occur nowhere else can't have a partner.
   A quarter of the shingles, chosen by hash, already rules most classes out.
3. The others' shingles are counted and sorted, rarest first. Prefixes are
   joined on their shingles. Lengths, the positions of the shared shingle and
   the kinds of shingles that follow it bound the overlap of a pair; pairs that
   can't reach the limit are dropped.
4. What remains is verified on the whole sets, once per pair.

Large groups of similar texts don't cost all their pairs: of the documents with
the same prefix shingle, a first round joins all with a few hubs, those with the
fewest rarer shingles, as the text that others were made from has. A second
round joins all pairs that the first one's links leave in different components.
No link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from balcao.llm.batches import derive
from balcao.llm.components import merged_components
from balcao.llm.rolling import Hashes
from balcao.operators.joins import materialize

SHINGLE_WORDS = 4
PERCENT = 85

# A prefix shingle's documents that a task compares at once; longer lists are dealt out in blocks.
BLOCK = 2000
# Documents of a block that the first round joins with all others in it.
HUBS = 3
# Kinds into which hashes divide the shingles after a shared one, to bound how many more can be shared.
KINDS = 8
# Rows of 64 bits in the bitmap of documents that are read again.
BITMAP_ROWS = 1 << 18
# Pairs whose bounds a task computes at once.
_PAIRS = 1 << 18

_SPACES = bytes(0x20 if b in range(0x09, 0x0E) else b for b in range(256)).lower()
_POST = "struct<shingle:long, place:long, rest:binary>"


def shingle_hashes(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Ascending hashes of the distinct ``words``-word shingles of UTF-8 ``text``, A-Z in lower case.

    Fewer words are one shingle; a text without words has none.
    """
    data = np.frombuffer((text or b"").translate(_SPACES), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    each = Hashes(data)(edges[::2], edges[1::2])
    hashes = np.sort(Hashes(each).every(min(words, len(each))))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def _spare(percent: int) -> Column:
    """How many of its shingles a set may lack in another one that it links with."""
    return F.floor(F.col("n_shingles") * (100 - percent) / 100)


def _with_partners(classes: DataFrame, posts: DataFrame, percent: int) -> DataFrame:
    """Those ``classes`` that don't have too many shingles of their own among ``posts`` (set_hash, shingle)."""
    owners = posts.groupBy("shingle").agg(F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("other"))
    alone = owners.where("set_hash = other").groupBy("set_hash").agg(F.count("*").alias("alone"))
    return classes.join(alone, "set_hash", "left").where(F.coalesce("alone", F.lit(0)) <= _spare(percent)).drop("alone")


def _likely_among(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is in ``classes``, and few others, without a shuffle of their texts.

    A bitmap of fixed size goes to all tasks; the fuller it is, the more others pass.
    """
    slot = lambda: F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_ROWS))
    bit = "shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), 58) as int))"
    bitmap = classes.groupBy(slot().alias("slot")).agg(F.bit_or(F.expr(bit)).alias("bits"))
    hit = docs.select("doc_id", "text", slot().alias("slot")).join(F.broadcast(bitmap), "slot")
    return hit.where(F.col("bits").bitwiseAND(F.expr(bit)) != 0).select("doc_id", "text")


def _common_shingles(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """(set_hash, n_shingles, common): the shingles that other classes have, too, rarest first."""
    texts = _likely_among(docs, classes)

    def start():
        def whole(text: bytes | None) -> tuple:
            hashes = shingle_hashes(text, words)
            return _signed(xxh64_intdigest(hashes.tobytes())), len(hashes), hashes.view(np.int64)

        return whole

    whole = derive(texts, "text", "set_hash long, n_shingles long, shingles array<long>", start, binary=True)
    whole = materialize(whole.join(classes.select("set_hash"), "set_hash", "left_semi").select("set_hash", "n_shingles", "shingles"))
    posts = lambda sets: sets.select("set_hash", "n_shingles", F.explode("shingles").alias("shingle"))
    left = materialize(_with_partners(whole, posts(whole), percent))
    counts = posts(left).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # A document's own shingles are a bounded group, and equal sets that come twice add nothing to it.
    ranked = posts(left).join(counts, "shingle").groupBy("set_hash", "n_shingles").agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("ranked"))
    common = ranked.select("set_hash", "n_shingles", F.col("ranked.shingle").alias("common"))
    return materialize(common.where(F.col("n_shingles") - F.size("common") <= _spare(percent)))


def _prefixes(common: DataFrame, percent: int) -> DataFrame:
    """A row for each prefix shingle of each class, with its place in the order and what follows it by kind."""

    def posts(of: dict) -> tuple:
        n, shingles = of["n_shingles"], np.array(of["common"], np.int64)
        first = n - len(shingles)  # shingles that no other class has come before
        size = n * (100 - percent) // 100 + 1 - first
        kinds = (shingles.view(np.uint64) % np.uint64(KINDS)).astype(np.int64)
        after = np.bincount(kinds, minlength=KINDS).astype("<u4")
        found = []
        for i in range(size):
            after[kinds[i]] -= 1
            found.append({"shingle": int(shingles[i]), "place": first + i, "rest": after.tobytes()})
        return (found,)

    sets = common.select("set_hash", "n_shingles", F.struct("n_shingles", "common").alias("set"))
    return derive(sets, "set", f"posts array<{_POST}>", lambda: posts).select("set_hash", "n_shingles", F.inline("posts"))


def _candidates(parts: Iterator[pa.RecordBatch], hubs: bool, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) that share a prefix shingle and may share enough; rows come sorted by cell.

    With ``hubs`` the first rows of a cell meet all others, otherwise all rows
    those of other components.
    """
    names = ["cell", "component", "set_hash", "n_shingles", "place"]

    def bounded(i: np.ndarray, j: np.ndarray, v: dict) -> pa.RecordBatch:
        n, m = v["n_shingles"][i], v["n_shingles"][j]
        needed = -(-percent * (n + m) // (100 + percent))
        fits = (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & (v["set_hash"][i] != v["set_hash"][j])
        fits &= np.minimum(n - v["place"][i], m - v["place"][j]) >= needed
        i, j, needed = i[fits], j[fits], needed[fits]
        fits = 1 + np.minimum(v["rest"][i], v["rest"][j]).sum(axis=1) >= needed
        a, b = v["set_hash"][i[fits]], v["set_hash"][j[fits]]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def met(v: dict) -> Iterator[pa.RecordBatch]:
        rows = np.arange(len(v["cell"]))
        end = np.searchsorted(v["cell"], v["cell"], "right")
        if hubs:
            first = rows + 1
            end = np.where(rows < np.searchsorted(v["cell"], v["cell"]) + HUBS, end, first)
        else:
            new = np.flatnonzero((v["cell"][1:] != v["cell"][:-1]) | (v["component"][1:] != v["component"][:-1])) + 1
            first = np.append(new, len(rows))[np.searchsorted(new, rows, "right")]
        partners = np.maximum(end - first, 0)
        total = np.cumsum(partners)
        at = 0
        while at < len(rows):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + _PAIRS, "right")))
            i = np.repeat(rows[at:to], partners[at:to])
            j = np.arange(len(i)) - np.repeat(total[at:to] - partners[at:to] - done, partners[at:to]) + first[i]
            yield bounded(i, j, v)
            at = to

    held: dict | None = None
    for part in parts:
        new = {c: part.column(c).to_numpy() for c in names}
        new["rest"] = np.frombuffer(b"".join(part.column("rest").to_pylist()), "<u4").reshape(-1, KINDS)
        held = {c: np.concatenate([held[c], new[c]]) for c in new} if held else new
        if len(held["cell"]):
            whole = np.searchsorted(held["cell"], held["cell"][-1])  # the last cell may go on
            yield from met({c: x[:whole] for c, x in held.items()})
            held = {c: x[whole:] for c, x in held.items()}
    if held:
        yield from met(held)


def _links(posts: DataFrame, common: DataFrame, hubs: bool, percent: int) -> DataFrame:
    """Verified links (a, b) among the classes whose prefixes meet in ``posts``."""
    lists = posts.groupBy("shingle").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = lists.where("low < high").select("shingle", "blocks")
    dealt = posts.join(mixed, "shingle").withColumn("own", F.pmod(F.xxhash64("set_hash"), "blocks"))
    if hubs:
        placed = dealt.withColumn("cell", F.xxhash64("shingle", "own"))
    else:  # each row of a list of several blocks meets those of every block in a cell of their own
        cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        placed = cells.withColumn("cell", F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")))
    rows = placed.select("cell", "component", "set_hash", "n_shingles", "place", "rest").repartition("cell")
    rows = rows.sortWithinPartitions("cell", "place" if hubs else "component", "set_hash")
    pairs = rows.mapInArrow(lambda parts: _candidates(parts, hubs, percent), "a long, b long").distinct()
    side = lambda name: common.select(F.col("set_hash").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("common").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    return both.where(f"100 * shared >= {percent} * (n_a + n_b - shared)").select("a", "b")


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text; other columns are ignored).

    n_shingles is the number of distinct shingles, component_id the smallest
    doc_id that a chain of links reaches, the own one included. Null, empty and
    wordless texts have no shingles and link with nothing. Rows without a
    doc_id have a null component_id and link nothing. Repeated rows get equal
    results. Sets are told apart by a hash of 64 bits.
    """

    def start():
        def part(text: bytes | None) -> tuple:
            hashes = shingle_hashes(text, words)
            set_hash = _signed(xxh64_intdigest(hashes.tobytes())) if len(hashes) else None
            return len(hashes), set_hash, hashes[: np.searchsorted(hashes, np.uint64(1 << 62))].view(np.int64)

        return part

    docs = docs.select("doc_id", "text")
    sets = materialize(derive(docs, "text", "n_shingles long, set_hash long, quarter array<long>", start, binary=True).drop("text"))
    linkable = sets.where("set_hash is not null and doc_id is not null")
    classes = linkable.groupBy("set_hash").agg(F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("doc_id"))
    quarters = linkable.select("set_hash", F.explode("quarter").alias("shingle"))
    common = _common_shingles(docs, materialize(_with_partners(classes, quarters, percent)), words, percent)
    posts = materialize(_prefixes(common, percent))

    near_hubs = _links(posts.withColumn("component", F.col("set_hash")), common, True, percent)
    first = materialize(merged_components(near_hubs))
    placed = posts.join(first.withColumnRenamed("node", "set_hash"), "set_hash", "left").withColumn("component", F.coalesce("root", "set_hash"))
    across = _links(placed, common, False, percent)
    roots = merged_components(across.unionByName(first.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    rooted = classes.select("set_hash", F.col("doc_id").alias("first_id")).join(roots.withColumnRenamed("node", "set_hash"), "set_hash", "left").withColumn("root", F.coalesce("root", "set_hash"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("smallest"))
    named = rooted.join(smallest, "root").select("set_hash", "smallest")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return sets.join(named, "set_hash", "left").select("doc_id", "n_shingles", component.alias("component_id"))
