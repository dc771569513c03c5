"""Find benchmark passages in documents by winnowing.

Words are hashed in runs of ``RUN`` (k-grams), and of every ``window`` of them
in a row the smallest hash is kept. Two texts that share ``WINDOW_WORDS`` words
in a row therefore share a kept hash there. Fingerprints that documents and
benchmark items have in common are extended word by word in both directions,
and count if the shared passage is long enough. Items of fewer words than a
window must occur whole; for their lengths every run of words is kept.

Only fingerprints that may be the benchmark's leave the scan of the documents:
a bitmap of fixed size, whatever the benchmark's, sorts out the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.llm.batches import derive
from balcao.llm.rolling import Hashes, mixed, window_minima
from balcao.operators.joins import materialize

WINDOW_WORDS = 10
RUN = 5

# The bitmap has 2**BITMAP_BITS bits (2 MB).
BITMAP_BITS = 24

# Bytes outside words become spaces: all but digits, letters and characters beyond ASCII.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_PRINT = "struct<run:int, print:long, at:int, before:array<string>, after:array<string>>"


class Words:
    """The words of a text in UTF-8: where they start and end, and their hashes."""

    def __init__(self, text: bytes | None):
        self.text = (text or b"").translate(_WORD_BYTES)
        inside = np.zeros(len(self.text) + 2, bool)
        inside[1:-1] = np.frombuffer(self.text, np.uint8) != 0x20
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]

    def __len__(self) -> int:
        return len(self.start)

    def between(self, first: int, last: int) -> list[str]:
        """The words at positions first to last - 1, as far as there are any."""
        first, last = max(first, 0), min(last, len(self))
        return [w.decode() for w in self.text[self.start[first] : self.end[last - 1]].split()] if first < last else []

    def fingerprints(self, window: int, run: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the kept runs of ``run`` words, one at least in any ``window`` words."""
        if len(self) < window:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        grams = Hashes(Hashes(np.frombuffer(self.text, np.uint8))(self.start, self.end)).every(run)
        at = window_minima(grams, window - run + 1)
        return at, grams[at]


def _prints(words: Words, windows: list[int], bitmap: np.ndarray | None = None) -> list[tuple]:
    """Fingerprints for each window length, with the words that a shared window around them may cover."""
    found = []
    for window in windows:
        run = min(RUN, window) if window == WINDOW_WORDS else window
        at, prints = words.fingerprints(window, run)
        if bitmap is not None and len(at):
            bits = prints >> np.uint64(64 - BITMAP_BITS)
            hit = bitmap[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
            at, prints = at[hit == 1], prints[hit == 1]
        for i, h in zip(at.tolist(), prints.view(np.int64).tolist()):
            found.append((window, h, i, [*reversed(words.between(i - window + run, i))], words.between(i, i + window)))
    return found


def _bitmap(prints: DataFrame) -> np.ndarray:
    """The upper bits of all ``print`` values as a bitmap, a row at most for each 64 of its bits."""
    bits = F.shiftrightunsigned("print", 64 - BITMAP_BITS)
    longs = prints.select(F.shiftright(bits, 6).alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - BITMAP_BITS}) & 63 as int))").alias("bit"))
    filled = longs.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), "<i8")
    bitmap[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint8)


def _agreeing(a: str, b: str) -> Column:
    """How many words two lists of them share from their starts on."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the passages of ``benchmark`` (item_id, text) in it.

    Returns doc_id, text_hash (xxhash64 of the text), n_words, n_hit (words
    inside such a passage) and items (the ids of the items, each once, in order
    as strings). Null and wordless texts have no hits. Passages of items
    without an id are hits, too, but can't be listed. Repeated rows get equal
    results.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").dropDuplicates()
    items = derive(items, "text", "n_words int", lambda: lambda t: (len(Words(t)),), binary=True).where("n_words > 0")
    items = items.withColumn("span", F.least("n_words", F.lit(WINDOW_WORDS)))
    windows = sorted(r.span for r in items.select("span").distinct().collect())  # at most WINDOW_WORDS lengths
    own = derive(items, "text", f"prints array<{_PRINT}>", lambda: lambda t: (_prints(w := Words(t), [min(len(w), WINDOW_WORDS)]),), binary=True)
    own = materialize(own.select("item_id", F.inline("prints")).drop("at"))
    # Items that share a passage share a row, so a document's hit isn't repeated for each of them.
    passages = own.groupBy("run", "print", "before", "after").agg(F.collect_set("item_id").alias("item_ids"))
    bitmap = spark.sparkContext.broadcast(_bitmap(own))

    def scan(text: bytes | None) -> tuple:
        words = Words(text)
        return len(words), _prints(words, windows, bitmap.value)

    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    scanned = derive(source, "text", f"n_words long, prints array<{_PRINT}>", lambda: scan, binary=True)
    scanned = materialize(scanned.drop("text"))

    hits = scanned.where(F.size("prints") > 0).select("doc_id", "text_hash", F.inline("prints"))
    theirs = passages.select("run", "print", F.col("before").alias("item_before"), F.col("after").alias("item_after"), "item_ids")
    met = hits.join(theirs, ["run", "print"]).select(
        "doc_id", "text_hash", "run", "at", "item_ids", _agreeing("before", "item_before").alias("left"), _agreeing("after", "item_after").alias("right")
    )
    shared = materialize(met.where("right > 0 and left + right >= run"))
    key = ["doc_id", "text_hash"]
    covered = shared.select(*key, F.explode(F.sequence(F.col("at") - F.col("left"), F.col("at") + F.col("right") - 1)).alias("word")).distinct()
    listed = shared.select(*key, F.explode("item_ids").alias("item")).distinct()
    counts = covered.groupBy(*key).agg(F.count("*").alias("n_hit"))
    named = listed.groupBy(*key).agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    found = counts.join(named, [counts[k].eqNullSafe(named[k]) for k in key], "left").select(*(counts[k] for k in key), "n_hit", "items")
    rows = scanned.drop("prints").alias("rows").join(found.alias("found"), [F.col(f"rows.{k}").eqNullSafe(F.col(f"found.{k}")) for k in key], "left")
    return rows.select(
        *(F.col(f"rows.{k}").alias(k) for k in key),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``."""
    found = contamination(docs, benchmark).where("n_hit > 0").select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")
