"""Remove long passages that occur more than once in a corpus, exactly and byte by byte.

A passage counts as repeated if ``LENGTH`` bytes of it also start anywhere else.
Comparing every such string would shuffle the corpus many times over, so each
text is first reduced to anchors: of all runs of ``RUN`` bytes, the one with the
smallest hash in any window. Equal strings of ``LENGTH`` bytes share an anchor
at the same place, and only anchors that occur twice matter any further.

If all that surrounds an anchor, as far as a string around it may reach, also
occurs twice, it is repeated as a whole. Where the surroundings differ, at the
edges of a repeated passage, they are split into blocks of ``RUN`` bytes on both
sides of the anchor, and all suffixes of these block sequences are sorted.
Surroundings that share a string of ``LENGTH`` bytes also share ``SHARED`` blocks
in a row, so they stand next to each other in that order. Only those are
compared string by string, to find the byte where the passage begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.llm.batches import derive
from balcao.llm.rolling import Hashes, window_minima
from balcao.llm.suffix_order import suffix_order
from balcao.operators.joins import checked_broadcast, materialize

LENGTH = 200
RUN = 50

# Whole blocks, the anchor among them, in any string of LENGTH bytes around an anchor.
SHARED = LENGTH // RUN - 1

# Different surroundings of one anchor that a task compares; those of more common anchors are compared by a shuffle.
CROWD = 20_000

_PLACE = np.uint64(0x9E3779B97F4A7C15)


def anchors(text: bytes | None) -> tuple[list[int], list[int], list[int]]:
    """Positions, hashes, and hashes of the surroundings of the anchors of ``text``."""
    if not text or len(text) < LENGTH:
        return [], [], []
    hashes = Hashes(np.frombuffer(text, np.uint8))
    runs = hashes.every(RUN)
    at = window_minima(runs, LENGTH - RUN + 1)
    start, end = np.maximum(at - (LENGTH - RUN), 0), np.minimum(at + LENGTH, len(text))
    around = hashes(start, end) + (at - start).astype(np.uint64) * _PLACE
    return at.tolist(), runs[at].view(np.int64).tolist(), around.view(np.int64).tolist()


def strings_around(text: bytes, at: int) -> tuple[int, np.ndarray]:
    """Where the first string of ``LENGTH`` bytes around the anchor begins, and the hashes of all of them.

    The hashes also depend on the anchor's place in the string, so that one
    string is never compared with itself by way of two anchors.
    """
    first, last = max(at - (LENGTH - RUN), 0), min(at, len(text) - LENGTH)
    found = Hashes(np.frombuffer(text[first : last + LENGTH], np.uint8)).every(LENGTH)
    return first, found + (at - np.arange(first, last + 1)).astype(np.uint64) * _PLACE


def _whole_runs(parts: Iterator[pa.RecordBatch], column: str) -> Iterator[dict[str, np.ndarray]]:
    """Batches sorted by ``column`` as arrays, cut so that equal values stay together."""
    rest: list[pa.RecordBatch] = []
    arrays = lambda table: {c: table.column(c).to_numpy(zero_copy_only=False) for c in table.column_names}
    for part in parts:
        if part.num_rows == 0:
            continue
        values = part.column(column).to_numpy()
        if rest and values[-1] == rest[0].column(column)[-1].as_py():
            rest.append(part)
            continue
        whole = int(np.searchsorted(values, values[-1]))
        done = pa.Table.from_batches([*rest, part.slice(0, whole)])
        if done.num_rows:
            yield arrays(done)
        rest = [part.slice(whole)]
    if rest:
        yield arrays(pa.Table.from_batches(rest))


def _repeated_anchors(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the anchors of ``places`` (row, at, print, around) that occur twice or more into copies and kinds.

    copies (row, at) are those whose surroundings occur twice, too. kinds (print,
    row, at, crowded) has one anchor for each kind of surroundings, where there
    are several. Occurrences are counted before they are shuffled, so however
    common an anchor is, its rows never have to meet.
    """
    common = places.groupBy("print").agg(F.count("*").alias("times"), (F.min("around") != F.max("around")).alias("differ"))
    common, _ = checked_broadcast(common.where("times > 1").drop("times"))
    repeated = materialize(places.join(common, "print"))
    counted = repeated.where("differ").groupBy("print", "around").agg(F.count("*").alias("times"), F.min(F.struct("row", "at")).alias("one"))
    counted = materialize(counted)
    copied, _ = checked_broadcast(counted.where("times > 1").select("print", "around"))
    copies = repeated.where("not differ").unionByName(repeated.where("differ").join(copied, ["print", "around"], "left_semi"))
    crowds = counted.groupBy("print").agg((F.count("*") > CROWD).alias("crowded"))
    return copies.select("row", "at"), counted.join(crowds, "print").select("print", "one.row", "one.at", "crowded")


def sharing_blocks(around: Sequence[bytes], place: Sequence[int]) -> np.ndarray:
    """Which of the surroundings, with their anchors at ``place``, share ``SHARED`` blocks in a row with another."""
    # Blocks are numbered by content and position, so that they only match at the same distance from the anchor.
    numbers: dict[tuple[int, bytes], int] = {}
    shifts = range((1 - SHARED) * RUN, SHARED * RUN, RUN)
    blocks = [
        numbers.setdefault((shift, text[max(at + shift, 0) : max(at + shift + RUN, 0)]), len(numbers))
        for text, at in zip(around, place)
        for shift in shifts
    ]
    order = np.array(suffix_order(blocks))
    order = order[order % len(shifts) < SHARED]
    starts = np.array(blocks)[order[:, None] + np.arange(SHARED)]
    same = np.flatnonzero((starts[1:] == starts[:-1]).all(axis=1))
    return np.unique(order[np.concatenate([same, same + 1])] // len(shifts))


def _edges(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans around anchors whose surroundings differ; rows come sorted by anchor."""
    for rows in _whole_runs(parts, "print"):
        sharing = sharing_blocks(rows["around"], rows["place"])
        if not len(sharing):
            continue
        rows = {name: values[sharing] for name, values in rows.items()}
        strings = [strings_around(text, place)[1] for text, place in zip(rows["around"], rows["place"])]
        owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
        offset = np.concatenate([np.arange(len(s)) for s in strings])
        _, which, times = np.unique(np.concatenate(strings), return_inverse=True, return_counts=True)
        twice = times[which] > 1
        owner, offset = owner[twice], offset[twice]  # ascending
        at, first = np.unique(owner, return_index=True)
        last = np.searchsorted(owner, at, "right") - 1
        begin = rows["at"][at] - rows["place"][at]
        yield pa.RecordBatch.from_pydict(
            {"row": rows["row"][at], "start": (begin + offset[first]).astype(np.int32), "end": (begin + offset[last] + LENGTH).astype(np.int32)}
        )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(row, start, end): byte spans of ``docs`` (doc_id, text) that are repeated; they may overlap.

    row is xxhash64(doc_id, text), so rows that are the same in both share their
    spans, and are copies of each other.
    """
    texts = docs.select(_row_key(), "text")
    found = derive(texts, "text", "at array<int>, print array<long>, around array<long>", lambda: anchors, binary=True)
    copies, kinds = _repeated_anchors(materialize(found.select("row", F.inline(F.arrays_zip("at", "print", "around")))))

    before = F.greatest(F.col("at") - (LENGTH - RUN), F.lit(0))
    inner = copies.select("row", before.alias("start"), (F.col("at") + LENGTH).alias("end")).distinct()

    # One of each kind of surroundings is compared; they are cut out of the texts that have any.
    asked = materialize(kinds.groupBy("row").agg(F.collect_set(F.struct("print", "at", "crowded")).alias("asked")))
    some, _ = checked_broadcast(asked.select("row"))
    concerned = texts.join(some, "row", "left_semi").join(asked, "row")
    places = concerned.select("row", F.encode("text", "utf-8").alias("bytes"), F.inline("asked")).withColumn("place", F.col("at") - before)
    around = F.substring("bytes", before + 1, F.col("place") + LENGTH)
    cut = materialize(places.select("print", "row", "at", "crowded", "place", around.alias("around")))
    by_print = cut.where("not crowded").repartition("print").sortWithinPartitions("print")
    edges = by_print.mapInArrow(_edges, "row long, start int, end int")
    return inner.unionByName(edges).unionByName(_crowded_edges(cut.where("crowded")))


def _crowded_edges(cut: DataFrame) -> DataFrame:
    """As :func:`_edges`, with a row for every string, so that no anchor's rows need to be together."""
    hashed = lambda cell: (strings_around(cell["around"], cell["place"])[1].view(np.int64).tolist(),)
    cells = cut.select("row", (F.col("at") - F.col("place")).alias("begin"), F.struct("around", "place").alias("cell"))
    strings = derive(cells, "cell", "strings array<long>", lambda: hashed).select("row", "begin", F.posexplode("strings").alias("offset", "string"))
    common = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1")
    spans = strings.join(common, "string").groupBy("row", "begin").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    return spans.select("row", (F.col("begin") + F.col("first")).alias("start"), (F.col("begin") + F.col("last") + LENGTH).alias("end"))


def cut_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """``text`` without the bytes in ``spans`` (start, end), and how many stretches that removes."""
    kept, done, removed = [], 0, 0
    for start, end in sorted((s["start"], min(s["end"], len(text))) for s in spans):
        if start > done or not removed:
            kept.append(text[done:start])
            removed += 1
        done = max(done, end)
    return b"".join([*kept, text[done:]]), removed


def without_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs`` (doc_id, text).

    kept is the text's UTF-8 bytes without the repeated ones; as passages are
    cut by the byte, it may begin or end within a character. n_spans counts the
    removed stretches. Null texts count as empty. Of repeated passages no
    occurrence stays.
    """
    spans = repeated_spans(docs).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = materialize(spans)
    texts = docs.select("doc_id", _row_key(), "text")
    keys, small = checked_broadcast(spans.select("row"))
    if small:  # texts without repeats needn't be shuffled
        joined = texts.join(keys, "row", "left_semi").join(spans, "row")
        joined = joined.unionByName(texts.join(keys, "row", "left_anti"), allowMissingColumns=True)
    else:
        joined = texts.join(spans, "row", "left")

    def cut(cell: dict) -> tuple[bytes, int, int]:
        text = (cell["text"] or "").encode()
        return (*cut_spans(text, cell["spans"] or []), len(text))

    cells = joined.select("doc_id", F.struct("text", "spans").alias("cell"))
    made = derive(cells, "cell", "kept binary, n_spans long, n_bytes long", lambda: cut)
    return made.select("doc_id", "kept", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans")
