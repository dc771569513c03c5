"""Pack tokenised documents into sequences of equal length for training.

Documents longer than a sequence are split without loss. The pieces of a block
of documents are then packed best fit decreasing: longest first, each into the
fullest sequence that still has room for it. A segment tree over capacities
finds that sequence in O(log length). Blocks are formed where the documents
are, so token ids aren't shuffled and memory is bounded by the block.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LENGTH = 2048
PADDING = 0
# Tokens that are packed together.
BLOCK_TOKENS = 1 << 21

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space in which the search for words would go too deep.
LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")

_SCHEMA = "input_ids array<int>, position_ids array<int>, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<int>"


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text``; long white space is one word, but for its last character if anything follows."""
    ids, start = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += encoding.encode_ordinary(text[start : space.start()])
        ids += encoding._encode_single_piece(text[space.start() : end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


class Capacities:
    """The open sequences by the room that is left in them, from 1 to ``length`` tokens."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.present = [False] * (2 * self.size)  # a segment tree: is there a sequence in this range of capacities?
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _set(self, capacity: int, present: bool) -> None:
        node = self.size + capacity
        self.present[node] = present
        while node > 1:
            node //= 2
            present = self.present[2 * node] or self.present[2 * node + 1]
            if self.present[node] == present:
                break
            self.present[node] = present

    def add(self, capacity: int, sequence: int) -> None:
        if capacity:
            self.open[capacity].append(sequence)
            if len(self.open[capacity]) == 1:
                self._set(capacity, True)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) with the least capacity of ``needed`` or more."""
        node = self.size + needed
        if not self.present[node]:
            while node > 1 and (node % 2 or not self.present[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.present[2 * node] else 2 * node + 1
        capacity = node - self.size
        sequence = self.open[capacity].pop()
        if not self.open[capacity]:
            self._set(capacity, False)
        return capacity, sequence


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Sequences as lists of positions in ``sizes`` (each from 1 to ``length``)."""
    room, sequences = Capacities(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        capacity, at = room.take(sizes[i]) or (length, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
        room.add(capacity - sizes[i], at)
    return sequences


def _packed(docs: list[tuple[int | None, np.ndarray]], length: int) -> pa.RecordBatch:
    pieces = [(doc, start, ids[start : start + length]) for doc, ids in docs for start in range(0, len(ids), length)]
    sequences = best_fit_decreasing([len(p[2]) for p in pieces], length)
    matrix = np.full((len(sequences), length), PADDING, np.int32)
    positions = np.zeros((len(sequences), length), np.int32)
    ends, owners, offsets = [], [], []
    for row, members in enumerate(sequences):
        end = 0
        ends.append([0])
        for i in members:
            size = len(pieces[i][2])
            matrix[row, end : end + size] = pieces[i][2]
            positions[row, end : end + size] = np.arange(size)
            end += size
            ends[-1].append(end)
        owners.append([pieces[i][0] for i in members])
        offsets.append([pieces[i][1] for i in members])
    starts = pa.array(np.arange(len(sequences) + 1, dtype=np.int32) * length)
    rows = lambda m: pa.ListArray.from_arrays(starts, pa.array(m.ravel()))
    lists = [pa.array(ends, pa.list_(pa.int32())), pa.array(owners, pa.list_(pa.int64())), pa.array(offsets, pa.list_(pa.int32()))]
    return pa.RecordBatch.from_arrays([rows(matrix), rows(positions), *lists], [c.split()[0] for c in _SCHEMA.split(", ")])


def packed_bytes(sequences: DataFrame) -> DataFrame:
    """``sequences`` with input_ids, position_ids and cu_seqlens as binary columns of little-endian 32-bit integers.

    Training jobs map such columns into memory as they are; the rows of
    input_ids one after the other are the id matrix. Other columns stay.
    """
    packed = ("input_ids", "position_ids", "cu_seqlens")
    types = T.StructType([T.StructField(f.name, T.BinaryType() if f.name in packed else f.dataType) for f in sequences.schema])

    def as_bytes(lists: pa.ListArray) -> pa.Array:
        values, ends = lists.values.to_numpy().astype("<i4"), lists.offsets.to_numpy()
        return pa.array([values[start:end].tobytes() for start, end in zip(ends, ends[1:])], pa.binary())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            columns = [as_bytes(c) if name in packed else c for name, c in zip(part.schema.names, part.columns)]
            yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return sequences.mapInArrow(batches, types)


def pack(docs: DataFrame, ranks_file: str, length: int = LENGTH) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of ``length`` tokens.

    One row is one sequence: input_ids, padded at the end; position_ids, which
    start from 0 at each document; cu_seqlens, where its documents begin and
    end; doc_ids and doc_offsets, which document and which of its tokens each
    segment begins with. Null and empty texts have no tokens and aren't packed;
    repeated rows are packed each on their own, and other columns are left out.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # the vocabulary file, of fixed size

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        block, size = [], 0
        for part in parts:
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = np.array(encode(encoding, text or ""), np.int32)
                block.append((doc, ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield _packed(block, length)
                    block, size = [], 0
        if size:
            yield _packed(block, length)

    return docs.select("doc_id", "text").mapInArrow(batches, _SCHEMA)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
