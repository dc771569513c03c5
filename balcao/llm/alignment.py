"""Align the tokens of two tokenizers over the same texts.

Both tokenisations of a text are lists of byte offsets at which tokens end. The
offsets in both lists cut the tokens into groups that cover the same bytes.
They are found by galloping: from where the longer list is expected to have an
offset of the shorter one, steps double until they pass it, and a binary search
ends in between. The distances between common offsets, counted in tokens of
either list, are the ranges of tokens that overlap.

Two tokens that end together are a link. One of them is then a suffix of the
other, so the vocabularies alone bound how many pairs of ids can ever link, and
a table of the corpus-wide counts of all pairs has a fixed size.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from balcao.llm.batches import SLICE, derive
from balcao.llm.bpe import byte_alphabet
from balcao.llm.packing import WORDS
from balcao.operators.joins import materialize

PIECE_FILE = "piece_bpe_32k.model"

# Texts that the rank-based encoder splits as the tokenizer definition does, in every edition of Unicode.
_COMMON = re.compile("[\x00-ԯ]*")
# Its splitting pattern recurses on longer runs of white space.
_LONG_SPACE = re.compile(r"\s{1000}")


def piece_path(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def gallop(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each value of ``shorter`` how many of ``longer`` are smaller; both ascend without repeats.

    All searches go side by side: each starts where an even spread would put
    its value, doubles its steps until the value is enclosed, then halves them.
    """
    n = len(longer)
    if not len(shorter) or not n:
        return np.zeros(len(shorter), np.int64)
    low = np.arange(len(shorter)) * n // len(shorter)
    high = low.copy()  # the answer is in low..high once longer[low - 1] < value <= longer[high]
    step, open_ = 1, np.flatnonzero(longer[low] >= shorter)
    while len(open_):  # downwards, while the value before is not smaller
        open_ = open_[low[open_] > 0]
        open_ = open_[longer[low[open_] - 1] >= shorter[open_]]
        high[open_] = low[open_] - 1
        low[open_] = np.maximum(low[open_] - step, 0)
        step *= 2
    step, open_ = 1, np.flatnonzero(longer[high] < shorter)
    while len(open_):  # upwards, while the value here is smaller
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, n)
        open_ = open_[high[open_] < n]
        open_ = open_[longer[high[open_]] < shorter[open_]]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        smaller = longer[middle] < shorter[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
        open_ = open_[low[open_] < high[open_]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the offsets that both hold."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    at = gallop(a, b)
    found = np.flatnonzero(at < len(b))
    found = found[b[at[found]] == a[found]]
    return found, at[found]


class Vocabulary:
    """The byte strings of one tokenizer's ids, and their ids as decimal text."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)
        self.start = np.cumsum(self.size) - self.size
        width = len(str(len(tokens)))
        text = np.array([str(i).ljust(width) for i in range(len(tokens))], f"S{width}")
        self.digits = text.view(np.uint8).reshape(-1, width)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the tokens' bytes, joined, are ``text``."""
        return int(self.size[ids].sum()) == len(text) and b"".join(map(self.tokens.__getitem__, ids.tolist())) == text


class TokenizerPair:
    """Encoders for a byte-level vocabulary (A, the text of its JSON file) and a piece vocabulary (B, the model file)."""

    def __init__(self, definition: str, model: bytes):
        self.exact = Tokenizer.from_str(definition)
        self.exact.encode_special_tokens = True  # their strings in a text are ordinary text
        special = {i for i, t in self.exact.get_added_tokens_decoder().items() if t.special}
        alphabet = byte_alphabet()
        spelled = {i: bytes(map(alphabet.__getitem__, t)) for t, i in self.exact.get_vocab().items() if i not in special}
        self.fast = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks={t: i for i, t in spelled.items()}, special_tokens={})
        self.a = Vocabulary([spelled.get(i, b"") for i in range(1 + max(spelled))])
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b = Vocabulary([self._piece(i) for i in range(self.pieces.get_piece_size())])

    def _piece(self, i: int) -> bytes:
        if self.pieces.is_control(i) or self.pieces.is_unknown(i):
            return b""
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by A of ``text`` after a space, and by B, which puts a space before it; none unless both spell the text."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return none
        spaced = " " + text
        if _COMMON.fullmatch(text) and not _LONG_SPACE.search(text):
            a = self.fast.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64)
        else:
            a = np.array(self.exact.encode(spaced, add_special_tokens=False).ids, np.int64)
        b = np.array(self.pieces.encode(text), np.int64)
        whole = spaced.encode()
        return (a, b) if self.a.spells(a, whole) and self.b.spells(b, whole) else none

    def pairs(self) -> np.ndarray:
        """Every pair of ids of which one's bytes end with the other's, as a * (size of B) + b, ascending."""
        found = []
        sides = (self.a.tokens, self.b.tokens)
        for which, (tokens, others) in enumerate((sides, sides[::-1])):
            ids: dict[bytes, list[int]] = {}
            for i, token in enumerate(others):
                if token:
                    ids.setdefault(token, []).append(i)
            for i, token in enumerate(tokens):
                for at in range(len(token)):
                    found += [(i, j) if which == 0 else (j, i) for j in ids.get(token[at:], ())]
        a, b = np.array(found, np.int64).T
        return np.unique(a * len(self.b.tokens) + b)


def groups_text(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, pair: TokenizerPair) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``: ids in order, A's and B's tokens of a group ending at ``cut_a`` and ``cut_b``."""
    width = max(pair.a.digits.shape[1], pair.b.digits.shape[1])
    out = np.full((len(a) + len(b), width + 1), 0x20, np.uint8)
    # A's tokens of a group stand after all tokens of the groups before it, B's after A's.
    before_b = np.concatenate([[0], cut_b + 1])
    upto_a = np.append(cut_a + 1, len(a))
    at_a = np.arange(len(a)) + before_b[np.repeat(np.arange(len(cut_a)), np.diff(cut_a, prepend=-1))]
    at_b = np.arange(len(b)) + upto_a[np.repeat(np.arange(len(cut_b)), np.diff(cut_b, prepend=-1))]
    out[at_a, : pair.a.digits.shape[1]] = pair.a.digits[a]
    out[at_b, : pair.b.digits.shape[1]] = pair.b.digits[b]
    out[:, width] = ord(",")
    out[at_a[cut_a], width] = ord("|")
    out[at_b[cut_b], width] = ord(";")
    flat = out.ravel()
    return flat[flat != 0x20][:-1].tobytes()


_LOADED: dict[int, tuple[TokenizerPair, np.ndarray]] = {}


def _loaded(definition: str, model: bytes) -> tuple[TokenizerPair, np.ndarray]:
    """One pair of encoders, and its linkable ids, for all tasks of a worker process."""
    key = hash((definition, model))
    if key not in _LOADED:
        _LOADED.clear()
        pair = TokenizerPair(definition, model)
        _LOADED[key] = pair, pair.pairs()
    return _LOADED[key]


def align(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of each text's tokens under both vocabularies in place of the text.

    New columns: n_a, n_b (tokens), n_groups, groups_sha256 (of the groups as
    text, see ``groups_text``; empty without tokens) and links: for each group
    the last token of both sides, as packed 32-bit positions in the table of
    linkable ids. Texts that are null or empty, or that either vocabulary can't
    spell, have no tokens. Other columns stay; those with a new column's name are replaced.
    """
    spark = docs.sparkSession.sparkContext
    files = spark.broadcast(_files(byte_file, piece_file))

    def start():
        pair, linkable = _loaded(*files.value)

        def aligned(value: str | None) -> tuple:
            a, b = pair.encode(value)
            if not len(a):
                return 0, 0, 0, "", b""
            cut_a, cut_b = common_ends(np.cumsum(pair.a.size[a]), np.cumsum(pair.b.size[b]))
            links = np.searchsorted(linkable, a[cut_a] * len(pair.b.tokens) + b[cut_b])
            return len(a), len(b), len(cut_a), hashlib.sha256(groups_text(a, b, cut_a, cut_b, pair)).hexdigest(), links.astype("<u4").tobytes()

        return aligned

    found = derive(docs, text, "n_a long, n_b long, n_groups long, groups_sha256 string, links binary", start)
    return found.drop(text)


def _files(byte_file: str, piece_file: str) -> tuple[str, bytes]:
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return a.read(), b.read()


def _counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each linkable pair of ids occurs in a task's links."""
    total = np.zeros(0, np.int64)
    for part in parts:
        for at in range(0, part.num_rows, SLICE):
            found = np.bincount(np.frombuffer(b"".join(part.column(0).slice(at, SLICE).to_pylist()), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])


def link_counts(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(a_id, b_id, n): how many links of ``aligned`` (see ``align``) hold each pair of ids."""
    pair, linkable = _loaded(*_files(byte_file, piece_file))
    ids = aligned.sparkSession.createDataFrame(pa.table({"pair": np.arange(len(linkable)), "a_id": linkable // len(pair.b.tokens), "b_id": linkable % len(pair.b.tokens)}))
    counts = aligned.select("links").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counts.join(ids, "pair").select("pair", "a_id", "b_id", "n")


def score_links(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``align`` with the corpus-wide counts of each document's links in place of the links.

    n_links is their number; count_sum adds up how often each link's pair of
    ids is linked in all documents; n_best counts the links whose pair is the
    most frequent one of its B id, ties included.
    """
    aligned = materialize(align(docs, byte_file, piece_file))
    counts = link_counts(aligned, byte_file, piece_file).toPandas()  # no more rows than linkable pairs, whatever the corpus
    times = np.zeros(int(counts["pair"].max()) + 1 if len(counts) else 0, np.int64)
    times[counts["pair"]] = counts["n"]
    best = np.zeros(len(times), bool)
    best[counts["pair"]] = counts["n"] == counts.groupby("b_id")["n"].transform("max")
    table = docs.sparkSession.sparkContext.broadcast((times, best))

    def start():
        times, best = table.value

        def scored(links: bytes) -> tuple:
            at = np.frombuffer(links, "<u4")
            return len(at), int(best[at].sum()), int(times[at].sum())

        return scored

    return derive(aligned, "links", "n_links long, n_best long, count_sum long", start).drop("links")
