"""Byte-level BPE encoding and decoding with a public vocabulary file.

A word is encoded by merging neighbouring symbols, best-ranked pair first. The
candidates wait in a priority queue; the symbols form a doubly linked list, so
a merge costs O(log n) however long the word is. Entries whose symbols have
changed since they were queued are skipped when they come up.

Token ids travel as binary columns of little-endian unsigned 32-bit integers,
the layout that training jobs read, four bytes an id.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from balcao.llm.batches import derive

TOKENIZER_FILE = "byte_bpe_50k.json"

# Encoded words in each generation of a worker's cache.
CACHED_WORDS = 100_000
# Longer words are rarely seen twice and aren't cached.
CACHED_LENGTH = 64


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_symbols(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge neighbours whose pair has a rank, the lowest and then the leftmost first.

    ``merged`` holds the symbol that replaces the pair of each rank. A queue
    entry is one integer, rank before position, which the heap compares fast.
    """
    n = len(symbols)
    symbols, rank_of = list(symbols), ranks.get
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    current = [rank_of(pair, -1) for pair in zip(symbols, symbols[1:])]  # rank of the pair that begins here
    current.append(-1)
    queue = [rank << 32 | i for i, rank in enumerate(current) if rank >= 0]
    heapify(queue)
    while queue:
        entry = heappop(queue)
        i, rank = entry & 0xFFFFFFFF, entry >> 32
        if current[i] != rank:
            continue  # stale: one of the two has been merged meanwhile
        j = after[i]
        after[i] = k = after[j]
        current[j] = current[i] = -1
        symbols[i] = symbol = merged[rank]
        if k < n:
            before[k] = i
            if (new := rank_of((symbol, symbols[k]), -1)) >= 0:
                current[i] = new
                heappush(queue, new << 32 | i)
        if (h := before[i]) >= 0:
            current[h] = new = rank_of((symbols[h], symbol), -1)
            if new >= 0:
                heappush(queue, new << 32 | h)
    out, i = [], 0
    while i < n:
        out.append(symbols[i])
        i = after[i]
    return out


class _Cache(dict):
    """Encoded words by their text; a missing one is encoded when it is asked for.

    A full cache becomes the older generation, from which words in use come back.
    """

    def __init__(self, encode):
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.encode(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.older = self.copy()
                self.clear()
            self[word] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one tokenizer definition (the text of its JSON file)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.symbol = [vocab[c] for c in sorted(alphabet, key=alphabet.get)]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = 1 + max([*vocab.values(), *self.added.values()])
        self.vocabulary = [b""] * size
        for token, i in vocab.items():
            self.vocabulary[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        for token, i in self.added.items():
            self.vocabulary[i] = token.encode()
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.specials = re.compile(f"({'|'.join(longest_first)})") if longest_first else None
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.words = _Cache(self._word)
        self.spaced = _Cache(self._spaced)  # by the text after the space that begins it

    def _word(self, word: str) -> bytes:
        symbols = [self.symbol[b] for b in word.encode()]
        return array("I", merge_symbols(symbols, self.ranks, self.merged)).tobytes()

    def _split(self, text: str) -> list[str]:
        if _COMMON.fullmatch(text):
            return _WORD.findall(text)
        # Letters and digits as the tokenizer library's edition of Unicode knows them.
        return [text[start:end] for _, (start, end) in self.split(text)]

    def _spaced(self, part: str) -> bytes:
        first, *rest = self._split(" " + part)
        start = self.spaced[first[1:]] if rest and len(first) > 1 else self._word(first)
        return start + b"".join(map(self.words.__getitem__, rest))

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self._split(text)))

    def _plain(self, text: str) -> bytes:
        # A single space between two other characters always begins a word, so
        # the parts between such spaces can be encoded, and cached, on their own.
        first, *rest = text.split(" ")
        if not rest or _DOUBLE_SPACE.search(text):
            return self._pieces(text)
        return self._pieces(first) + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, packed; strings of added tokens in it become those tokens."""
        if self.specials is None or not self.specials.search(text):
            return self._plain(text)
        return b"".join(
            np.array([self.added[part]], dtype="<u4").tobytes() if i % 2 else self._plain(part)
            for i, part in enumerate(self.specials.split(text))
        )

    def decode(self, ids: bytes) -> str:
        """Concatenate the vocabulary's byte strings; bytes that form no character become U+FFFD."""
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


# The byte-level split into words, and the characters that every edition of Unicode puts in the same classes.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_COMMON = re.compile("[\x00-\u052f]*")
_DOUBLE_SPACE = re.compile(r"\s\s")
_LOADED: dict[str, ByteBpe] = {}


def _codec(definition: str) -> ByteBpe:
    """One codec for all tasks of a worker process, which keeps its cache of words warm."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = ByteBpe(definition)
    return _LOADED[definition]


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with its column ``text`` encoded into the binary column ``ids``, and ``n_tokens``.

    A null or empty text has no tokens. Other columns stay as they are; columns
    that are already called ``ids`` or ``n_tokens`` are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # the vocabulary file, of fixed size

    def start():
        codec = _codec(definition.value)
        return lambda value: (codec.encode(value or ""),)

    encoded = derive(docs, text, f"`{ids}` binary", start)
    return encoded.withColumn("n_tokens", (F.octet_length(ids) / 4).cast("long"))


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``docs`` with its packed ids decoded into the column ``text``; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        codec = _codec(definition.value)
        return lambda value: (codec.decode(value or b""),)

    return derive(docs, ids, f"`{text}` string", start)


def token_array(ids: str = "token_ids"):
    """The packed ids as an array<bigint> column."""
    packed = F.hex(ids)
    at = lambda i: F.substring(packed, i * 8 + 1, F.lit(8))
    swap = lambda h: F.concat(*(F.substring(h, i, 2) for i in (7, 5, 3, 1)))
    count = (F.octet_length(ids) / 4).cast("int")
    return F.when(count == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.conv(swap(at(i)), 16, 10).cast("bigint"))
    )
