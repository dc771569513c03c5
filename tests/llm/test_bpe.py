"""BPE encoding and decoding against the tokenizers library, and its defined edge cases."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from balcao.llm import bpe


@pytest.fixture(scope="module")
def codec():
    with open(bpe.tokenizer_path(), encoding="utf-8") as f:
        return bpe.ByteBpe(f.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


def test_same_ids_and_text_as_the_library_on_random_strings(codec, library):
    rng = random.Random(1)
    pieces = [*"aé1 \n\t'<|.s", "<|endoftext|>", "  ", " 's", "'re", "the ", " thon", "　", "日", "½", "\x85"]
    for _ in range(3000):
        text = "".join(rng.choice([*pieces, chr(rng.randrange(0x20, 0xD7FF))]) for _ in range(rng.randrange(25)))
        ids = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, repr(text)
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_full_cache_keeps_encoding_right(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 3)
    text = "one two three four five. one six, seven one two eight"
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text).ids


def test_very_long_word(codec, library):
    word = "abcde" * 5000
    assert np.frombuffer(codec.encode(word), "<u4").tolist() == library.encode(word).ids


def test_columns_nulls_and_clashing_names(spark, codec):
    rows = [(1, "hello world", 5), (1, "hello world", 5), (None, None, None), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    encoded = bpe.encode(docs, bpe.tokenizer_path())
    got = sorted(encoded.select("doc_id", "n_tokens", bpe.token_array()).collect(), key=str)
    assert [(r[0], r[1]) for r in got] == [(1, 2), (1, 2), (3, 0), (None, 0)]
    assert got[0][2] == np.frombuffer(codec.encode("hello world"), "<u4").tolist()
    decoded = bpe.decode(encoded, bpe.tokenizer_path())
    assert sorted(r.text for r in decoded.collect()) == ["", "", "hello world", "hello world"]
    assert bpe.encode(docs.limit(0), bpe.tokenizer_path()).count() == 0
