"""Removal of repeated passages against a version that compares all strings."""

import random
from collections import Counter

import pytest

from balcao.llm import repeated_text
from balcao.llm.repeated_text import LENGTH


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return out


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 1])
def test_like_comparing_all_strings(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randrange(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(n) for n in (25, 38, 40, 42, 80, 200)]
    texts = [None, "", "short", "a" * 700, "ab" * 400, prose(300)]
    for _ in range(60):
        parts = [rng.choice([prose(rng.randrange(1, 60)), rng.choice(passages), rng.choice(passages)[rng.randrange(80) :]]) for _ in range(4)]
        texts.append(rng.choice(["", " ", "x"]).join(parts))
    texts += [texts[8], texts[8], texts[9][:-1] + "!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeated_text.without_repeated(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(300)) + "once"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (None, "tiny", None)], "doc_id long, text string, row string")
    rows = sorted(((r.n_removed, r.n_spans) for r in repeated_text.without_repeated(docs).collect()))
    assert rows == [(0, 0), (304, 1), (304, 1)]
    assert repeated_text.without_repeated(docs.limit(0)).count() == 0
