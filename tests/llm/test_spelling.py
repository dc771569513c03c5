"""Spelling variants against comparing all pairs of words. All words are made up for the tests."""

import random
from collections import Counter

import pytest

from balcao.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def expected(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    form, near = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if one_edit(w, o)]
        near[w] = len(others)
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, near[w], counts.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("block", [spelling.BLOCK, 3])
def test_like_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(6)
    words = []
    for _ in range(12):
        base = "".join(rng.choice("abé") for _ in range(rng.randrange(7, 13)))
        words += [base] * 300
        for _ in range(25):
            at, how = rng.randrange(len(base) + 1), rng.randrange(3)
            variant = base[:at] + rng.choice(["", "a", "c", "é"]) + base[at + (how > 0) :]
            words += [variant] * rng.choice([1, 2, 2, 3, 25, 30])
    words += ["chained"] * 2 + ["chainee"] * 20 + ["chaineez"] * 200
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "xaaaaaaa", "short"] * 2 + [None, ""] + ["once-only"]
    table = spark.createDataFrame([(w, 1, "k") for w in words], "word string, n int, `key` string")
    got = spelling.variants(table)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = expected(words)
    assert sorted(map(tuple, got.collect())) == want
    assert any(form and root != form for _, form, root, *_ in want)  # some chain has two steps


def test_ties_take_the_first_word(spark):
    words = ["abcdefg"] * 2 + ["abcdefh"] * 20 + ["abcdefé"] * 20
    got = {r.word: (r.form, r.n_near) for r in spelling.variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {"abcdefg": ("abcdefh", 2), "abcdefh": (None, 2), "abcdefé": (None, 2)}


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Über-MÜDE l'Été × 3x"), (None, "A"), (2, None), (3, ""), (4, "z" * 100_000)], "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in spelling.words(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, "Über"), (1, "mÜde"), (1, "l"), (1, "Été"), (1, "×"), (1, "x"), (None, "a"), (4, "z" * 100_000)], key=str)


def test_empty_table(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
