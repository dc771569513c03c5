"""The shingle join against comparing all pairs. All texts are made up for the tests."""

import random

import pytest

from balcao.llm import shingle_join

COLUMNS = "doc_id long, text string, Set_Hash string, component long, _source string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], COLUMNS)


def shingles(text):
    words = (text or "").encode().lower().split()
    n = min(4, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def expected(rows, percent=85):
    sets = [shingles(t) if i is not None else set() for i, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return sorted(((doc, len(shingles(t)), smallest.get(find(i)) if doc is not None else None) for i, (doc, t) in enumerate(rows)), key=str)


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = rng.choice("abcdefgh") * 3
    return " ".join(words)


@pytest.mark.parametrize("block", [shingle_join.BLOCK, 3])
def test_like_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 6)))
    passage = " ".join(word() for _ in range(40))
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One"), (904, "one"), (905, "one two"), (906, "a b c d"), (907, "A b c d"), (None, passage), (None, None)]
    for size in (12, 60, 61, 200):
        base = [word() for _ in range(size)]
        rows += [(len(rows), edited(rng, base, rng.randrange(0, 1 + size // 25))) for _ in range(25)]
        rows += [(len(rows), passage + " " + edited(rng, base, 2)[:60]) for _ in range(10)]
    rows += [(len(rows), " ".join(word() for _ in range(30))) for _ in range(20)]
    rows += [rows[12], (rows[13][0], passage), (2000, "a b " * 3000), (2001, "b a " * 3000), (2002, "x" * 200_000)]
    got = shingle_join.similar_documents(documents(spark, rows))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    want = expected(rows)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert len({c for _, _, c in want}) < len(want) - 60


def test_limit_is_exact(spark):
    # 20 shared shingles of 23 are over 85 %, 17 of 20 are just 85 %, 16 of 19 are under it.
    rows, n = [], 0
    for own, other in ((20, 3), (17, 3), (16, 3)):
        shared = [f"s{n}w{i}" for i in range(own + 3)]
        rows += [(n, " ".join(shared)), (n + 1, " ".join([*shared, *(f"t{n}w{i}" for i in range(other))]))]
        n += 2
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(documents(spark, rows)).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5}


def test_empty_table(spark):
    assert shingle_join.similar_documents(documents(spark, [(1, "a")]).limit(0)).count() == 0
