"""Token alignment against a plain loop over the tokenizer libraries' own output. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from balcao.llm import alignment
from balcao.llm.bpe import byte_alphabet, tokenizer_path

TEXTS = [
    None, "", " ", "\n", "a", "Hello, world", "naïve café — “quotes”", "tokenization  with   runs\n\n\tof space ", "<|endoftext|> and <s> are text", "</s><unk>",
    "▁ is spelled like a space", "日本語のテキスト", "🙂🙃", "\x00\x01", "ﬁ ligature", "é", "x" * 3000, " " * 5000, "12345 67,89 don't", "word " * 20_000,
]


def tokens(text):
    """Ids and bytes of both tokenisations, by the libraries alone."""
    exact = Tokenizer.from_file(tokenizer_path())
    exact.encode_special_tokens = True
    alphabet = byte_alphabet()
    pieces = sentencepiece.SentencePieceProcessor(model_file=alignment.piece_path())
    a = exact.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    spelled = lambda i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    return [(i, bytes(alphabet[c] for c in t)) for i, t in zip(a.ids, a.tokens)], [(i, spelled(i)) for i in b]


def expected(texts):
    rows, counts = [], Counter()
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        ends = lambda side: {int(e): k for k, e in enumerate(np.cumsum([len(t) for _, t in side]))}
        ends_a, ends_b = ends(a), ends(b)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(str(x) for x, _ in a[i:k]) + "|" + ",".join(str(x) for x, _ in b[j:m]))
            links.append((a[k - 1][0], b[m - 1][0]))
            i, j = k, m
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(na, nb, len(g), len(k), sum(counts[x] == best[x[1]] for x in k), sum(counts[x] for x in k), digest(g)) for na, nb, g, k in rows]


def test_like_a_plain_loop(spark):
    texts = [*TEXTS, TEXTS[5]]
    docs = spark.createDataFrame([(i, t, 7, "z") for i, t in enumerate(texts)], "doc_id long, text string, N_A int, pair string")
    got = alignment.score_links(docs, tokenizer_path(), alignment.piece_path())
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r) for r in got.orderBy("doc_id").select(columns).collect()] == expected(texts)
    assert set(got.columns) == {"doc_id", "pair", *columns}


def test_empty_table_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    score = lambda df: alignment.score_links(df, tokenizer_path(), alignment.piece_path()).collect()
    assert [r.count_sum for r in score(docs)] == [0, 0]
    assert score(docs.limit(0)) == []


@pytest.mark.parametrize("seed", range(20))
def test_gallop_finds_each_place(seed):
    rng = np.random.default_rng(seed)
    draw = lambda: np.unique(rng.integers(0, 1 + rng.integers(1, 5000), rng.integers(0, 900)))
    a, b = draw(), np.concatenate([draw(), 6000 + draw()])
    np.testing.assert_array_equal(alignment.gallop(a, b), np.searchsorted(b, a))
    i, j = alignment.common_ends(a, b)
    np.testing.assert_array_equal(a[i], np.intersect1d(a, b))
    np.testing.assert_array_equal(b[j], a[i])


def test_vocabulary_files_are_arguments():
    assert alignment.piece_path("/models") == os.path.join("/models", alignment.PIECE_FILE)
