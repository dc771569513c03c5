"""What each stage of the corpus pipeline keeps and changes. All texts, labels and addresses are made up for the tests."""

import random
import zlib

import pytest

import corpus_pipeline as pipeline
from balcao.llm import bpe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _toxicity string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t) if t is not None else None, "note") for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of labels, by which every fourth document is toxic, and of two benchmark items."""
    folder = tmp_path_factory.mktemp("tables")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("long", "which of the seven rivers runs north past the old mill and the red barn"), ("short", "only three words"), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def texts_of(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_toxic_documents_go_and_clean_ones_stay(spark, tables):
    rng = random.Random(1)
    texts = [(i, prose(rng, 40) + (" you grumbold " if i % 4 == 0 else " ") + prose(rng, 9)) for i in range(600)]
    docs = documents(spark, [*texts, (1000, None), (1001, "")])
    kept = pipeline.drop_toxic(spark, docs, tables)
    assert kept.columns == docs.columns and {r._toxicity for r in kept.collect()} == {"note"}
    left = set(texts_of(kept))
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert {1000, 1001} <= left
    assert sum((i in left) == (i % 4 == 0) for i in held) <= len(held) // 50


def test_one_of_each_group_of_near_copies_stays(spark, tables):
    rng = random.Random(2)
    base, others = prose(rng, 300), [prose(rng, 60) for _ in range(30)]
    docs = documents(spark, [(5, base), (3, base), (9, base.upper()), *((100 + i, t) for i, t in enumerate(others))])
    kept = pipeline.drop_near_duplicates(spark, docs, tables)
    assert kept.columns == docs.columns
    assert texts_of(kept) == {3: base, **{100 + i: t for i, t in enumerate(others)}}


def test_documents_with_benchmark_passages_go(spark, tables):
    rng = random.Random(3)
    texts = {
        1: prose(rng, 50) + " Which of the seven rivers, runs north past the old mill! " + prose(rng, 50),
        2: "which of the seven rivers runs north past the",
        3: "there are only three words here",
        4: "only three other words",
        5: None,
        6: "",
    }
    kept = pipeline.drop_contaminated(spark, documents(spark, texts.items()), tables)
    assert texts_of(kept) == {i: texts[i] for i in (2, 4, 5, 6)}


def test_personal_data_is_masked_and_lengths_follow(spark, tables):
    docs = documents(spark, [(1, "write to a@b.co or c at d dot com"), (2, "nothing"), (3, None)])
    rows = {r.doc_id: r for r in pipeline.mask_personal_data(spark, docs, tables).collect()}
    assert [rows[i].text for i in (1, 2, 3)] == ["write to [EMAIL] or [EMAIL]", "nothing", None]
    assert [rows[i].n_chars for i in (1, 2, 3)] == [27, 7, None]


def test_tokens_decode_to_the_texts(spark, tables):
    texts = {1: "Olá, mundo\n  two  spaces", 2: "", 3: None}
    tokens = pipeline.to_tokens(spark, documents(spark, texts.items()), tables)
    assert "text" not in tokens.columns
    assert texts_of(bpe.decode(tokens, bpe.tokenizer_path())) == {1: texts[1], 2: "", 3: ""}
