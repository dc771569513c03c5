"""One function per query over the document tables: each takes (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm import alignment, bpe, code_search, decontamination, packing, pii, repeated_text, shingle_join, simhash, toxicity
from balcao.sources.tables import read_table

# A document with this toxicity or more is called toxic.
TOXIC = 0.7


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return token counts and SHA-256 digests of both."""
    path = bpe.tokenizer_path()
    encoded = bpe.encode(read_table(spark, sf_dir, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words inside benchmark passages and the items these come from."""
    found = decontamination.contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _written(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, counts of undisguised identifiers, a digest of their spans, and all spans with the disguised ones."""
    found = pii.personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(_written("plain_spans"), 256).alias("base_sha256"),
        _written(pii.all_spans()).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a classifier fitted on the labelled documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scorer = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score(docs, scorer, column="score")
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as training sequences of equal length."""
    return packing.pack(read_table(spark, sf_dir, "documents"), packing.ranks_path())


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings, by the bits of their signs, of every one whose id is divisible by 20."""
    codes = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), code_search.sign_code().alias("code"))
    return code_search.nearest_codes(codes, codes.where("id % 20 = 0"))


def repeated_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much of it is repeated anywhere else, and a digest of what remains."""
    kept = repeated_text.without_repeated(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest id among the documents it is linked to by similar sets of them."""
    return shingle_join.similar_documents(read_table(spark, sf_dir, "documents"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how the tokens of the byte-level and of the piece vocabulary line up."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = alignment.score_links(docs, bpe.tokenizer_path(), alignment.piece_path())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
