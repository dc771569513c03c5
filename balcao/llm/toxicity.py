"""Toxicity scores from a linear classifier over character n-grams.

The classifier is a logistic regression on the n-grams a text contains. Each
n-gram's feature isn't 1 but its naive Bayes log-count ratio: the logarithm of
how much more often it occurs in toxic than in clean documents. Frequent
n-grams that say nothing thus weigh next to nothing, however long the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm.batches import derive
from balcao.operators.joins import materialize

# Lengths of the n-grams, in characters.
ORDERS = (4, 5, 6)
# Labelled rows that the classifier is fitted on at most (about; they are drawn at random).
TRAINING_ROWS = 12_000
# N-grams in fewer training documents than this say too little; of the others, the most telling are kept.
LEAST_DOCUMENTS = 4
FEATURES = 20_000

_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_FILTER_BITS = np.uint64(44)  # the upper 20 bits of a hash pick its place in the filter


def ngrams(text: str | None, orders: tuple[int, ...] = ORDERS) -> np.ndarray:
    """64-bit hashes of the character n-grams of ``text`` in lower case, as int64, with repeats."""
    words = f" {' '.join((text or '').lower().split())} "
    codes = np.frombuffer(words.encode("utf-32-le"), np.uint32).astype(np.uint64)
    found, h = [], codes
    for n in range(2, max(orders) + 1):
        h = h[:-1] * _STEP + codes[n - 1 :]
        if n in orders:
            found.append((h + np.uint64(n)) * _SPREAD)
        if len(h) < 2:
            break
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


class Scorer:
    """The fitted classifier: n-gram hashes in ascending order, their weights and the intercept."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray, intercept: float):
        self.grams, self.weights, self.intercept = grams, weights, intercept
        self.filter = np.zeros(1 << 20, bool)
        self.filter[grams.view(np.uint64) >> _FILTER_BITS] = True

    def features(self, text: str | None) -> np.ndarray:
        """Positions of the known n-grams that ``text`` contains, each once."""
        grams = ngrams(text)
        grams = grams[self.filter[grams.view(np.uint64) >> _FILTER_BITS]]
        at = np.minimum(np.searchsorted(self.grams, grams), max(len(self.grams) - 1, 0))
        return np.unique(at[self.grams[at] == grams]) if len(self.grams) else at[:0]

    def score(self, text: str | None) -> float:
        """Probability, from 0 to 1, that ``text`` is toxic."""
        margin = self.intercept + self.weights[self.features(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _document_counts(labelled: DataFrame) -> DataFrame:
    """For each n-gram, the toxic and clean documents that contain it."""

    def counted(texts: list[str | None], labels: list[int]) -> pa.RecordBatch:
        each = [np.unique(ngrams(t)) for t in texts]
        toxic = np.repeat(np.array(labels, np.int64), [len(g) for g in each])
        grams, at = np.unique(np.concatenate(each), return_inverse=True)
        hits = np.bincount(at, toxic, len(grams)).astype(np.int64)
        return pa.RecordBatch.from_pydict({"gram": grams, "toxic": hits, "clean": np.bincount(at, minlength=len(grams)) - hits})

    def batches(parts):
        texts, labels, size = [], [], 0
        for part in parts:
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                texts.append(text)
                labels.append(label)
                size += len(text or "")
                if size > 2_000_000:  # characters counted at once
                    yield counted(texts, labels)
                    texts, labels, size = [], [], 0
        if texts:
            yield counted(texts, labels)

    partial = labelled.mapInArrow(batches, "gram long, toxic long, clean long")
    return partial.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", rows: int = TRAINING_ROWS) -> Scorer:
    """Fit the classifier on rows of ``labelled`` (``label`` 1 toxic, 0 clean; others are left out).

    About ``rows`` rows are drawn at random if there are more. Without rows of
    both kinds every text gets the share of toxic rows (0.5 without any) as its
    score.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    labelled = materialize(labelled)
    total = labelled.count()
    sample = labelled.sample(min(1.0, rows / max(total, 1)), seed=17) if total > rows else labelled
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 0.5) / (toxic + clean + 1)
        return Scorer(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))

    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    telling = (
        _document_counts(sample)
        .where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS)
        .select("gram", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("clean"))).alias("weight"))
        .orderBy(F.desc("weight"), "gram")
        .limit(FEATURES)
    )
    telling = materialize(telling).toPandas().sort_values("gram")
    ratios = telling["ratio"].to_numpy()
    known = Scorer(telling["gram"].to_numpy(), ratios, 0.0)
    size = max(len(ratios), 1)
    vector = F.udf(lambda at: Vectors.sparse(size, at, [float(ratios[i]) for i in at]), VectorUDT())
    found = derive(sample, "text", "known array<int>", lambda: lambda t: (known.features(t).tolist(),))
    model = LogisticRegression(regParam=0.001, maxIter=50, standardization=False).fit(
        found.select(vector("known").alias("features"), F.col("label").cast("double")).persist()
    )
    return Scorer(known.grams, model.coefficients.toArray()[: len(ratios)] * ratios, float(model.intercept))


def score(docs: DataFrame, scorer: Scorer, text: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of ``text``, 0 to 1, in ``column``; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)  # at most FEATURES weights
    return derive(docs, text, f"`{column}` double", lambda: lambda t: (shared.value.score(t),))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: the CRC-32 of its id leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Fit on the documents that ``labels`` (doc_id, toxic) covers and that aren't held out.

    The sample is drawn from the labels, so only its texts are gathered.
    """
    covered = labels.where(~held_out()).where("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
    total = covered.count()
    drawn = materialize(covered.sample(min(1.0, TRAINING_ROWS / max(total, 1)), seed=17))
    return fit(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), rows=2 * TRAINING_ROWS)
