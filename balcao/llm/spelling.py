"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

One edit leaves one half of a word whole and moves it by one place at most. So
the shorter word of a pair (either, if they are equally long) contributes two
disjoint chunks, its halves; the longer one contributes the grams of the same
lengths at every place to which an edit can move them. Where chunk and gram
agree, the words' other parts must be one edit apart. They then also have their
first or their last character in common, which is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.operators.joins import materialize

MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variant.
RATIO = 10

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words with the same gram that a chunk meets at once; longer lists are dealt out in blocks.
BLOCK = 2000


def words(docs: DataFrame) -> DataFrame:
    """(doc_id, word): a row for each run of letters in ``docs`` (doc_id, text), A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", _UPPER, _LOWER))


def _part(shorter: Column, half: int, shift: Column, gram: Column, rest: Column) -> Column:
    """A chunk or gram with what it must share to meet another, and the other part of its word."""
    key = F.struct(shorter.alias("length"), F.lit(half).alias("half"), shift.alias("shift"), gram.alias("gram"))
    return F.struct(key.alias("key"), rest.alias("rest"), F.ascii(rest).alias("first"), F.ascii(F.right(rest, F.lit(1))).alias("last"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs (a, n_a, b, n_b) of the distinct words of ``vocabulary`` (word, n) that are one edit apart, each pair once.

    Words need four characters at least, for halves of more than one.
    """
    length, word, zero, one = F.length("word"), F.col("word"), F.lit(0), F.lit(1)
    part = lambda start, size: F.substring(word, start + 1, size)
    chunks, grams = [], []
    for grown in (zero, one):  # by how many characters the other word is longer
        cut = F.floor(length / 2).cast("int")
        halves = part(zero, cut), part(cut, length)
        chunks += [_part(length, 1, grown, *halves), _part(length, 2, grown, *halves[::-1])]
        # The first half stays in place if the edit comes after it; the second moves by one if a character comes in before it.
        cut = F.floor((length - grown) / 2).cast("int")
        grams += [_part(length - grown, 1, grown, part(zero, cut), part(cut, length)), _part(length - grown, 2, grown, part(cut + grown, length), part(zero, cut + grown))]
    side = lambda name, parts: vocabulary.select(F.col("word").alias(name), F.col("n").alias(f"n_{name}"), F.inline(F.array(*parts))).withColumnsRenamed(
        {c: f"{c}_{name}" for c in ("rest", "first", "last")}
    )
    shorter, longer = side("a", chunks), side("b", grams)
    lists = longer.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    met = shorter.join(lists, "key").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    dealt = longer.join(lists, "key").withColumn("block", F.pmod(F.xxhash64("b"), "blocks")).drop("blocks")
    in_order = (F.col("key.shift") == 1) | (F.col("a") < F.col("b"))
    pairs = met.join(dealt, ["key", "block"]).where("first_a = first_b or last_a = last_b").where(in_order & (F.levenshtein("rest_a", "rest_b", 1) == 1))
    return pairs.select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the end of each word's chain of forms.

    Every round doubles the steps taken. As counts grow at each step by
    ``RATIO`` or more, chains are short.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each frequent word in ``occurrences`` (word; a row for each time it occurs).

    Words have ``min_length`` characters and ``min_count`` occurrences (n) or
    more. n_near counts the words one edit away. The form is the most frequent
    of them (of equals the first in code-point order) if it occurs ``ratio``
    times as often as the word, else null; root is where the forms' forms lead,
    the word itself if it has none. Null words are skipped; other columns are ignored.
    """
    if min_length < 4:
        raise ValueError("min_length must be 4 or more")
    counted = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counted.where(F.col("n") >= min_count))
    pairs = materialize(near_words(vocabulary))
    side = lambda word, n, near, near_n: pairs.select(F.col(word).alias("word"), F.struct((-F.col(near_n)).alias("order"), F.col(near).alias("near")).alias("other"))
    both = side("a", "n_a", "b", "n_b").unionByName(side("b", "n_b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    joined = vocabulary.join(best, "word", "left").withColumn("has_form", -F.col("best.order") >= ratio * F.col("n"))
    found = materialize(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("has_form"), F.col("best.near")).alias("form"), F.when(F.col("has_form"), -F.col("best.order")).alias("form_n")
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
