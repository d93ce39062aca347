"""Spelling variants: words one edit apart, found by chunks that the edit leaves whole.

Two words are near if one inserted, deleted or replaced character turns one
into the other. A word is cut into two disjoint chunks, its halves; one edit
leaves at least one of them whole. In the near word this chunk stands at the
same place, or one place further if that word is longer by one. A word
therefore contributes its two chunks, and, towards words as long as itself or
shorter by one, its own grams at those places. Words with an equal chunk and
gram meet in a join and are verified.

Common chunks, such as frequent endings, would bring very many words together.
There the open half is cut in two again: the edit lies in one part, and the
other part joins the key. This goes on until few words share a key or a single
character is open, when the alphabet bounds the group. No pair is lost.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.support import map_batches, materialise

CROWDED = 64  # words that may share a key before it is refined
_HELD_WORDS = 100_000

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` for words of ``min_length`` characters that occur ``min_count`` times in all texts.

    Words are runs of the letters a to z and those from À to ÿ; only A to Z are
    lower-cased. Each task counts its share before anything is shuffled.
    """
    def task(batches):
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(_RUN.findall((text or "").translate(_LOWER)))
            if len(counts) > _HELD_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    def rows(counts: Counter[str]) -> pa.RecordBatch:
        kept = [(word, n) for word, n in counts.items() if len(word) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                          names=["word", "n"])

    counted = map_batches(docs.select("text"), task, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _parts(low: Column, middle: Column, high: Column) -> Column:
    """The two ranges in which the edit may lie, for a range cut at ``middle``."""
    return F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high")))


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows (``word``, ``n``, ``longer``, ``ranges``), one for each range, keyed by all that lies outside it.

    Ranges are counted in the shorter word; in one that is ``longer`` by a
    character, what follows the range stands one place further.
    """
    ranged = rows.select("word", "n", "longer", F.inline("ranges"))
    outside = F.xxhash64("low", "high", F.length("word") - F.col("longer"), F.left("word", F.col("low")),
                         F.substr("word", F.col("high") + F.col("longer") + 1))
    return ranged.withColumn("key", outside)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once, as ``a``, ``n_a``, ``b`` and ``n_b``, from distinct ``word``s with their ``n``."""
    own, zero = F.length("word"), F.lit(0)
    frames = words.withColumn("longer", F.explode(F.array(zero, F.lit(1))))
    length = own - F.col("longer")
    rows = _keyed(frames.withColumn("ranges", _parts(zero, F.floor(length / 2).cast("int"), length)))
    pairs = None
    while True:
        shared = rows.groupBy("key").agg(F.count("*").alias("members"), F.min("longer").alias("least"))
        met = materialise(rows.join(shared.where("members > 1 and least = 0").drop("least"), "key"), "chunks")
        refined = (F.col("members") > CROWDED) & (F.col("high") - F.col("low") > 1)
        settled = met.where(~refined)
        a = settled.where("longer = 0").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
        b = settled.select("key", "longer", F.col("word").alias("b"), F.col("n").alias("n_b"))
        found = a.join(b, "key").where(((F.col("longer") == 1) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
        found = found.select("a", "n_a", "b", "n_b")
        pairs = pairs.unionByName(found) if pairs else found
        crowded = met.where(refined)
        if crowded.isEmpty():
            return pairs.distinct()
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        rows = _keyed(crowded.select("word", "n", "longer", _parts(F.col("low"), middle, F.col("high")).alias("ranges")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached over ``form``s, for words that have one.

    Every step doubles the distance covered. A form is at least twice as
    frequent as its word, so paths are short and never closed.
    """
    roots = materialise(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialise(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The usual spelling of every word in the texts of ``docs`` (``text``).

    Words are those of ``count_words``. Returns for each ``word``: ``form``, the
    most frequent word near it (ties: the first in code-point order) if that
    is at least twice as frequent, else null; ``root``, where following forms
    ends, the word itself without a form; its number of occurrences ``n``; the
    number of near words ``n_near``; and the form's occurrences ``form_n``.
    Null and empty texts have no words; repeated rows count as often as they
    occur; a table without words gives no rows. Other columns are not read.
    """
    words = materialise(count_words(docs, min_length, min_count), "words")
    both = near_words(words).select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= 2 * F.col("n")
    near = materialise(near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                                   F.when(usual, -F.col("best.rank")).alias("form_n")), "near")
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
