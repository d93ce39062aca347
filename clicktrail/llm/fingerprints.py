"""Order MinHash fingerprints of documents, which follow edit distance rather than shared words.

A document is the sequence of its three-word strings, equal ones numbered in
text order. String and number are hashed together. The hash range is cut into
equal parts; from each part the two strings of lowest hash are taken, put back
into text order and hashed as a pair. Moved text thus changes the
fingerprint although the words stay the same. One ranking serves all parts, so
a text is hashed once. Everything is a column expression of built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 3
PART_BITS = 6  # 64 parts
PLACE_BITS = 30  # more places than the longest possible text has words
_PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _with_place(hashed: Column, place: Column) -> Column:
    """Both in one number that sorts by hash, then place."""
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("bigint"))


def _occurrences(strings: Column) -> Column:
    """For each of the sorted strings with places, how many equal ones come before it in the text."""
    def string(i: Column) -> Column:
        return F.shiftright(F.get(strings, i), PLACE_BITS)

    firsts = F.filter(F.sequence(F.lit(0), F.size(strings) - 1), lambda i: (i == 0) | (string(i) != string(F.greatest(i - 1, F.lit(0)))))
    return _let(firsts, lambda starts: F.flatten(F.transform(
        starts, lambda start, j: F.sequence(F.lit(0), F.coalesce(F.get(starts, j + 1), F.size(strings)) - start - 1))))


def _ranked(words: Column) -> Column:
    """Hash (of string and occurrence number) and place of every string of words in one number, sorted."""
    placed = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0))),
        lambda i: _with_place(F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]), i)))
    return _let(placed, lambda strings: _let(_occurrences(strings), lambda numbers: F.sort_array(F.transform(
        strings, lambda x, i: _with_place(F.xxhash64(F.shiftright(x, PLACE_BITS), F.get(numbers, i)), x.bitwiseAND(F.lit(_PLACE)))))))


def _part(ranked: Column) -> Column:
    return F.shiftrightunsigned(ranked, 64 - PART_BITS)


def _pairs(ranked: Column) -> Column:
    """For each part of the hash range that holds a string, a hash of its two lowest in text order."""
    def pair(low: Column, i: Column) -> Column:
        high = F.get(ranked, i + 1)
        place = F.lit(_PLACE)
        one, other = F.shiftright(low, PLACE_BITS), F.shiftright(high, PLACE_BITS)
        both = (F.when(high.isNull() | (_part(high) != _part(low)), F.xxhash64(one))
                .when(low.bitwiseAND(place) < high.bitwiseAND(place), F.xxhash64(one, other))
                .otherwise(F.xxhash64(other, one)))
        first = (i == 0) | (_part(F.get(ranked, F.greatest(i - 1, F.lit(0)))) != _part(low))
        return F.when(first, F.shiftleft(_part(low), 32).bitwiseOR(both.bitwiseAND(F.lit(0xFFFFFFFF))))

    return F.array_compact(F.transform(ranked, pair))


def order_minhash(text: Column) -> Column:
    """Fingerprint of a text as an array of up to 64 numbers, empty for null and for texts without a word."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    pairs = _let(F.split(trimmed, r"[ \t-\r]+"), lambda words: _let(_ranked(words), _pairs))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(pairs)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, ten digits for each part that holds a string."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of parts, among those that hold a string in either text, with equal pairs; 1 for two empty texts."""
    parts = F.size(F.array_union(*[F.transform(x, lambda v: F.shiftright(v, 32)) for x in (one, other)]))
    return F.when(parts == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / parts)


def _numbers(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``, by a search in two steps of about sqrt(len(cuts))."""
    step = math.isqrt(len(cuts)) + 1

    def fine(passed: Column) -> Column:
        before = (F.greatest(passed, F.lit(1)) - 1) * step
        return before + F.size(F.filter(F.slice(_numbers(cuts), before + 1, F.lit(step)), lambda cut: cut <= value))

    return _let(F.size(F.filter(_numbers(cuts[::step]), lambda cut: cut <= value)), fine)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add the values of ``columns`` in the next row by ``doc_id`` as ``next_...``; the first row follows the last.

    Rows are dealt out by ranges of ``doc_id``, and the first row of each range
    also goes to the range before it, so no order over the whole table is
    needed. Null ids come first; rows with equal ids are ordered by text.
    """
    session = docs.sparkSession
    rows = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1 << 63)))
    ranges = 8 * int(session.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    least, cuts = rows.agg(F.min("_id"), F.percentile_approx("_id", F.array(*map(F.lit, shares)), F.lit(20 * ranges))).first()
    cuts = sorted({c for c in cuts or [] if c > least})
    own = _range_of(F.col("_id"), cuts)
    places = F.array_compact(F.array(
        F.struct(F.col("_range").alias("range"), F.lit(0).alias("copy")),
        F.when(F.get(_numbers(cuts), F.col("_range") - 1) == F.col("_id"), F.struct((F.col("_range") - 1).alias("range"), F.lit(1).alias("copy"))),
        F.when(F.col("_id") == F.lit(least).cast("bigint"), F.struct(F.lit(len(cuts)).alias("range"), F.lit(2).alias("copy")))))
    dealt = rows.withColumn("_range", own).select("*", F.inline(places)).drop("_range")
    order = Window.partitionBy("range").orderBy("copy", "_id", F.xxhash64("text"))
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("copy = 0").drop("_id", "range", "copy"))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` (``doc_id``, ``text``) and of an edited form of its text.

    The edited text has its last half replaced by as much of the start of the
    next document, by ascending ``doc_id``. Returns ``doc_id``, ``text``,
    ``edited``, both fingerprints, and their likeness to each other
    (``near_edited``) and to the next document (``near_next``). Null texts
    count as empty, repeated rows follow each other, an empty table gives no
    rows, and other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    placed = with_next(rows.withColumn("fingerprint", order_minhash(F.col("text"))), ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = placed.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                                  F.substring("next_text", F.lit(1), half)))
    return edited.withColumn("edited_fingerprint", order_minhash(F.col("edited"))).select(
        "doc_id", "text", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
