"""Quality rules for documents: a threshold table compiled into one Spark projection.

Measures and verdict are one column expression of built-in functions, so rules
cost a single pass over the texts. Words are runs of characters other than
space and ASCII control white space.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 3  # words in a window that may repeat

#: Frequent words of English, German, French and Spanish; running text in them has many, tables and lists few.
STOP_WORDS = (
    "a an and are as at be by for from have in is it not of on or that the this to was with "
    "auf das dem den der die ein eine für im ist mit nicht sie und von zu "
    "avec dans des du est et il les ne pas pour que qui sur un une "
    "con del el la las lo los no para por se su y"
).split()


class Rule(NamedTuple):
    """Documents pass if the measure (a ratio of two counts) lies within the limits."""

    name: str
    part: str
    whole: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_length", "word_chars", "n_words", 3, 10),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("stop_words", "n_stop_words", "n_words", 0.05, None),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _count(array: Column) -> Column:
    return F.size(array).cast("bigint")


def _covered(starts: Column) -> Column:
    """Words in the union of the windows that begin at ``starts`` (sorted)."""
    steps = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)),
                       lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more, by 64-bit hashes of the windows."""
    def starts(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        pairs = _let(placed, lambda s: F.zip_with(
            s, F.slice(s, F.lit(2), F.size(s)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    counted = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint"))
                   .otherwise(_let(starts(h), _covered)))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("bigint")).otherwise(counted)


def _measures(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    of_lines = _let(lines, lambda x: F.struct(_count(x).alias("n_lines"),
                                              (_count(x) - _count(F.array_distinct(x))).alias("n_dup_lines")))
    of_words = _let(words, lambda w: F.struct(
        _count(w).alias("n_words"),
        _repeated_words(w).alias("n_repeat_words"),
        _count(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words")))
    return F.struct(
        of_words.alias("words"), of_lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[ \t-\r]+", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"))


def quality(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Measures and verdict of a text as one struct.

    Fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one),
    ``n_repeat_words`` (in a three-word window found twice or more),
    ``n_stop_words``, ``base_failed`` (under 50 words, or over half of them
    repeated), ``failed_rules`` and ``kept``. A null text counts as empty and
    is not kept.
    """
    def verdict(m: Column) -> Column:
        flat = {"word_chars": m["word_chars"], "n_symbols": m["n_symbols"],
                **{k: m["words"][k] for k in ("n_words", "n_repeat_words", "n_stop_words")},
                **{k: m["lines"][k] for k in ("n_lines", "n_dup_lines")}}
        base = (flat["n_words"] < 50) | (100 * flat["n_repeat_words"] > 50 * flat["n_words"])
        failed = []
        for rule in rules:
            part, whole = flat[rule.part], flat[rule.whole]
            low = part < rule.least * whole if rule.least is not None else F.lit(False)
            high = part > rule.most * whole if rule.most is not None else F.lit(False)
            failed.append(F.when(low | high, F.lit(rule.name)))
        broken = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
        kept = ~base & (F.size(broken) == 0)
        return F.struct(*[c.alias(k) for k, c in flat.items()], base.alias("base_failed"),
                        broken.alias("failed_rules"), kept.alias("kept"))

    return _let(_measures(F.coalesce(text, F.lit(""))), verdict)


def score_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and the fields of ``quality`` for every row of ``docs``; other columns are not read.

    Repeated rows give repeated results and a null ``doc_id`` is carried
    along; an empty table gives no rows.
    """
    return docs.select("doc_id", quality(F.col("text"), rules).alias("_quality")).select("doc_id", "_quality.*")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    return docs.where(quality(F.col("text"), rules)["kept"])
