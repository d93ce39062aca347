"""Language identification by prediction by partial matching (PPM).

For each language, byte contexts of up to four bytes are counted on a bounded
sample of labelled documents. The frozen counts give every byte of a text a
code length: that of the longest known context that has seen the byte, plus
the escapes from longer contexts (escape method C). The language with the
shortest code for the whole text wins.

The code length of a byte depends on five bytes at most, so the contexts of
all languages are flattened into sorted tables with one column for each
language, and a text is scored by table lookups over all of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.support import map_batches

ORDER = 4
SAMPLE_ROWS = 400  # labelled documents for each language, on average
UNKNOWN = "und"
_START = b"\n" * ORDER
_BLOCK = 1 << 19

RESULT = "lang_pred string, score double"


class Level(NamedTuple):
    """Code lengths in bits at one context order, a column for each language."""

    grams: np.ndarray  # context and byte, sorted
    bits: np.ndarray
    contexts: np.ndarray  # sorted
    escapes: np.ndarray  # 0 where a language doesn't know the context


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """The last ``order + 1`` bytes at every position behind the start mark, as numbers."""
    value = np.zeros(len(data) - ORDER, dtype=np.uint64)
    for back in range(order, -1, -1):
        value = (value << np.uint64(8)) | data[ORDER - back:len(data) - back]
    return value


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(_START + text.lower().encode(), dtype=np.uint8)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = _bytes(text)
            for order in range(ORDER + 1):
                gram, n = np.unique(_grams(data, order), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), order, np.int32)),
                     pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "level", "gram", "n"])


def _place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted


class LanguageModel:
    """Frozen statistics of all languages."""

    def __init__(self, counts: pa.Table):
        self.languages = sorted(counts.column("lang").unique().to_pylist())
        code = np.searchsorted(self.languages, counts.column("lang").to_numpy(zero_copy_only=False).astype(str))
        order, gram, n = (counts.column(c).to_numpy() for c in ("level", "gram", "n"))
        self.levels: list[Level] = []
        for level in range(ORDER + 1):
            mine = order == level
            self.levels.append(self._level(level, code[mine], gram[mine].astype(np.uint64), n[mine]))

    def _level(self, order: int, code: np.ndarray, gram: np.ndarray, n: np.ndarray) -> Level:
        width = len(self.languages)
        grams, row = np.unique(gram, return_inverse=True)
        contexts, parent = np.unique(grams >> np.uint64(8), return_inverse=True)
        seen = np.zeros((len(grams), width))
        seen[row, code] = n
        total, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
        np.add.at(total, parent, seen)
        np.add.at(kinds, parent, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            bits = np.log2((total + kinds)[parent] / seen)
        shorter = self._bits(grams & np.uint64((1 << 8 * order) - 1), order - 1)
        return Level(grams, np.where(seen > 0, bits, escapes[parent] + shorter).astype(np.float32),
                     contexts, escapes.astype(np.float32))

    def _bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Code length of the last byte of each gram, a column for each language."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8, dtype=np.float32)
        level = self.levels[order]
        at, known = _place(level.grams, grams)
        bits = level.bits[at]
        if not known.all():
            rest = np.flatnonzero(~known)
            missing = grams[rest]
            place, there = _place(level.contexts, missing >> np.uint64(8))
            bits[rest] = (np.where(there[:, None], level.escapes[place], 0)
                          + self._bits(missing & np.uint64((1 << 8 * order) - 1), order - 1))
        return bits

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text in each language."""
        result = np.zeros((len(texts), len(self.languages)))
        for row, text in enumerate(texts):
            data = _bytes(text)
            for start in range(0, len(data) - ORDER, _BLOCK):
                grams = _grams(data[start:start + _BLOCK + ORDER], ORDER)
                result[row] += self._bits(grams, ORDER).sum(axis=0, dtype=np.float64)
        return result

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its share of the probability; undetermined without a letter."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if self.languages and lettered:
            bits = self.code_lengths([texts[i] for i in lettered])
            best = bits.argmin(axis=1)
            shares = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            for i, k, share in zip(lettered, best.tolist(), shares.tolist()):
                names[i], scores[i] = self.languages[k], share
        return names, scores


def _has_letter(text: str) -> Column:
    return F.rlike(text, F.lit(r"\p{L}"))


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have a text and a language.

    About ``sample_rows`` whole documents of each language are read, chosen by
    a hash of ``doc_id``; this bounds the model whatever the size of ``docs``.
    """
    labelled = docs.where(F.col("lang").isNotNull() & _has_letter("text")).select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], sample_rows / row["count"]).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    counts = map_batches(labelled.where(draw < share).select("lang", "text"), _count_contexts,
                         "lang string, level int, gram bigint, n bigint")
    return LanguageModel(counts.groupBy("lang", "level", "gram").agg(F.sum("n").alias("n")).toArrow())


def language_of(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text column of ``docs``.

    The whole text is scored. Null texts and texts without a letter give
    ``und`` and 0, and so does every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, scores = [], []
            for start in range(0, len(column), 256):
                found = shared.value.predict(column.slice(start, 256).to_pylist())
                names += found[0]
                scores += found[1]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that models are tested on; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row of ``docs``.

    The model learns from the labelled rows that are not held out. Repeated
    rows give repeated results; an empty table gives no rows.
    """
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), sample_rows)
    return (docs.select("doc_id", language_of(F.col("text"), model, docs).alias("_found"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "_found.*"))


def keep_identified(docs: DataFrame, least_score: float = 0.5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` whose language is clear, with all their columns.

    The model learns from the labelled rows that are not held out. Without any,
    as in an unlabelled crawl, no language can be told from another, and every
    text that has a letter is kept.
    """
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), sample_rows)
    if not model.languages:
        return docs.where(_has_letter("text"))
    return docs.where(language_of(F.col("text"), model, docs)["score"] >= least_score)
