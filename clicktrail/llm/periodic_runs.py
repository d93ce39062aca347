"""Stretches of text that repeat themselves, by seed and extension along diagonals.

Generated pages and broken exports often loop: the same words come back at a
fixed distance, the period. Such a run of words with smallest period q agrees
with itself shifted by q, on a diagonal of the text compared with itself.

Seeds are pairs of equal word k-grams. Every reported run has at least three
periods and 24 words, so it agrees with its shifted self over 16 words for
periods up to 16, and over k words for periods above k / 2 and up to k, with k
= 32, 64 and so on. For each k, a k-gram and its next occurrence in the
document are one seed: no k-gram of a run returns sooner than its period if k
is not below that, so pairs of distant occurrences need not be listed. A table
of the furthest word covered on each diagonal leaves out seeds that lie in a
run found before. The work grows with n log n, also for texts of one word
repeated.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.support import map_batches

SEED = 16
MIN_WORDS = 24
MIN_PERIODS = 3

SCHEMA = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

Run = tuple[int, int, int]  # first word, words, period


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring grams as one."""
    values = first * np.uint64(0x9E3779B97F4A7C15) + second
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _agreement(words: np.ndarray, one: int, other: int) -> int:
    """How many words from ``one`` on equal those from ``other`` on; ``other`` is further right."""
    length, done, block = len(words) - other, 0, 64
    while done < length:
        end = min(done + block, length)
        differs = words[one + done:one + end] != words[other + done:other + end]
        if differs.any():
            return done + int(differs.argmax())
        done, block = end, 2 * block
    return length


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs among ``words`` (equal numbers for equal words), by start, then period."""
    found: list[Run] = []
    grams, size = words.astype(np.uint64), 1
    while size < SEED and size < len(grams):
        grams, size = _joined(grams[:-size], grams[size:]), 2 * size
    places, shortest = np.arange(len(grams)), 1
    while len(words) >= max(MIN_WORDS, MIN_PERIODS * shortest):
        values = grams[places]
        order = np.argsort(values, kind="stable")
        same = values[order[1:]] == values[order[:-1]]
        if not same.any():
            break
        here, after = places[order[:-1][same]], places[order[1:][same]]
        near = (after - here >= shortest) & (after - here <= size)
        seeds = sorted(zip(here[near].tolist(), (after - here)[near].tolist()))
        covered: dict[int, int] = {}
        for start, period in seeds:  # the first seed of a run is the run's first word
            if start >= covered.get(period, 0):
                equal = _agreement(words, start, start + period)
                covered[period] = start + equal
                if equal + period >= max(MIN_WORDS, MIN_PERIODS * period):
                    found.append((start, equal + period, period))
        if len(grams) <= size:
            break
        repeated = np.zeros(len(grams), dtype=bool)
        repeated[here] = repeated[after] = True
        grams, shortest, size = _joined(grams[:-size], grams[size:]), size + 1, 2 * size
        places = np.flatnonzero(repeated[:len(grams)])
    return sorted(found, key=lambda run: (run[0], run[2]))


def describe_text(text: str | None) -> tuple[list[Run], bytes]:
    """The runs of a text, and its words without what repeats a run's first period."""
    words = (text or "").encode().split()
    number = defaultdict(count().__next__)
    runs = find_runs(np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words)))
    if runs:
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            depth[start + period] += 1
            depth[start + length] -= 1
        words = compress(words, (np.cumsum(depth[:-1]) == 0).tolist())
    return runs, b" ".join(words)


def detect_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs in every text of ``docs`` (``doc_id``, ``text``).

    A run is a stretch of words, divided by ASCII white space, with smallest
    period q and at least 24 words and three periods, which no neighbouring
    word extends. ``runs`` lists ``start`` (word number from 0), ``length`` and
    ``period`` of each, by start, then period. ``collapsed`` holds the words
    that no run repeats, joined by one space: of each run, the first period
    stays.

    A null or empty text has no runs and an empty ``collapsed``. There is one
    result for each row, repeated rows and null ids included; an empty table
    gives none. Other columns are not read.
    """
    def task(batches):
        for batch in batches:
            described = [describe_text(text) for text in batch.column(1).to_pylist()]
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found] for found, _ in described]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, _RUNS), pa.array([c for _, c in described], pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text")), task, SCHEMA)
