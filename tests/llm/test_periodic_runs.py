"""Periodic runs against a search over all periods."""

import random

import numpy as np

from clicktrail.llm.periodic_runs import detect_runs, find_runs
from clicktrail.llm.queries import run_digests


def plain_runs(words):
    """Every maximal stretch of each period, unless a shorter period explains it."""
    n, found = len(words), []
    for period in range(1, n // 3 + 1):
        start = None
        for i in range(n - period + 1):
            equal = i + period < n and words[i] == words[i + period]
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                run = words[start:start + length]
                if length >= max(24, 3 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping(seed):
    """Made-up words, some of which loop with one or more periods."""
    draw = random.Random(seed)
    n, kinds = draw.randint(0, 300), draw.choice([1, 2, 3, 40])
    words = [draw.randrange(kinds) for _ in range(n)]
    for _ in range(draw.randint(0, 3) if n else 0):
        start = draw.randrange(n)
        period = 1 + draw.randrange((n - start) // 3 + 1)
        for i in range(start, draw.randint(start, n)):
            words[i] = words[start + (i - start) % period]
    return words


def test_equals_a_search_over_all_periods():
    texts = [looping(seed) for seed in range(1500)]
    assert sum(len(plain_runs(words)) for words in texts) > 500
    for words in texts:
        assert find_runs(np.array(words, dtype=np.int64)) == plain_runs(words)


def test_a_long_text_of_one_word_is_one_run():
    assert find_runs(np.zeros(300_000, dtype=np.int64)) == [(0, 300_000, 1)]


def test_collapsed_text_keeps_the_first_period(spark):
    looped = "start " + "one two\tthree\n" * 10 + "end"
    rows = [(1, looped, "x"), (1, looped, "x"), (None, looped, "x"), (2, None, "x"), (3, "", "x"), (4, " plain  text ", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = sorted((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed) for r in detect_runs(docs).collect())
    once = ([(1, 30, 3)], "start one two three end")
    assert found == [(0, *once), (1, *once), (1, *once), (2, [], ""), (3, [], ""), (4, [], "plain text")]
    assert detect_runs(docs.limit(0)).isEmpty()


def test_the_run_that_repeats_most_often_is_reported(spark):
    text = " ".join(["a b"] * 12 + ["c"] + ["d"] * 24 + ["e"] + ["f"] * 24)
    row = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 25, 24, 1, 24000)
    assert row[1][:6] == (2, 0, None, None, None, None) and row[1].runs_sha256 and row[1].collapsed_sha256
