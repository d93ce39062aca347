"""Fingerprints against a plain Order MinHash, and neighbours against a sorted list."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from clicktrail.llm import fingerprints as fp


def chained(*parts):
    """Hash of a row of values, each hashed with the hash before it as its seed."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64(part, seed=seed % 2**64).intdigest()
    return seed


def number(value, size=8):
    return (value % 2 ** (8 * size)).to_bytes(size, "little")


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def plain_fingerprint(text):
    words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
    if not words:
        return set()
    seen, parts = {}, {}
    for i in range(max(len(words) - 2, 1)):
        string = signed(chained(*[w.encode() for w in words[i:i + 3]])) >> 30
        seen[string] = seen.get(string, -1) + 1
        hashed = chained(number(string), number(seen[string], 4))
        parts.setdefault(hashed >> 58, []).append((signed(hashed) >> 30, i))
    result = set()
    for part, strings in parts.items():
        lowest = sorted(sorted(strings)[:2], key=lambda s: s[1])
        result.add(part << 32 | chained(*[number(h) for h, _ in lowest]) % 2**32)
    return result


def test_fingerprints_equal_a_plain_order_minhash(spark):
    draw = random.Random(5)
    # Invented words; some texts repeat the same few strings very often.
    texts = [None, "", " \n", "one", "one two", "a b c", "a b c " * 300, "x " * 5000,
             *(" ".join(draw.choice("abcdé") for _ in range(draw.randrange(400))) for _ in range(20)),
             " ".join(str(draw.randrange(9999)) for _ in range(60000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fp.order_minhash(F.col("text")).alias("f"))
    for i, found in rows.collect():
        assert set(found) == plain_fingerprint(texts[i]) and len(found) == len(set(found)), texts[i]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 500])
def test_next_row_by_id(spark, n):
    ids = random.Random(n).sample(range(-10**6, 10**6), n)
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.next_text for r in fp.with_next(docs, ["text"]).collect()}
    ids.sort()
    assert found == {i: str(after) for i, after in zip(ids, ids[1:] + ids[:1])}
