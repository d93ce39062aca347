"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from clicktrail.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_groups(texts):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    """Invented words with letters changed, dropped and added, in skewed numbers."""
    draw = random.Random(5)
    stems = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(4, 12))) for _ in range(60)] + ["Ärger", "aaaaaa", "a" * 3000]
    words = []
    for stem in stems:
        for _ in range(12):
            at, letter = draw.randrange(len(stem)), draw.choice("abcdeéÿÄ")
            variant = draw.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:], stem])
            words += [variant] * draw.choice([1, 2, 3, 3, 4, 6, 9, 20])
    draw.shuffle(words)
    return [None, "", "12 ., 日本", *(" ".join(words[i::40]) + draw.choice([".", "!\n", "-x"]) for i in range(40))]


@pytest.mark.parametrize("crowded", [64, 2])
def test_equals_a_comparison_of_all_pairs(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    found = [tuple(r) for r in spelling.group_spellings(docs).collect()]
    wanted = plain_groups(texts)
    assert len(found) == len(wanted) and set(found) == wanted
    assert any(root != (form or word) for word, form, root, *_ in found)


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None,), ("a b c",)], "text string")
    assert spelling.group_spellings(docs).isEmpty()
    assert spelling.group_spellings(docs.limit(0)).isEmpty()
