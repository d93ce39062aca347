"""Best-fit packing: every token in its place, and hardly more sequences than the tokens need."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktrail.llm import best_fit
from clicktrail.llm.support import tokenizer_file

FILE = "word_bpe_49k.json"
SEPARATORS = [" ", " ", " ", "\n", "\t", "  ", "\r\n", "\x0b", "\x0c", " ", "　"]
WORDS = ["river", "The", "can't", "'s", "12", "über", "½", "é", "é", "́", "日本", "<|endoftext|>", "x" * 50, "!?", "\x00", "a.b,c"]


def invented(seed, n):
    """Invented words with unusual characters and white space between them."""
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice(SEPARATORS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n ", *(invented(s, s % 60) for s in range(250)), invented(0, 3000)]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, texts[40], None), (7, texts[7], None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, sequence_id string").repartition(4)


def test_every_token_lies_where_it_should(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(FILE))
    pieces = best_fit.pack_best_fit(docs, tokenizer_file(FILE), window=256).collect()
    rows = docs.collect()
    wanted = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in rows}
    copies = Counter(r.doc_id for r in rows)
    found = Counter()
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert ids == wanted[p.doc_id][p.start:p.start + 256] and p.length == len(ids)
        assert p.start == 256 * p.piece
        found[p.doc_id, p.piece] += 1
    assert found == {(d, k): copies[d] for d, ids in wanted.items() for k in range(-(-len(ids) // 256))}
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for held in places.values():
        held.sort()
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 256
    tokens = sum(p.length for p in pieces)
    assert len(places) <= 1.02 * tokens / 256 + 1


def test_unfilled_sequences_are_joined_in_later_rounds(docs, monkeypatch):
    monkeypatch.setattr(best_fit, "ITEMS_PER_TASK", 20)
    pieces = best_fit.pack_best_fit(docs.repartition(60), tokenizer_file(FILE), window=256).collect()
    filled = defaultdict(list)
    for p in pieces:
        filled[p.sequence_id].append((p.offset, p.length))
    for held in filled.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(held[-1]) <= 256
    assert len({(p.doc_id, p.piece) for p in pieces}) == len(pieces) - 1
    assert len(filled) <= 1.1 * sum(p.length for p in pieces) / 256 + 1


def test_each_item_goes_where_the_least_room_is_left():
    draw = random.Random(3)
    for _ in range(200):
        sizes = [draw.randint(1, 40) for _ in range(draw.randint(0, 60))]
        plain = []
        for size in sorted(sizes, reverse=True):
            fitting = [held for held in plain if sum(held) + size <= 40]
            if fitting:
                max(fitting, key=sum).append(size)
            else:
                plain.append([size])
        packed = [[sizes[i] for i in held] for held in best_fit.best_fit(sizes, 40)]
        assert Counter(map(sum, packed)) == Counter(map(sum, plain))
        assert sorted(x for held in packed for x in held) == sorted(sizes)


def test_an_empty_table_gives_no_sequences(docs):
    assert best_fit.pack_best_fit(docs.limit(0), tokenizer_file(FILE)).isEmpty()
