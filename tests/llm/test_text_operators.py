"""Text operators against brute-force versions, exact round trips and held-out accuracy."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktrail.llm import (bpe, fingerprints, html_text, language, near_duplicates, packing, quality,
                            repeated_passages, token_counts, warc)
from clicktrail.llm.support import tokenizer_file

WORDS = ["tree", "river", "stone", "the", "and", "of", "cloud", "light", "green", "wind", "house", "über", "in", "walk"]


def made_up_text(seed, n):
    """Invented words; the texts mean nothing."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ed", ".", ",", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents with nulls, empty and long texts, copies, near copies and odd characters."""
    long = made_up_text(1, 4000)
    near = made_up_text(2, 300)
    passage = made_up_text(3, 80)
    texts = [None, "", " \n ", "a", long, near, near.replace("river", "lake", 3), near, "x" * 700, passage,
             made_up_text(4, 90) + passage + made_up_text(5, 90), "é" * 150 + passage, "a  b\n\n c\t<|endoftext|> é́ ½ 日本 \x00",
             "*** $$$ " * 80, *(made_up_text(s, 60) for s in range(6, 20))]
    rows = [(i, t, "xx" if i % 2 else None) for i, t in enumerate(texts)] + [(None, near, "xx"), (4, long, "xx")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string").repartition(3)


def rows_of(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_packing_keeps_every_token(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), window=64).collect()
    filled = collections.defaultdict(list)
    for p in pieces:
        filled[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    tokens = sum(p["length"] for p in pieces)
    assert 64 * len(filled) - tokens < 64 * 8
    for doc in docs.where("doc_id is not null and doc_id <> 4").collect():
        mine = sorted((p for p in pieces if p["doc_id"] == doc["doc_id"]), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in mine), "<u4").tolist()
        assert ids == tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [0]


def test_encoding_equals_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = collections.Counter()
    for doc in docs.collect():
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        want[doc["doc_id"], tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    found = bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert collections.Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in found) == want


def test_section_tokens_add_up(docs):
    found = token_counts.count_section_tokens(docs.where("doc_id <> 4"), tokenizer_file("byte_bpe_50k.json"))
    sums = found.groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert len(sums) > 20 and all(r["n"] == r["all"] for r in sums)


def test_tokens_on_a_boundary_go_to_their_middle_byte():
    own, crossing = token_counts.attribute(np.array([2, 4, 3]), np.array([0, 4]))
    assert own.tolist() == [2, 1] and crossing.tolist() == [1, 0]


def test_quality_measures_match_a_plain_count(docs):
    for row in quality.score_quality(docs.join(docs.select("doc_id", F.col("text").alias("t")).distinct(), "doc_id")
                                     .where("doc_id <> 4")).join(docs, "doc_id").collect():
        words = (row["text"] or "").encode().split()
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for j in range(3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))


def test_near_duplicates_are_joined(docs):
    found = {r["doc_id"]: r for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert {i for i, r in found.items() if r["component_id"] == 5} == {None, 5, 6, 7}
    assert found[5]["kept"] and not found[7]["kept"]
    assert found[0]["n_shingles"] == 0 and found[0]["kept"] and found[1]["component_id"] == 1


def test_one_row_of_each_group_stays(spark):
    one, two, three, four = (made_up_text(s, 300) for s in range(40, 44))
    near = three.replace("river", "lake", 3)
    rows = [(1, one), (1, one), (None, two), (None, two), (None, three), (None, near), (5, four), (3, four), (7, made_up_text(44, 300)),
            (7, made_up_text(45, 300)), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    left = near_duplicates.drop_near_duplicates(docs)
    found = [(r["doc_id"], r["text"]) for r in left.collect()]
    assert sum(text in (three, near) for _, text in found) == 1
    rest = [row for row in found if row[1] not in (three, near)]
    assert collections.Counter(rest) == collections.Counter([(1, one), (None, two), (3, four), *rows[8:]])
    assert rows_of(repeated_passages.cut_repeats(left), "doc_id", "text") == collections.Counter(r for r in found if r[1])


def test_repeats_match_a_search_of_all_strings(docs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = collections.Counter(data[k:k + 200] for _, data in texts for k in range(len(data) - 199))
    want = collections.Counter()
    for doc_id, data in texts:
        gone = {b for k in range(len(data) - 199) if seen[data[k:k + 200]] > 1 for b in range(k, k + 200)}
        want[doc_id, len(data), hashlib.sha256(bytes(x for b, x in enumerate(data) if b not in gone)).hexdigest()] += 1
    found = repeated_passages.remove_repeats(docs).withColumn("digest", F.sha2("kept", 256))
    assert rows_of(found, "doc_id", "n_bytes", "digest") == want


def test_neighbours_follow_the_order_of_ids(docs):
    plain = docs.where("doc_id is not null and doc_id <> 4")
    found = {r["doc_id"]: r for r in fingerprints.compare_neighbours(plain).collect()}
    ids = sorted(found)
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, half = found[doc_id]["text"], len(found[doc_id]["text"]) // 2
        assert found[doc_id]["edited"] == text[:len(text) - half] + found[after]["text"][:half]
    assert found[5]["fingerprint"] == found[7]["fingerprint"]


def test_main_text_leaves_the_frame_out():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p>First <b>line<br> here</p>"
            "<p>Short.</p></article><section id=comments><p>" + "Nice words from a reader. " * 9 + "</p></section><footer>(c)")
    assert html_text.main_text(page) == "A & B\n\nFirst line here\n\nShort."
    assert html_text.main_text(None) == html_text.main_text("<nav>x") == ""


@pytest.mark.parametrize("value", ["data:image/png;base64," + "A" * 5000, "data:image/svg+xml,<svg><text>no</text>" + "B" * 5000])
def test_long_attributes_are_not_text(value):
    # Made-up pages; the last two have broken markup on purpose.
    image = f'<img src="{value}" alt="x">'
    page = f'{image}<article><p>First words.</p>{image}<p>See <a href="u">more</a>.</p>{image}<p class="x">Last.</p></article>'
    assert html_text.main_text(page) == "First words.\n\nSee more.\n\nLast."
    assert html_text.main_text(f'<article><p>Cut off here.</p><img src="{value[:30]}') == "Cut off here."
    assert html_text.main_text('<article><p title="open>One.</p><p>Two.') == "One.\n\nTwo."


@pytest.mark.parametrize("wrapper", ['class="content with-sidebar"', 'id="no-header"', 'class="sidebar"', "data-x='<b class=\"ad\">'"])
def test_names_of_wrappers_do_not_hide_the_article(wrapper):
    text = "A sentence of the story. " * 9
    page = (f'<div {wrapper}><div class="site-footer">{text}</div><article class="post tag-cookies"><div class="header"><h1>Title</h1>'
            f'</div><p class="byline">By A. Writer</p><p>{text}</p><div class="cookie-notice">{text}</div></article>'
            f'<section class="comments"><article><p>{text}</p></article></section></div>')
    assert html_text.main_text(page) == f"Title\n\nBy A. Writer\n\n{text.strip()}"


def test_names_of_layouts_do_not_hide_plain_pages():
    text = "A sentence of the story. " * 9
    for name in ("content with-sidebar", "no-header", "content-sidebar-wrap"):
        assert html_text.main_text(f'<div class="{name}"><p>{text}</p></div>') == text.strip()


@pytest.mark.parametrize("tag", ["article", "main"])
def test_lists_of_links_stay_in_the_article(tag):
    links = "".join(f"<li><a href='/{k}'>Source {k}</a></li>" for k in range(12))
    page = (f"<ul>{links}</ul><{tag}><p>{'A sentence of the story. ' * 9}</p><nav><ul>{links}</ul></nav><h2>Sources</h2>"
            f"<ul>{links}</ul></{tag}><div><ul>{links}</ul></div>")
    assert html_text.main_text(page).split("\n\n")[1:] == ["Sources", *(f"Source {k}" for k in range(12))]


def test_archives_give_pages_back(spark):
    page = "<p>" + "long enough " * 20
    rows = [(3, "http://a.example/x", page), (1, "http://b.example/", page), (2, None, "é"), (4, "http://a.example/x", None)]
    directory = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"),
                                    warc.shared_folder(spark, "archives"))
    found = {r["page_id"]: r for r in warc.read_archives(directory).collect()}
    assert found[1]["payload"].decode() == page and found[2]["payload"].decode() == "é" and found[4]["payload"] == b""
    assert (found[3]["record_type"], found[3]["refers_to"], found[3]["payload_bytes"]) == ("revisit", 1, len(page))
    assert {r["page_id"] for r in warc.look_up(directory, ["http://a.example/x"]).collect()} == {3, 4}


def test_languages_of_held_out_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language.identify_languages(documents, sample_rows=60).where("held_out").join(documents, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95


def test_texts_stay_where_no_language_is_known(docs):
    held = docs.where(language.held_out(F.col("doc_id")))
    for unknown in (docs.withColumn("lang", F.lit(None).cast("string")), held.withColumn("lang", F.lit("en"))):
        want = collections.Counter((r["doc_id"], r["text"]) for r in unknown.collect() if any(map(str.isalpha, r["text"] or "")))
        assert want and rows_of(language.keep_identified(unknown), "doc_id", "text") == want


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    for found in (packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json")), quality.score_quality(none),
                  near_duplicates.link_near_duplicates(none), repeated_passages.remove_repeats(none),
                  fingerprints.compare_neighbours(none),
                  language.identify_languages(none.withColumn("lang", F.lit("en")))):
        assert found.count() == 0
