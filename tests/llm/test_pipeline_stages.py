"""Whole corpora through all stages, and columns that stages must leave alone."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from clicktrail.llm import near_duplicates, repeated_passages
from clicktrail.llm.support import slices
from clicktrail.sources.tables import shared_dir

COMMON = "the of and to in is that it was for".split()


def made_up_prose(seed, n=120):
    """Invented words among common ones; the texts mean nothing."""
    draw = random.Random(seed)
    invented = ["".join(draw.choice("abcdefghilmnoprstu") for _ in range(6)) for _ in range(n)]
    return " ".join(draw.choice(COMMON) if draw.random() < 0.4 else word for word in invented) + "."


def test_all_stages_over_odd_rows(spark):
    texts = [None, "", " \n ", "short", "*** $$$ " * 90, *(made_up_prose(s) for s in range(40)), made_up_prose(3), made_up_prose(99, 3000)]
    rows = [(i, t, "en" if i % 3 else None, None, 0) for i, t in enumerate(texts)] + [(7, texts[7], "en", None, 0), (None, texts[9], None, None, 0)]
    folder = shared_dir(spark, "pipeline-test")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept == {*range(5, 45), 46}
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").isEmpty()


def test_deduplication_leaves_other_columns_alone(spark):
    passage = made_up_prose(1, 60)
    rows = [(i, t, "a", "b", "c", "d", "e", "f") for i, t in enumerate([passage + made_up_prose(2), passage + made_up_prose(3), made_up_prose(2), made_up_prose(2)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _kept string, _row string, row string, _rest string, rest string, _spans string")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    for table in (docs, docs.withColumn("doc_id", F.col("doc_id") % 3)):
        for stage in (near_duplicates.drop_near_duplicates, repeated_passages.cut_repeats):
            found = stage(table)
            assert found.columns == docs.columns
            assert {tuple(r) for r in found.select(*others).collect()} == {("a", "b", "c", "d", "e", "f")}
    assert near_duplicates.drop_near_duplicates(docs).count() == 3


def test_batches_are_cut_by_rows_and_bytes():
    texts = ["x" * n for n in (10, 20, 500, 5, 5, 5, 5)] + [None, "", "y"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(10)), pa.array(texts)], names=["doc_id", "text"])
    parts = list(slices([batch.slice(0, 0), batch], rows=4, size=40))
    assert [p.num_rows for p in parts] == [2, 1, 4, 3]
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
