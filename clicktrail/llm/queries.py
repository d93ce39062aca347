"""The text operators applied to the tables of a data folder.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang) and
``pages.parquet`` (page_id, url, html). Tokenizer files are taken from the
folder that ``TOKENIZER_DIR`` names. Each function reads its whole table and
returns the operator's result, with long values reduced to digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (best_fit, bpe, fingerprints, html_text, language, packing, periodic_runs, quality,
                            repeated_passages, token_counts, warc)
from clicktrail.llm import near_duplicates as near_duplicate_sets
from clicktrail.llm.support import tokenizer_file


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def tightly_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in as few training sequences of 4,096 tokens as best fit gives."""
    pieces = best_fit.pack_best_fit(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs in each text of ``docs`` as digests, with the run that repeats most often."""
    found = periodic_runs.detect_runs(docs)
    more_often = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    most = found.withColumn("most", F.reduce("runs", F.get("runs", F.lit(0)), more_often))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return most.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it passes the rules."""
    return quality.score_quality(_documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's BPE ids and of the text that they decode to."""
    coded = bpe.encode_documents(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the document."""
    return token_counts.count_section_tokens(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the labelled ones that are not held out."""
    return language.identify_languages(_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(_pages(spark, data_dir)).withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as it comes back from WARC archives, with its payload as length and digest."""
    found = warc.archive_round_trip(_pages(spark, data_dir))
    stored = F.col("payload").isNotNull()
    return found.select("page_id",
                        F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_bytes"))
                        .alias("payload_bytes"),
                        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
                        "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_sets.link_near_duplicates(_documents(spark, data_dir))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere, as digests."""
    left = repeated_passages.remove_repeats(_documents(spark, data_dir))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash of each document, compared with an edited text and with the next document."""
    found = fingerprints.compare_neighbours(_documents(spark, data_dir))
    return found.select("doc_id", F.length("text").cast("bigint").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"),
                        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
                        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                        "near_edited", "near_next")
