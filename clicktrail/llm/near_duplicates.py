"""Near-duplicate documents by MinHash with tensored banding.

Documents are sets of five-word shingles. Two small collections of MinHash
bands are computed for each set; a table key joins one band of the first with
one of the second, so 24 bands fill 144 tables, and the number of
hash functions is about the square root of what separate tables would take.

Equal sets are one node of the graph from the start. In each bucket every node
is compared with the smallest one only, which joins large groups of near
copies without listing their pairs. Buckets that still hold several components
after that are searched for pairs across components; this finds the links that
do not touch a bucket's smallest node. Every link is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicktrail.llm.components import connected_components
from clicktrail.llm.support import map_batches, materialise, unused_column

SHINGLE_WORDS = 5
BANDS, ROWS = 12, 2  # bands in each of the two collections, MinHash values in a band
FUNCTIONS = 2 * BANDS * ROWS
#: Estimates rule a pair out only when they lie this many standard deviations under a similarity of 0.75.
DEVIATIONS = 4
SKETCHED = 512
NODES_PER_TASK = 10_000  # each fills BANDS * BANDS buckets, and a task should sort its rows in memory
CHUNK = 1000  # nodes of a large bucket that meet in one comparison
MARKS = 2**26  # bits of the map that rules out texts before they are moved: 8 MB at any input size

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_RANDOM = np.random.Generator(np.random.PCG64(5))
_WEIGHTS = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(1, 2**63, FUNCTIONS, dtype=np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles; a shorter text is one shingle, an empty one none."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashed = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    if len(words) < SHINGLE_WORDS:
        return _mix((hashed * _WEIGHTS[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, dtype=np.uint64)
    for k, weight in enumerate(_WEIGHTS):
        total += hashed[k:k + n] * weight
    return np.unique(_mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One 32-bit MinHash value for each function."""
    values = np.empty(FUNCTIONS, dtype=np.uint32)
    for k in range(FUNCTIONS):
        values[k] = ((shingles ^ _SHIFTS[k]) * _FACTORS[k] >> np.uint64(32)).min()
    return values


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hashes of a set, cut to 32 bits; all of them if there are no more than ``SKETCHED``."""
    return (shingles[:SKETCHED] >> np.uint64(32)).astype(np.uint32)


def _sketches_allow(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether a similarity of 0.75 is possible; two whole sets leave room for a clash of cut hashes only."""
    whole = len(one) < SKETCHED and len(other) < SKETCHED
    if not whole:  # beyond the last hash of a sketch, nothing is known
        last = min(x[-1] for x in (one, other) if len(x) == SKETCHED)
        one, other = (x[:np.searchsorted(x, last, side="right")] for x in (one, other))
    common = len(np.intersect1d(one, other, assume_unique=True))
    used = len(one) + len(other) - common
    return common + 2 >= 0.75 * used if whole else bool(_may_be_similar(common, used))


def _may_be_similar(equal: np.ndarray, used: np.ndarray | int) -> np.ndarray:
    """Whether so many equal values, of those used, leave a similarity of 0.75 possible."""
    return equal >= 0.75 * used - DEVIATIONS * np.sqrt(0.1875 * used)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            digests.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            names=["doc_id", "n_shingles", "digest", "signature"])


def _sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = [sketch(shingle_set(text)).tobytes() for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketches, pa.binary())], names=["node", "sketch"])


def _bands(signatures: np.ndarray) -> np.ndarray:
    """Both collections of bands, one 64-bit value for each band."""
    pairs = signatures.reshape(-1, 2 * BANDS, ROWS).astype(np.uint64)
    return _mix((pairs[..., 0] << np.uint64(32)) | pairs[..., 1])


def _unpack(signatures: pa.Array) -> np.ndarray:
    """Signatures as numbers, a row for each node."""
    return np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint32).reshape(-1, FUNCTIONS)


def _keys(first: np.ndarray, second: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Bucket of a table from one band of each collection."""
    return _mix(first * np.uint64(3) + second * np.uint64(5) + table).view(np.int64)


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = np.arange(BANDS * BANDS, dtype=np.uint64).reshape(BANDS, BANDS)
    for batch in batches:
        if batch.num_rows:
            bands = _bands(_unpack(batch.column(1)))
            keys = _keys(bands[:, :BANDS, None], bands[:, None, BANDS:], tables).reshape(-1)
            node = np.repeat(batch.column(0).to_numpy(), BANDS * BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(node)], names=["bucket", "node"])


_remembered_set = lru_cache(maxsize=1000)(shingle_set)


def _set_again(text: str) -> np.ndarray:
    """The set of a text that may come again soon; those of long texts are not kept."""
    return _remembered_set(text) if len(text) < 10_000 else shingle_set(text)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            one, other = _set_again(a), _set_again(b)
            common = len(one) + len(other) - len(np.unique(np.concatenate([one, other])))
            linked.append(100 * common >= 75 * (len(one) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``texts`` of some nodes, which come from a written table.

    A bit map of the nodes' hashes rules out most other texts where they are
    read, so that those are not shuffled. The join after it is exact.
    """
    nodes = nodes.distinct()
    slot = F.pmod(F.xxhash64("node"), F.lit(MARKS)) + 1
    part, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = nodes.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(position).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    likely = texts.join(F.broadcast(marks), part == F.col("part")).where(F.getbit(byte, (position % 8).cast("int")) == 1)
    return likely.select("node", "text").join(nodes, "node")  # a semi-join would be moved before the one with the map


def _linked_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    pairs = materialise(pairs.distinct(), "pairs")
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), texts)
    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return map_batches(both, _confirm, "a bigint, b bigint")


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely links between components, from rows sorted by bucket and chunk pair.

    A pair is reported only in the first table that holds both nodes, and only
    where its chunks meet.
    """
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        node, component, side, size = (rows.column(c).to_numpy() for c in ("node", "component", "side", "n_shingles"))
        bucket = rows.column("bucket")[0].as_py()
        values = _unpack(rows.column("signature"))
        sketches = [np.frombuffer(s, dtype=np.uint32) for s in rows.column("sketch").to_pylist()]
        bands = _bands(values)
        right = np.flatnonzero(side != 0)
        found: list[tuple[int, int]] = []
        for i in np.flatnonzero(side != 1):
            others = right[(component[right] != component[i]) & ((node[right] > node[i]) | (side[i] != 2))]
            others = others[(4 * size[others] >= 3 * size[i]) & (3 * size[others] <= 4 * size[i])]
            others = others[_may_be_similar((values[others] == values[i]).sum(axis=1), FUNCTIONS)]
            same = bands[others] == bands[i]
            first, second = same[:, :BANDS].argmax(axis=1), same[:, BANDS:].argmax(axis=1)
            keys = _keys(bands[i, first], bands[i, BANDS + second], (first * BANDS + second).astype(np.uint64))
            shared = same[:, :BANDS].any(axis=1) & same[:, BANDS:].any(axis=1) & (keys == bucket)
            found += [(max(node[i], node[j]), min(node[i], node[j])) for j in others[shared] if _sketches_allow(sketches[i], sketches[j])]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held).combine_chunks()
        group = table.column("meeting").to_numpy()
        ends = np.flatnonzero(group[1:] != group[:-1]) + 1
        for start, end in zip([0, *ends[:-1]], ends):
            yield pairs(table.slice(start, end - start))
        rest = table.slice(ends[-1]) if len(ends) else table
        held = rest.to_batches()
    if held:
        yield pairs(pa.Table.from_batches(held).combine_chunks())


def _missed_pairs(buckets: DataFrame, nodes: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs across components in buckets that hold several of them."""
    placed = buckets.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.count("*").alias("members")).where("low < high")
             .select("bucket", F.ceil(F.col("members") / CHUNK).cast("int").alias("chunks")))
    members = materialise(placed.join(mixed, "bucket"), "mixed")
    sketches = map_batches(_texts_of(members.select("node"), texts), _sketch_texts, "node bigint, sketch binary")
    rows = members.join(nodes.select("node", "n_shingles", "signature").join(sketches, "node"), "node")
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    met = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    met = met.select(
        "bucket", "node", "component", "n_shingles", "signature", "sketch",
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
        F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"))
    return map_batches(met.repartition("meeting").sortWithinPartitions("meeting"), _across, "a bigint, b bigint")


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near duplicates among ``docs`` (``doc_id``, ``text``), at a similarity of 0.75 or more.

    Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the row's
    own). Rows with the same id count as one document. A null or empty text is
    linked with nothing. A row without an id joins the group of its equals; if
    none of them has an id, its component is null and it is kept. An empty
    table gives no rows, and other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = materialise(map_batches(rows, _describe, "doc_id bigint, n_shingles bigint, digest binary, signature binary"),
                            "shingles")
    classes = described.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"))
    nodes = materialise(classes, "classes").where("node is not null")
    spread = nodes.select("node", "signature").repartition(nodes.count() // NODES_PER_TASK + 1, "node")
    buckets = map_batches(spread, _bucket_keys, "bucket bigint, node bigint")
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.count("*").alias("members")).where("members > 1")
    buckets = materialise(buckets.join(shared.drop("members"), "bucket"), "buckets")
    pairs = buckets.where("node > low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    texts = rows.withColumnRenamed("doc_id", "node")
    links = materialise(_linked_pairs(pairs, texts), "confirmed")
    found = connected_components(links)
    missed = _linked_pairs(_missed_pairs(buckets.select("bucket", "node"), nodes, found, texts), texts)
    found = connected_components(links.unionByName(missed))
    named = nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return (described.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id"))))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with all columns of ``docs``.

    Repeated rows, rows that share an id and rows without one are documents of
    their own here, so one row of a group stays whatever its ids are. Rows
    with a null or empty text are in no group and all stay.
    """
    own = F.col("doc_id").cast("bigint")
    rows, ids = docs.agg(F.count("*"), F.count_distinct(own)).first()
    row = unused_column(docs, "row")
    if rows == ids:
        kept = link_near_duplicates(docs).where("kept").select(F.col("doc_id").alias(row))
        return docs.join(kept, own == F.col(row), "left_semi")
    numbered = materialise(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = link_near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    first = F.min(F.struct(own.isNull(), own, row))[row]
    kept = (numbered.select(row, "doc_id").join(groups.select(F.col("doc_id").alias(row), "component_id"), row)
            .groupBy("component_id").agg(first.alias(row)))
    return numbered.join(kept, row, "left_semi").select(docs.columns)
