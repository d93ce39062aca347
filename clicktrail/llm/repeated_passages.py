"""Removal of byte strings that occur again elsewhere, by merging Burrows-Wheeler transforms.

A byte is removed if a string of 200 bytes around it also starts at another
place of the corpus. The work has four steps.

1. Every window of 200 bytes is given to an anchor: the 40-byte string in it
   with the smallest hash. Equal windows have equal anchors, and neighbouring
   windows mostly share one, so a text has about one anchor for 80 bytes.
2. Anchors are grouped by hash. Those that occur once are done. Where the text
   around an anchor occurs twice as a whole, all its windows are repeats.
3. What is left are anchors in differing surroundings: the edges of copied
   passages. Their texts are sorted into small Burrows-Wheeler transforms,
   which are merged by refining their interleave byte by byte. Its blocks after
   200 steps are the strings with a common prefix of 200 bytes, found without
   sorting the suffixes of the whole again.
4. The repeats of each document are joined and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.support import map_batches, materialise, unused_column

LENGTH = 200
ANCHOR = 40
_WINDOW = LENGTH - ANCHOR + 1
MERGED_PIECES = 20_000
_BLOCK = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)

_RANDOM = np.random.Generator(np.random.PCG64(7))
_CODES = _RANDOM.integers(1, 2**63, (2, 256), dtype=np.uint64)
_BASES = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


_UP = [_powers(b, _BLOCK + LENGTH + 1) for b in _BASES]
_DOWN = [_powers(pow(b, -1, 1 << 64), _BLOCK + LENGTH + 1) for b in _BASES]


def _hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, family: int) -> np.ndarray:
    """Hashes of substrings from the running sums of a polynomial hash."""
    values = (prefix[end] - prefix[start]) * _DOWN[family][start]
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _sums(codes: np.ndarray, family: int) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_CODES[family][codes] * _UP[family][:len(codes)], out=sums[1:])
    return sums


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For stretches of a text: anchor hash, hash of the surroundings, first and last window start of each anchor."""
    for begin in range(0, len(data) - LENGTH + 1, _BLOCK):
        codes = data[begin:begin + _BLOCK + LENGTH - 1]
        sums = _sums(codes, 0)
        places = np.arange(len(codes) - ANCHOR + 1)
        grams = _hashes(sums, places, places + ANCHOR, 0)
        least = (grams & ~_PLACE) | places.astype(np.uint64)
        reach = 1
        while reach < _WINDOW:  # the smallest of 1, 2, 4 ... neighbours
            step = min(reach, _WINDOW - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        chosen = (least & _PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1])
        last = np.append(first[1:] - 1, len(chosen) - 1)
        around = _hashes(_sums(codes, 1), first, last + LENGTH, 1)
        yield grams[chosen[first]].view(np.int64), around.view(np.int64), first + begin, last + begin


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, parts = batch.column(0).to_numpy(), []
        for key, text in zip(keys, batch.column(1).to_pylist()):
            for found in anchors(np.frombuffer((text or "").encode(), dtype=np.uint8)):
                parts.append((np.full(len(found[0]), key), *found))
        if parts:
            row, gram, around, first, last = map(np.concatenate, zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(gram), pa.array(around), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32))], names=["row", "anchor", "around", "first", "last"])


def _cut_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts around the anchors listed for each document."""
    names = ["anchor", "row", "first", "last", "times", "place", "piece"]
    for batch in batches:
        rows: list[tuple] = []
        for row, text, edges in zip(*(batch.column(k).to_pylist() for k in range(3))):
            data = text.encode()
            for edge in edges:
                piece = data[edge["first"]:edge["last"] + LENGTH]
                sums = _sums(np.frombuffer(piece, dtype=np.uint8), 0)
                places = np.arange(len(piece) - ANCHOR + 1)
                here = np.flatnonzero(_hashes(sums, places, places + ANCHOR, 0).view(np.int64) == edge["anchor"])
                rows.append((edge["anchor"], row, edge["first"], edge["last"], edge["times"], int(here[0]), piece))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def merge_transforms(columns: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which strings of ``LENGTH`` bytes occur in several pieces.

    ``columns`` holds the pieces, aligned at their anchors, one byte position
    in each row. Seen from the right, every row gives the characters that stand
    before the suffixes sorted so far: the transform of each piece at that
    depth. Sorting the order by these characters, and keeping it otherwise,
    interleaves all pieces one byte deeper. ``differ`` tells at which position
    neighbours in the order differ first; where they agree for ``LENGTH``
    bytes they share a string. The result has a row for each start position up
    to the last one in ``ends`` and a column for each piece; ``starts`` and
    ``ends`` limit the starts that belong to a piece.
    """
    depth, n = columns.shape
    order = np.arange(n)
    differ = np.full(n + 1, depth)
    repeated = np.zeros((int(ends.max()) + 1, n), dtype=bool)
    for place in range(depth - 1, -1, -1):
        before = columns[place][order]
        turn = np.argsort(before, kind="stable")
        common = np.minimum.reduceat(differ, turn + 1)
        sorted_bytes = before[turn]
        differ[1:n] = np.where(sorted_bytes[1:] == sorted_bytes[:-1], common[:-1], place)
        differ[0] = place
        order = order[turn]
        if place < len(repeated):
            block = np.cumsum(differ[:n] < place + LENGTH)
            own = (starts[order] <= place) & (place <= ends[order])
            repeated[place, order] = own & (np.bincount(block[own], minlength=block[-1] + 1)[block] > 1)
    return repeated


def _repeats(pieces: pa.Table) -> pa.RecordBatch:
    row, first, last, times, place = (pieces.column(c).to_numpy() for c in ("row", "first", "last", "times", "place"))
    texts = pieces.column("piece").to_pylist()
    shift = _WINDOW - 1 - place  # so that all anchors begin in the same column
    table = np.zeros((len(texts), _WINDOW - 1 + LENGTH), dtype=np.uint8)
    for k, text in enumerate(texts):
        table[k, shift[k]:shift[k] + len(text)] = np.frombuffer(text, dtype=np.uint8)
    found = merge_transforms(np.ascontiguousarray(table.T), shift, shift + last - first)
    found[:, times > 1] = False  # known as repeats already
    edge = np.diff(np.pad(found, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
    piece, start = np.nonzero(edge == 1)
    end = np.nonzero(edge == -1)[1]
    offset = first[piece] - shift[piece]
    return pa.RecordBatch.from_arrays(
        [pa.array(row[piece]), pa.array((start + offset).astype(np.int32)),
         pa.array((end - 1 + offset + LENGTH).astype(np.int32))], names=["row", "start", "end"])


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among pieces that come sorted by anchor, many anchors at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= MERGED_PIECES:
            table = pa.Table.from_batches(held).combine_chunks()
            anchor = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield _repeats(table.slice(0, cut))
            held = table.slice(cut).to_batches()
    if held:
        yield _repeats(pa.Table.from_batches(held).combine_chunks())


def join_spans(spans: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that overlapping or touching spans form."""
    if not spans:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    start, end = np.array(sorted((s["start"], s["end"]) for s in spans), dtype=np.int64).T
    reach = np.maximum.accumulate(end)
    new = np.append(True, start[1:] > reach[:-1])
    return start[new], reach[np.append(np.flatnonzero(new)[1:], len(start)) - 1]


def _keyed(docs: DataFrame, name: str = "_row") -> DataFrame:
    return docs.withColumn(name, F.xxhash64(F.col("doc_id"), F.col("text")))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Byte spans (``start``, ``end``) of the repeated strings in ``docs`` (``doc_id``, ``text``).

    ``_row`` is a hash of both columns; spans may overlap. Equal rows count as
    places of their own, so their strings are repeats.
    """
    texts = _keyed(docs.select("doc_id", "text")).where(F.octet_length("text") >= LENGTH).select("_row", "text")
    found = materialise(map_batches(texts, _find_anchors, "row bigint, anchor bigint, around bigint, first int, last int"),
                        "anchors")
    shared = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
              .where("n > 1").select("anchor", (F.col("low") < F.col("high")).alias("mixed")))
    found = materialise(found.join(shared, "anchor"), "shared-anchors")
    kinds = materialise(found.groupBy("anchor", "around", "mixed").agg(
        F.count("*").alias("times"), *[F.first(c).alias(c) for c in ("row", "first", "last")]), "surroundings")
    copies = found.join(kinds.where("times > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    edges = kinds.where("mixed").groupBy("row").agg(
        F.collect_list(F.struct("anchor", "first", "last", "times")).alias("edges"))
    pieces = map_batches(texts.dropDuplicates(["_row"]).join(edges, F.col("_row") == F.col("row")).select("row", "text", "edges"),
                         _cut_edges, "anchor bigint, row bigint, first int, last int, times bigint, place int, piece binary")
    merged = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_merge_edges, "row bigint, start int, end int")
    return merged.unionByName(copies.select("row", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
                              ).withColumnRenamed("row", "_row")


def _cut_out(text: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, with the spans of its repeats joined."""
    rows = []
    for at in range(len(text)):
        data = (text[at].as_py() or "").encode()
        start, end = join_spans(spans[at].as_py())
        kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)]))
        rows.append((len(data), len(data) - len(kept), len(start), kept))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)],
                                      names=["n_bytes", "n_removed", "n_spans", "kept"])


def _with_rest(docs: DataFrame, rest: str) -> DataFrame:
    """``docs`` with a struct named ``rest``: its texts without repeats, and how much went."""
    row, spans = unused_column(docs, "_row"), unused_column(docs, "_spans")
    found = materialise(find_repeats(docs), "repeats").groupBy(F.col("_row").alias(row)).agg(
        F.collect_list(F.struct("start", "end")).alias(spans))
    cut = F.arrow_udf(_cut_out, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return _keyed(docs, row).join(found, row, "left").withColumn(rest, cut("text", spans)).drop(row, spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the strings of 200 bytes that start elsewhere too.

    Returns ``doc_id``, the UTF-8 length ``n_bytes``, ``n_removed`` bytes in
    ``n_spans`` runs, and ``kept``, the other bytes. Where repeats overlap, all
    their bytes go; they are judged on the given texts, not on what is left,
    so no copy of a repeated passage stays. Null texts count as empty and a
    null ``doc_id`` is carried along. An empty table gives no rows, and other
    columns are not read.
    """
    return _with_rest(docs.select("doc_id", "text"), "rest").select("doc_id", "rest.*")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeats cut out of ``text``; rows of which only white space is left are dropped.

    Where a cut went through a character, its other bytes go as well. Texts
    without repeats stay as they are. All columns are kept.
    """
    rest = unused_column(docs, "rest")
    left = F.btrim(F.make_valid_utf8(F.col(rest)["kept"].cast("string")), F.lit(" \n"))
    cut = _with_rest(docs, rest).withColumn(
        "text", F.when(F.col(rest)["n_removed"] > 0, F.replace(left, F.lit("\ufffd"), F.lit(""))).otherwise(F.col("text")))
    return cut.where(F.col("text") != "").select(docs.columns)
