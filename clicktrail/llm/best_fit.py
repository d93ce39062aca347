"""Best-fit packing of tokenized documents in rounds, from parts of a task up to the whole table.

A task reads its documents in parts of a bounded number of tokens and packs
each part by best fit, longest documents first. Sequences that are nearly full
are done. The others become single items of the next round, where they are
dealt to as few tasks as can hold them and packed by best fit again, until one
task held all of them or a round joined none. Rounds move two numbers for each
sequence; the tokens stay where the first round wrote them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.bpe import Words
from clicktrail.llm.support import map_batches, materialise

PART_TOKENS = 4_000_000  # tokens that a task packs at a time: 16 MB
ITEMS_PER_TASK = 500_000  # sequences that a task of a later round packs
NEARLY = 512  # a sequence is done when less than one part in so many is free

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("filled", pa.int64())])
_PIECE_COLUMNS = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, "
                  "offset bigint, filled bigint")

Piece = tuple[int | None, int, int, bytes]  # document, number in it, tokens before it, ids


@lru_cache(maxsize=1)
def _words(path: str) -> Words:
    """One memo of encoded words for each Python worker."""
    return Words(path)


def best_fit(sizes: list[int], window: int) -> list[list[int]]:
    """Items by number, grouped into windows: each goes where the least room is left, largest items first."""
    with_room: list[list[list[int]]] = [[] for _ in range(window + 1)]
    rooms = 0  # bit r is set if a window has room for r more
    windows = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            held = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, held = window, []
            windows.append(held)
        held.append(item)
        if size < room:
            with_room[room - size].append(held)
            rooms |= 1 << (room - size)
    return windows


def _encode(words: Words, texts: list[str | None]) -> Iterator[bytes]:
    """Ids of whole texts; the vocabulary never merges across white space."""
    runs = [(text or "").encode().split() for text in texts]
    words.learn(set().union(*runs))
    return (b"".join(map(words.__getitem__, found)) for found in runs)


def _sequences(documents: Iterator[tuple[int | None, bytes]], window: int) -> Iterator[list[Piece]]:
    """Cut documents longer than a window, and pack what is shorter part by part."""
    part: list[Piece] = []
    waiting, step = 0, 4 * window
    for doc_id, ids in documents:
        pieces = [(doc_id, k, k * window, ids[k * step:(k + 1) * step]) for k in range(-(-len(ids) // step))]
        if len(pieces[-1][3]) < step:
            part.append(pieces.pop())
            waiting += len(part[-1][3]) // 4
        yield from ([piece] for piece in pieces)
        if waiting >= PART_TOKENS:
            yield from ([part[i] for i in held] for held in best_fit([len(p[3]) // 4 for p in part], window))
            part, waiting = [], 0
    yield from ([part[i] for i in held] for held in best_fit([len(p[3]) // 4 for p in part], window))


def _rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
    """The pieces of each sequence as rows, a few megabytes at a time."""
    rows: list[tuple] = []
    tokens = 0
    for sequence, pieces in zip(count(TaskContext.get().partitionId() << 33), sequences):
        offset, filled = 0, sum(len(ids) for *_, ids in pieces) // 4
        for doc_id, piece, start, ids in pieces:
            rows.append((doc_id, piece, start, len(ids) // 4, ids, sequence, offset, filled))
            offset += len(ids) // 4
        tokens += filled
        if tokens >= 1_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
            rows, tokens = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)


def _join_sequences(unfilled: DataFrame, window: int) -> DataFrame:
    """Best fit in rounds over sequences (``sequence_id``, ``filled``).

    Returns for each the sequence that it becomes a part of (``joined_id``,
    which may be itself) and its place there (``base``).
    """
    def task(batches):
        ids, sizes = [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            sizes += batch.column(1).to_pylist()
        if ids:
            own = np.concatenate(ids)
            groups = best_fit(sizes, window)
            order = np.fromiter((i for held in groups for i in held), dtype=np.int64, count=len(own))
            members = np.array([len(held) for held in groups])
            first = np.repeat(np.cumsum(members) - members, members)
            size = np.array(sizes)[order]
            before = np.cumsum(size) - size
            total = np.repeat(np.add.reduceat(size, np.cumsum(members) - members), members)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (own[order], own[order][first], before - before[first], total)],
                                             names=["sequence_id", "joined_id", "base", "filled"])

    placed = unfilled.select("sequence_id", F.col("sequence_id").alias("joined_id"), F.lit(0).cast("bigint").alias("base"))
    items, left = unfilled, unfilled.count()
    for number in count():
        tasks = left // ITEMS_PER_TASK + 1
        dealt = items.repartition(tasks, F.xxhash64("sequence_id", F.lit(number)))
        step = materialise(dealt.mapInArrow(task, "sequence_id bigint, joined_id bigint, base bigint, filled bigint"), "joined")
        after = step.select(F.col("sequence_id").alias("joined_id"), F.col("joined_id").alias("into"), F.col("base").alias("shift"))
        placed = placed.join(after, "joined_id", "left").select(
            "sequence_id", F.coalesce("into", "joined_id").alias("joined_id"), (F.col("base") + F.coalesce("shift", F.lit(0))).alias("base"))
        items = step.where((F.col("base") == 0) & _unfilled(window)).select("sequence_id", "filled")
        before, left = left, items.count()
        if tasks == 1 or left == before:
            return placed


def _unfilled(window: int):
    return F.col("filled") < window - window // NEARLY


def pack_best_fit(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into few sequences of at most ``window`` tokens.

    A document is its text's ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. ``tokenizer`` must be a vocabulary that drops white
    space. Only documents longer than a window are cut, into pieces of a whole
    window and a last one. Returns a row for each piece: its number in the
    document (``piece``), the tokens before it there (``start``), its
    ``length`` and ``ids`` (little-endian unsigned 32-bit values), and its
    place in the output (``sequence_id``, ``offset``). Repeated rows are packed
    as often as they occur, documents of equal length in any order; null
    ``doc_id`` values are carried along; an empty table gives no rows. Other
    columns of ``docs`` are not read.
    """
    end = int(end_id).to_bytes(4, "little")

    def task(batches):
        words = _words(tokenizer)
        documents = ((doc_id, ids + end) for batch in batches
                     for doc_id, ids in zip(batch.column(0).to_pylist(), _encode(words, batch.column(1).to_pylist())))
        yield from _rows(_sequences(documents, window))

    pieces = materialise(map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text")), task, _PIECE_COLUMNS), "pieces")
    unfilled = pieces.where((F.col("offset") == 0) & _unfilled(window)).select("sequence_id", "filled")
    placed = _join_sequences(unfilled, window)
    columns = ["doc_id", "piece", "start", "length", "ids"]
    done = pieces.where(~_unfilled(window)).select(*columns, "sequence_id", "offset")
    moved = pieces.where(_unfilled(window)).join(placed, "sequence_id").select(
        *columns, F.col("joined_id").alias("sequence_id"), (F.col("offset") + F.col("base")).alias("offset"))
    return done.unionByName(moved)
