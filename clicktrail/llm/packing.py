"""Packing of tokenized documents into fixed windows by the sum-of-squares rule.

A task packs its share of the documents as they come. An array counts the
partly filled windows at every fill level. The end of a document goes to the
level whose change makes the sum of the squared counts smallest, which keeps
levels balanced so that every later size finds a partner. Documents longer
than a window first fill windows of their own. When a task ends (or holds too
many open windows), what is left in open windows is cut to fill whole windows,
so that a task pads one window at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.pieces import piece_encoder
from clicktrail.llm.support import map_batches

MAX_OPEN = 4096

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

Piece = tuple[int | None, int, bytes, int]  # document, start, ids, tokens of the document


class SumOfSquaresPacker:
    """Online packing; ``add`` and ``finish`` yield complete windows as lists of pieces."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.levels: list[list[list[Piece]]] = [[] for _ in range(window)]
        self.open = 0

    def best_level(self, size: int) -> int:
        """The fill level to put ``size`` tokens on; 0 opens a window. Ties go to the fullest level."""
        now, then = self.counts[1:self.window - size + 1], self.counts[size + 1:]
        change = np.where(now > 0, 2 * (then - now) + 2, np.iinfo(np.int64).max)
        if len(change):
            if now[-1]:
                change[-1] -= 1  # a full window is closed and counts no more
            at = len(change) - 1 - int(np.argmin(change[::-1]))
            if change[at] <= 2 * self.counts[size] + 1:
                return at + 1
        return 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        total, step = len(ids) // 4, 4 * self.window
        whole = total // self.window
        for k in range(whole):
            yield [(doc_id, k * self.window, ids[k * step:(k + 1) * step], total)]
        if size := total % self.window:
            piece = (doc_id, whole * self.window, ids[whole * step:], total)
            level = self.best_level(size)
            held = self.levels[level].pop() if level else []
            self.counts[level] -= bool(level)
            self.open += not level
            held.append(piece)
            if level + size == self.window:
                self.open -= 1
                yield held
            else:
                self.levels[level + size].append(held)
                self.counts[level + size] += 1
                if self.open > MAX_OPEN:
                    yield from self.finish()

    def finish(self) -> Iterator[list[Piece]]:
        """Join the open windows, cutting pieces where a window is full."""
        row: list[Piece] = []
        room = self.window
        for level in reversed(self.levels):
            for held in level:
                for doc_id, start, ids, total in held:
                    while ids:
                        part = ids[:4 * room]
                        row.append((doc_id, start, part, total))
                        ids, start, room = ids[4 * room:], start + len(part) // 4, room - len(part) // 4
                        if not room:
                            yield row
                            row, room = [], self.window
            level.clear()
        if row:
            yield row
        self.counts[:] = 0
        self.open = 0


def _batches(windows: Iterator[list[Piece]], first_sequence: int) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for sequence, pieces in enumerate(windows, first_sequence):
        offset = 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset))
            offset += len(ids) // 4
        if len(rows) >= 2048:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    A document is its text's ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. Returns one row for each piece: its place in the
    document (``start``, ``length``, ``doc_tokens``), its ``ids`` as
    little-endian unsigned 32-bit values, and its place in the output
    (``sequence_id``, ``offset``). Repeated rows are packed as often as they
    occur; null ``doc_id`` values are carried along; an empty table gives no
    rows. Other columns of ``docs`` are not read.
    """
    end = int(end_id).to_bytes(4, "little")

    def task(batches):
        encoder, packer = piece_encoder(tokenizer), SumOfSquaresPacker(window)

        def windows():
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    yield from packer.add(doc_id, ids + end)
            yield from packer.finish()

        yield from _batches(windows(), TaskContext.get().partitionId() << 33)

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text")), task, SCHEMA)
