"""Token counts for the sections of documents, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document, so
their counts don't add up. Here a document is encoded once, every token keeps
its span in the text, and the spans are joined with the spans of the sections.
A token that crosses a boundary counts for the section that holds its middle
byte (of an even length, the earlier of the two middle ones). The counts of a
document's sections therefore add up to its tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.pieces import piece_encoder
from clicktrail.llm.support import map_batches

SCHEMA = ("doc_id bigint, section bigint, start_byte bigint, end_byte bigint, n_tokens bigint, "
          "n_crossing bigint, doc_tokens bigint")
_NAMES = ["doc_id", "section", "start_byte", "end_byte", "n_tokens", "n_crossing", "doc_tokens"]


def line_starts(data: bytes) -> np.ndarray:
    """Starts of the lines of a UTF-8 text; a line keeps its line feed."""
    feeds = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10) + 1
    return np.concatenate([[0], feeds[feeds < len(data)]])


def attribute(lengths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens, and tokens crossing into another section, for each section.

    ``lengths`` are the byte lengths of the tokens in text order; ``starts``
    are the first bytes of the sections, which cover the text without gaps.
    """
    ends = np.cumsum(lengths)
    begins = ends - lengths
    owner = np.searchsorted(starts, (begins + ends - 1) // 2, side="right") - 1
    crossing = np.searchsorted(starts, begins, side="right") != np.searchsorted(starts, ends - 1, side="right")
    n = len(starts)
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def count_section_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of every line of every document (``doc_id``, ``text``).

    Returns one row for each line, numbered from 0, with its byte span, its
    tokens, how many of those also touch another line, and the tokens of the
    document. A null or empty text has one empty section without tokens.
    Repeated rows give repeated results, a null ``doc_id`` is carried along,
    an empty table gives no rows, and other columns are not read.
    """
    def task(batches):
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            ids_of, parts = batch.column(0).to_pylist(), []
            texts = batch.column(1).to_pylist()
            for row, (text, ids) in enumerate(zip(texts, encoder.encode(texts))):
                data = (text or "").encode()
                starts = line_starts(data)
                lengths = encoder.byte_lengths[np.frombuffer(ids, dtype="<u4")]
                own, crossing = attribute(lengths, starts)
                parts.append((np.full(len(starts), row), np.arange(len(starts)), starts,
                              np.append(starts[1:], len(data)), own, crossing, np.full(len(starts), len(lengths))))
            if parts:
                columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)]
                doc = pa.array(ids_of, pa.int64()).take(pa.array(columns[0]))
                yield pa.RecordBatch.from_arrays([doc, *map(pa.array, columns[1:])], names=_NAMES)

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text")), task, SCHEMA)
