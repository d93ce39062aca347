"""BPE encoding and decoding that reuses content-defined chunks shared by documents.

Texts are cut where a rolling hash of the last 16 bytes has a fixed pattern,
so a passage gets the same chunks wherever it stands. A chunk is encoded once
and reused by every document that holds it. A chunk's ids are certain between
its first and last white space, because this vocabulary never merges across
it; the fringes outside may belong to a word that a cut went through. At each
join the fringes are put together and encoded again until both ends of that
text lie at white space, where it agrees exactly with its neighbours.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktrail.llm.pieces import byte_alphabet
from clicktrail.llm.support import map_batches

CUT_BITS = 8  # chunks of 256 bytes on average
WORD_MEMO = 400_000
CHUNK_MEMO = 30_000

SCHEMA = "doc_id bigint, ids array<int>, decoded string"

_GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 2**32, 256, dtype=np.uint32)
_SPACE = re.compile(rb"[ \n]")
_LETTERS = "a-zß-öø-ÿ"
_LATIN = re.compile(rf"[!-~{_LETTERS}À-ÖØ-Þ]+")
_TOKENS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^0-9{_LETTERS}]+")


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the content-defined chunks, always between characters."""
    codes = np.frombuffer(data, dtype=np.uint8)
    rolled = _GEAR[codes]
    for step in (1, 2, 4, 8):  # each pass doubles the bytes that a hash covers
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    cuts = (rolled >> np.uint32(32 - CUT_BITS)) == 0
    cuts[:-1] &= (codes[1:] & 0xC0) != 0x80
    cuts[-1] = True
    return (np.flatnonzero(cuts) + 1).tolist()


class Words(dict):
    """Ids (unsigned 32-bit bytes) of runs without white space, which stand or fall by themselves.

    Words of Latin letters, digits and ASCII signs are split here by the
    vocabulary's own pattern and merged many at a time: the end-of-word mark is
    a zero byte, which joins the last character before any other merge. All
    other words go through the tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokens = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token
        alphabet, suffix = byte_alphabet(), "</w>"
        ranks = {bytes(alphabet[c] for c in t.removesuffix(suffix)) + b"\0" * t.endswith(suffix): i
                 for t, i in vocabulary.items() if t not in self.special}
        self.sizes = np.zeros(len(self.tokens), dtype=np.int64)
        for token, i in ranks.items():
            self.sizes[i] = len(token)
        self._bpe = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})

    def learn(self, words: set[bytes]) -> None:
        """Encode new words in one go and cut the ids where the words end."""
        if len(self) + len(words) > WORD_MEMO:
            self.clear()
        latin, marked = [], []
        for word in [w for w in words if w not in self]:
            text = word.decode()
            if _LATIN.fullmatch(text) and not any(s in text for s in self.special):
                latin.append(word)
                marked.append("\0".join(_TOKENS.findall(text.lower())) + "\0")
            else:
                self[word] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if latin:
            ids = np.array(self._bpe.encode_ordinary("".join(marked)), dtype="<u4")
            ends = np.cumsum([len(m.encode()) for m in marked])
            cuts = 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)
            data, start = ids.tobytes(), 0
            for word, end in zip(latin, cuts.tolist()):
                self[word] = data[start:end]
                start = end

    def __missing__(self, word: bytes) -> bytes:
        self.learn({word})
        return self[word]


class ChunkEncoder:
    """Encodes texts by way of a memo of chunks."""

    def __init__(self, path: str):
        self.words = Words(path)
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}

    def _learn(self, chunks: set[bytes]) -> None:
        """For each new chunk: left fringe, ids of the inside, right fringe; None without white space."""
        if len(self.chunks) + len(chunks) > CHUNK_MEMO:
            self.chunks.clear()
        cut = {chunk: chunk.replace(b"\n", b" ").split(b" ") for chunk in chunks if chunk not in self.chunks}
        self.words.learn(set().union(*(runs[1:-1] for runs in cut.values())) - {b""})
        known = self.words.__getitem__
        for chunk, runs in cut.items():
            inside = b"".join(map(known, filter(None, runs[1:-1])))
            self.chunks[chunk] = (runs[0], inside, runs[-1]) if len(runs) > 1 else None

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; null counts as empty."""
        cut = []
        for data in ((text or "").encode() for text in texts):
            ends = chunk_ends(data) if data else []
            cut.append([data[a:b] for a, b in zip([0, *ends], ends)])
        self._learn(set().union(*cut))
        return [np.frombuffer(self._join(chunks), dtype="<i4") for chunks in cut]

    def _join(self, chunks: list[bytes]) -> bytes:
        parts, fringe = [], b""
        for chunk in chunks:
            known = self.chunks[chunk]
            if known is None:
                fringe += chunk
            else:
                if joined := fringe + known[0]:
                    parts.append(self.words[joined])
                parts.append(known[1])
                fringe = known[2]
        if fringe:
            parts.append(self.words[fringe])
        return b"".join(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as a tokenizer without decoder does it."""
        return " ".join(map(self.words.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder for each Python worker."""
    return ChunkEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Ids of every document (``doc_id``, ``text``), and the text decoded from them.

    Both equal what the tokenizer file gives for the whole text without added
    special tokens. It must be a vocabulary that drops white space and has no
    decoder, so that decoding joins tokens by spaces. A null or empty text has
    no ids and decodes to an empty text. Repeated rows give repeated results,
    a null ``doc_id`` is carried along, an empty table gives no rows, and
    other columns are not read.
    """
    def task(batches):
        encoder = chunk_encoder(tokenizer)
        for batch in batches:
            for part in (batch.slice(at, 64) for at in range(0, batch.num_rows, 64)):
                coded = encoder.encode(part.column(1).to_pylist())
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, coded)]), pa.int32()),
                                               pa.array(np.concatenate(coded), pa.int32()))
                decoded = pa.array(map(encoder.decode, coded), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, decoded], names=["doc_id", "ids", "decoded"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text")), task, SCHEMA)
