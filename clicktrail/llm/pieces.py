"""Byte-level BPE through a memo of the short pieces that texts are made of.

Byte-level BPE with the usual pattern never merges across the start of a
space that a visible character follows. A text can therefore be cut in front
of every such space and its pieces encoded one by one, each distinct piece
once, with the same ids as encoding the whole text.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_ENTRIES = 200_000

_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
_PIECE_START = re.compile(r" (?=\S)")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 byte values."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceEncoder:
    """Encodes texts; ids are little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self._bpe = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens=self.special)
        size = max([*ranks.values(), *self.special.values()]) + 1
        self.byte_lengths = np.zeros(size, dtype=np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.byte_lengths[i] = len(token)
        self.memo: dict[str, bytes] = {}  # by piece, without its leading space

    def _encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self._bpe.encode(text, allowed_special="all"), dtype="<u4")
        return np.array(self._bpe.encode_ordinary(text), dtype="<u4")

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in one go and cut the ids where the pieces end."""
        if len(self.memo) + len(pieces) > MEMO_ENTRIES:
            self.memo.clear()
        new = [p for p in pieces if p not in self.memo]
        if new:
            ids = self._encode(" " + " ".join(new))
            ends = np.cumsum([len(p.encode()) + 1 for p in new])
            cuts = 4 * (np.searchsorted(np.cumsum(self.byte_lengths[ids]), ends) + 1)
            data, start = ids.tobytes(), 0
            for piece, end in zip(new, cuts.tolist()):
                self.memo[piece] = data[start:end]
                start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts; strings of special tokens count as those tokens, null as empty."""
        cut = [(_PIECE_START.split(t) if _LOOSE_SPACE.search(t) else t.split(" ")) if t else [""] for t in texts]
        self._learn(set().union(*(pieces[1:] for pieces in cut)))
        known = self.memo.__getitem__
        return [self._encode(pieces[0]).tobytes() + b"".join(map(known, pieces[1:])) for pieces in cut]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker."""
    return PieceEncoder(path)
