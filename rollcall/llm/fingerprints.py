"""Fingerprints of word n-grams by prefix polynomials over whole slices of texts.

The words of many texts lie end to end in one buffer, a space after each.  Prefix
sums of a polynomial over the bytes give each word a hash, and prefix sums over
these give every n-gram a fingerprint, without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from rollcall.llm.common import pieces_of

# Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

# A-Z in lower case, all other bytes as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

BYTE_BASE, WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, size: int) -> np.ndarray:
    """1, base, base², ... modulo 2⁶⁴; the longest table made so far is kept."""
    known = _powers.get(int(base), np.ones(1, dtype=np.uint64))
    if len(known) < size:
        known = np.full(max(size, SLICE_BYTES), base, dtype=np.uint64)
        known[0] = 1
        _powers[int(base)] = np.cumprod(known, out=known)
    return known[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(values: np.ndarray, base: np.uint64, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the slices ``values[start:end]``: equal slices hash alike wherever they lie."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(inverse, len(values) + 1)[starts]


class Words:
    """The words of some texts, A-Z in lower case.

    ``spaces`` end a word, and ``breaks`` end a word and the piece that n-grams stay in.
    """

    def __init__(self, texts: list[bytes | None], spaces: bytes, breaks: bytes = b""):
        texts = [t or b"" for t in texts]
        data = np.frombuffer(b"\n".join([*texts, b""]).translate(LOWER), dtype=np.uint8)
        kind = np.zeros(256, dtype=np.uint8)
        kind[list(spaces + b"\n")] = 1
        kind[list(breaks)] = 2
        kind = kind[data]
        inside = kind == 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        self.lengths = last - first
        self.texts = len(texts)
        # The text that each word lies in; every text is followed by a byte of its own.
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(ends, first, side="right")
        self.piece = self.text
        if breaks:
            self.piece = self.text + np.cumsum(kind == 2)[first]
        after = inside.copy()
        after[1:] |= inside[:-1]
        self.buffer = np.where(inside, data, np.uint8(32))[after]
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return mixed(spans(self.buffer + np.uint64(1), BYTE_BASE, self.starts, self.starts + self.lengths))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first word, and fingerprint, of every ``n`` words that share a piece."""
        if len(self) < n:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        at = np.flatnonzero(self.piece[:len(self) - n + 1] == self.piece[n - 1:])
        return at, mixed(spans(self.hashes, WORD_BASE, at, at + n) + np.uint64(n))


def slices(text: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """Cut a column of texts into slices of about ``SLICE_BYTES``: the first row's number, and the texts."""
    at = 0
    for part in pieces_of(text.cast(pa.binary()), SLICE_BYTES):
        yield at, part.to_pylist()
        at += len(part)
