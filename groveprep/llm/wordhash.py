"""Words of many texts at once, as 64-bit hashes, computed on the Arrow buffers themselves.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; ASCII letters count in
lower case. Bytes of 0x80 and above only occur inside non-ASCII characters of UTF-8, so words can
be found byte by byte, for a whole batch of texts with a handful of array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds a task's memory; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _word_bytes() -> np.ndarray:
    """Per byte value, a random odd number for bytes that belong to words and 0 for the others."""
    values = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    keep = np.zeros(256, bool)
    keep[ord("0"):ord("9") + 1] = keep[ord("a"):ord("z") + 1] = keep[0x80:] = True
    values[~keep] = 0
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _word_bytes()
_IS_WORD = _VALUES != 0


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash's base and of its inverse modulo 2**64, grown to the longest slice seen."""

    up = _powers(_BASE, 2 * SLICE_BYTES)
    down = _powers(_INVERSE, 2 * SLICE_BYTES)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            cls.up, cls.down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        return cls.up[:n], cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``first`` is the place of the slice's first text in the column. ``hashes`` holds one 64-bit hash
    per word, ``sizes`` its length in bytes, ``text`` the index of its text within the slice, and
    ``bounds`` the position of each text's first word (one more entry than texts).
    """

    first: int
    hashes: np.ndarray
    sizes: np.ndarray
    text: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of every run of ``k`` words within one text, with its first word's position implied by order."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = gram_hashes(self.hashes, k)
        inside = self.text[:n] == self.text[k - 1:]
        return h[inside], self.text[:n][inside]


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive word hashes."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = words[:n].copy()
    for j in range(1, k):
        h *= np.uint64(0x2545F4914F6CDD1D)
        h += words[j:n + j]
    return mix(h + np.uint64(k))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column and the offset of each text; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), at


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding at most ``size`` bytes each, one text at least."""
    n, i = len(offsets) - 1, 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of every text of an Arrow column, slice by slice."""
    data, offsets = utf8(texts)
    for i, j in slices(offsets):
        part = data[offsets[i]:offsets[j]]
        starts = offsets[i:j] - offsets[i]
        yield _words(i, part, starts)


def _words(first: int, data: np.ndarray, starts: np.ndarray) -> Words:
    n = len(data)
    if not n:
        return Words(first, np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(starts) + 1, np.int64))
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = starts[starts < n]
    begins[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    s, e = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _Powers.of(n)
    sums = np.cumsum(_VALUES[data] * up, dtype=np.uint64)
    before = np.where(s > 0, sums[s - 1], np.uint64(0))
    hashes = mix((sums[e] - before) * down[s])
    bounds = np.append(np.searchsorted(s, starts), len(s))
    text = np.repeat(np.arange(len(starts)), np.diff(bounds))
    return Words(first, hashes, e - s + 1, text, bounds)
