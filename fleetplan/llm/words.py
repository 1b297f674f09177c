"""Words of whole text columns, worked out on Arrow's UTF-8 buffers.

A word is a run of bytes other than the six ASCII white-space characters.
Hashing, shingling and counting run over the bytes of many texts at once, so
no Python object is made per word. Memory follows ``SLICE_BYTES`` (or the
longest single text), not the size of the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The same words as a regular expression, for Spark's and Python's engines.
WORD = r"[^\x20\x09-\x0D]+"
WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"

SLICE_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE)] = True
# Bytes that no word has once punctuation is left out: ASCII without letters and digits.
_IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the ``len + 1`` offsets between them; null counts as empty."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    at = np.frombuffer(where, np.int64 if wide else np.int32) if where else np.zeros(1, np.int64)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` bytes, one text at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, j
        i = j


def word_hashes(data: np.ndarray, offsets: np.ndarray, marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word in the order of the texts, and the offsets of each text's words.

    A-Z count as a-z. Without ``marks``, ASCII punctuation parts words as white space does.
    """
    solid = ~(_IS_SPACE if marks else _IS_MARK)[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~solid[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(solid & edge[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    texts = np.searchsorted(starts, offsets)
    letters = _LOWER[data[solid]]
    first = np.cumsum(solid)[starts] - 1
    length = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, length)
    terms = (letters.astype(np.uint64) + np.uint64(1)) * powers(_BASE, int(length.max()))[place]
    return mix(np.add.reduceat(terms, first) + length.astype(np.uint64)), texts


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of one text's ``n``-word shingles; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    n = min(n, len(words))
    step = powers(_STEP, n)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k : k + len(total)] * step[k]
    return mix(total + np.uint64(n))
