"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 15
#: Shingles are numbers of this many bits; the bits above hold the text's place in its chunk.
BITS = 48

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    factors = np.ones((2, n), dtype=np.uint64)
    factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(factors, axis=1))


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``span_hash`` gets the hash of any stretch of bytes."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[:len(data)], dtype=np.uint64)]), down


def span_hash(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The 64-bit hash of the bytes from each ``start`` to its ``end``, wherever they stand."""
    total, down = sums
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def chunks(texts: pa.Array, rows: int = CHUNK_ROWS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut texts into chunks: first row, row behind the last, their bytes, and where each text begins.

    A null text is an empty one.  A text longer than a chunk is a chunk of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), row + rows, len(texts))
        yield row, end, data[ends[row]:ends[end]], ends[row:end + 1] - ends[row]
        row = end


def word_shingles(data: np.ndarray, begins: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a chunk, as (text, shingle) sorted by both.

    A shingle is ``words`` successive words, A-Z in lower case; a text with
    fewer words has all of them as its one shingle, a text without words none.
    """
    data = _LOWER[data]
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = begins[1:-1][(begins[1:-1] > 0) & (begins[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    word = span_hash(prefix_sums(data), starts, np.flatnonzero(last) + 1)
    at = np.searchsorted(starts, begins)  # each text's first word
    counts = np.diff(at)
    text = np.repeat(np.arange(len(counts)), counts)

    def joined(start: np.ndarray, n: int) -> np.ndarray:
        return mix(sum((word[start + k] * _PLACE[k] for k in range(n)), np.uint64(n)))

    full = np.flatnonzero(text[:-words + 1 or None] == text[words - 1:]) if len(word) >= words else np.zeros(0, int)
    parts = [(text[full], joined(full, words))]
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        parts.append((short, joined(at[short], n)))
    keys = np.unique(np.concatenate([(t.astype(np.uint64) << np.uint64(BITS)) | (s >> np.uint64(64 - BITS))
                                     for t, s in parts]))
    return (keys >> np.uint64(BITS)).astype(np.int64), keys & np.uint64((1 << BITS) - 1)
