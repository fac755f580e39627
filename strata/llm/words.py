"""Words of many texts at once, as numpy arrays of hashes and offsets.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters
count without case. In UTF-8 every byte of a non-ASCII character is above 0x7F, so
words can be found on the bytes of a whole Arrow column without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The same words as a regular expression, for use in SQL on lower-cased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Bytes handled at a time; a longer text is handled whole.
CHUNK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash (splitmix64's finishing steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and a random 64-bit number for each byte."""
    byte = np.arange(256)
    digit = (byte >= 48) & (byte <= 57)
    upper, lower = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    folded = np.where(upper, byte + 32, byte).astype(np.uint64)
    return digit | upper | lower | (byte > 127), mix((folded + np.uint64(1)) * _STEP)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Words:
    """Words of a run of texts. Word ``i`` covers bytes ``start[i]:end[i]`` of
    ``data``; text ``t`` has words ``first[t]:first[t + 1]`` and bytes
    ``bounds[t]:bounds[t + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def _words(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside, number = _byte_tables()
    n = len(data)
    w = np.zeros(n + 1, bool)
    w[:n] = inside[data]
    fresh = w[:n].copy()
    fresh[1:] &= ~w[: n - 1]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    fresh[cuts] = w[cuts]  # a word never runs on into the next text
    start = np.flatnonzero(fresh)
    last = w[:n] & ~w[1:]
    last[cuts - 1] = w[cuts - 1]
    end = np.flatnonzero(last) + 1
    size = 1 << max(16, int(n).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(number[data] * power[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(hashes, start, end, np.searchsorted(start, bounds), data, bounds)


def words_of(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """Words of a string column, a chunk of texts at a time, each with the index of
    its first text. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, _words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def shingles(w: Words, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every run of ``k`` words, text by text.

    A text of fewer than ``k`` words has one run, all its words; one without
    words has none.
    """
    n = len(w.hashes)
    padded = np.zeros(n + k, np.uint64)
    padded[:n] = w.hashes
    runs = np.zeros(n, np.uint64)
    for j in range(k):
        runs = runs * _STEP + padded[j : j + n]
    runs = mix(runs)
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist(), strict=True):
        if b - a >= k:
            yield np.unique(runs[a : b - k + 1])
        elif b > a:
            places = np.arange(1, b - a + 1, dtype=np.uint64)
            yield mix(np.array([mix(w.hashes[a:b] + places * _STEP).sum() + np.uint64(b - a)]))
        else:
            yield np.empty(0, np.uint64)
