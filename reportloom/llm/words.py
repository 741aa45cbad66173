"""Vectorised word splitting and hashing over Arrow string columns.

Both word classes used here separate words at ASCII characters only, so working on UTF-8 bytes gives the same
words as working on characters. A word's hash is a polynomial over its bytes, read from one running sum over the
whole buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK_BYTES = 1 << 20


def _byte_table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=bool)


#: Runs of anything but white space: `[^\x20\x09-\x0D]+`.
SPACED = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Runs of ASCII digits, ASCII letters and all non-ASCII characters.
ALPHANUMERIC = _byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """The words of some rows: `hashes` in text order; row `i` owns `hashes[bounds[i]:bounds[i + 1]]`.

    `sizes` holds the bytes of each word, where known.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray | None = None

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets; a null row is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about a megabyte of text, so that scratch arrays stay small; no row is split."""
    if not len(texts):
        return
    _, at = _buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + _CHUNK_BYTES, "right")) - 1)
        yield start, min(stop, len(texts))
        start = min(stop, len(texts))


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> Words:
    """Hash every word of every row, with A-Z lower-cased."""
    data, at = _buffers(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int64))
    inside = word_bytes[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[at] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    size = 1 << max(20, int(len(data) - 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _powers(_BASE_INVERSE, size)[starts])
    return Words(hashes, np.searchsorted(starts, at), ends - starts)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row's values, 0 for a row without any."""
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), bounds[:-1]) if len(bounds) > 1 else values[:0]
    sums[np.diff(bounds) == 0] = 0
    return sums


def sequence_hashes(words: Words) -> np.ndarray:
    """One hash for each row's whole sequence of words."""
    counts = np.diff(words.bounds)
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], counts)
    size = 1 << max(20, int(len(words.hashes)).bit_length())
    return mix(row_sums(words.hashes * _powers(_BASE, size)[place], words.bounds))


def shingles(words: Words, length: int = 5) -> Words:
    """Hashes of `length` consecutive words; a row with fewer words, but not none, has one for its whole sequence."""
    counts = np.diff(words.bounds)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    if not bounds[-1]:
        return Words(np.zeros(0, np.uint64), bounds)
    weights = _powers(0xD6E8FEB86659FD93, 64)
    at = np.repeat(words.bounds[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    have = np.repeat(np.minimum(counts, length), sizes)
    padded = np.concatenate((words.hashes, np.zeros(length, np.uint64)))
    out = have.astype(np.uint64)
    for j in range(length):
        part = padded[at + j] * weights[j + 1]
        part[have <= j] = 0
        out += part
    return Words(mix(out), bounds)
