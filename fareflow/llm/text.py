"""Texts as flat arrays: bytes, words and word n-grams of a whole batch at once.

Arrow hands a batch of texts over as one byte buffer with offsets. The
functions here keep that shape, so a batch costs a few array operations however
many documents or words it holds. A word is a run of ASCII letters, digits and
non-ASCII characters; ASCII letters are compared in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time: small enough that a task's arrays stay far
# below its memory, large enough that the cost per call does not count. A single
# longer text is handled alone.
CHUNK_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[ord("0") : ord("9") + 1] = True
_IS_WORD[ord("a") : ord("z") + 1] = True
_IS_WORD[128:] = True


class Words(NamedTuple):
    """The words of a batch: hash, first byte and end byte of each, and where each row's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offset at which each begins. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of consecutive texts of at most ``max_bytes`` together, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(first, last - first)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n; kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span; equal bytes give equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    back = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def words_of(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = _IS_WORD) -> Words:
    """The words of each text in ``data``; no word crosses from one text into the next.

    ``is_word`` tells for each of the 256 bytes whether words may hold it.
    """
    low = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[low]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    begins, finishes = inside & ~before, before & ~inside
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cut] = inside[cut]
    finishes[cut] = before[cut]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    return Words(span_hashes(low, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of ``size`` consecutive words from each position on; shorter than the input by ``size - 1``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= _GRAM_BASE
        out += hashes[i : i + n]
    return mix(out)


def row_of(rows: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items, the row it belongs to, from the positions at which rows begin."""
    return np.repeat(np.arange(len(rows) - 1), np.diff(rows)) if n else np.zeros(0, dtype=np.int64)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and where each row's begin.

    A row of fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(words.rows)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.zeros(len(n) + 1, dtype=np.int64)
    np.cumsum(n, out=first[1:])
    out = np.zeros(first[-1], dtype=np.uint64)
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.rows[:-1], n)
    whole = np.repeat(counts >= size, n)
    grams = gram_hashes(words.hashes, size)
    out[whole] = grams[at[whole]]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.rows[row] : words.rows[row + 1]]
        out[first[row]] = gram_hashes(own, len(own))[0]
    return out, first


def running_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values; shorter than the input by ``width - 1``."""
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[: len(out) - span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out
