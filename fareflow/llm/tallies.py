"""Exact counts of 64-bit keys, such as hashes of words, moved in packed blocks.

A corpus has nearly as many different word pairs as words, so a row for each would
take more room than the texts. Instead a task sorts the keys of a lot of text and
passes them on in one block for each bucket, which is a range of keys. In a block
each key is stored as its distance from the one before, and all numbers in as few
bytes as the largest needs. A task then adds up all blocks of one bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text for each bucket and lot: a task holds the keys of one at a time.
BUCKET_BYTES = 16 << 20


def parts_of(texts: DataFrame, text: str, part_bytes: int = BUCKET_BYTES) -> int:
    """The least power of two into which the texts can be dealt with at most ``part_bytes`` in each on average."""
    total = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 << (-(-total // part_bytes) - 1).bit_length() if total else 1


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes as the largest takes, first all lowest bytes, then all second ones, and so on."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    own = np.ascontiguousarray(numbers, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return bytes([width]) + own[:, :width].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    out = np.zeros(((len(packed) - 1) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(width, -1).T
    return out.view("<u8").ravel()


def cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of the sorted ``keys`` begins, and their end. ``buckets`` is a power of two."""
    if buckets == 1:
        return np.array([0, len(keys)])
    first = np.arange(buckets, dtype=np.uint64) << np.uint64(65 - buckets.bit_length())
    return np.append(np.searchsorted(keys, first), len(keys))


def blocks(keys: np.ndarray, counts: list[np.ndarray], buckets: int) -> pa.Table:
    """One row for each ``bucket`` of the sorted ``keys``, with them and each of their ``counts`` packed."""
    at = cuts(keys, buckets)
    full = np.flatnonzero(np.diff(at))
    steps = [pack(np.diff(keys[at[i] : at[i + 1]], prepend=np.uint64(0))) for i in full]
    packed = [[pack(c[at[i] : at[i + 1]]) for c in counts] for i in full]
    return pa.table({"bucket": pa.array(full, pa.int32()), "keys": pa.array(steps, pa.binary()), "counts": pa.array(packed, pa.list_(pa.binary()))})


BLOCKS_TYPE = "bucket int, keys binary, counts array<binary>"


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed), dtype=np.uint64)


def added(keys: np.ndarray, counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The different keys in order, the place of each given key among them, and the sums of its counts."""
    own, place = np.unique(keys, return_inverse=True)
    return own, place, [np.bincount(place, c, len(own)).astype(np.int64) for c in counts]
