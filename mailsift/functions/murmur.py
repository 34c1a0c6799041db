"""Signed 32-bit MurmurHash3 (x86, seed 0) of a string's UTF-8 bytes.

Spark's own ``hash`` uses seed 42 and a different tail rule, so the standard hash is written here with
NumPy. It runs in Spark's tasks on Arrow batches and takes a 4-byte block of all strings at a time.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# the batch functions below travel to the workers by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << r) | (x >> (32 - r))


def _mix(k: np.ndarray) -> np.ndarray:
    return _rotl(k * 0xCC9E2D51, 15) * 0x1B873593


def murmur3(strings: pa.Array) -> np.ndarray:
    """The hash of each string of an Arrow array without nulls, as ``int32``."""
    if not len(strings):
        return np.zeros(0, np.int32)
    data = strings.cast(pa.binary())
    _, offsets, values = data.buffers()
    ends = np.frombuffer(offsets, np.int32)[data.offset:data.offset + len(data) + 1].astype(np.int64)
    # the longest first, so that the strings with a further block are the first ones
    order = np.argsort(ends[:-1] - ends[1:], kind="stable")
    start, size = ends[:-1][order], np.diff(ends)[order]
    raw = np.concatenate([np.frombuffer(values or b"", np.uint8), np.zeros(4, np.uint8)])

    def word(at: np.ndarray) -> np.ndarray:
        return sum(raw[at + i].astype(np.uint32) << (8 * i) for i in range(4))

    h, blocks = np.zeros(len(size), np.uint32), size // 4
    for i in range(blocks[0]):
        n = np.searchsorted(-blocks, -i)
        h[:n] = _rotl(h[:n] ^ _mix(word(start[:n] + 4 * i)), 13) * 5 + 0xE6546B64
    # the last 1 to 3 bytes; 0 without any, which changes nothing
    tail = word(start + 4 * blocks) & ((1 << 8 * (size % 4)) - 1).astype(np.uint32)
    h ^= _mix(tail) ^ size.astype(np.uint32)
    h = (h ^ (h >> 16)) * 0x85EBCA6B
    h = (h ^ (h >> 13)) * 0xC2B2AE35
    out = np.empty_like(h)
    out[order] = h ^ (h >> 16)
    return out.view(np.int32)


def with_murmur3(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: signed MurmurHash3 (seed 0) of ``text_col``'s UTF-8 bytes; null stays null."""
    def hashed(strings: pa.Array) -> pa.Array:
        return pa.array(murmur3(strings.fill_null("")).astype(np.int64), mask=strings.is_null().to_numpy(zero_copy_only=False))

    return df.withColumn(out_col, F.arrow_udf(hashed, "bigint")(F.col(text_col)))
