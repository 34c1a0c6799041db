"""Sparse count vectors of token lists, an Arrow batch at a time.

A message's vector depends on nothing but its own row. So a task holds one batch, however many
messages it reads, and no message is shuffled or regrouped.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.murmur import murmur3
from mailsift.operators.stemming import STEMMERS

# the batch functions below travel to the workers by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def row_numbers(lists: pa.ListArray) -> np.ndarray:
    """For each item of ``lists.flatten()`` the row that holds it."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))


def hashes_of(tokens: pa.ListArray, stem: Callable[[str], str] | None = None) -> np.ndarray:
    """The signed hash of every token, or of its stem; a token that repeats within the batch is hashed once."""
    coded = tokens.flatten().dictionary_encode()
    known = coded.dictionary
    if stem:
        known = pa.array([stem(t) for t in known.to_pylist()], pa.string())
    return murmur3(known)[coded.indices.to_numpy(zero_copy_only=False)]


def summed(rows: np.ndarray, idx: np.ndarray, val: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rows, idx, val)`` with the values of a row's bucket added up, sorted, without sums of 0."""
    cells, at = np.unique(rows * d + idx, return_inverse=True)
    total = np.bincount(at, val, len(cells))
    cells, total = cells[total != 0], total[total != 0]
    return cells // d, cells % d, total


def signed_sums(rows: np.ndarray, hashes: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hash adds +1 (hash >= 0) or -1 to bucket ``abs(hash) % d`` of its row; see :func:`summed`."""
    return summed(rows, np.abs(hashes.astype(np.int64)) % d, np.where(hashes >= 0, 1.0, -1.0), d)


def _vectors(n: int, rows: np.ndarray, idx: np.ndarray, val: np.ndarray) -> pa.ListArray:
    cells = pa.StructArray.from_arrays([pa.array(idx.astype(np.int32)), pa.array(val)], ["idx", "val"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), cells)


def token_hashes(tokens: Column, stemmer: str | None = None) -> Column:
    """``array<int>``: the signed hash of each token, or of its stem."""
    stem = STEMMERS[stemmer] if stemmer else None

    def hashed(lists: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(np.bincount(row_numbers(lists), minlength=len(lists)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes_of(lists, stem)))

    return F.arrow_udf(hashed, "array<int>")(tokens)


def hashed_counts(tokens: Column, d: int, stemmer: str | None = None) -> Column:
    """``array<struct<idx:int,val:bigint>>``: the signed token counts of ``d`` hash buckets."""
    stem = STEMMERS[stemmer] if stemmer else None

    def counted(lists: pa.Array) -> pa.Array:
        rows, idx, val = signed_sums(row_numbers(lists), hashes_of(lists, stem), d)
        return _vectors(len(lists), rows, idx, val.astype(np.int64))

    return F.arrow_udf(counted, "array<struct<idx:int,val:bigint>>")(tokens)


def term_counts(tokens: Column, terms: pa.Array) -> Column:
    """``array<struct<idx:int,val:double>>``: how often each of ``terms``, numbered from 0, is among the tokens."""
    def counted(lists: pa.Array) -> pa.Array:
        found = pc.index_in(lists.flatten(), value_set=terms)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        idx = found.drop_null().to_numpy(zero_copy_only=False)
        return _vectors(len(lists), *summed(row_numbers(lists)[known], idx, np.ones(len(idx)), max(len(terms), 1)))

    return F.arrow_udf(counted, "array<struct<idx:int,val:double>>")(tokens)
