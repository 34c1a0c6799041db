"""Shared pieces of the text operators: rows to work on, Arrow batches, shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words, in bytes: space, tab, line feed, VT, FF, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SHINGLE_WORDS = 5
#: Entries of 8 bytes that may be broadcast: 32 MB of them.
BROADCAST_ENTRIES = 4_000_000

_ROLL = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi", entries: Column | None = None) -> DataFrame:
    """``docs`` joined on ``id`` with a written table of far fewer ids.

    If the table has up to ``BROADCAST_ENTRIES`` entries (rows, or the sum of ``entries``), it is
    sent to every executor and the texts stay where they are; beyond that both sides are shuffled.
    """
    size = ids.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0] or 0
    return docs.join(F.broadcast(ids) if size <= BROADCAST_ENTRIES else ids, "id", how)


def chosen(docs: DataFrame, ids: DataFrame, how: str = "left_semi", id_col: str = "doc_id") -> DataFrame:
    """``docs`` as they are, but only rows whose id is, or with ``left_anti`` is not, in ``ids(id)``."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).cast("long").alias("id"))
    return with_ids(rows, ids, how).select("row.*")


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit number for each byte value.
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _ROLL) | np.uint64(1)
#: The same with A-Z read as a-z, and whether a byte separates words.
_LOWER_CODES = BYTE_CODES.copy()
_LOWER_CODES[0x41:0x5B] = BYTE_CODES[0x61:0x7B]
_LOWER_CODES[list(SPACES)] = 0
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text, in order, with A-Z lower-cased."""
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[0::2], edges[1::2]
    # each byte's code is multiplied by one of its place in the word, so that order counts
    reach = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, reach)
    by_place = mixed(np.arange(reach.max(), dtype=np.uint64) + _ROLL)
    codes = _LOWER_CODES[data[starts[0]:]] * by_place[place]
    return mixed(np.add.reduceat(codes, starts - starts[0]) + (ends - starts).astype(np.uint64) * _ROLL)


def shingle_set(data: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a shorter text is one shingle."""
    words = word_hashes(data)
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.full(len(words) - width + 1, np.uint64(width), np.uint64)
    for i in range(width):
        out = mixed(out * _ROLL + words[i:i + len(out)])
    return np.unique(out)


def texts(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each Arrow batch with the bytes of its text column, without copying them."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column(column).cast(pa.large_binary())
            _, offsets, data = values.buffers()
            at = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
            every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
            yield batch, [every[a:b] for a, b in zip(at[:-1], at[1:])]
