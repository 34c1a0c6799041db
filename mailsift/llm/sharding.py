"""A reproducible shuffle into shards, in which every place can be computed.

Rows are numbered in a given order. A Feistel network permutes the numbers below a power of
four; a number that it sends beyond the last row goes through it again (cycle walking), which
leaves a permutation of the row numbers alone. The shuffled number modulo the shard count is
the row's shard, the quotient its slot there. So shards differ by one row at most, and any
row's place, or any place's row, follows from the number of rows and the seed, without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import mixed
from mailsift.operators.ranking import dense_rank_index

ROUNDS = 6


def sharded(rows: DataFrame, by: list[str], shards: int = 8, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    Rows are numbered by the columns ``by``, nulls first, so the result doesn't depend on files
    or partitions. Rows that are equal in all of them may change places. No row is left out, and
    no rows give no rows. Columns that are called ``shard`` or ``slot`` already are replaced.
    """
    rows = rows.drop("shard", "slot")
    numbered = dense_rank_index(rows, [], [F.col(c).asc() for c in by], "__row")
    n = numbered.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(shuffled(row.to_numpy(), n, seed))

    return numbered.withColumn("__row", place("__row")).select(
        *rows.columns, (F.col("__row") % shards).cast("int").alias("shard"), F.expr(f"__row div {shards}").alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the result of :func:`sharded` as a folder per shard, whose files hold its rows in slot order."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shuffled(rows: np.ndarray, n: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """The shuffled numbers of ``rows`` out of ``n``, or with ``back`` the rows of shuffled numbers."""
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(8)))
    out = rows.astype(np.uint64)
    away = np.arange(len(out))
    while len(away):
        left, right = out[away] >> half, out[away] & mask
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mixed(left + key) & mask), left
            else:
                left, right = right, left ^ (mixed(right + key) & mask)
        out[away] = left << half | right
        away = away[out[away] >= n]
    return out.astype(np.int64)
