"""Counting tokens: distinct tokens per group and frequent tokens.

Both are exact at every size. They aggregate by token, so a token that occurs in
most messages costs one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Distinct non-null ``value_col`` per non-null ``group_col`` value and overall (group null).

    A group whose values are all null has a row with 0.
    """
    pairs = df.select(group_col, value_col).distinct()
    n = F.count(value_col).cast("bigint").alias("n_distinct")
    overall = pairs.select(value_col).distinct().agg(n).select(
        F.lit(None).cast(dict(df.dtypes)[group_col]).alias(group_col), "n_distinct")
    return pairs.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(n).union(overall)


def frequent_tokens(messages: DataFrame, key_col: str, tokens: Column, share: float) -> DataFrame:
    """Tokens found in more than ``share`` of all messages, with their document frequency.

    Each message's tokens are made distinct inside its row, so the count is a
    plain ``groupBy(token).count()`` whose partial aggregation folds hot tokens
    in every task; the threshold filter runs on the aggregated table.
    """
    per_msg = messages.select(key_col, F.array_distinct(tokens).alias("__t"))
    total = per_msg.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    occ = per_msg.select(F.explode("__t").alias("token"))
    counts = occ.groupBy("token").agg(F.count(F.lit(1)).cast("bigint").alias("est_doc_freq"))
    return counts.where(F.col("est_doc_freq") > F.lit(share * total))
