"""Distributed ranking: per-group top-k and consecutive rank indexes.

A window ``partitionBy(group)`` puts a whole group in one task, which fails
when one group holds a large share of the rows. These helpers avoid that:

* :func:`top_k` first keeps the best k rows of each (group, hash bucket)
  window, then ranks at most ``buckets x k`` rows per group.
* :func:`dense_rank_index` sorts globally (range partitioning spreads every
  group over many tasks), numbers rows inside each sorted partition, and adds
  the rows a group has in earlier partitions, computed from per-partition
  statistics (one row per partition). The input is checkpointed first so every
  pass sees the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import checkpoint_root


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, spread_col: str,
          buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with 1-based ``rank_col``."""
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
    staged = df.withColumn("__bucket", bucket)
    w1 = Window.partitionBy(*group_cols, "__bucket").orderBy(*order)
    local = staged.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__bucket")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def dense_rank_index(df: DataFrame, group_cols: list[str], order: list[Column], out_col: str = "idx") -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in its group under ``order``.

    ``order`` must be a total order within a group (break ties explicitly) and
    group values must not be null. The input is sorted globally (range
    partitioning spreads a hot group over many tasks) and checkpointed, so the
    numbering cannot change if a task is retried. Everything the driver
    collects or broadcasts has one row per partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_df = df.orderBy(*[F.col(c).asc() for c in group_cols], *order)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("__pid"),
                              F.monotonically_increasing_id().alias("__mid"))
    tagged = tagged.checkpoint(eager=True)
    # position inside the partition: ids are consecutive from (pid << 33)
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    if not group_cols:
        counts = sorted((int(r["__pid"]), int(r["n"])) for r in
                        tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
        offsets, total = [], 0
        for pid, n in counts:
            offsets.append((pid, total))
            total += n
        off = spark.createDataFrame(offsets, "__pid int, __before bigint")
        return tagged.join(F.broadcast(off), "__pid").withColumn(
            out_col, (F.col("__before") + local).cast("bigint")).drop("__pid", "__mid", "__before")

    key = F.struct(*[F.col(c) for c in group_cols])
    stats = {int(r["__pid"]): r for r in tagged.groupBy("__pid").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(key, F.col("__mid")).alias("first"),
        F.max_by(key, F.col("__mid")).alias("last")).collect()}
    pids = sorted(stats)
    # rows of each partition's last group inside that partition
    last_rows = [(p, *[stats[p]["last"][c] for c in group_cols]) for p in pids]
    schema = dict(tagged.dtypes)
    last_df = spark.createDataFrame(last_rows, ", ".join(["__pid int"] + [f"{c} {schema[c]}" for c in group_cols]))
    n_last = {int(r["__pid"]): int(r["n"]) for r in tagged.join(F.broadcast(last_df), ["__pid", *group_cols])
              .groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    # carry: rows of a partition's first group that sit in earlier partitions
    carry_rows, prev = [], None
    for p in pids:
        first, carry = stats[p]["first"], 0
        if prev is not None and stats[prev]["last"] == first:
            carry = n_last[prev]
            if stats[prev]["first"] == first:
                carry += prev_carry
        carry_rows.append((p, *[first[c] for c in group_cols], carry))
        prev, prev_carry = p, carry
    carry_df = spark.createDataFrame(
        carry_rows, ", ".join(["__pid int"] + [f"{c} {schema[c]}" for c in group_cols] + ["__carry bigint"]))
    # within a partition a group's window holds at most one range partition of rows
    w = Window.partitionBy("__pid", *group_cols).orderBy("__mid")
    ranked = tagged.withColumn("__rn", F.row_number().over(w))
    joined = ranked.join(F.broadcast(carry_df), ["__pid", *group_cols], "left")
    pos = F.col("__rn") - 1 + F.coalesce(F.col("__carry"), F.lit(0))
    return joined.withColumn(out_col, pos.cast("bigint")).drop("__pid", "__mid", "__rn", "__carry")
