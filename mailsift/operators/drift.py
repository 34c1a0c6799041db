"""How far score distributions lie apart (two-sample Kolmogorov-Smirnov), at any number of scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import written

#: The test's factor at the 1% level.
CRITICAL = 1.63


def drift_from(known: DataFrame, scored: DataFrame, group_col: str) -> DataFrame:
    """``(group_col, n, drift, alarm)`` for each group of ``scored(group_col, score)`` against all of ``known(score)``.

    ``drift`` is the largest difference, over all cut-offs, between the shares at or below the cut-off, and
    ``alarm`` tells whether chance would exceed it in less than one case of a hundred. Without known scores there are no rows.

    Equal scores are counted before they move. They are sorted over many tasks; what lies below a task's
    range comes from the totals of the others, so that no task holds a group or all known scores.
    """
    points = known.select(F.lit(None).cast(scored.schema[group_col].dataType).alias("of"), "score").unionByName(
        scored.where(F.col(group_col).isNotNull()).select(F.col(group_col).alias("of"), "score")).groupBy("of", "score").agg(F.count(F.lit(1)).alias("n"))
    # written, because a part's number would not survive a second computation
    points = written(points.repartitionByRange("score").withColumn("part", F.spark_partition_id()), "scores")
    is_known = F.col("of").isNull()
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    own_before = points.groupBy("of", "part").agg(F.sum("n").alias("n")).select(
        "of", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).where("of is not null")
    # one row per part
    known_before = points.groupBy("part").agg(F.coalesce(F.sum(F.when(is_known, F.col("n"))), F.lit(0)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("known_before"))
    m = F.col("m")
    totals = points.groupBy("of").agg(F.sum("n").alias("all"))
    n_known = totals.where(is_known).first()
    if n_known is None:
        return scored.select(group_col, F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("drift"), F.lit(False).alias("alarm")).where("false")

    def up_to(rows: Column, *of: str) -> Column:
        return F.coalesce(F.sum(rows).over(Window.partitionBy("part", *of).orderBy("score")), F.lit(0))

    at_score = F.coalesce(F.sum(F.when(is_known, F.col("n"))).over(Window.partitionBy("part", "score")), F.lit(0))
    placed = points.select("*", up_to(F.when(is_known, F.col("n"))).alias("known"), at_score.alias("known_here"),
                           up_to(F.col("n"), "of").alias("own")).where("of is not null")
    # between two scores of a group its share stands still, so the largest difference is at or just below one of them
    shares = placed.join(own_before, ["of", "part"]).join(known_before, "part").join(totals, "of").withColumn("m", F.lit(n_known["all"]))
    own, known_share = F.col("before") + F.col("own"), F.col("known_before") + F.col("known")
    apart = F.greatest(F.abs(own / F.col("all") - known_share / m),
                       F.abs((own - F.col("n")) / F.col("all") - (known_share - F.col("known_here")) / m))
    found = shares.groupBy("of", F.col("all").alias("n"), "m").agg(F.max(apart).alias("drift"))
    return found.select(F.col("of").alias(group_col), "n", "drift", (
        F.col("drift") > CRITICAL * F.sqrt((F.col("n") + m) / (F.col("n").cast("double") * m))).alias("alarm"))
