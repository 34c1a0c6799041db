"""ROC curves of scored messages, at any number of distinct scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def roc_curve(scores: DataFrame, scratch: str) -> DataFrame:
    """``(kind, ham_percent, cutoff, recall, auc)`` for ``scores(kind, score, label)``, labels 0 (ham) and 1 (spam).

    ``cutoff`` is the lowest score with at most ``ham_percent`` % of the ham strictly above it, ``recall``
    the share of spam above it. ``auc`` is the chance that spam outscores ham, equal scores counting
    half. A kind without ham or without spam has no rows.

    Scores are sorted over many tasks; the counts above a task's range come from the totals of
    the others. ``scratch`` is a new folder for the sorted scores.
    """
    spark = scores.sparkSession
    points = scores.groupBy("kind", "score").agg(
        F.count_if(F.col("label") == 0).alias("ham"), F.count_if(F.col("label") == 1).alias("spam"))
    # written, because a part's number would not survive a second computation
    points.repartitionByRange("kind", "score").withColumn("part", F.spark_partition_id()).write.parquet(scratch)
    points = spark.read.parquet(scratch)

    higher_parts = Window.partitionBy("kind").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    totals = points.groupBy("kind", "part").agg(F.sum("ham").alias("ham"), F.sum("spam").alias("spam")).select(
        "kind", "part", *[F.coalesce(F.sum(c).over(higher_parts), F.lit(0)).alias(f"{c}_before") for c in ("ham", "spam")])
    higher = Window.partitionBy("kind", "part").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = points.join(totals, ["kind", "part"]).select(
        "kind", "score", "ham", "spam",
        *[(F.col(f"{c}_before") + F.coalesce(F.sum(c).over(higher), F.lit(0))).alias(f"{c}_above") for c in ("ham", "spam")])

    whole = points.groupBy("kind").agg(F.sum("ham").alias("all_ham"), F.sum("spam").alias("all_spam")).where(
        "all_ham > 0 and all_spam > 0")
    steps = above.join(whole, "kind").groupBy(
        "kind", F.expr("cast((100 * ham_above + all_ham - 1) div all_ham as int)").alias("ham_percent")).agg(
        F.min(F.struct("score", "spam_above")).alias("lowest"),
        F.sum(F.col("ham") * (F.col("spam_above") + F.col("spam") / 2)).alias("pairs"))
    percents = whole.select("*", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("ham_percent"))
    by_kind = Window.partitionBy("kind")
    found = percents.join(steps, ["kind", "ham_percent"], "left").select(
        "kind", "ham_percent", "all_spam", F.min("lowest").over(by_kind.orderBy("ham_percent")).alias("lowest"),
        (F.sum("pairs").over(by_kind) / F.col("all_ham") / F.col("all_spam")).alias("auc"))
    return found.select("kind", "ham_percent", F.col("lowest.score").alias("cutoff"),
                        (F.col("lowest.spam_above") / F.col("all_spam")).alias("recall"), "auc")
