"""Classification metrics computed from a confusion table.

The only pass over the scored rows is ``groupBy(*groups, label, prediction).count()``,
which partial aggregation shrinks to a few rows per task. Everything after that
works on the confusion table, whose size is groups x classes^2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion(scored: DataFrame, group_cols: list[str] | None = None,
              label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    g = list(group_cols or [])
    return (
        scored.where(F.col(label_col).isNotNull())
        .groupBy(*g, F.col(label_col).alias("label"), F.col(pred_col).alias("prediction"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def report_from_confusion(conf: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Per class precision, recall, F1 and support, plus macro and weighted averages and accuracy.

    Classes are the union of true and predicted labels in each group; a zero
    denominator gives 0. Output: ``(*groups, row_name, precision, recall, f1, support, accuracy)``.
    One job: each confusion cell adds to its true class (support, true
    positives) and its predicted class, one ``groupBy(group, class)`` sums
    that, and window aggregates over the group give the averages.
    """
    g = list(group_cols or [])
    whole = not g
    if whole:
        conf = conf.withColumn("__all", F.lit(0))
        g = ["__all"]
    zero = F.lit(0).cast("bigint")
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(zero)
    contrib = conf.select(*g, F.explode(F.array(
        F.struct(F.col("label").alias("cls"), F.col("n").alias("support"), hit.alias("tp"), zero.alias("predicted")),
        F.struct(F.col("prediction").alias("cls"), zero.alias("support"), zero.alias("tp"), F.col("n").alias("predicted")),
    )).alias("c")).select(*g, "c.*")
    per = contrib.groupBy(*g, "cls").agg(
        F.sum("support").cast("bigint").alias("support"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"))
    per = per.select(*g, "cls", "support", "tp",
                     _safe_div(F.col("tp"), F.col("predicted")).alias("precision"),
                     _safe_div(F.col("tp"), F.col("support")).alias("recall"))
    per = per.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))
    w = Window.partitionBy(*g)
    first = Window.partitionBy(*g).orderBy("cls")
    per = per.select(
        "*",
        F.sum("support").over(w).cast("bigint").alias("total"),
        F.sum("tp").over(w).alias("correct"),
        F.avg("precision").over(w).alias("mp"), F.avg("recall").over(w).alias("mr"), F.avg("f1").over(w).alias("mf"),
        F.sum(F.col("precision") * F.col("support")).over(w).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).over(w).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).over(w).alias("wf"),
        F.row_number().over(first).alias("rn"),
    )

    def row(name, p, r, f, sup):
        return F.struct(name.alias("row_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.alias("support"))

    tot = F.col("total")
    class_row = F.array(row(F.col("cls").cast("string"), F.col("precision"), F.col("recall"), F.col("f1"),
                            F.col("support")))
    avg_rows = F.array(
        row(F.lit("macro avg"), F.col("mp"), F.col("mr"), F.col("mf"), tot),
        row(F.lit("weighted avg"), _safe_div(F.col("wp"), tot), _safe_div(F.col("wr"), tot),
            _safe_div(F.col("wf"), tot), tot),
    )
    rows = F.when(F.col("rn") == 1, F.concat(class_row, avg_rows)).otherwise(class_row)
    out = per.select(*g, _safe_div(F.col("correct"), tot).alias("accuracy"), F.explode(rows).alias("r")).select(
        *g, "r.row_name", "r.precision", "r.recall", "r.f1", "r.support", "accuracy")
    return out.drop("__all") if whole else out


def classification_report(scored: DataFrame, group_cols: list[str] | None = None,
                          label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    g = list(group_cols or [])
    return report_from_confusion(confusion(scored, g, label_col, pred_col), g)


def agreement_from_confusion(conf: DataFrame, group_cols: list[str]) -> DataFrame:
    """The columns of :func:`agreement` from counts of (label, prediction), where the prediction is a cluster id."""
    hits = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
    return conf.groupBy(*group_cols).agg(F.sum("n").alias("n"), (hits / F.sum("n")).alias("raw")).select(
        *group_cols, "n", "raw", F.greatest(F.col("raw"), 1 - F.col("raw")).alias("aligned"))


def agreement(scored: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
              cluster_col: str = "cluster") -> DataFrame:
    """Raw share of cluster == label, and the better of the two id-to-label mappings (k = 2)."""
    g = list(group_cols or [])
    agg = scored.where(F.col(label_col).isNotNull()).groupBy(*g).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg((F.col(cluster_col) == F.col(label_col)).cast("double")).alias("raw"),
    )
    return agg.select(*g, "n", "raw", F.greatest(F.col("raw"), 1 - F.col("raw")).alias("aligned"))
