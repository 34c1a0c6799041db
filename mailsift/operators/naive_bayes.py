"""Gaussian naive Bayes over sparse unit vectors, trained batch by batch.

State is one row per ``(label, idx)`` with the class count ``n``, the mean
and ``m2`` (sum of squared deviations) of feature ``idx`` over *all* examples
of the class, implicit zeros included. A batch is summarized by one
aggregation over the non-zero cells (sums and sums of squares) plus the class
counts, and added to the stored state, so any batching gives the same model as
one pass.

Prediction compiles the model (classes x buckets numbers) into literal arrays:
the log-likelihood at ``x = 0`` is a constant per class, and each non-zero
cell adds ``-(x^2 - 2 x mean) / (2 v)``. No join and no per-row Python.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.vectors import weighted_sum

STATE_SCHEMA = "label int, idx int, n bigint, mean double, m2 double"
EPSILON_SCALE = 1e-9


def batch_moments(examples: DataFrame, d: int, group_cols: list[str] | None = None) -> DataFrame:
    """Per (group, label, idx): ``n``, ``mean`` and ``m2`` of one batch of examples.

    ``examples`` holds ``label`` and ``features``; every idx in ``0..d-1`` gets
    a row for each label present.
    """
    g = list(group_cols or [])
    counts = examples.groupBy(*g, "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    sums = (
        examples.select(*g, "label", F.inline("features"))
        .groupBy(*g, "label", "idx")
        .agg(F.sum("val").alias("s1"), F.sum(F.col("val") * F.col("val")).alias("s2"))
    )
    grid = counts.select(*g, "label", "n", F.explode(F.sequence(F.lit(0), F.lit(d - 1))).alias("idx"))
    joined = grid.join(sums, on=[*g, "label", "idx"], how="left")
    s1 = F.coalesce(F.col("s1"), F.lit(0.0))
    s2 = F.coalesce(F.col("s2"), F.lit(0.0))
    return joined.select(
        *g,
        "label",
        "idx",
        "n",
        (s1 / F.col("n")).alias("mean"),
        F.greatest(s2 - s1 * s1 / F.col("n"), F.lit(0.0)).alias("m2"),
    )


def epsilon(examples: DataFrame, d: int, group_cols: list[str] | None = None) -> DataFrame:
    """``1e-9 x`` the largest per-bucket population variance over all examples (1e-9 if 0)."""
    g = list(group_cols or [])
    pooled = examples.withColumn("label", F.lit(0))
    m = batch_moments(pooled, d, g)
    var = F.max(F.col("m2") / F.col("n"))
    out = m.groupBy(*g).agg(var.alias("vmax"))
    return out.select(
        *g, F.when(F.col("vmax") > 0, F.col("vmax") * EPSILON_SCALE).otherwise(EPSILON_SCALE).alias("epsilon")
    )


def epsilon_from_state(state: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Epsilon from a class-moment table: pooled variance per idx via the same merge."""
    g = list(group_cols or [])
    tot = state.groupBy(*g, "idx").agg(
        F.sum("n").alias("N"),
        F.sum(F.col("n") * F.col("mean")).alias("S1"),
        F.sum(F.col("m2") + F.col("n") * F.col("mean") * F.col("mean")).alias("S2"),
    )
    var = F.greatest(F.col("S2") / F.col("N") - (F.col("S1") / F.col("N")) ** 2, F.lit(0.0))
    out = tot.groupBy(*g).agg(F.max(var).alias("vmax"))
    return out.select(
        *g, F.when(F.col("vmax") > 0, F.col("vmax") * EPSILON_SCALE).otherwise(EPSILON_SCALE).alias("epsilon")
    )


def fit(examples: DataFrame, d: int) -> DataFrame:
    """One-shot fit: ``(label, idx, n, mean, var, epsilon)``."""
    m = batch_moments(examples, d)
    eps = epsilon(examples, d).first()["epsilon"]
    return m.select("label", "idx", "n", "mean", (F.col("m2") / F.col("n")).alias("var"),
                    F.lit(eps).alias("epsilon"))


def with_variance(state: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """State ``(label, idx, n, mean, m2)`` to model rows ``(label, idx, n, mean, var, epsilon)``."""
    g = list(group_cols or [])
    eps = epsilon_from_state(state, g)
    if g:
        # one epsilon per group: as many rows as groups, joined without shuffling the state
        joined = state.join(F.broadcast(eps), on=g, how="inner")
    else:
        row = eps.first()
        joined = state.withColumn("epsilon", F.lit(row["epsilon"] if row else EPSILON_SCALE))
    return joined.select(*g, "label", "idx", "n", "mean", (F.col("m2") / F.col("n")).alias("var"), "epsilon")


@dataclass
class GaussianNBModel:
    """A fitted model on the driver: per label its count, means and variances."""

    labels: list[int]
    counts: list[int]
    means: list[list[float]]
    variances: list[list[float]]
    epsilon: float

    @classmethod
    def from_rows(cls, rows, d: int) -> "GaussianNBModel":
        by_label: dict[int, dict] = {}
        eps = None
        for r in rows:
            e = by_label.setdefault(int(r["label"]), {"n": int(r["n"]), "mean": [0.0] * d, "var": [0.0] * d})
            e["mean"][int(r["idx"])] = float(r["mean"])
            e["var"][int(r["idx"])] = float(r["var"])
            eps = float(r["epsilon"])
        labels = sorted(by_label)
        return cls(
            labels=labels,
            counts=[by_label[k]["n"] for k in labels],
            means=[by_label[k]["mean"] for k in labels],
            variances=[by_label[k]["var"] for k in labels],
            epsilon=eps if eps is not None else EPSILON_SCALE,
        )

    def score(self, vec: Column, i: int) -> Column:
        total = sum(self.counts)
        v = [x + self.epsilon for x in self.variances[i]]
        mu = self.means[i]
        const = math.log(self.counts[i] / total) - 0.5 * sum(
            math.log(2 * math.pi * vj) + mj * mj / vj for vj, mj in zip(v, mu)
        )
        a = [-0.5 / vj for vj in v]
        b = [mj / vj for vj, mj in zip(v, mu)]
        return F.lit(const) + weighted_sum(vec, a, b)

    def predict(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``prediction``: the label with the highest log-likelihood, ties to the lower label."""
        if not self.labels:
            raise ValueError("the model has no classes")
        names = [f"__s{i}" for i in range(len(self.labels))]
        scored = df.select("*", *[self.score(F.col(features_col), i).alias(nm) for i, nm in enumerate(names)])
        best_label: Column = F.lit(self.labels[0])
        best_score: Column = F.col(names[0])
        for i in range(1, len(self.labels)):
            better = F.col(names[i]) > best_score
            best_label = F.when(better, F.lit(self.labels[i])).otherwise(best_label)
            best_score = F.greatest(best_score, F.col(names[i]))
        return scored.withColumn("prediction", best_label.cast("int")).drop(*names)


# ----------------------------------------------------------- batch-by-batch state


def class_sums(examples: DataFrame, group_cols: list[str]) -> DataFrame:
    """One aggregation: per (group, label, idx) the sum and sum of squares of the cells.

    Every example also adds a count cell at idx -1 (value 1), so that row's
    ``s1`` is the class count; the result has groups x labels x (d + 1) rows.
    """
    count_cell = F.array(F.struct(F.lit(-1).alias("idx"), F.lit(1.0).alias("val")))
    cells = examples.select(*group_cols, "label", F.inline(F.concat(F.col("features"), count_cell)))
    return cells.groupBy(*group_cols, "label", "idx").agg(
        F.sum("val").alias("s1"), F.sum(F.col("val") * F.col("val")).alias("s2"))


def as_sums(state: DataFrame) -> DataFrame:
    """A state as class sums ``(label, idx, s1, s2)``, the form in which batches can be added to it."""
    cell = F.struct("idx", (F.col("n") * F.col("mean")).alias("s1"), (F.col("m2") + F.col("n") * F.col("mean") ** 2).alias("s2"))
    count = F.struct(F.lit(-1).alias("idx"), F.col("n").cast("double").alias("s1"), F.col("n").cast("double").alias("s2"))
    return state.select("label", F.inline(F.when(F.col("idx") == 0, F.array(cell, count)).otherwise(F.array(cell))))


def next_states(sums: DataFrame, batch_col: str, labels: Iterable[int], d: int, state: DataFrame | None = None) -> DataFrame:
    """The state after each batch with ``sums`` (see :func:`class_sums`), each built on the one before, the first on ``state``.

    Returns ``(version, label, idx, n, mean, m2)``, where the batch is the version; labels have rows
    from their first example on. A window holds one bucket's sums, a row for each batch.
    """
    sums = sums.withColumnRenamed(batch_col, "version")
    cells = sums.select("version").distinct().select("version", F.explode(F.array(*map(F.lit, sorted(labels)))).alias("label")).select(
        "*", F.explode(F.sequence(F.lit(-1), F.lit(d - 1))).alias("idx")).join(
        sums, ["version", "label", "idx"], "left").fillna(0.0, ["s1", "s2"])
    if state is not None:
        cells = cells.unionByName(as_sums(state), allowMissingColumns=True)
    so_far = Window.partitionBy("label", "idx").orderBy(F.asc_nulls_first("version"))
    n = F.max(F.when(F.col("idx") == -1, F.col("s1"))).over(Window.partitionBy("version", "label"))
    return cells.select("version", "label", "idx", *[F.sum(c).over(so_far).alias(c) for c in ("s1", "s2")]).where(
        "version is not null").withColumn("n", F.round(n).cast("bigint")).where("idx >= 0 and n > 0").select(
        "version", "label", "idx", "n", (F.col("s1") / F.col("n")).alias("mean"),
        F.greatest(F.col("s2") - F.col("s1") * F.col("s1") / F.col("n"), F.lit(0.0)).alias("m2"))


def state_from_sums(sums: DataFrame) -> DataFrame | None:
    """State ``(label, idx, n, mean, m2)`` from class sums, which may be spread over several rows; None without any.

    Sums can be added in any order, so the state doesn't depend on batches. Buckets that no
    example uses have no rows: their mean and variance are 0. Bucket 0 always has.
    """
    counts = {int(r["label"]): int(r["n"]) for r in sums.where("idx < 0").groupBy("label").agg(F.sum("s1").alias("n")).collect()}
    if not counts:
        return None
    per_label = [F.coalesce(F.sum(F.when((F.col("label") == k) & (F.col("idx") >= 0), F.col(c))), F.lit(0.0)).alias(f"{c}_{k}")
                 for k in counts for c in ("s1", "s2")]
    wide = sums.groupBy(F.greatest("idx", F.lit(0)).alias("idx")).agg(*per_label)

    def moments(label: int, n: int) -> Column:
        s1, s2 = F.col(f"s1_{label}"), F.col(f"s2_{label}")
        return F.struct(F.lit(label).alias("label"), F.lit(n).cast("bigint").alias("n"), (s1 / n).alias("mean"),
                        F.greatest(s2 - s1 * s1 / n, F.lit(0.0)).alias("m2"))

    return wide.select("idx", F.inline(F.array(*[moments(*item) for item in sorted(counts.items())]))).select(
        "label", "idx", "n", "mean", "m2")


def earlier_models(sums: DataFrame, time_col: str, labels: list[int], d: int) -> DataFrame:
    """For each time with class sums, the model of all examples of earlier times.

    Returns ``(time_col, n_trained, model)``, where ``model`` lists per label seen so far its
    constant and the factors of ``x^2`` and ``x``. Times without earlier examples have no row.
    A window holds one bucket's sums, a row for each time.
    """
    every = sums.select(time_col).distinct().select(
        time_col, F.explode(F.array(*[F.lit(k) for k in labels])).alias("label")).select(
        "*", F.explode(F.sequence(F.lit(-1), F.lit(d - 1))).alias("idx"))
    earlier = Window.partitionBy("label", "idx").orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    past = every.join(sums, [time_col, "label", "idx"], "left").select(
        time_col, "label", "idx", *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(c) for c in ("s1", "s2")])
    counts = past.where("idx < 0 and s1 > 0").select(time_col, "label", F.col("s1").alias("n"))
    cells = past.where("idx >= 0").join(counts, [time_col, "label"])
    pooled = cells.groupBy(time_col, "idx").agg(*[F.sum(c).alias(c) for c in ("n", "s1", "s2")]).groupBy(time_col).agg(
        F.max("n").alias("total"), F.max(F.col("s2") / F.col("n") - (F.col("s1") / F.col("n")) ** 2).alias("widest"))
    mean, m2 = F.col("s1") / F.col("n"), F.greatest(F.col("s2") - F.col("s1") * F.col("s1") / F.col("n"), F.lit(0.0))
    floor = F.when(F.col("widest") > 0, F.col("widest") * EPSILON_SCALE).otherwise(EPSILON_SCALE)
    rows = cells.join(pooled, time_col).select(
        time_col, "label", "idx", "n", "total", mean.alias("mean"), (m2 / F.col("n") + floor).alias("var"))
    factors = F.array_sort(F.collect_list(F.struct(
        "idx", (-0.5 / F.col("var")).alias("square"), (F.col("mean") / F.col("var")).alias("linear"))))
    spread = F.sum(F.log(2 * math.pi * F.col("var")) + F.col("mean") * F.col("mean") / F.col("var"))
    return rows.groupBy(time_col, "label", "n", "total").agg(factors.alias("factors"), spread.alias("spread")).groupBy(
        time_col, F.col("total").cast("bigint").alias("n_trained")).agg(F.collect_list(F.struct(
            "label", (F.log(F.col("n") / F.col("total")) - 0.5 * F.col("spread")).alias("constant"), "factors")).alias("model"))


def predicted_by(model: Column, vec: Column) -> Column:
    """The most likely label under a model column of :func:`earlier_models`, ties to the lower label."""
    def score(label: Column) -> Column:
        def add(total: Column, cell: Column) -> Column:
            factor = label["factors"][cell["idx"]]
            return total + cell["val"] * (factor["square"] * cell["val"] + factor["linear"])

        return F.struct((label["constant"] + F.aggregate(vec, F.lit(0.0), add)).alias("score"), (-label["label"]).alias("lower"))

    return -F.array_max(F.transform(model, score))["lower"]


