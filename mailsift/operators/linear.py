"""Linear classifiers trained by one online pass per batch: PA-I and SGD hinge loss.

Both rules are sequential, so the distributed form is parameter mixing
(McDonald, Hall and Mann 2010; Zinkevich et al. 2010): rows are assigned to a
fixed number of shards by a stable rule, each shard runs the rule over its rows
in order starting from the current model, and the shard models are averaged
by row count. The shard count is a saved model parameter, never the
partition count; one shard gives the plain sequential rule.

The pass itself is :func:`mailsift.operators.online_kernels.run_online` inside
``mapInPandas``: every shard has its own partition, sorted, so a task streams
its shard's rows in order with bounded memory.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.vectors import dot_dense
from mailsift.operators import online_kernels

cloudpickle.register_pickle_by_value(online_kernels)

OUT_SCHEMA = "shard long, segment long, n_rows long, weights array<double>, intercept double"


@dataclass
class LinearModel:
    weights: list[float]
    intercept: float = 0.0
    t: int = 0
    rows_seen: int = 0

    @classmethod
    def zero(cls, d: int) -> "LinearModel":
        return cls([0.0] * d, 0.0, 0, 0)

    def margin(self, vec: Column) -> Column:
        return F.lit(float(self.intercept)) + dot_dense(vec, self.weights)

    def predict(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``margin`` = w·x + b and ``prediction`` = 1 if margin > 0 else 0."""
        out = df.withColumn("margin", self.margin(F.col(features_col)))
        return out.withColumn("prediction", F.when(F.col("margin") > 0, 1).otherwise(0).cast("int"))


@dataclass
class OnlineRule:
    """Settings of one online learner. ``kind`` is ``'pa'`` or ``'sgd'``."""

    kind: str
    d: int
    c: float = 1.0
    alpha: float = 1e-4
    t0: float = 1000.0
    intercept_decay: float | None = None

    def __post_init__(self):
        if self.intercept_decay is None:
            self.intercept_decay = 0.01 if self.kind == "pa" else 1.0

    def config(self) -> dict:
        return {"kind": self.kind, "d": self.d, "c": self.c, "alpha": self.alpha, "t0": self.t0,
                "intercept_decay": self.intercept_decay}


def _kernel_input(examples: DataFrame, shard: Column, segment: Column, order_cols: list[str]) -> DataFrame:
    return examples.select(
        shard.cast("long").alias("shard"),
        segment.cast("long").alias("segment"),
        *order_cols,
        F.col("label"),
        F.col("features.idx").alias("idx"),
        F.col("features.val").alias("val"),
    )


def run_pass(examples: DataFrame, rule: OnlineRule, start: LinearModel, shard: Column,
             segment: Column, order_cols: list[str], n_partitions: int) -> list:
    """One Spark job: every (shard, segment) model after its rows, as driver rows (model-sized)."""
    data = _kernel_input(examples, shard, segment, order_cols)
    data = data.repartitionById(n_partitions, F.pmod("shard", F.lit(n_partitions)).cast("int")).sortWithinPartitions("shard", "segment", *order_cols)
    params = dict(rule.config())
    params["start"] = {"weights": list(start.weights), "intercept": start.intercept, "t": start.t}
    payload = json.dumps(params)
    fn = online_kernels.run_online
    out = data.select("shard", "segment", "label", "idx", "val").mapInPandas(
        lambda it: fn(it, payload), OUT_SCHEMA
    )
    return out.collect()


def average(rows, start: LinearModel) -> LinearModel:
    """Row-count-weighted average of shard models; no rows keeps ``start``."""
    total = sum(int(r["n_rows"]) for r in rows)
    if total == 0:
        return start
    w = np.zeros(len(start.weights))
    b = 0.0
    for r in rows:
        w += np.asarray(r["weights"]) * int(r["n_rows"])
        b += float(r["intercept"]) * int(r["n_rows"])
    return LinearModel((w / total).tolist(), b / total, start.t + total, start.rows_seen + total)


def fit_sharded(examples: DataFrame, rule: OnlineRule, batches: list[int], n_shards_col: Column,
                n_shards: int, start: LinearModel | None = None, order_cols: Sequence[str] = ("msg_id",),
                batch_col: str = "batch_id") -> list[tuple[int, LinearModel]]:
    """Per batch (in order): each shard starts from the current model, then average.

    ``examples`` needs ``label``, ``features`` and the columns of batch and order.
    Returns the model after each batch; an empty batch repeats the model.
    """
    model = start or LinearModel.zero(rule.d)
    out = []
    for b in batches:
        part = examples.where(F.col(batch_col) == b)
        rows = run_pass(part, rule, model, n_shards_col, F.lit(0), list(order_cols), n_shards)
        model = average(rows, model)
        out.append((b, model))
    return out


def fit_sequential(examples: DataFrame, rule: OnlineRule, batches: list[int], order_cols: list[str],
                   segment_col: str = "batch_id", start: LinearModel | None = None) -> list[tuple[int, LinearModel]]:
    """One shard, all batches in one job: the model after each batch, in order."""
    model = start or LinearModel.zero(rule.d)
    rows = run_pass(examples, rule, model, F.lit(0), F.col(segment_col), order_cols, 1)
    by_seg = {int(r["segment"]): r for r in rows}
    out = []
    for b in batches:
        r = by_seg.get(int(b))
        if r is not None:
            n = int(r["n_rows"])
            t = model.t + n
            model = LinearModel(list(r["weights"]), float(r["intercept"]), t, model.rows_seen + n)
        out.append((b, model))
    return out


def next_weights(examples: DataFrame, rules: list[OnlineRule], shard: Column, shards: int, order_cols: Sequence[str],
                 n: int, rows_before: int, state: DataFrame | None = None) -> DataFrame:
    """``(kind, idx, weight)`` of several classifiers after one more batch of ``n`` examples, learned in shards and averaged.

    ``state`` is what this returned for the batch before. Weights that are 0 have no row, and bucket
    -1 holds the intercept. They go to the tasks as one row per classifier and shard, and no weight
    passes through the driver, however wide the model is.
    """
    data = examples.select(shard.cast("long").alias("shard"), *order_cols, F.lit(None).cast("string").alias("kind"), "label",
                           F.col("features.idx").alias("idx"), F.col("features.val").alias("val"))
    if state is not None:
        cells = F.collect_list(F.struct("idx", "weight"))
        models = state.coalesce(1).groupBy("kind").agg(cells.alias("cells")).select(
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"), "kind",
            F.col("cells.idx").alias("idx"), F.col("cells.weight").alias("val"))
        data = data.unionByName(models, allowMissingColumns=True)
    payload = json.dumps({"rules": [rule.config() for rule in rules], "t": rows_before})
    fn = online_kernels.run_side_by_side
    learned = data.repartitionById(shards, F.pmod("shard", F.lit(shards)).cast("int")).sortWithinPartitions(
        "shard", F.desc_nulls_last("kind"), *order_cols).select("shard", "kind", "label", "idx", "val").mapInPandas(
        lambda batches: fn(batches, payload), "kind string, idx int, weight double")
    # each task has weighed its model by its examples; the sum has a row per classifier and bucket at most
    return learned.coalesce(1).groupBy("kind", "idx").agg((F.sum("weight") / n).alias("weight")).where("weight <> 0")


def learned_by_mailbox(examples: DataFrame, shared: LinearModel, filters: DataFrame | None = None) -> DataFrame:
    """A PA-I filter of its own for every mailbox, which predicts each message and then learns from it.

    ``examples`` holds ``(mailbox_id, received_at, msg_id, label, features)``; a mailbox's messages come in order
    of ``received_at``, then ``msg_id``. Every filter starts as ``shared``, or, given the ``filters`` that an earlier call
    returned, where that call left it. Returns ``(mailbox_id, n, own_errors, shared_errors, weights, intercept)`` with the
    numbers of messages and mistakes in ``examples``; ``shared`` itself never learns. Mailboxes without examples have no row.

    A mailbox is learned by one task, as each step needs the one before, but its mail streams through in batches.
    """
    data = examples.select("mailbox_id", "received_at", "msg_id", "label", F.col("features.idx").alias("idx"), F.col("features.val").alias("val"))
    if filters is not None:
        # the row without a label comes first and holds the weights, followed by the intercept
        data = data.unionByName(filters.select("mailbox_id", F.concat("weights", F.array("intercept")).alias("val")), allowMissingColumns=True)
    payload = json.dumps({"weights": list(shared.weights), "intercept": shared.intercept, "rule": OnlineRule("pa", len(shared.weights)).config()})
    fn = online_kernels.run_by_owner
    return data.repartition("mailbox_id").sortWithinPartitions("mailbox_id", F.asc_nulls_first("received_at"), F.asc_nulls_first("msg_id")).select(
        "mailbox_id", "label", "idx", "val").mapInPandas(
        lambda batches: fn(batches, payload),
        "mailbox_id long, n long, own_errors long, shared_errors long, weights array<double>, intercept double")
