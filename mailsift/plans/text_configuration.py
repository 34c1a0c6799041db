"""The choice of how a filter reads mail: feature width, stop words and stemming, by cross-validation.

Configurations are numbered, the simplest first, and all of them are judged together. Only the hashes of a
message's words are stored; its vectors are made from them a batch at a time, once to learn and once to judge.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import remove_stop_words, word_tokens
from mailsift.operators import features as feat
from mailsift.operators import naive_bayes as nb
from mailsift.operators.buckets import row_numbers, signed_sums, token_hashes
from mailsift.plans.archive import Archive
from mailsift.session import scratch_dir, written
from mailsift.sources.tables import stop_words

# the batch functions below travel to the workers by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTHS = (100, 5_000, 100_000)
FOLDS = 5


def choose_text_configuration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of naive Bayes over the labelled archive for each way to read it, and which of them to use.

    The chosen settings are saved for training and scoring (:func:`saved_configuration`).
    """
    mail = Archive(spark, base_dir).messages().where("label is not null").select(
        F.pmod("msg_id", F.lit(FOLDS)).cast("int").alias("fold"), "label", "message")
    return compared(mail, stop_words(spark, base_dir, "english"), scratch_dir(spark, "text-configuration"))


def compared(mail: DataFrame, words: Iterable[str], path: str, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """``(d, drop_stop_words, stemmed, n, errors, chosen)`` for ``mail(fold, label, message)``, labels 0 and 1.

    Each fold is predicted by a model of the others. If they hold one label only, it is predicted; if they
    are empty, the fold isn't judged. Of equally good configurations the simplest is chosen and saved at ``path``.
    """
    spark = mail.sparkSession
    found = {r["config"]: r for r in _errors(written(_readings(mail, words), "hashed-words"), widths).collect()}
    rows = []
    for i in range(4 * len(widths)):
        n, errors = (found[i]["n"], found[i]["errors"]) if i in found else (0, 0)
        rows.append((widths[i // 4], i // 2 % 2 == 1, i % 2 == 1, n, errors))
    best = min(range(len(rows)), key=lambda i: rows[i][4])
    d, drop, stemmed, _, _ = rows[best]
    settings = feat.feature_settings(d, stop_words=words if drop else None, stemmer="snowball" if stemmed else None)
    spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1).write.text(path)
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "d int, drop_stop_words boolean, stemmed boolean, n bigint, errors bigint, chosen boolean")


def saved_configuration(spark: SparkSession, path: str) -> dict:
    """The text settings saved by :func:`compared`, as a filter is trained with; its model hands them on to scoring."""
    return json.loads(spark.read.text(path).first()["value"])


def _readings(mail: DataFrame, words: Iterable[str]) -> DataFrame:
    """``(fold, label, reading_0 .. reading_3)``: the hashes of each message's words, with stop words and without, as they are and stemmed."""
    texts = F.col("message"), remove_stop_words(F.col("message"), words)
    return mail.select("fold", "label", *[
        token_hashes(word_tokens(texts[i // 2]), "snowball" if i % 2 else None).alias(f"reading_{i}") for i in range(4)])


def _unit_vectors(batch: pa.RecordBatch, widths: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(config, rows, idx, val)``: the cells of a batch of readings in each configuration."""
    for reading in range(4):
        hashes = batch.column(f"reading_{reading}")
        rows, flat = row_numbers(hashes), hashes.flatten().to_numpy(zero_copy_only=False)
        for i, d in enumerate(widths):
            at, idx, val = signed_sums(rows, flat, d)
            yield 4 * i + reading, at, idx, val / np.sqrt(np.bincount(at, val * val, batch.num_rows))[at]


def _task_sums(batches: Iterator[pa.RecordBatch], widths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """``(config, fold, label, idx, s1, s2)`` of a task's readings, as :func:`nb.class_sums` has them."""
    sums = [np.zeros((2, FOLDS * 2 * d)) for d in widths for _ in range(4)]
    counts = np.zeros(FOLDS * 2)
    for batch in batches:
        group = 2 * batch.column("fold").to_numpy() + batch.column("label").to_numpy()
        counts += np.bincount(group, minlength=FOLDS * 2)
        for config, rows, idx, val in _unit_vectors(batch, widths):
            d = widths[config // 4]
            for total, x in zip(sums[config], (val, val * val)):
                total += np.bincount(group[rows] * d + idx, x, len(total))
    for config, (s1, s2) in enumerate(sums):
        d = widths[config // 4]
        for groups, idx, *values in ((np.flatnonzero(counts), None, counts[counts > 0], counts[counts > 0]),
                                     (np.flatnonzero(s2) // d, np.flatnonzero(s2) % d, s1[s2 > 0], s2[s2 > 0])):
            idx = np.full(len(groups), -1) if idx is None else idx
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(x.astype(np.int32)) for x in (np.full(len(groups), config), groups // 2, groups % 2, idx)], *map(pa.array, values)],
                ["config", "fold", "label", "idx", "s1", "s2"])


def _judged(batches: Iterator[pa.RecordBatch], widths: tuple[int, ...], models: list[np.ndarray], constants: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(config, n, errors)`` of each batch of readings. A fold whose constant is NaN isn't judged."""
    for batch in batches:
        fold, spam = batch.column("fold").to_numpy(), batch.column("label").to_numpy() == 1
        found = []
        for config, rows, idx, val in _unit_vectors(batch, widths):
            square, linear = models[config][:, fold[rows], idx]
            score = np.bincount(rows, val * (square * val + linear), len(fold)) + constants[config, fold]
            known = ~np.isnan(score)
            found.append((config, int(known.sum()), int(((score > 0) != spam)[known].sum())))
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64()))], ["config", "n", "errors"])


def _errors(readings: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """``(config, n, errors)`` of predicting each fold by a model of the others."""
    # a task has a row per configuration, fold, label and bucket, so there are no more tasks than cores, however large the archive
    tasks = readings.coalesce(readings.sparkSession.sparkContext.defaultParallelism)
    sums = written(tasks.mapInArrow(lambda batches: _task_sums(batches, widths), "config int, fold int, label int, idx int, s1 double, s2 double")
                   .groupBy("config", "fold", "label", "idx").agg(F.sum("s1").alias("s1"), F.sum("s2").alias("s2")), "sums-by-configuration")
    # as many rows as folds and labels
    counts = {(r["fold"], r["label"]): r["s1"] for r in sums.where("idx < 0").select("fold", "label", "s1").distinct().collect()}
    others = {f: [sum(n for (g, k), n in counts.items() if g != f and k == label) for label in (0, 1)] for f in range(FOLDS)}
    both = [f for f, n in others.items() if min(n) > 0]
    constants = np.full((4 * len(widths), FOLDS), np.nan)
    for f, n in others.items():
        if max(n) > 0:
            constants[:, f] = math.log(n[1] / n[0]) if f in both else math.copysign(math.inf, n[1] - n[0])
    # two factors for each configuration, fold and bucket, whatever the number of messages; they go to every task as one constant
    models = [np.zeros((2, FOLDS, d)) for d in widths for _ in range(4)]
    if both:
        factors, added = _models(sums, {f: others[f] for f in both})
        for r in added.collect():
            constants[r["config"], r["fold"]] += r["constant"]
        for part in factors.toArrow().to_batches():
            config, fold, idx, *values = (c.to_numpy() for c in part.columns)
            for i in np.unique(config):
                here = config == i
                models[i][:, fold[here], idx[here]] = [v[here] for v in values]
    return readings.mapInArrow(lambda batches: _judged(batches, widths, models, constants), "config int, n bigint, errors bigint").groupBy(
        "config").agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))


def _models(sums: DataFrame, counts: dict[int, list[float]]) -> tuple[DataFrame, DataFrame]:
    """What a bucket and what its absence add to spam's score over ham's, for the model without each fold.

    Returns ``(config, fold, idx, square, linear)`` with the factors of ``x^2`` and ``x``, and
    ``(config, fold, constant)``. Buckets that no example uses tell the labels apart in no model.
    """
    def without(fold: int, label: int, column: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("fold") != fold) & (F.col("label") == label), F.col(column))), F.lit(0.0)).alias(f"{column}_{label}")

    per_fold = [F.struct(F.lit(f).alias("fold"), *[F.lit(float(n)).alias(f"n_{k}") for k, n in enumerate(ns)],
                         *[without(f, k, c) for k in (0, 1) for c in ("s1", "s2")]) for f, ns in counts.items()]
    rest = written(sums.where("idx >= 0").groupBy("config", "idx").agg(F.array(*per_fold).alias("folds")).select(
        "config", "idx", F.inline("folds")), "sums-without-fold")
    pooled = F.expr("(s2_0 + s2_1) / (n_0 + n_1) - pow((s1_0 + s1_1) / (n_0 + n_1), 2)")
    floors = rest.groupBy("config", "fold").agg(F.max(pooled).alias("widest")).select(
        "config", "fold", F.when(F.col("widest") > 0, F.col("widest") * nb.EPSILON_SCALE).otherwise(nb.EPSILON_SCALE).alias("floor"))
    cells = rest.join(F.broadcast(floors), ["config", "fold"]).selectExpr(
        "config", "fold", "idx", *[f"s1_{k} / n_{k} as mean_{k}" for k in (0, 1)],
        *[f"greatest(s2_{k} / n_{k} - pow(s1_{k} / n_{k}, 2), 0) + floor as var_{k}" for k in (0, 1)]).selectExpr(
        "config", "fold", "idx", "0.5D / var_0 - 0.5D / var_1 as square", "mean_1 / var_1 - mean_0 / var_0 as linear",
        "0.5D * (ln(var_0) + mean_0 * mean_0 / var_0 - ln(var_1) - mean_1 * mean_1 / var_1) as constant")
    return cells.drop("constant"), cells.groupBy("config", "fold").agg(F.sum("constant").alias("constant"))
