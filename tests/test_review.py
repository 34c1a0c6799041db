"""Suspect labels and explanations against brute force."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import murmur3_32
from mailsift.functions.text import word_tokens
from mailsift.operators.left_out import left_out_margins
from mailsift.plans import archive, review


def dense(rows, d=100):
    x = np.zeros((len(rows), d))
    for i, r in enumerate(rows):
        for c in r["features"]:
            x[i, c["idx"]] = c["val"]
    return x


def bayes_margin(x, labels, at):
    """Label 1's score minus label 0's for the vector ``at``, by a model of ``x``."""
    floor = 1e-9 * x.var(0).max() or 1e-9
    scores = []
    for k in (0, 1):
        own = x[labels == k]
        var = own.var(0) + floor
        scores.append(math.log(len(own)) - 0.5 * (np.log(2 * np.pi * var) + (at - own.mean(0)) ** 2 / var).sum())
    return scores[1] - scores[0]


def test_suspects_equal_models_fitted_without_the_text(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r["msg_id"]: r for r in review.suspect_labels(spark, folder).collect()}
    a = archive.Archive(spark, folder)
    rows = a.vectors().where("label is not null").join(a.messages().select("msg_id", "message"), "msg_id").collect()
    x, labels, texts = dense(rows), np.array([r["label"] for r in rows]), np.array([r["message"] for r in rows])
    want = {}
    for i, r in enumerate(rows):
        others = texts != texts[i]
        margin = bayes_margin(x[others], labels[others], x[i]) * (1 if r["label"] == 0 else -1)
        if margin > 0 and x[i].any():
            want[r["msg_id"]] = margin
    assert want and set(got) == set(want)
    for k, margin in want.items():
        assert got[k]["margin"] == pytest.approx(margin, rel=1e-5, abs=1e-5)


def test_a_text_whose_model_lacks_a_label_has_no_margin(spark):
    # made-up examples: only one text is labelled 1
    rows = [("a", 0, [(0, 1.0)]), ("b", 0, [(1, 1.0)]), ("c", 1, [(2, 1.0)]), ("c", 0, [(2, 1.0)]), ("empty", 0, [])]
    examples = spark.createDataFrame(rows, "text string, label int, features array<struct<idx:int,val:double>>")
    got = {r["text"]: r["margin"] for r in left_out_margins(examples, "text", 3).collect()}
    assert set(got) == {"a", "b", "c"} and got["c"] is None and got["a"] is not None
    assert left_out_margins(examples.where("false"), "text", 3).count() == 0


def test_explanations_equal_brute_force(spark):
    # made-up messages and weights in 50 buckets, so that some words share one
    texts = ["win cash now cash", "lunch at noon", "WIN a prize prize prize today é", "", None, "a b c", " ".join(f"w{i % 40}" for i in range(300))]
    weights = {i: math.sin(i) for i in range(0, 50, 2)} | {-1: 0.05}
    messages = spark.createDataFrame(list(enumerate(texts)), "id long, message string")
    table = spark.createDataFrame(list(weights.items()), "idx int, weight double")
    got = {}
    for r in review.explained(messages, ["id"], table, 50).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append((r["rank"], r["token"], r["contribution"], round(r["score"], 9)))
    want = {}
    for m in messages.select("id", word_tokens(F.coalesce("message", F.lit(""))).alias("tokens")).collect():
        sums, parts = np.zeros(50), {}
        for t in m["tokens"]:
            h = murmur3_32(t.encode())
            sums[abs(h) % 50] += 1 if h >= 0 else -1
            parts[t] = parts.get(t, 0) + (1 if h >= 0 else -1) * weights.get(abs(h) % 50, 0.0)
        norm = np.linalg.norm(sums)
        score = sum(parts.values()) / norm + weights[-1] if norm else 0
        if score > 0:
            best = sorted((-round(p / norm, 6), t) for t, p in parts.items() if round(p / norm, 6) > 0)[:5]
            want[m["id"]] = [(i, t, -p, round(score, 9)) for i, (p, t) in enumerate(best, 1)]
    assert want and {k: [(r, t) for r, t, *_ in v] for k, v in got.items()} == {k: [(r, t) for r, t, *_ in v] for k, v in want.items() if v}
    for k, rows in got.items():
        assert np.allclose([r[2:] for r in rows], [r[2:] for r in want[k]], atol=1e-6)


def test_the_archive_filter_is_that_of_the_narrow_learner(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r["idx"]: r["weight"] for r in review.archive_filter(spark, folder, 100).collect()}
    examples = archive.Archive(spark, folder).vectors().where("label is not null").select(
        "msg_id", "label", "features", archive.batch_of().alias("batch_id"), archive.shard_of().alias("shard"))
    rule = archive.lin.OnlineRule("pa", 100)
    model = archive.lin.fit_sharded(examples, rule, archive.BATCHES, F.col("shard"), archive.N_SHARDS)[-1][1]
    assert [got.get(i, 0.0) for i in range(100)] == pytest.approx(model.weights) and got[-1] == pytest.approx(model.intercept)
