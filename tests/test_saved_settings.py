"""Models at full width, and scoring by the settings that a model was saved with."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.operators import linear as lin
from mailsift.operators import naive_bayes as nb
from mailsift.plans import streams
from mailsift.streaming import jobs
from test_streaming import INDEX, make_feed, write_part

WIDE = 100_000


def test_wide_models_score_like_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.zeros((20, WIDE))
    for row in x[1:]:
        row[rng.choice(WIDE, 30, replace=False)] = rng.normal(size=30)
    rows = [(i, [(int(k), float(row[k])) for k in np.flatnonzero(row)]) for i, row in enumerate(x)]
    df = spark.createDataFrame(rows, "msg_id long, features array<struct<idx:int,val:double>>")

    w = rng.normal(size=WIDE)
    got = {r["msg_id"]: r["margin"] for r in lin.LinearModel(w.tolist(), 0.25).predict(df).collect()}
    assert [got[i] for i in range(20)] == pytest.approx((x @ w + 0.25).tolist())

    mean, var = rng.normal(size=(2, WIDE)) * 1e-3, rng.uniform(0.5, 1.5, size=(2, WIDE))
    model = nb.GaussianNBModel([0, 1], [5, 7], mean.tolist(), var.tolist(), 1e-9)
    scores = [np.log(n / 12) - 0.5 * (np.log(2 * np.pi * (v + 1e-9)) + (x - m) ** 2 / (v + 1e-9)).sum(1)
              for n, m, v in zip((5, 7), mean, var)]
    got = {r["msg_id"]: r["prediction"] for r in model.predict(df).collect()}
    assert [got[i] for i in range(20)] == np.argmax(scores, 0).tolist()


@pytest.fixture(scope="module")
def feed(spark):
    root = tempfile.mkdtemp(prefix="mailsift-settings-")
    write_part(spark, os.path.join(root, "feed"), make_feed(), "part")
    return os.path.join(root, "feed", "*")


def test_scoring_takes_width_and_stop_list_from_the_model(spark, feed):
    work = tempfile.mkdtemp(prefix="mailsift-settings-")
    store = streams.train(spark, feed, "pa", INDEX, os.path.join(work, "train"), d=5000, stop_list=["today", "free"])
    config = jobs.load_config(store, "pa")
    assert config["features"]["buckets"] == 5000 and config["features"]["stop_list"] == ["free", "today"]
    seen = []
    predict = jobs.load_linear(store, "pa").predict
    handler = jobs.ScoreHandler(lambda v: seen.append({c["idx"] for r in v.collect() for c in r["features"]}) or predict(v),
                                config, os.path.join(work, "metrics"), None)
    jobs.run_stream(jobs.feed_stream(spark, feed), handler, os.path.join(work, "checkpoint"))
    trained = spark.read.parquet(os.path.join(work, "train", "vectors")).select(F.inline("features")).collect()
    assert seen[0] == {r["idx"] for r in trained} and max(seen[0]) >= 100


def test_streamed_shards_equal_sharded_passes_over_a_table(spark, feed):
    work = tempfile.mkdtemp(prefix="mailsift-shards-")
    store = streams.train(spark, feed, "pa", INDEX, work, d=20, shards=3)
    vectors = spark.read.parquet(os.path.join(work, "vectors"))
    shard = F.floor(F.col("line_id") / 10) % 3
    want = lin.fit_sharded(vectors, lin.OnlineRule("pa", 20), list(range(6)), shard, 3, None, ["line_id", "pos"], "batch_seq")
    got = {r["batch_seq"]: r for r in streams.linear_versions(store, "pa").collect()}
    assert sorted(got) == [b for b, _ in want]
    for i, (b, model) in enumerate(want, 1):
        assert (got[b]["batches_seen"], got[b]["rows_seen"]) == (i, model.rows_seen)
        assert got[b]["weights"] == pytest.approx(model.weights)


def test_every_shard_has_its_own_task(spark):
    rows = [(i, 0, i % 2, [(i % 5, 1.0)]) for i in range(40)]
    df = spark.createDataFrame(rows, "msg_id long, batch_id long, label int, features array<struct<idx:int,val:double>>")
    out = lin.run_pass(df, lin.OnlineRule("pa", 5), lin.LinearModel.zero(5), F.col("msg_id") % 4, F.lit(0), ["msg_id"], 4)
    assert [(r["shard"], r["n_rows"]) for r in out] == [(0, 10), (1, 10), (2, 10), (3, 10)]
