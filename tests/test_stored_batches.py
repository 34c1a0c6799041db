"""What is stored batch by batch: recent rows, model versions, wide weights, centres and metrics.

All feed lines and messages are made up for the tests.
"""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.operators import kmeans as km
from mailsift.operators import linear as lin
from mailsift.operators.features import feature_settings
from mailsift.plans import archive, streams
from mailsift.streaming.jobs import RecentBatches
from test_streaming import HAM, INDEX, SPAM, drop_commits, make_feed, write_part

VECTOR = "array<struct<idx:int,val:double>>"


@pytest.fixture(scope="module")
def feed(spark):
    root = tempfile.mkdtemp(prefix="mailsift-batches-")
    write_part(spark, os.path.join(root, "feed"), make_feed(), "part")
    return os.path.join(root, "feed", "*")


def test_recent_batches_are_bounded_and_lose_no_row(spark, tmp_path):
    recent = RecentBatches(str(tmp_path / "rows"), keep=2)

    def add(epoch, *batches):
        rows, counts = recent.add(spark.createDataFrame([(b, epoch) for b in batches], "batch_seq long, came long"), epoch)
        return sorted(map(tuple, rows.collect())), counts

    assert add(0, 0, 1, 2) == ([(0, 0), (1, 0), (2, 0)], {0: 1, 1: 1, 2: 1})
    # batch 2 gains a row and is given whole; batch 0 is closed, so that its late row counts in batch 1
    assert add(1, 2, 3) == ([(2, 0), (2, 1), (3, 1)], {2: 2, 3: 1})
    again = add(2, 0, 3)
    assert again == ([(2, 0), (2, 1), (2, 2), (3, 1), (3, 2)], {2: 3, 3: 2})
    assert add(2, 0, 3) == add(2, 0, 3) == again  # a replay starts from the table before it
    assert add(3) == ([], {})
    for epoch in range(4, 9):
        add(epoch, epoch)
    assert len(os.listdir(tmp_path / "rows")) <= 3


def test_a_stop_leaves_every_finished_version(spark, sf01):
    def stops_after_two():
        yield 0
        yield 1
        raise InterruptedError

    jobs = archive.Archive(spark, sf01)
    for kind, train in {"gaussian_nb": jobs.train_nb, "pa": lambda b: jobs.linear_fit("pa", False, b),
                        "sgd_sharded": lambda b: jobs.linear_fit("sgd", True, b), "kmeans": jobs.kmeans_fit}.items():
        with pytest.raises(InterruptedError):
            train(stops_after_two())
        assert [(m["batch_id"], m["batches_seen"]) for m in jobs.store.versions(kind)] == [(0, 1), (1, 2)]
        assert jobs.store.read_state(kind, 1).count() > 0


def test_wide_weights_equal_sharded_passes(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 2, i % 3 % 2, [(int(k), float(v)) for k, v in zip(sorted(rng.choice(50, 6, False)), rng.normal(size=6))])
            for i in range(60)]
    df = spark.createDataFrame(rows, f"msg_id long, batch_id long, label int, features {VECTOR}")
    rules, shard, state = [lin.OnlineRule(kind, 50) for kind in ("pa", "sgd")], F.col("msg_id") % 3, None
    for b in (0, 1):
        state = lin.next_weights(df.where(F.col("batch_id") == b), rules, shard, 3, ["msg_id"], 30, 30 * b, state)
    got = {(r["kind"], r["idx"]): r["weight"] for r in state.collect()}
    for rule in rules:
        model = lin.fit_sharded(df, rule, [0, 1], shard, 3)[-1][1]
        assert [got.get((rule.kind, i), 0.0) for i in range(50)] == pytest.approx(model.weights)
        assert got.get((rule.kind, -1), 0.0) == pytest.approx(model.intercept)


def test_linear_filter_learns_and_judges_with_saved_settings(spark, feed, tmp_path):
    settings = feature_settings(5000, stop_words=["today"], stemmer="snowball")
    store = streams.train_linear_filter(spark, feed, INDEX, settings, str(tmp_path / "train"))
    assert [(m["batch_id"], m["batches_seen"]) for m in store.versions("linear")] == [(b, b + 1) for b in range(6)]
    first = sorted(map(tuple, streams.classify_linear(spark, feed, store, str(tmp_path / "judge")).collect()))
    assert len(first) == 37 and all(label == pa == sgd for *_, label, pa, sgd in first)
    for job in ("train", "judge"):
        drop_commits(str(tmp_path / job), 1)
    state = sorted(map(tuple, store.read_state("linear", 5).collect()))
    store = streams.train_linear_filter(spark, feed, INDEX, settings, str(tmp_path / "train"))
    assert sorted(map(tuple, store.read_state("linear", 5).collect())) == state
    assert sorted(map(tuple, streams.classify_linear(spark, feed, store, str(tmp_path / "judge")).collect())) == first


def test_outliers_take_no_starting_centre(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [(i % 2, 1.0), (2 + i % 7, float(rng.uniform(0, 0.3)))]) for i in range(80)] + [(99, [(9, 1.0)])]
    points = spark.createDataFrame(rows, f"msg_id long, features {VECTOR}")
    state = km.separated_centers(points, 2, 10, seed=5)
    groups = {r["msg_id"]: r["cluster"] for r in state.assign(points).collect()}
    assert len({groups[i] for i in range(0, 80, 2)}) == len({groups[i] for i in range(1, 80, 2)}) == 1 and groups[0] != groups[1]
    assert km.separated_centers(points.repartition(5), 2, 10, seed=5) == state
    one = km.separated_centers(points.where("msg_id = 99"), 2, 10, seed=5)
    assert km.starved(km.update(one, *km.batch_sums(points, one, 10)))


def test_clusters_part_spam_from_ham_without_labels(spark, feed, tmp_path):
    store = streams.train(spark, feed, "kmeans", INDEX, str(tmp_path / "train"), d=500, init="separated")
    got = streams.assign_clusters(spark, feed, store, str(tmp_path / "assign")).collect()
    by_label = {label: {r["cluster"] for r in got if r["label"] == label} for label in (0, 1)}
    assert len(SPAM) == len(HAM) == 3 and len(got) == 37 and max(len(by_label[0]), len(by_label[1])) <= 2
    agree = np.mean([r["label"] == r["cluster"] for r in got])
    assert max(agree, 1 - agree) > 0.8


def test_metrics_table_holds_the_result_after_a_replay(spark, feed, tmp_path):
    store = streams.train(spark, feed, "gaussian_nb", INDEX, str(tmp_path / "train"), d=50)
    got = sorted(map(tuple, streams.score(spark, feed, store, "gaussian_nb", str(tmp_path / "score")).collect()))
    drop_commits(str(tmp_path / "score"))
    streams.score(spark, feed, store, "gaussian_nb", str(tmp_path / "score"))
    folder = tmp_path / "score" / "metrics"
    assert {p.name for p in folder.glob("batch_seq=*")} == {f"batch_seq={b}" for b in range(6)}
    table = spark.read.parquet(str(folder))
    assert sorted(map(tuple, table.select("batch_seq", *table.columns[:-1]).collect())) == got
