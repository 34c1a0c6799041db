"""Score drift and filters by mailbox against brute force."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.operators.drift import drift_from
from mailsift.operators.linear import LinearModel, learned_by_mailbox
from mailsift.plans import streams
from test_streaming import INDEX, make_feed, write_part


@pytest.fixture
def many_parts(spark):
    """Small tables stay spread over all shuffle partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_drift_equals_brute_force(spark, many_parts):
    rng = random.Random(3)
    # made-up scores with many ties; batch 3 lies far off and batch 4 has one message
    known = [round(rng.gauss(0, 2), 1) for _ in range(700)]
    batches = {b: [round(rng.gauss(b / 4, 2), 1) for _ in range(150)] for b in range(3)} | {3: [50.0] * 40, 4: [known[0]]}
    scored = spark.createDataFrame([(b, s) for b, scores in batches.items() for s in scores], "batch_seq long, score double")
    table = spark.createDataFrame([(s,) for s in known], "score double")
    got = {r["batch_seq"]: r for r in drift_from(table, scored, "batch_seq").collect()}
    assert set(got) == set(batches)
    for b, scores in batches.items():
        cuts, n, m = np.array([*known, *scores])[:, None], len(scores), len(known)
        drift = np.abs((np.array(scores) <= cuts).mean(1) - (np.array(known) <= cuts).mean(1)).max()
        assert got[b]["n"] == n and got[b]["drift"] == pytest.approx(drift)
        assert got[b]["alarm"] == (drift > 1.63 * ((n + m) / (n * m)) ** 0.5)
    assert got[3]["alarm"] and drift_from(table.where("false"), scored, "batch_seq").count() == 0


def test_a_feed_has_not_drifted_from_itself(spark):
    work = tempfile.mkdtemp(prefix="mailsift-drift-")
    write_part(spark, os.path.join(work, "feed"), make_feed(), "part")
    feed_dir = os.path.join(work, "feed", "*")
    store = streams.train(spark, feed_dir, "gaussian_nb", INDEX, os.path.join(work, "train"))
    for _ in range(2):  # the second run finds no new batches and adds nothing
        got = streams.score_drift(spark, feed_dir, feed_dir, store, os.path.join(work, "out")).collect()
        assert [r["batch_seq"] for r in sorted(got)] == list(range(6)) and sum(r["n"] for r in got) == 37
        assert not any(r["alarm"] for r in got)


def mailbox_rows():
    rng = random.Random(4)
    start = dt.datetime(2026, 3, 2)
    # made-up mail: times repeat, one vector is empty, and mailbox 9 has one message
    rows = [(rng.choice([7, 7, 7, 8]), start + dt.timedelta(hours=rng.randrange(40)), i, rng.randrange(2),
             [(j, rng.uniform(-1, 1)) for j in sorted(rng.sample(range(5), 2))]) for i in range(120)]
    return [*rows, (8, start, 500, 1, []), (9, start, 501, 1, [(0, 1.0)])]


def test_personal_filters_equal_a_plain_loop(spark):
    rows = mailbox_rows()
    shared = LinearModel([0.3, -0.2, 0.1, 0.0, 0.5], 0.05)
    mail = spark.createDataFrame(rows, "mailbox_id long, received_at timestamp, msg_id long, label int, features array<struct<idx:int,val:double>>")
    got = {r["mailbox_id"]: r for r in learned_by_mailbox(mail, shared).collect()}
    assert set(got) == {7, 8, 9} and got[9]["own_errors"] == got[9]["shared_errors"]
    for box, r in got.items():
        w, b, own, fixed, n = np.array(shared.weights), shared.intercept, 0, 0, 0
        for _, _, _, label, cells in sorted(x for x in rows if x[0] == box):
            x = np.zeros(5)
            for i, v in cells:
                x[i] = v
            n, own = n + 1, own + ((w @ x + b > 0) != label)
            fixed += (np.dot(shared.weights, x) + shared.intercept > 0) != label
            if x.any():
                y = 2 * label - 1
                step = min(1.0, max(0.0, 1 - y * (w @ x + b)) / (x @ x))
                w, b = w + step * y * x, b + 0.01 * step * y
        assert (r["n"], r["own_errors"], r["shared_errors"]) == (n, own, fixed)
        assert r["weights"] == pytest.approx(w.tolist()) and r["intercept"] == pytest.approx(b)

    # learning goes on from saved filters
    half = F.col("received_at") < dt.datetime(2026, 3, 2, 20)
    first = learned_by_mailbox(mail.where(half), shared)
    second = {r["mailbox_id"]: r for r in learned_by_mailbox(mail.where(~half), shared, first).collect()}
    assert set(second) == {7, 8} and all(second[k]["weights"] == pytest.approx(got[k]["weights"]) for k in second)
