"""Streaming jobs against the same work done on tables, plus restart and replay."""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mailsift.operators import features as feat
from mailsift.operators import naive_bayes as nb
from mailsift.operators.labels import label_of
from mailsift.plans import streams
from mailsift.sources import feed

INDEX = {"ham": 0, "spam": 1}
T0 = dt.datetime(2026, 3, 30, 9, 0, 0)
SCHEMA = "line_id long, batch_seq long, arrived_at timestamp, sent_at timestamp, value string"

# Made-up feed lines for the test: spam and ham texts, a replay, copies, bad lines.
SPAM = ["free cash prize now", "win free money today", "claim your prize cash"]
HAM = ["lunch meeting agenda today", "project report draft review", "team meeting notes attached"]


def envelope(records):
    return json.dumps({str(i): {"subject": s, "message": m, "spam/ham": c} for i, (s, m, c) in enumerate(records)})


def make_feed():
    rows = []
    line = 100
    for b in range(6):
        for j in range(3):
            recs = [("s", SPAM[(b + j) % 3], " Spam"), ("h", HAM[(b + 2 * j) % 3], "ham\r\n")]
            rows.append((line, b, T0 + dt.timedelta(seconds=5 * b + j), None, envelope(recs)))
            line += 1
    rows.append((900, 1, T0 + dt.timedelta(seconds=6), None, "oops"))
    rows.append((901, 3, T0 + dt.timedelta(seconds=16), None, envelope([("x", "only two fields", None)])))
    # a line replayed two batches later, and a line whose two copies arrive in the same file
    rows.append((100, 2, T0 + dt.timedelta(seconds=11), None, rows[0][4]))
    rows.append((902, 5, T0 + dt.timedelta(seconds=27), None, envelope([("c", SPAM[0], "spam")])))
    rows.append((902, 4, T0 + dt.timedelta(seconds=21), None, envelope([("c", SPAM[0], "spam")])))
    # batch 6 holds only rejects: it must not become a model version
    rows.append((903, 6, T0 + dt.timedelta(seconds=31), None, "[1]"))
    return rows


def write_part(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="mailsift-stream-")


def expected_messages(spark, rows):
    t = feed.validate(feed.first_arrivals(spark.createDataFrame(rows, SCHEMA)))
    return sorted((r["line_id"], r["pos"], r["batch_seq"], r["message"])
                  for r in t.where(F.col("reason").isNull()).collect())


def test_ingest_equals_table_and_resumes(spark, work):
    rows = make_feed()
    src = os.path.join(work, "feed")
    write_part(spark, src, [r for r in rows if r[1] < 3], "part-a")
    streams.ingest(spark, os.path.join(src, "*"), os.path.join(work, "job"))
    write_part(spark, src, [r for r in rows if r[1] >= 3], "part-b")
    got = streams.ingest(spark, os.path.join(src, "*"), os.path.join(work, "job"))
    got = sorted((r["line_id"], r["pos"], r["batch_seq"], r["message"]) for r in got.collect())
    assert got == expected_messages(spark, rows)
    assert sum(1 for g in got if g[0] == 100) == 2 and all(g[2] == 0 for g in got if g[0] == 100)
    assert [g[2] for g in got if g[0] == 902] == [4]


def drop_commits(job, n=None):
    """Forget committed micro-batches (and their checksums), as if the job stopped before committing."""
    commits = sorted(glob.glob(os.path.join(job, "checkpoint", "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    for c in commits[-n:] if n else commits:
        os.remove(c)
        crc = os.path.join(os.path.dirname(c), f".{os.path.basename(c)}.crc")
        if os.path.exists(crc):
            os.remove(crc)


def _versions(store, kind):
    return {m["batch_id"]: (m["batches_seen"], m["rows_seen"]) for m in store.versions(kind)}


def test_training_versions_skip_empty_batches_and_survive_replay(spark, work):
    rows = make_feed()
    src = os.path.join(work, "feed")
    write_part(spark, src, rows, "part-a")
    job = os.path.join(work, "job")
    store = streams.train(spark, os.path.join(src, "*"), "pa", INDEX, job)
    first = {r["batch_seq"]: (r["weights"], r["intercept"]) for r in streams.linear_versions(store, "pa").collect()}
    assert sorted(first) == [0, 1, 2, 3, 4, 5]
    assert _versions(store, "pa")[5][0] == 6
    # a crash after the last version's state but before its metadata, then a replay
    last = max(first)
    for f in glob.glob(os.path.join(job, "models", "pa", "meta", f"version={last}", "*part-*")):
        os.remove(f)
    drop_commits(job, 1)
    store = streams.train(spark, os.path.join(src, "*"), "pa", INDEX, job)
    again = {r["batch_seq"]: (r["weights"], r["intercept"]) for r in streams.linear_versions(store, "pa").collect()}
    assert again == first


def test_streamed_naive_bayes_equals_one_shot_fit(spark, work):
    rows = make_feed()
    src = os.path.join(work, "feed")
    write_part(spark, src, [r for r in rows if r[1] < 2], "part-a")
    job = os.path.join(work, "job")
    streams.train(spark, os.path.join(src, "*"), "gaussian_nb", INDEX, job)
    write_part(spark, src, [r for r in rows if r[1] >= 2], "part-b")
    store = streams.train(spark, os.path.join(src, "*"), "gaussian_nb", INDEX, job)
    got = {(r["label"], r["idx"]): r for r in streams.nb_final_state(store).collect()}

    t = feed.validate(feed.first_arrivals(spark.createDataFrame(rows, SCHEMA))).where(F.col("reason").isNull())
    t = t.withColumn("label", label_of(F.col("category"), INDEX)).where(F.col("label").isNotNull())
    ex = feat.hash_features(t.select("line_id", "pos", "label", "message"), 100, key_cols=("line_id", "pos", "label"))
    want = {(r["label"], r["idx"]): r for r in nb.fit(ex, 100).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k]["n"] == w["n"]
        assert got[k]["mean"] == pytest.approx(w["mean"], abs=1e-12)
        assert got[k]["var"] == pytest.approx(w["var"], abs=1e-12)
        assert got[k]["epsilon"] == pytest.approx(w["epsilon"], rel=1e-9)


def test_scoring_metrics_are_idempotent_on_replay(spark, work):
    rows = make_feed()
    src = os.path.join(work, "feed")
    write_part(spark, src, rows, "part-a")
    store = streams.train(spark, os.path.join(src, "*"), "gaussian_nb", INDEX, os.path.join(work, "train"))
    job = os.path.join(work, "score")
    first = sorted(map(tuple, streams.score(spark, os.path.join(src, "*"), store, "gaussian_nb", job).collect()))
    drop_commits(job)
    again = sorted(map(tuple, streams.score(spark, os.path.join(src, "*"), store, "gaussian_nb", job).collect()))
    assert again == first
    assert {r[0] for r in first} == {0, 1, 2, 3, 4, 5}
    assert all(r[-1] == pytest.approx(1.0) for r in first)


@pytest.mark.parametrize("kind", ["gaussian_nb", "pa", "sgd", "kmeans"])
def test_a_batch_that_arrives_over_two_triggers_counts_whole(spark, kind):
    """Every interval split over two files and triggers gives the models and metrics of one trigger."""
    # without the line whose later copy would land in the earlier file
    rows, results = [r for r in make_feed() if r[:2] != (902, 5)], []
    for parts in (1, 2):
        root = tempfile.mkdtemp(prefix="mailsift-split-")
        feed_dir = os.path.join(root, "feed")
        for i in range(parts):
            write_part(spark, feed_dir, [r for k, r in enumerate(sorted(rows, key=lambda r: r[2])) if k % parts == i], f"part{i}")
        path = os.path.join(feed_dir, "*")
        store = streams.train(spark, path, kind, INDEX, os.path.join(root, "train"), d=20, max_files_per_trigger=1)
        seen = [(m["batch_id"], m["batches_seen"], m["rows_seen"]) for m in store.versions(kind)]
        state = [[x if not isinstance(x, float) else round(x, 9) for x in r] for r in sorted(
            store.read_state(kind, store.latest(kind)["batch_id"]).collect(), key=str)]
        scored = streams.score(spark, path, store, kind, os.path.join(root, "score"), max_files_per_trigger=1)
        results.append((sorted(seen), str(state), sorted(map(str, scored.collect()))))
    assert results[0][0] == results[1][0]
    assert results[0][2] == results[1][2]
    if kind != "gaussian_nb":
        assert results[0][1] == results[1][1]


def test_unlabelled_records_keep_their_line_in_quarantine(spark, work):
    line = envelope([("s", "some text", "neither")])
    write_part(spark, os.path.join(work, "feed"), [(1, 0, T0, None, line)], "a")
    streams.train(spark, os.path.join(work, "feed", "*"), "pa", INDEX, os.path.join(work, "run"), d=20)
    kept = spark.read.parquet(os.path.join(work, "run", "quarantine")).collect()
    assert [(r["reason"], r["raw"]) for r in kept] == [("no_label", line)]
