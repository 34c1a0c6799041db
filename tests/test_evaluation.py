"""ROC curves, the replay by day, the whole spam filter and text ingestion, against brute force."""

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.functions import snowball
from mailsift.functions.text import remove_stop_words, word_tokens
from mailsift.operators import features as feat
from mailsift.operators import naive_bayes as nb
from mailsift.operators.roc import roc_curve
from mailsift.plans import archive, evaluation, streams
from mailsift.sources import feed as feed_source
from test_streaming import INDEX, make_feed, write_part


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="mailsift-evaluation-")


def test_roc_curve_equals_brute_force(spark, work):
    rng = random.Random(5)
    # made-up scores with many ties; the last kind has no ham
    rows = [(kind, float(rng.randrange(40)) / 8 + label, label) for kind in ("a", "b") for label in [0] * 130 + [1] * 70]
    rows += [("spam only", 1.0, 1)]
    scores = spark.createDataFrame(rows, "kind string, score double, label int")
    got = {(r["kind"], r["ham_percent"]): r for r in roc_curve(scores, os.path.join(work, "scores")).collect()}
    assert sorted(got) == [(k, p) for k in ("a", "b") for p in range(101)]
    for (kind, percent), r in got.items():
        ham, spam = (np.array([s for k, s, y in rows if k == kind and y == label]) for label in (0, 1))
        cutoff = min(s for s in [*ham, *spam] if 100 * (ham > s).sum() <= percent * len(ham))
        assert r["cutoff"] == cutoff and r["recall"] == pytest.approx((spam > cutoff).mean())
        pairs = spam[:, None] - ham[None]
        assert r["auc"] == pytest.approx(((pairs > 0) + 0.5 * (pairs == 0)).mean())


def test_every_classifier_has_a_curve(spark, sf01):
    got = evaluation.roc_curve_by_classifier(spark, sf01).collect()
    assert {r["kind"] for r in got} == {"gaussian_nb", "pa", "sgd"} and len(got) == 303
    assert all(r["auc"] > 0.8 for r in got)


def test_each_day_is_judged_by_earlier_days(spark, sf01):
    got = {r["day"]: r for r in evaluation.test_then_train_by_day(spark, sf01).collect()}
    mail = archive.archive_messages(spark, sf01, "message", "received_at", "category").withColumn(
        "label", archive.label_of(F.col("category"), archive.label_index(spark, sf01))).where(
        "label is not null and received_at is not null")
    vectors = feat.hash_features(mail.withColumn("day", F.to_date("received_at")), 100, key_cols=("msg_id", "day", "label"))
    rows = vectors.collect()
    days = np.array([r["day"] for r in rows])
    labels = np.array([r["label"] for r in rows])
    x = np.zeros((len(rows), 100))
    for i, r in enumerate(rows):
        for c in r["features"]:
            x[i, c["idx"]] = c["val"]
    assert sorted(got) == sorted(set(days))[1:]
    for day in sorted(got)[::7]:
        past, now = days < day, days == day
        floor = 1e-9 * x[past].var(0).max() or 1e-9
        seen = sorted(set(labels[past]))
        scores = []
        for k in seen:
            own = x[past & (labels == k)]
            var = own.var(0) + floor
            scores.append(np.log(len(own) / past.sum()) - 0.5 * (np.log(2 * np.pi * var) + (x[now] - own.mean(0)) ** 2 / var).sum(1))
        predicted = np.array(seen)[np.argmax(scores, 0)]
        r = got[day]
        assert (r["n_trained"], r["n"]) == (past.sum(), now.sum())
        assert r["flagged_ham"] == ((labels[now] == 0) & (predicted == 1)).sum()
        assert r["missed_spam"] == ((labels[now] == 1) & (predicted == 0)).sum()
        assert r["accuracy"] == pytest.approx(1 - (r["flagged_ham"] + r["missed_spam"]) / r["n"])


def test_filter_equals_a_fit_over_the_table(spark, work):
    write_part(spark, os.path.join(work, "feed"), make_feed(), "part")
    feed_dir = os.path.join(work, "feed", "*")
    settings = feat.feature_settings(500, stop_words=["free", "today"], stemmer="snowball")
    store = streams.train_filter(spark, feed_dir, INDEX, settings, os.path.join(work, "train"))
    got = {(r["line_id"], r["pos"]): r for r in streams.classify(spark, feed_dir, store, os.path.join(work, "score")).collect()}

    lines = feed_source.first_arrivals(spark.read.parquet(feed_dir))
    m = feed_source.validate(lines).where("reason is null").withColumn("label", archive.label_of(F.col("category"), INDEX))
    text = remove_stop_words(F.col("message"), ["free", "today"])
    stems = {(r["line_id"], r["pos"]): [snowball.stem(t) for t in r["tokens"]]
             for r in m.select("line_id", "pos", word_tokens(text).alias("tokens")).collect()}
    stemmed = spark.createDataFrame([(*k, " ".join(v)) for k, v in stems.items()], "line_id long, pos int, message string")
    vectors = feat.hash_features(stemmed, 500, key_cols=("line_id", "pos")).join(m.select("line_id", "pos", "label"), ["line_id", "pos"])
    labelled = vectors.where("label is not null")
    model = nb.GaussianNBModel.from_rows(nb.fit(labelled, 500).collect(), 500)
    want = {(r["line_id"], r["pos"]): r["prediction"] for r in model.predict(vectors).collect()}
    assert {k: r["prediction"] for k, r in got.items()} == want
    assert {k: r["n_tokens"] for k, r in got.items()} == {k: len(v) for k, v in stems.items()}


def test_text_lines_become_messages_and_rejects(spark, work):
    # made-up lines: a message twice, one with a carriage return, blanks, {} and three kinds of rejects
    good = '{"0": {"s": "Hi", "m": "lunch\\r today", "c": "ham"}}'
    lines = [good, good, "", " \r", "{}", "oops", '{"0": {"s": "x"}}', '{"0": {"s": "x", "m": null, "c": "ham"}}\r']
    os.makedirs(os.path.join(work, "in"))
    for name, part in (("a", lines[:3]), ("b", lines[3:])):
        with open(os.path.join(work, "in", f"{name}.txt"), "w", newline="") as f:
            f.write("\n".join(part))
    for _ in range(2):  # a second run finds nothing new
        got = streams.ingest_text(spark, os.path.join(work, "in"), os.path.join(work, "out"))
        assert got.columns == ["pos", "subject", "message", "category", "reason", "raw"]
        assert sorted(map(tuple, got.collect()), key=str) == sorted([
            (0, "Hi", "lunch\r today", "ham", None, None), (0, "Hi", "lunch\r today", "ham", None, None),
            (None, None, None, None, "bad_json", "oops"), (0, None, None, None, "field_count", lines[6]),
            (0, None, None, None, "null_field", lines[7])], key=str)
