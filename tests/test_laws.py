"""Queries without reference SQL, checked against brute force and their stated laws."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from mailsift.operators import ranking, sketches
from mailsift.plans import archive, feeds


def test_dense_rank_index_matches_sorting(spark):
    # made-up rows for the test: a hot group holding most rows, ties broken by the second key
    rows = [(g, i % 7, f"t{i:04d}") for g, n in (("hot", 900), ("a", 40), ("b", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, score int, term string").repartition(5)
    got = ranking.dense_rank_index(df, ["g"], [F.col("score").desc(), F.col("term").asc()], "idx")
    got = {(r["g"], r["term"]): r["idx"] for r in got.collect()}
    for g in ("hot", "a", "b"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [got[(g, r[2])] for r in ordered] == list(range(len(ordered)))


def test_top_k_matches_sorting(spark):
    rows = [(i % 2, f"w{i}", (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "label int, token string, n int")
    got = ranking.top_k(df, ["label"], [F.col("n").desc(), F.col("token").asc()], 5, "token").collect()
    for lab in (0, 1):
        want = sorted((r for r in rows if r[0] == lab), key=lambda r: (-r[2], r[1]))[:5]
        mine = sorted((r for r in got if r["label"] == lab), key=lambda r: r["rank"])
        assert [r["token"] for r in mine] == [w[1] for w in want]
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]


def test_approx_vocabulary_size_within_bounds(spark, sf01):
    got = {r["label"]: r["n_distinct"] for r in archive.approx_vocabulary_size(spark, sf01).collect()}
    a = archive.Archive(spark, sf01)
    toks = a.messages().select("label", F.explode(F.regexp_extract_all(
        F.lower("message"), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)).alias("t"))
    exact = {r["label"]: r["n"] for r in toks.where(F.col("label").isNotNull()).groupBy("label")
             .agg(F.countDistinct("t").alias("n")).collect()}
    exact[None] = toks.select("t").distinct().count()
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 1000 else abs(got[k] - n) <= 0.05 * n


def test_small_groups_are_counted_exactly(spark):
    rows = [(i % 3 if i % 3 else None, f"tok{i % 997}") for i in range(3000)]
    df = spark.createDataFrame(rows, "label int, token string")
    got = {r["label"]: r["n_distinct"] for r in sketches.distinct_per_group(df, "label", "token").collect()}
    for k in (1, 2):
        assert got[k] == len({t for lab, t in rows if lab == k})
    assert got[None] == 997


def test_approx_top_tokens_bounds(spark, sf01):
    got = {r["token"]: r["est_doc_freq"] for r in archive.approx_top_tokens(spark, sf01).collect()}
    msgs = [r["message"] for r in archive.Archive(spark, sf01).messages().collect()]
    df = collections.Counter(t for m in msgs for t in set(re.findall(r"[^\W]{2,}", m.lower())))
    n = len(msgs)
    assert {t for t, c in df.items() if c > 0.01 * n} <= set(got)
    assert all(df[t] >= 0.009 * n and abs(got[t] - df[t]) <= 0.001 * n for t in got)


def test_train_test_split_is_stable(spark, sf01):
    a = archive.train_test_split(spark, sf01)
    b = archive.train_test_split(spark, sf01)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.6 < share < 0.8


def test_split_lines_brute_force(spark, sf01):
    got = sorted(map(tuple, feeds.split_lines(spark, sf01).collect()))
    rows = sorted(spark.read.parquet(f"{sf01}/score_feed.parquet").select("line_id", "arrived_at", "value").collect(),
                  key=lambda r: (r["line_id"], r["arrived_at"]))
    want, copies = [], collections.Counter()
    for r in rows:
        c = copies[r["line_id"]]
        copies[r["line_id"]] += 1
        pieces = [p for p in r["value"].split("\n") if p.strip()] if r["value"] is not None else []
        want += [(r["line_id"], c, i, p) for i, p in enumerate(pieces)]
    assert got == sorted(want)


def test_kmeans_laws(spark, sf01):
    seeds = archive.kmeans_seed(spark, sf01).collect()
    assert seeds[0]["seed_msg_id"] != seeds[1]["seed_msg_id"]
    fit = archive.minibatch_kmeans_fit(spark, sf01).collect()
    points = archive.Archive(spark, sf01).points().count()
    assert sum(r["n"] for r in fit) == points
    agree = archive.cluster_agreement(spark, sf01).first()
    assert agree["aligned"] >= 0.5 and agree["aligned"] >= agree["raw"]


def test_classifiers_beat_the_majority_class(spark, sf01):
    rows = {r["kind"]: r for r in archive.compare_classifiers(spark, sf01).collect()}
    assert set(rows) == {"gaussian_nb", "pa", "pa_sharded", "sgd", "sgd_sharded", "majority"}
    assert rows["majority"]["n"] >= 200
    for k, r in rows.items():
        if k != "majority":
            assert r["accuracy"] >= rows["majority"]["accuracy"] + 0.1, k


def test_learning_curve_ends_at_the_full_model(spark, sf01):
    curve = sorted(archive.learning_curve_gaussian_nb(spark, sf01).collect(), key=lambda r: r["batch_id"])
    full = archive.holdout_eval_gaussian_nb(spark, sf01).first()["accuracy"]
    assert [r["batch_id"] for r in curve] == [0, 1, 2, 3]
    assert curve[-1]["accuracy"] == pytest.approx(full)
    assert curve[0]["rows_seen"] < curve[-1]["rows_seen"]


def test_dense_rank_index_with_groups_spanning_many_partitions(spark):
    # made-up rows for the test: one group spread over every range partition, small groups around it
    rows = [("m", i, f"x{i:05d}") for i in range(3000)] + [(g, i, f"y{i}") for g in ("a", "z") for i in range(5)]
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "g string, score int, term string").repartition(4)
        out = ranking.dense_rank_index(df, ["g"], [F.col("score").asc()], "idx")
        got = out.collect()
        n_parts = df.orderBy("g", "score").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert n_parts > 2
    pos = {(r["g"], r["score"]): r["idx"] for r in got}
    assert [pos[("m", i)] for i in range(3000)] == list(range(3000))
    assert [pos[("a", i)] for i in range(5)] == list(range(5)) and [pos[("z", i)] for i in range(5)] == list(range(5))
