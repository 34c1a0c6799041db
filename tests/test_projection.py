"""The scatter plot's data: projection and cluster of each training message."""

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.functions.vectors import to_dense
from mailsift.plans import archive


def test_cluster_projection_equals_brute_force_without_a_shuffle(spark, capsys):
    base, rng = tempfile.mkdtemp(prefix="mailsift-projection-"), random.Random(3)
    # made-up mail: two themes, one empty message, and one row that was exported twice
    rows = [(i, " ".join(rng.choices(["cash", "prize", "win", "now"] if i % 3 else ["lunch", "team", "notes", "now"], k=6)),
             "spam" if i % 3 else None) for i in range(120)]
    rows += [(120, None, "ham"), rows[5]]
    spark.createDataFrame(rows, "msg_id long, message string, category string").write.parquet(
        os.path.join(base, "mail_archive.parquet"))
    spark.createDataFrame([("ham", 0), ("spam", 1)], "category string, label int").write.parquet(
        os.path.join(base, "label_map.parquet"))

    found = archive.cluster_projection(spark, base)
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    got = found.orderBy("msg_id").collect()

    points = archive.hash_features(spark, base).where("msg_id % 10 < 7").orderBy("msg_id").collect()
    x = np.zeros((len(points), 100))
    for row, p in zip(x, points):
        for idx, val in p["features"]:
            row[idx] = val
    assert [r["msg_id"] for r in got] == [p["msg_id"] for p in points]
    centred = x - x.mean(0)
    for name, v in zip(("pc1", "pc2"), np.linalg.eigh(centred.T @ centred)[1].T[::-1]):
        assert np.abs([r[name] for r in got]) == pytest.approx(np.abs(centred @ v), abs=1e-9)
    centers = np.array([r["center"] for r in archive.minibatch_kmeans_fit(spark, base).orderBy("cluster").collect()])
    assert [r["cluster"] for r in got] == ((x[:, None] - centers) ** 2).sum(2).argmin(1).tolist()


def test_dense_vectors(spark):
    rows = [([(0, 0.5), (3, -1.0)],), ([],), (None,)]
    df = spark.createDataFrame(rows, "v array<struct<idx:int,val:double>>").coalesce(1)
    assert [r[0] for r in df.select(to_dense(F.col("v"), 4)).collect()] == [[0.5, 0.0, 0.0, -1.0], [0.0] * 4, [0.0] * 4]
