import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.operators import kmeans as km
from mailsift.operators import linear as lin
from mailsift.operators import naive_bayes as nb
from mailsift.operators import pca

# Four tiny examples, two batches, d = 2.
ROWS = [
    (0, 0, 0, [(0, 1.0)]),
    (1, 0, 1, [(1, -1.0)]),
    (2, 1, 0, [(0, 0.6), (1, 0.8)]),
    (3, 1, 1, [(0, -0.6), (1, -0.8)]),
]


@pytest.fixture
def examples(spark):
    return spark.createDataFrame(ROWS, "msg_id long, batch_id long, label int, features array<struct<idx:int,val:double>>")


def test_gaussian_nb_moments(spark, examples):
    rows = {(r["label"], r["idx"]): r for r in nb.fit(examples, 2).collect()}
    assert rows[(0, 0)]["n"] == 2
    assert rows[(0, 0)]["mean"] == pytest.approx(0.8) and rows[(0, 1)]["mean"] == pytest.approx(0.4)
    assert rows[(0, 0)]["var"] == pytest.approx(0.04) and rows[(0, 1)]["var"] == pytest.approx(0.16)
    assert rows[(1, 0)]["mean"] == pytest.approx(-0.3) and rows[(1, 1)]["mean"] == pytest.approx(-0.9)
    assert rows[(1, 0)]["var"] == pytest.approx(0.09) and rows[(1, 1)]["var"] == pytest.approx(0.01)
    assert rows[(0, 0)]["epsilon"] == pytest.approx(5.075e-10)


def test_gaussian_nb_merge_equals_one_shot(spark, examples):
    sums = nb.class_sums(examples, ["batch_id"])
    first = nb.next_states(sums.where("batch_id = 0"), "batch_id", [0, 1], 2)
    second = nb.next_states(sums.where("batch_id = 1"), "batch_id", [0, 1], 2, first.drop("version"))
    assert sorted(nb.next_states(sums, "batch_id", [0, 1], 2).collect()) == sorted(first.union(second).collect())
    merged = {(r["label"], r["idx"]): r for r in nb.with_variance(second.drop("version")).collect()}
    one = {(r["label"], r["idx"]): r for r in nb.fit(examples, 2).collect()}
    for k, r in one.items():
        assert merged[k]["n"] == r["n"]
        assert merged[k]["mean"] == pytest.approx(r["mean"])
        assert merged[k]["var"] == pytest.approx(r["var"])
        assert merged[k]["epsilon"] == pytest.approx(r["epsilon"])


def test_gaussian_nb_predicts_training_points(spark, examples):
    model = nb.GaussianNBModel.from_rows(nb.fit(examples, 2).collect(), 2)
    got = {r["msg_id"]: r["prediction"] for r in model.predict(examples).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 1}


def test_sgd_one_shard_golden(spark, examples):
    rule = lin.OnlineRule("sgd", 2)
    res = dict(lin.fit_sequential(examples, rule, [0, 1], ["msg_id"]))
    assert res[0].weights == pytest.approx([-9.990010, -9.990010], abs=1e-6)
    assert res[0].intercept == pytest.approx(-0.009990, abs=1e-6)
    assert res[1].weights == pytest.approx([-9.970090, -9.970090], abs=1e-6)
    assert res[1].intercept == pytest.approx(res[0].intercept)


def test_sgd_one_row_per_shard_averages(spark, examples):
    rule = lin.OnlineRule("sgd", 2)
    res = dict(lin.fit_sharded(examples, rule, [0], F.col("msg_id"), 2))
    assert res[0].weights == pytest.approx([-5.0, -5.0])
    assert res[0].intercept == pytest.approx(0.0)


def test_pa_golden(spark, examples):
    rule = lin.OnlineRule("pa", 2)
    res = dict(lin.fit_sequential(examples, rule, [0, 1], ["msg_id"]))
    assert res[0].weights == pytest.approx([-1.0, -1.0]) and res[0].intercept == pytest.approx(0.0)
    assert res[1].weights == pytest.approx([-1.0, -1.0])
    extra = spark.createDataFrame([(4, 2, 1, [(0, 0.6), (1, -0.8)])],
                                  "msg_id long, batch_id long, label int, features array<struct<idx:int,val:double>>")
    after = dict(lin.fit_sequential(extra, rule, [2], ["msg_id"], start=res[1]))[2]
    assert after.weights == pytest.approx([-0.52, -1.64])
    assert after.intercept == pytest.approx(0.008)
    sharded = dict(lin.fit_sharded(examples, rule, [0], F.col("msg_id"), 2))
    assert sharded[0].weights == pytest.approx([-0.5, -0.5])


def test_kmeans_update_and_assign(spark, examples):
    state = km.KMeansState([[1.0, 0.0], [0.0, -1.0]], [0, 0], [0, 1])
    for b in (0, 1):
        counts, sums = km.batch_sums(examples.where(F.col("batch_id") == b), state, 2)
        state = km.update(state, counts, sums)
    assert state.centers[0] == pytest.approx([0.8, 0.4]) and state.counts[0] == 2
    assert state.centers[1] == pytest.approx([-0.3, -0.9]) and state.counts[1] == 2
    got = {r["msg_id"]: (r["cluster"], r["sq_dist"]) for r in state.assign(examples).collect()}
    assert [got[i][0] for i in range(4)] == [0, 1, 0, 1]
    assert [got[i][1] for i in range(4)] == pytest.approx([0.2, 0.1, 0.2, 0.1])


def test_kmeans_seeds_are_distinct_points(spark, examples):
    state = km.seed_centers(examples, 2, 2, seed=11)
    assert state.seed_ids[0] != state.seed_ids[1]
    dense = {0: [1.0, 0.0], 1: [0.0, -1.0], 2: [0.6, 0.8], 3: [-0.6, -0.8]}
    assert [dense[i] for i in state.seed_ids] == [pytest.approx(c) for c in state.centers]
    again = km.seed_centers(examples, 2, 2, seed=11)
    assert again.seed_ids == state.seed_ids


def test_pca_golden(spark, examples):
    mu, comps = pca.components(examples, 2, 2)
    assert comps[0] == pytest.approx([0.622315, 0.782767], abs=1e-6)
    assert comps[1] == pytest.approx([0.782767, -0.622315], abs=1e-6)
    got = {r["msg_id"]: (r["pc1"], r["pc2"]) for r in pca.project(examples, 2).collect()}
    assert got[0] == pytest.approx((0.662428, 0.431496), abs=1e-6)
    x = np.array([[1, 0], [0, -1], [0.6, 0.8], [-0.6, -0.8]])
    w, v = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    assert abs(abs(float(v[:, -1] @ comps[0])) - 1) < 1e-9
