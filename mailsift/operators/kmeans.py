"""Mini-batch k-means (Sculley 2010) with k-means++ seeding (Arthur and Vassilvitskii 2007).

Centres are k dense vectors, compiled into literal arrays for assignment, so
each batch costs one aggregation: points are assigned to the nearest *old*
centre, then ``groupBy(cluster, idx)`` sums their non-zero cells together
with one count cell per point. The update ``c <- (n c + sum x) / (n + m)``
runs on the k x (d + 1) result.

Seeding is a sequence of global ``min_by`` aggregates: each point gets a
uniform number ``u`` from a hash of the seed, the round and its id; the first
centre is the least ``u`` (a uniform choice) and each later centre the least
``-ln(u) / D^2`` among points with ``D^2 > 0`` (an exponential race, which picks
a point with probability proportional to ``D^2``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.vectors import weighted_sum


def _sq_dist(vec: Column, center: list[float]) -> Column:
    """``||x - c||^2`` for a sparse ``x`` and a literal dense ``c``."""
    cc = sum(v * v for v in center)
    return F.lit(float(cc)) + weighted_sum(vec, [1.0] * len(center), [-2.0 * v for v in center])


def nearest(df: DataFrame, centers: list[list[float]], features_col: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower id) and ``sq_dist``."""
    names = [f"__d{i}" for i in range(len(centers))]
    staged = df.select("*", *[_sq_dist(F.col(features_col), c).alias(n) for c, n in zip(centers, names)])
    best_c: Column = F.lit(0)
    best_d: Column = F.col(names[0])
    for i in range(1, len(centers)):
        better = F.col(names[i]) < best_d
        best_c = F.when(better, F.lit(i)).otherwise(best_c)
        best_d = F.least(best_d, F.col(names[i]))
    return staged.select("*", best_c.cast("int").alias("cluster"), best_d.alias("sq_dist")).drop(*names)


def _uniform(seed: int, round_no: int, key: Column) -> Column:
    """A number in (0, 1) that depends only on seed, round and key."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(round_no)), key)
    bits = F.shiftrightunsigned(h, 11)  # 53 random bits
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


@dataclass
class KMeansState:
    centers: list[list[float]]
    counts: list[int]
    seed_ids: list[int]

    def assign(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        return nearest(df, self.centers, features_col)


def seed_centers(points: DataFrame, k: int, d: int, seed: int, key_col: str = "msg_id",
                 features_col: str = "features") -> KMeansState:
    """k-means++ seeding over ``points``; fewer than k distinct vectors is an error."""
    from mailsift.functions.vectors import to_dense

    chosen: list[list[float]] = []
    ids: list[int] = []
    for r in range(k):
        u = _uniform(seed, r, F.col(key_col))
        if not chosen:
            cand = points.select(F.col(key_col), u.alias("__key"), to_dense(F.col(features_col), d).alias("__v"))
        else:
            near = nearest(points, chosen, features_col)
            cand = near.where(F.col("sq_dist") > 1e-12).select(
                F.col(key_col), (-F.log(u) / F.col("sq_dist")).alias("__key"),
                to_dense(F.col(features_col), d).alias("__v"),
            )
        row = cand.agg(F.min_by(F.struct(F.col(key_col).alias("id"), F.col("__v").alias("v")),
                                F.struct(F.col("__key"), F.col(key_col))).alias("pick")).first()
        if row is None or row["pick"] is None:
            raise ValueError(f"k-means++ needs {k} distinct points; found {len(chosen)}")
        chosen.append([float(x) for x in row["pick"]["v"]])
        ids.append(int(row["pick"]["id"]))
    return KMeansState(chosen, [0] * k, ids)


#: Points that starting centres are chosen from, short runs that are compared, and the share of all points a centre needs.
START_SAMPLE, START_RUNS, LEAST_SHARE = 1000, 8, 0.02


def separated_centers(points: DataFrame, k: int, d: int, seed: int, key_col: str = "msg_id",
                      features_col: str = "features") -> KMeansState:
    """Starting centres that outliers can't take: the means of groups, from the best of several short k-means runs.

    The runs use up to ``START_SAMPLE`` points, chosen by a hash of seed and id. Where there are fewer
    distinct points than centres, some centres are equal; all but the first of those stay without points.
    """
    rows = points.orderBy(_uniform(seed, 0, F.col(key_col)), key_col).limit(START_SAMPLE).select(
        F.col(key_col).cast("long"), F.col(features_col)["idx"], F.col(features_col)["val"]).collect()
    x = np.zeros((len(rows), d))
    for row, (_, idx, val) in zip(x, rows):
        row[idx] = val
    rng, best = np.random.default_rng(seed), None
    for _ in range(START_RUNS):
        picks = [int(rng.integers(len(x)))]
        while len(picks) < k:
            away = np.min([((x - x[i]) ** 2).sum(1) for i in picks], 0)
            picks.append(int(rng.choice(len(x), p=away / away.sum())) if away.sum() > 0 else picks[0])
        centers = x[picks]
        for _ in range(6):
            distance = (centers ** 2).sum(1) - 2 * x @ centers.T
            nearest_one = distance.argmin(1)
            total = distance.min(1).sum()
            centers = np.stack([x[nearest_one == c].mean(0) if (nearest_one == c).any() else centers[c] for c in range(k)])
        if best is None or total < best[0] - 1e-9:
            best = (total, centers, picks)
    return KMeansState(best[1].tolist(), [0] * k, [rows[i][0] for i in best[2]])


def starved(state: KMeansState) -> bool:
    """Whether some centre has attracted almost none of the points so far."""
    return min(state.counts) < LEAST_SHARE * sum(state.counts)


def batch_sums(points: DataFrame, state: KMeansState, d: int, features_col: str = "features"):
    """Counts and per-idx sums of the points assigned to each old centre (driver-sized result).

    One aggregation: every point adds its cells plus a count cell (idx -1) to
    ``groupBy(cluster, idx)``; the result has at most k x (d + 1) rows.
    """
    assigned = nearest(points, state.centers, features_col)
    count_cell = F.array(F.struct(F.lit(-1).alias("idx"), F.lit(1.0).alias("val")))
    cells = assigned.select("cluster", F.inline(F.concat(F.col(features_col), count_cell)))
    counts: dict[int, int] = {}
    vec = {c: [0.0] * d for c in range(len(state.centers))}
    for r in cells.groupBy("cluster", "idx").agg(F.sum("val").alias("s")).collect():
        if int(r["idx"]) < 0:
            counts[int(r["cluster"])] = int(round(r["s"]))
        else:
            vec[int(r["cluster"])][int(r["idx"])] += float(r["s"])
    return counts, vec


def update(state: KMeansState, counts: dict, sums: dict) -> KMeansState:
    centers, ns = [], []
    for c, (center, n) in enumerate(zip(state.centers, state.counts)):
        m = counts.get(c, 0)
        if m == 0:
            centers.append(list(center))
            ns.append(n)
            continue
        s = sums[c]
        centers.append([(n * cv + sv) / (n + m) for cv, sv in zip(center, s)])
        ns.append(n + m)
    return KMeansState(centers, ns, list(state.seed_ids))
