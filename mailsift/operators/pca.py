"""Principal component projection of sparse hashed vectors.

The mean and the covariance come from MLlib (``Summarizer`` and ``PCA``, which
builds the d x d Gramian with a tree aggregation on the executors), so the
driver only sees d x d numbers. Components are the leading eigenvectors of the
covariance, each signed so its largest-magnitude loading is positive, and the
projection of the centred vector ``(x - mean) . v`` is evaluated in the
sparse form ``x . v - mean . v`` as a plain projection.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.vectors import dot_dense, to_dense


def components(points: DataFrame, d: int, k: int):
    """The mean vector and the k leading unit components (sign-fixed)."""
    dense = points.select(array_to_vector(to_dense(F.col("features"), d)).alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(dense)
    pcs = model.pc.toArray()  # d x k
    comps = []
    for j in range(k):
        v = pcs[:, j].copy()
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    mean = points.select(F.inline("features")).groupBy("idx").agg(F.sum("val").alias("s")).collect()
    n = points.count()
    mu = np.zeros(d)
    for r in mean:
        mu[int(r["idx"])] = float(r["s"]) / n if n else 0.0
    return mu, comps


def project(points: DataFrame, d: int, k: int = 2, key_cols: Iterable[str] = ("msg_id",)) -> DataFrame:
    """``(*key_cols, pc1..pck)`` for every point."""
    mu, comps = components(points, d, k)
    cols = []
    for j, v in enumerate(comps):
        shift = float(np.dot(mu, v))
        cols.append((dot_dense(F.col("features"), v.tolist()) - F.lit(shift)).alias(f"pc{j + 1}"))
    return points.select(*key_cols, *cols)
