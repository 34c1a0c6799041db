"""Naive Bayes verdicts on training examples by models that never saw them.

Taking examples out of a model needs no new fit: their sums are subtracted from those of all
examples. So every text is judged by a model of its own at the cost of one vector operation.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators import naive_bayes as nb

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def left_out_margins(examples: DataFrame, text_col: str, d: int) -> DataFrame:
    """``(text_col, margin)`` for each distinct text of ``examples(label, features, text_col)``, labels 0 and 1.

    The margin is how much better label 1 explains the text than label 0, by a model of all examples
    but those with this text. It is null if they have only one label. Texts with an empty vector have no row.
    """
    sums = {0: np.zeros((3, d)), 1: np.zeros((3, d))}
    # a row per label and bucket; row 0 of a label's sums repeats its count for each bucket
    for r in nb.class_sums(examples, []).collect():
        if r["idx"] < 0:
            sums[r["label"]][0] = r["s1"]
        else:
            sums[r["label"]][1:, r["idx"]] = r["s1"], r["s2"]
    texts = examples.where(F.size("features") > 0).groupBy(text_col).agg(
        F.first("features").alias("features"), *[F.count_if(F.col("label") == k).alias(f"n_{k}") for k in (0, 1)])
    return texts.select(text_col, _margin_without(sums)("features.idx", "features.val", "n_0", "n_1").alias("margin"))


def _margin_without(sums: dict[int, np.ndarray]):
    """A function of a text's vector and its number of examples of either label."""
    def margins(idx: pd.Series, val: pd.Series, n_0: pd.Series, n_1: pd.Series) -> pd.Series:
        x = np.zeros((len(idx), sums[0].shape[1]))
        x[np.repeat(np.arange(len(idx)), idx.str.len()), np.concatenate(idx.to_numpy())] = np.concatenate(val.to_numpy())
        own = np.stack([np.ones_like(x), x, x * x])
        with np.errstate(divide="ignore", invalid="ignore"):
            rest = [sums[k][:, None] - own * n.to_numpy()[None, :, None] for k, n in ((0, n_0), (1, n_1))]
            widest = _variance(rest[0] + rest[1]).max(1, keepdims=True)
            floor = nb.EPSILON_SCALE * np.where(widest > 0, widest, 1.0)
            scores = []
            for n, s1, s2 in rest:
                variance = _variance((n, s1, s2)) + floor
                scores.append(np.log(n[:, 0]) - 0.5 * (np.log(variance) + (x - s1 / n) ** 2 / variance).sum(1))
        known = (rest[0][0, :, 0] > 0) & (rest[1][0, :, 0] > 0)
        return pd.Series(np.where(known, scores[1] - scores[0], np.nan)).astype(object).where(known, None)

    return F.pandas_udf(margins, "double")


def _variance(sums) -> np.ndarray:
    n, s1, s2 = sums
    return np.maximum(s2 / n - (s1 / n) ** 2, 0.0)
