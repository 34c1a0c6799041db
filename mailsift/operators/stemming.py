"""Stemming as a corpus job: stem each distinct token once, then join back.

Plan: ``posexplode`` the tokens of every message, take the distinct tokens
(a shuffle by token with partial aggregation, so a frequent token costs one
row per task), stem them with the per-token helper inside ``mapInPandas``,
join the stems back on the token and regroup each message's stems by
position. The token dictionary grows with the corpus, so the join is left to
the planner (AQE broadcasts it only when it is actually small).
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import porter, snowball

# the per-token helpers and the batch function below travel to the workers by value
cloudpickle.register_pickle_by_value(porter)
cloudpickle.register_pickle_by_value(snowball)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEMMERS = {"porter": porter.stem, "snowball": snowball.stem}


def stem_of(token: Column, stemmer: str) -> Column:
    """The stem of a token column, row by row; a token that repeats within an Arrow batch is stemmed once."""
    fn = STEMMERS[stemmer]

    def stem_batch(tokens: pd.Series) -> pd.Series:
        stems = {t: fn(t) for t in tokens.dropna().unique()}
        return pd.Series([stems.get(t) for t in tokens], dtype=object)

    return F.pandas_udf(stem_batch, "string")(token)


def _stem_batches(batches, name: str):
    fn = STEMMERS[name]
    for pdf in batches:
        yield pd.DataFrame({"tok": pdf["tok"], "stem": [fn(t) for t in pdf["tok"]]})


def stem_tokens(df: DataFrame, key_col: str, tokens: Column, stemmer: str = "porter") -> DataFrame:
    """``(key_col, stems)``: each message's tokens replaced by their stems, order and repeats kept."""
    if stemmer not in STEMMERS:
        raise ValueError(f"unknown stemmer {stemmer}")
    occ = df.select(key_col, F.posexplode_outer(tokens).alias("pos", "tok"))
    vocab = occ.where(F.col("tok").isNotNull()).select("tok").distinct()
    name = stemmer
    stems = vocab.mapInPandas(lambda it: _stem_batches(it, name), "tok string, stem string")
    joined = occ.join(stems, "tok", "left")
    cell = F.when(F.col("tok").isNotNull(), F.struct("pos", "stem"))
    out = joined.groupBy(key_col).agg(F.sort_array(F.collect_list(cell)).alias("__s"))
    return out.select(key_col, F.transform("__s", lambda c: c["stem"]).alias("stems"))
