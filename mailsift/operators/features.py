"""Hashed token features and vocabulary features.

A message's vector is computed from its own row (:mod:`mailsift.operators.buckets`): featurization has no
shuffle, and its memory doesn't depend on the number of messages in a task. Messages without tokens, or
whose bucket sums all cancel, keep their row with an empty vector.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import drop_words, remove_stop_words, word_tokens
from mailsift.functions.vectors import empty_vector, l2_normalize, sq_norm
from mailsift.operators.buckets import hashed_counts

DEFAULT_BUCKETS = 100


def hash_counts(
    df: DataFrame,
    d: int = DEFAULT_BUCKETS,
    text_col: str = "message",
    key_cols: Iterable[str] = ("msg_id",),
    stop_list: Iterable[str] | None = None,
    stemmer: str | None = None,
) -> DataFrame:
    """Signed hashed token counts: ``(*key_cols, features array<struct<idx:int,val:bigint>>)``.

    Each token adds +1 (hash >= 0) or -1 to bucket ``abs(hash) % d``; buckets
    summing to zero are dropped; cells are sorted by ``idx``.
    """
    keys = list(key_cols)
    toks = word_tokens(F.col(text_col))
    if stop_list:
        toks = drop_words(toks, stop_list)
    return df.select(*keys, hashed_counts(toks, d, stemmer).alias("features"))


def normalized(counts: DataFrame, with_norm: bool = False) -> DataFrame:
    """Divide each count vector by its Euclidean norm; empty stays empty."""
    as_double = F.transform(
        F.col("features"), lambda c: F.struct(c["idx"].alias("idx"), c["val"].cast("double").alias("val"))
    )
    keys = [c for c in counts.columns if c != "features"]
    staged = counts.select(*keys, as_double.alias("features"))
    staged = staged.select(*keys, "features", F.sqrt(sq_norm(F.col("features"))).alias("norm"))
    out = staged.select(*keys, "norm", l2_normalize(F.col("features"), F.col("norm")).alias("features"))
    return out if with_norm else out.drop("norm")


def hash_features(
    df: DataFrame,
    d: int = DEFAULT_BUCKETS,
    text_col: str = "message",
    key_cols: Iterable[str] = ("msg_id",),
    stop_list: Iterable[str] | None = None,
    stemmer: str | None = None,
) -> DataFrame:
    """Unit-length hashed vectors: ``(*key_cols, features array<struct<idx:int,val:double>>)``."""
    return normalized(hash_counts(df, d, text_col, key_cols, stop_list, stemmer))


def feature_cells(features: DataFrame, key_cols: Iterable[str] = ("msg_id",)) -> DataFrame:
    """Long form: one row per non-zero cell; an empty or null vector has none.

    Over a plain column, Spark would first filter on the vector's size, below the steps that make the vector. It would
    then compute the norm again for every cell, so the column is read through ``coalesce``.
    """
    return features.select(*key_cols, F.inline(F.coalesce("features", empty_vector())))


def feature_settings(d: int, stop_list: Iterable[str] | None = None, stop_words: Iterable[str] | None = None,
                     stemmer: str | None = None) -> dict:
    """The featurization settings saved next to every model.

    ``stop_list`` drops lower-cased tokens; ``stop_words`` drops white-space separated words
    of the text, spelled exactly so, before it is tokenized.
    """
    return {
        "tokens": "lower-case runs of 2+ Unicode letters, digits or underscores",
        "hash": "murmur3_x86_32 seed 0, signed",
        "buckets": int(d),
        "norm": "l2",
        "stop_list": sorted(stop_list) if stop_list else [],
        "stop_words": sorted(stop_words) if stop_words else [],
        "stemmer": stemmer,
    }


def cleaned(settings: dict, text: Column) -> Column:
    """The text without the stop words of a model's settings."""
    return remove_stop_words(text, settings["stop_words"]) if settings.get("stop_words") else text


def features_by(settings: dict, df: DataFrame, text_col: str = "message",
                key_cols: Iterable[str] = ("msg_id",)) -> DataFrame:
    """Unit-length hashed vectors by the settings saved with a model (see :func:`feature_settings`)."""
    return hash_features(df.withColumn(text_col, cleaned(settings, F.col(text_col))), settings["buckets"], text_col,
                         key_cols, settings["stop_list"], settings.get("stemmer"))


# ---------------------------------------------------------------- vocabulary


def term_stats(df: DataFrame, tokens: Column, group_cols: Iterable[str] = ()) -> DataFrame:
    """Per term (and group): ``term_freq`` occurrences and ``doc_freq`` messages containing it.

    ``df`` has a row per message, and ``tokens`` are its terms. They are sorted within the row, so that the
    first of equal ones counts the message. The only shuffle carries one row per term and task.
    """
    groups = list(group_cols)
    is_first = lambda t, i: (i == 0) | (t != F.get("__t", i - 1))
    marked = F.transform("__t", lambda t, i: F.struct(t.alias("term"), is_first(t, i).cast("int").alias("first")))
    occ = df.select(*groups, F.array_sort(tokens).alias("__t")).select(*groups, F.inline(marked))
    return occ.groupBy(*groups, "term").agg(
        F.count(F.lit(1)).cast("bigint").alias("term_freq"), F.sum("first").cast("bigint").alias("doc_freq"))
