"""Label indexing: the fixed category index and frequency-ordered indexes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import normalize_category
from mailsift.operators.ranking import dense_rank_index


def label_of(category: Column, index: Mapping[str, int]) -> Column:
    """Label for a raw category: matched after trimming and lower-casing, else null."""
    if not index:
        return F.lit(None).cast("int")
    pairs = []
    for k, v in sorted(index.items()):
        pairs += [F.lit(k), F.lit(int(v))]
    return F.try_element_at(F.create_map(*pairs), normalize_category(category)).cast("int")


def with_label(df: DataFrame, index: Mapping[str, int], category_col: str = "category") -> DataFrame:
    return df.withColumn("label", label_of(F.col(category_col), index))


def frequency_index(df: DataFrame, group_cols: Sequence[str] = (), keep_empty: bool = False) -> DataFrame:
    """Rank normalized categories by message count, most frequent first.

    Returns ``(*group_cols, category, n, label)`` where ``label`` is the 0-based
    rank by ``n`` descending, ties by category. Null categories are left out,
    and empty ones too unless ``keep_empty``. Categories are free text, so the
    ranks come from a global sort, not from one task that holds them all.
    """
    norm = df.select(*group_cols, normalize_category(F.col("category")).alias("category"))
    present = F.col("category").isNotNull() if keep_empty else (
        F.col("category").isNotNull() & (F.col("category") != ""))
    counts = (
        norm.where(present)
        .groupBy(*group_cols, "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = dense_rank_index(counts, list(group_cols), [F.col("n").desc(), F.col("category").asc()], "label")
    return ranked.select(*group_cols, "category", "n", F.col("label").cast("int").alias("label"))
