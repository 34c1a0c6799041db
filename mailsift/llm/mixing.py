"""Selecting documents so that a corpus follows target weights, over a tree of sources.

The levels of the tree (say domain, language, source) split the token budget top-down by
weight. What a node cannot supply goes to its siblings first; only what a whole subtree
cannot supply reaches the siblings of its parent. Each leaf then takes its budget as a
prefix of its documents in seeded order, epoch after epoch if the budget exceeds the supply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.documents import with_ids
from mailsift.session import written


#: The order of a leaf is cut into so many ranges; only the range that the budget ends in is sorted.
RANGES = 4096


def mixed_documents(docs: DataFrame, levels: dict[str, Column], tokens: Column,
                    weights: dict[str, dict[str, float]], share: float | None = 1.0, epochs: int = 4, seed: int = 0,
                    id_col: str = "doc_id") -> DataFrame:
    """``(id, levels..., epoch, n_tokens, taken)``: each document once per epoch in which it is taken.

    ``share`` is the budget as a part of all tokens; None is the least budget that takes every
    document at least once. ``weights`` gives, by level and value, a
    node's weight among its siblings; others weigh 1, and a weight of 0 leaves a node out.
    ``taken`` is under ``n_tokens`` for the document at which a leaf's budget ends. No document
    is taken more than ``epochs`` times, so the result is smaller than the budget if the
    supply is. A null level value counts as the empty string. Documents without tokens or id
    are not taken; rows that repeat an id are taken like any other rows, next to each other.
    """
    names = list(levels)
    rows = written(docs.select(
        F.col(id_col).cast("long").alias("__id"), tokens.cast("long").alias("n_tokens"),
        *[F.coalesce(c.cast("string"), F.lit("")).alias(k) for k, c in levels.items()])
        .where("n_tokens > 0 and __id is not null"), "tokens")
    leaves = written(_budgets(rows.groupBy(*names).agg(F.sum("n_tokens").alias("supply")), names, weights, share, epochs),
                     "budgets")

    full = F.floor(F.col("budget") / F.col("supply")).cast("int")
    placed = rows.join(leaves, names).withColumn("full", full).withColumn(
        "rest", F.col("budget") - F.col("full") * F.col("supply")).withColumn(
        "at", F.xxhash64(F.lit(seed), "full", "__id")).withColumn("range", F.floor(F.col("at") / 2.0 ** 64 * RANGES))
    earlier = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*names, "range").agg(F.sum("n_tokens").alias("size")).withColumn(
        "before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    last = placed.join(ranges, [*names, "range"]).where("before < rest")
    within = Window.partitionBy(*names).orderBy("at", "__id").rowsBetween(Window.unboundedPreceding, -1)
    cut = last.where("before + size > rest").withColumn(
        "room", F.col("rest") - F.col("before") - F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).where("room > 0")
    whole = last.where("before + size <= rest").withColumn("room", F.col("n_tokens"))
    partial = whole.unionByName(cut).select(
        "__id", *names, F.col("full").alias("epoch"), "n_tokens", F.least("n_tokens", "room").alias("taken"))
    complete = placed.where("full > 0").select(
        "__id", *names, F.explode(F.sequence(F.lit(0), F.col("full") - 1)).alias("epoch"), "n_tokens",
        F.col("n_tokens").alias("taken"))
    return complete.unionByName(partial).withColumnRenamed("__id", id_col)


def repeated_documents(docs: DataFrame, levels: dict[str, Column], tokens: Column, weights: dict[str, dict[str, float]],
                       epochs: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All of ``docs``, with the rows of sources that are short of their weight up to ``epochs`` times.

    Documents are repeated whole, also the one at which a budget ends. Only those without
    tokens and those of nodes with a weight of 0 are left out. Rows without an id count as well.
    """
    key = F.xxhash64(id_col, text_col, *[F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()])
    found = mixed_documents(docs.withColumn("__key", key), levels, tokens, weights, None, epochs, id_col="__key")
    copies = written(found.groupBy(F.col("__key").alias("id")).agg((F.max("epoch") + 1).alias("copies")), "copies")
    rows = with_ids(docs.select(F.struct(*docs.columns).alias("row"), key.alias("id")), copies, "inner", F.lit(2))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _weight(name: str, weights: dict[str, dict[str, float]]) -> Column:
    own = F.lit(1.0)
    for value, weight in weights.get(name, {}).items():
        own = F.when(F.col(name) == value, F.lit(float(weight))).otherwise(own)
    return own


def _whole_supply(leaves: DataFrame, names: list[str], weights: dict[str, dict[str, float]], epochs: int) -> DataFrame:
    """The least budget, as one row, that gives every leaf its supply or more."""
    nodes = leaves.select(*names, F.col("supply").cast("double").alias("need"), (F.col("supply") * epochs).alias("most"))
    for depth in reversed(range(len(names))):
        above = names[:depth]
        nodes = nodes.withColumn("weight", _weight(names[depth], weights))
        # siblings get the same per weight, so the one that needs most per weight sets it for all
        rate = F.max(F.when(F.col("weight") > 0, F.col("need") / F.col("weight"))).over(Window.partitionBy(*above or [F.lit(0)]))
        nodes = nodes.withColumn("given", F.when(F.col("weight") > 0, F.least("most", rate * F.col("weight"))).otherwise(0.0)) \
            .groupBy(*above).agg(F.sum("given").alias("need"), F.sum("most").alias("most"))
    return nodes.select(F.col("need").alias("budget"))


def _budgets(leaves: DataFrame, names: list[str], weights: dict[str, dict[str, float]], share: float | None,
             epochs: int) -> DataFrame:
    """``leaves`` with the whole number of tokens that each may give."""
    budgets = _whole_supply(leaves, names, weights, epochs) if share is None else leaves.agg(
        (F.sum("supply") * share).alias("budget"))
    for depth, name in enumerate(names):
        above, node = names[:depth], names[:depth + 1]
        nodes = leaves.groupBy(*node).agg((F.sum("supply") * epochs).alias("most")).withColumn(
            "weight", _weight(name, weights)).where("weight > 0")
        nodes = nodes.join(budgets, above) if above else nodes.crossJoin(budgets)  # one row: the whole budget
        # Siblings by how soon they run out. What is left per weight, once all before a node have
        # given everything, is largest exactly where the first node has enough.
        siblings = Window.partitionBy(*above or [F.lit(0)])
        order = siblings.orderBy(F.col("most") / F.col("weight"), name)
        spent = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        budgets = nodes.withColumn("rate", (F.col("budget") - spent) / open_weight).select(
            *node, F.least(F.col("most"), F.max("rate").over(siblings) * F.col("weight")).alias("budget"))
    return leaves.join(budgets, names).withColumn("budget", F.round("budget").cast("long"))
