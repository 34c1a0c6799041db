"""Connected components of a graph given as an edge table, without a driver-side graph.

Every round replaces the edges by shorter ones (large-star, then small-star), which
ends with each vertex pointing at the smallest vertex of its component. A vertex with
very many neighbours costs partial aggregates and a join row per edge, never a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every vertex of ``edges(a, b)`` with an edge to another one.

    ``component_id`` is the smallest id that can be reached. Edges have no direction;
    repeated edges, loops and edges with a null end change nothing. No edges, no rows.
    """
    now = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component_id")) \
                .union(now.select("b", "b").distinct())
        seen = state
        now = written(_small_star(_large_star(now)), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each larger neighbour of a vertex at the vertex's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a vertex and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()
