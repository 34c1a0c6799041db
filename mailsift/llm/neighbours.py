"""Exact nearest neighbours by inner product, as a block matrix join.

Query blocks meet stripes of candidates. A tile multiplies int8 codes, which gives every
score with a bound on its quantisation error; only pairs that can still be among a query's
best are computed again from the original vectors. Nothing is missed by the bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.session import written


#: Queries in a block, candidates in a stripe, and the most stripes, which bounds the results to merge.
BLOCK, STRIPE, STRIPES = 8192, 8192, 256
#: Candidates that are multiplied at once. Up to 1,024 dimensions, float32 sums of code products are exact.
CANDIDATES, EXACT_WIDTH = 512, 1024


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` largest inner products of each query with other rows.

    Ties go to the smaller id; with fewer than ``k`` candidates all are returned. Rows without
    an id, and vectors that are null, zero or hold null or non-finite components, take no
    part. Vectors are compared with those of the same length. An id counts once: of vectors
    under one id the smallest in array order counts. ``is_query`` is a condition on ``id``.
    """
    vec = F.col(vec_col).cast("array<double>")
    rows = written(
        vectors.select(F.col(id_col).cast("long").alias("id"), vec.alias("vec")).where(
            F.col("id").isNotNull() & F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists("vec", lambda x: x != 0)).groupBy("id").agg(F.min("vec").alias("vec")), "vectors")
    queries = rows.where(is_query)
    blocks = -(-queries.count() // BLOCK) or 1
    stripes = min(STRIPES, -(-rows.count() // STRIPE)) or 1

    def spread(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = queries.select("*", spread(blocks, 1).alias("block"), every(stripes).alias("stripe"), F.lit(0).alias("side"))
    given = rows.select("*", every(blocks).alias("block"), spread(stripes, 2).alias("stripe"), F.lit(1).alias("side"))
    tile = [F.size("vec").alias("width"), "block", "stripe"]
    tiles = asked.unionByName(given).select(*tile, "side", "id", "vec").repartition("width", "block", "stripe") \
        .sortWithinPartitions("width", "block", "stripe", "side", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _searched(batches, k)

    def best(group: pd.DataFrame) -> pd.DataFrame:
        runs = [zip(-run["score"], run["id"]) for _, run in group.sort_values(["score", "id"], ascending=[False, True])
                .groupby("stripe")]
        top = [pair for _, pair in zip(range(k), merge(*runs))]
        return pd.DataFrame({"query_id": group["query_id"].iloc[0], "rank": np.arange(1, len(top) + 1, dtype=np.int32),
                             "id": [i for _, i in top], "score": [-s for s, _ in top]})

    return tiles.mapInArrow(search, "query_id long, stripe long, id long, score double").groupBy("query_id").applyInPandas(
        best, "query_id long, rank int, id long, score double").withColumnRenamed("id", id_col)


class Tile:
    """The queries of a block with the best candidates of one stripe seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.codes, self.scale, self.error, self.length = quantised(vectors)
        self.rows, self.found, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        codes, scale, error, length = quantised(vectors)
        product = np.zeros((len(self.ids), len(ids)), np.float32)
        total = 0.0
        for at in range(0, codes.shape[1], EXACT_WIDTH):
            product = self.codes[:, at:at + EXACT_WIDTH] @ codes[:, at:at + EXACT_WIDTH].T
            total = total + product.astype(np.float64)
        score = total * self.scale[:, None] * scale
        # q.x = q'.x' + (q - q').x + q'.(x - x'), where ' marks what the codes stand for
        bound = self.error[:, None] * length + (self.length + self.error)[:, None] * error
        bound += 1e-9 * self.length[:, None] * length
        own = self.ids[:, None] == ids
        low = np.where(own, -np.inf, score - bound)
        if len(ids) > self.k:
            self.least = np.maximum(self.least, np.partition(low, -self.k, axis=1)[:, -self.k])
        rows, columns = np.nonzero((score + bound >= self.least[:, None]) & ~own)
        exact = np.concatenate([np.zeros(0)] + [
            np.einsum("ij,ij->i", self.vectors[rows[a:a + 65536]], vectors[columns[a:a + 65536]])
            for a in range(0, len(rows), 65536)])
        rows, found = np.concatenate((self.rows, rows)), np.concatenate((self.found, ids[columns]))
        scores = np.concatenate((self.scores, exact))
        order = np.lexsort((found, -scores, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        keep = order[place < self.k]
        self.rows, self.found, self.scores = rows[place < self.k], found[keep], scores[keep]
        last = place == self.k - 1
        self.least[rows[last]] = np.maximum(self.least[rows[last]], scores[order[last]])


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes (held as float32 for the product), their scale, the length of the error and of the vector."""
    scale = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(vectors - codes * scale[:, None], axis=1)
    return codes.astype(np.float32), scale, error, np.linalg.norm(vectors, axis=1)


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Read tiles one after the other: first a tile's queries, then its candidates in batches."""
    now, asked, tile = None, [], None

    def result() -> Iterator[pa.RecordBatch]:
        if tile is not None and len(tile.rows):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                tile.ids[tile.rows], np.full(len(tile.rows), now[2]), tile.found, tile.scores)],
                ["query_id", "stripe", "id", "score"])

    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)]):
            for at in range(a, b, CANDIDATES):
                part = batch.slice(at, min(CANDIDATES, b - at))
                ids = part.column(4).to_numpy()
                vectors = part.column(5).flatten().to_numpy().reshape(len(ids), -1)
                key, side = tuple(keys[at, :3].tolist()), keys[at, 3]
                if key != now:
                    yield from result()
                    now, asked, tile = key, [], None
                if side == 0:
                    asked.append((ids, vectors))
                elif asked:
                    tile = tile or Tile(*(np.concatenate(x) for x in zip(*asked)), k)
                    tile.add(ids, vectors)
    yield from result()
