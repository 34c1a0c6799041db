"""Ranked lexical search: exact inner products of term weights, found through ball trees.

A term counts for more the fewer documents hold it, and in a document for more the more often
it occurs there and the shorter the document is. So a document is a sparse vector with an entry
for each term that any query asks for, and its score is the sum of those that one query has.

Every task builds trees over blocks of its documents. A subtree is a ball around its centroid;
no document in it can score more than the centroid does, plus the ball's radius times the
length of the query. Balls are opened in order of that bound until none can hold one of the
best documents. Bounds are rounded up; documents are scored in 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import text_or_empty, texts
from mailsift.operators.ranking import top_k
from mailsift.session import written

#: Query text that one pass over the documents answers, in bytes.
PASS_BYTES = 4_000_000
#: Terms of the queries that share a tree, entries of its dense block of documents, documents in a leaf.
TREE_TERMS, TREE_CELLS, LEAF = 4096, 1 << 21, 64
#: ASCII letters in lower case, all ASCII but letters and digits as a space; other bytes stay.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters and digits and of all other non-ASCII characters."""
    return text.translate(_TERM_BYTES).split()


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for the text of each item.

    With N documents that have terms, L terms in them, and a document of n terms, a term found
    tf times scores ``w * ((10^9 tf) div (1000 tf + 8 m))``, where ``m = 10 + (90 n N) div L`` and
    ``w = floor(1000 ln((2 N + 2) / (2 df + 1)))`` for a term in df documents. An item's terms count
    once each. Only scores above 0 are ranked, equal ones by ascending id. Null texts have no
    terms; rows without an id take no part. Documents that repeat an id count one by one; of items
    that repeat an id, the smallest text counts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).where("id is not null")
    items = written(items.select(F.col(item_col).cast("long").alias("item"), text_or_empty(text_col).alias("text")).where(
        "item is not null").groupBy("item").agg(F.min("text").alias("text")), "items")
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) or 1
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).orderBy("item").collect()
        best = _answered(docs, {row["item"]: sorted(set(terms(row["text"].encode()))) for row in part}, k)
        found = best if found is None else found.union(best)
    return top_k(found, ["item"], [F.col("score").desc(), F.col("id").asc()], k, "id").select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _answered(docs: DataFrame, items: dict[int, list[bytes]], k: int) -> DataFrame:
    """``(item, id, score)`` with the best ``k`` documents of every task for each item, and maybe more."""
    number = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, contents in texts(batches):
            rows = []
            for data in contents:
                words = terms(data.tobytes())
                times = Counter(map(number.get, words))
                times.pop(None, None)
                rows.append((len(words), list(times), list(times.values())))
            n, found, times = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int64()))], ["id", "n", "terms", "times"])

    counts = written(docs.mapInArrow(count, "id long, n long, terms array<int>, times array<long>"), "term-counts")
    all_docs, all_terms = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(number), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * all_docs + 2) / (2 * df + 1)))
    groups = list(_groups({item: np.array([number[t] for t in asked], np.int64) for item, asked in items.items() if asked}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _searched(batches, groups, weights, all_docs, all_terms, k)

    return counts.where(F.size("terms") > 0).mapInArrow(search, "item long, id long, score long")


def _groups(items: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, dict[int, np.ndarray]]]:
    """Items in groups with about ``TREE_TERMS`` terms, as ``(sorted terms, {item: places in them})``."""
    group, size = {}, 0
    for i, (item, asked) in enumerate(items.items(), 1):
        group[item], size = asked, size + len(asked)
        if size >= TREE_TERMS or i == len(items):
            every = np.unique(np.concatenate(list(group.values())))
            yield every, {item: np.searchsorted(every, asked) for item, asked in group.items()}
            group, size = {}, 0


class BallTree:
    """A tree over the rows of ``values``, which are reordered so that every subtree is a range of them."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.order, self.balls, centroids, self.radius = np.arange(len(ids)), [], [], []
        points = values.astype(np.float64)
        waiting = [(0, len(ids), None)]
        for a, b, parent in waiting:
            rows = self.order[a:b]
            centre = points[rows].mean(0)
            away = _distances(points, rows, centre)
            self.balls.append([a, b, ()])
            centroids.append(centre)
            self.radius.append(away.max())
            if parent is not None:
                self.balls[parent][2] += (len(self.balls) - 1,)
            if b - a > LEAF and away.max() > 0:
                # halves by nearness to two documents far from each other
                first = points[rows[away.argmax()]]
                from_first = _distances(points, rows, first)
                from_second = _distances(points, rows, points[rows[from_first.argmax()]])
                self.order[a:b] = rows[np.argsort(from_first - from_second, kind="stable")]
                waiting += [(a, (a + b) // 2, len(self.balls) - 1), ((a + b) // 2, b, len(self.balls) - 1)]
        self.centroids, self.radius = np.stack(centroids), np.array(self.radius)
        self.ids, self.values = ids[self.order], values[self.order]

    def bounds(self, asked: np.ndarray) -> np.ndarray:
        """For every ball, what no document in it can exceed; the margin is far above any rounding error."""
        score = self.centroids[:, asked].sum(1) + math.sqrt(len(asked)) * self.radius
        return score * (1 + 1e-9) + 1

    def search(self, asked: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Put documents into ``best``, a heap of the ``k`` highest (score, -id) so far."""
        bounds = self.bounds(asked)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, ball = heappop(waiting)
            if len(best) == k and -bound < best[0][0]:
                return
            a, b, parts = self.balls[ball]
            for part in parts:
                heappush(waiting, (-bounds[part], part))
            if not parts:
                scores = self.values[a:b, asked].sum(1)
                for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                    found = (int(scores[i]), -int(self.ids[a + i]))
                    if len(best) < k:
                        heappush(best, found)
                    elif found > best[0]:
                        heapreplace(best, found)


def _distances(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.concatenate([np.linalg.norm(points[rows[i:i + 128]] - centre, axis=1) for i in range(0, len(rows), 128)])


def _searched(batches: Iterable[pa.RecordBatch], groups: list, weights: np.ndarray, all_docs: int, all_terms: int,
              k: int) -> Iterator[pa.RecordBatch]:
    best = {item: [] for _, items in groups for item in items}
    for batch in batches:
        ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        found, times = batch.column(2).flatten().to_numpy().astype(np.int64), batch.column(3).flatten().to_numpy()
        row = np.repeat(np.arange(len(ids)), np.asarray(batch.column(2).value_lengths()))
        length = 10 + 90 * n * all_docs // all_terms
        scores = weights[found] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
        for every, items in groups:
            place = np.minimum(np.searchsorted(every, found), len(every) - 1)
            asked = every[place] == found
            size = max(LEAF, TREE_CELLS // len(every))
            for at in range(0, len(ids), size):
                cells = asked & (row >= at) & (row < at + size)
                rows, inverse = np.unique(row[cells], return_inverse=True)
                if len(rows):
                    values = np.zeros((len(rows), len(every)), np.int64)
                    values[inverse, place[cells]] = scores[cells]
                    tree = BallTree(ids[rows], values)
                    for item, wanted in items.items():
                        tree.search(wanted, best[item], k)
    rows = [(item, -doc, score) for item, heap in best.items() for score, doc in heap]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item", "id", "score"])
