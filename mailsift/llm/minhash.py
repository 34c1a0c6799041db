"""Near-duplicate documents by min-max hashing over word shingles.

Each document's set of five-word shingles is hashed by a few permutations, and both the
smallest and the largest value under each are kept: two unbiased samples of the Jaccard
similarity for one hash evaluation. Documents that agree on a whole band of these values
meet in a bucket. There every pair whose sampled similarity is near the threshold is
compared on the full shingle sets, unless it is connected already.

Documents with equal sets are one class and are compared once. A bucket with more
than ``BLOCK`` classes is spread over blocks: first with one class of the bucket present
in every block, which connects the bulk of a large group; then the classes still outside
the bucket's largest component visit every block. Only the shingle sets of such buckets
are read again. No group is sampled or cut off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import chosen, mixed, shingle_set, text_or_empty, texts, with_ids
from mailsift.operators.components import connected_components
from mailsift.session import written

#: 80 values in 20 bands of 4 miss a link at similarity 0.85 about 4 times in ten million.
PERMUTATIONS = 40
BAND_ROWS = 4
BLOCK = 512
_FACTORS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs`` with an id.

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for their shingle sets.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document
    with that id. Texts without words (null, empty, white space) have no shingles and are
    linked with nothing; rows that repeat an id count as one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).where(
        "id is not null")
    signed = written(docs.mapInArrow(_signatures, "id long, n long, set1 long, set2 long, bands array<long>"),
                     "signatures")
    classes = written(signed.where("n > 0").groupBy("set1", "set2", "n").agg(
        F.min("id").alias("class"), F.first("bands").alias("bands")), "classes")
    members = written(_buckets(classes), "buckets")
    compared = written(members.select(F.col("class").alias("id")).distinct(), "compared")
    sets = written(with_ids(docs, compared).mapInArrow(
        _shingle_sets, "class long, sketch binary, shingles binary"), "shingles")

    in_block = F.pmod(F.xxhash64("class"), "blocks")
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = members.withColumn("block", F.explode(
        F.when(F.col("class") == F.col("centre"), everywhere).otherwise(F.array(in_block))))
    links = written(_links(first, sets, percent), "links")

    large = members.where("blocks > 1")
    if not large.isEmpty():
        parts = large.join(connected_components(links).withColumnRenamed("id", "class"), "class", "left").withColumn(
            "component_id", F.coalesce("component_id", "class"))
        main = parts.groupBy("bucket", "component_id").count().groupBy("bucket").agg(
            F.max_by("component_id", F.struct("count", "component_id")).alias("main"), F.count(F.lit(1)).alias("parts"))
        second = written(parts.join(main.where("parts > 1"), "bucket").withColumn("block", F.explode(
            F.when(F.col("component_id") != F.col("main"), everywhere).otherwise(F.array(in_block)))), "second")
        left = chosen(sets, second.select(F.col("class").alias("id")).distinct(), id_col="class")
        links = links.union(written(_links(second, left, percent), "links"))

    joined = classes.select("set1", "set2", "n", "class").join(
        connected_components(links).withColumnRenamed("id", "class"), "class", "left")
    return signed.select("id", "n", "set1", "set2").join(joined, ["set1", "set2", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "class", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col) == F.col("component_id"))


def _buckets(classes: DataFrame) -> DataFrame:
    """``(bucket, class, centre, blocks)`` for band buckets with several classes, each set of classes once."""
    rows = classes.select(F.explode("bands").alias("bucket"), "class")
    shared = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min("class").alias("centre"),
        F.sum(F.xxhash64("class") % 1_000_000_007).alias("sum1"),
        F.bit_xor(F.xxhash64("class")).alias("sum2")).where("size > 1")
    once = shared.groupBy("size", "centre", "sum1", "sum2").agg(F.min("bucket").alias("bucket"))
    return rows.join(once, "bucket").select(
        "bucket", "class", "centre", F.ceil(F.col("size") / BLOCK).cast("long").alias("blocks"))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` that connect what is connected within each (bucket, block)."""
    def confirm(block: pa.Table) -> pa.Table:
        return _confirmed(block, percent)

    return members.select("bucket", "block", "class").join(sets, "class").groupBy("bucket", "block").applyInArrow(
        confirm, "a long, b long")


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, contents in texts(batches):
        rows = []
        for data in contents:
            shingles = shingle_set(data)
            rows.append((len(shingles), int(mixed(shingles).sum().view(np.int64)),
                         int(np.bitwise_xor.reduce(mixed(~shingles)).view(np.int64)) if len(shingles) else 0,
                         band_keys(min_max_values(shingles)).view(np.int64)))
        n, set1, set2, bands = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(set1, pa.int64()), pa.array(set2, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n", "set1", "set2", "bands"])


def min_max_values(shingles: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the shingle hashes under every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), 2048):
        permuted = shingles[at:at + 2048, None] * _FACTORS
        np.minimum(low, permuted.min(0), out=low)
        np.maximum(high, permuted.max(0), out=high)
    return mixed(np.stack((low, high), 1).ravel())


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of ``BAND_ROWS`` values; the band's number is part of it."""
    bands = values.reshape(-1, BAND_ROWS)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys + column)
    return keys


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, contents in texts(batches):
        sets = [shingle_set(data) for data in contents]
        sketches = [min_max_values(shingles).astype(np.uint8).tobytes() for shingles in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sketches, pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())],
            ["class", "sketch", "shingles"])


def _confirmed(block: pa.Table, percent: int) -> pa.Table:
    ids = block["class"].to_numpy()
    sketches = np.stack([np.frombuffer(x, np.uint8) for x in block["sketch"].to_pylist()])
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in block["shingles"]]
    share, n = percent / 100, sketches.shape[1]
    least = n * share - 5.5 * (n * share * (1 - share)) ** 0.5  # a true link falls below once in some ten million
    pairs = []
    for i in range(len(ids) - 1):
        same = (sketches[i + 1:] == sketches[i]).sum(1)
        near = np.flatnonzero(same >= least)
        pairs.append(np.stack((same[near], np.full(len(near), i), near + i + 1), 1))
    root, links = list(range(len(ids))), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    pairs = np.concatenate(pairs) if pairs else np.zeros((0, 3), np.int64)
    for _, i, j in pairs[np.argsort(-pairs[:, 0], kind="stable")].tolist():
        a, b = find(i), find(j)
        if a != b and ids[i] != ids[j]:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                root[a] = b
                links.append((ids[i], ids[j]))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
