"""The prefix tree of conversations that are rebuilt from a shared head and their own ending.

A sequence of turns has a fingerprint ``f(x y) = f(x) * B^|y| + f(y)`` modulo a 127-bit prime, so
the fingerprint of a rebuilt conversation follows from those of its two originals: with ``own``
the fingerprints of the first turns of the original, the one after i of them becomes
``own(i) + (f(head) - own(h)) * B^(i - h)``, where the first h turns gave way to the head. No text
is moved or joined. Prefixes of equal length and fingerprint are one node. That they are equal is
checked by the digest of their last turn and by their parents; a clash would stop the job.

The same rule lets a very long conversation be split over tasks: each task fingerprints its part
of the sorted turns, and the parts are combined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.llm.documents import text_or_empty
from mailsift.session import written

PRIME = (1 << 127) - 1
BASE = int.from_bytes(hashlib.sha256(b"base of the turn fingerprints").digest()) % PRIME
_UNBASE = pow(BASE, -1, PRIME)
#: Ids are joined in runs of so many consecutive numbers before they are hashed.
ID_RUN = 4096
_EMPTY = (0).to_bytes(16)


def appended(first: bytes, count: int, second: bytes) -> bytes:
    """The fingerprint of a sequence followed by one of ``count`` turns."""
    return ((int.from_bytes(first) * pow(BASE, count, PRIME) + int.from_bytes(second)) % PRIME).to_bytes(16)


def prefix_trie(turns: DataFrame, base: Column, n_head: Column, longest_head: int, id_col: str = "conv_id") -> DataFrame:
    """One row per distinct sequence of first turns of the rebuilt conversations.

    ``turns`` has ``turn, role, text`` by conversation, ordered by turn, role and text, nulls first;
    null roles and texts count as empty, and rows without a conversation are left out. Of each
    conversation the first ``n_head`` turns, at most ``longest_head``, give way to as many of the
    conversation ``base`` (all if it has fewer, none if it doesn't exist). Both are expressions on ``id_col``.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth`` (turns), the parent's
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` of the subtree, ``saved_tokens`` (characters
    of the subtree's turns that sharing them saves) and ``ends_sha256``, a digest of the ids of the
    conversations that end here. The root has depth 0; no conversations give no rows.
    """
    members = written(_members(turns.withColumnRenamed(id_col, "conv_id"), base, n_head, longest_head), "prefixes")
    same = F.col("digest").eqNullSafe(F.col("other")) & F.col("parent").eqNullSafe(F.col("other_parent"))
    nodes = written(members.groupBy("depth", "print").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
        F.max("n_chars").alias("n_chars"), F.min("digest").alias("digest"), F.max("digest").alias("other"),
        F.min("parent").alias("parent"), F.max("parent").alias("other_parent")).select(
        "depth", "print", "conv_id", "parent", F.when(same, F.col("n_convs")).otherwise(
            F.raise_error(F.lit("different turns have one fingerprint")).cast("long")).alias("n_convs"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"), (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf")),
        "nodes")

    # a node's own values count once, in its smallest conversation, for every prefix of that conversation
    owned = members.select("conv_id", "depth", "print").join(
        nodes.select("conv_id", "depth", "saved", "leaf"), ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    below = _from_here_on(owned, ["saved", "leaf"]).groupBy("depth", "print").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    ends = members.where("ends").groupBy("depth", "print", (F.col("conv_id") - F.pmod("conv_id", F.lit(ID_RUN))).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")).repartition(
        "depth", "print").sortWithinPartitions("depth", "print", "run").select("depth", "print", "ids").mapInArrow(
        _digests, "depth long, print binary, ends_sha256 string")
    up = [(F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id")]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")).agg(
        F.count(F.lit(1)).alias("n_children"))
    return nodes.drop("saved", "leaf").join(below, ["depth", "print"]).join(children, ["depth", "print"], "left").join(
        ends, ["depth", "print"], "left").join(nodes.select(*up), ["depth", "parent"], "left").select(
        F.col("conv_id").alias(id_col), "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _members(turns: DataFrame, base: Column, n_head: Column, longest_head: int) -> DataFrame:
    """Every prefix of every rebuilt conversation: ``(conv_id, depth, print, parent, digest, n_chars, ends)``."""
    own = _fingerprinted(turns)
    heads = own.where(F.col("place") <= longest_head).groupBy(F.col("conv_id").alias("base")).agg(
        F.array_sort(F.collect_list(F.struct("place", "print", "digest", "n_chars"))).alias("head"))
    convs = own.withColumn("h", n_head.cast("long")).groupBy("conv_id", "h").agg(
        F.max("place").alias("n"), F.max(F.when(F.col("place") == F.col("h"), F.col("print"))).alias("replaced")).withColumn(
        "base", base.cast("long")).join(heads, "base", "left").withColumn(
        "head", F.when(F.col("head").isNull(), F.array()).otherwise(F.slice("head", F.lit(1), F.col("h").cast("int"))))
    length = F.size("head") + F.greatest(F.col("n") - F.col("h"), F.lit(0))
    convs = written(convs.select("conv_id", "h", "head", F.coalesce("replaced", F.lit(_EMPTY)).alias("replaced"), length.alias("length"),
                                 F.coalesce(F.try_element_at("head", F.lit(-1))["print"], F.lit(_EMPTY)).alias("start")), "conversations")

    root = convs.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), F.lit(_EMPTY).alias("print"))
    shared = convs.select("conv_id", "length", F.inline("head")).withColumnRenamed("place", "depth")
    rest = own.join(convs.where("length > size(head)"), "conv_id").where("place > h").select(
        "conv_id", "length", (F.size("head") + F.col("place") - F.col("h")).alias("depth"),
        _exchanged("print", "start", "replaced", F.col("place") - F.col("h")).alias("print"), "digest", "n_chars")
    return root.unionByName(shared.unionByName(rest).withColumn("parent", _without_last("print", "digest")),
                            allowMissingColumns=True).select(
        "conv_id", "depth", "print", "parent", "digest", F.coalesce("n_chars", F.lit(0)).alias("n_chars"),
        (F.col("depth") == F.col("length")).alias("ends"))


@F.pandas_udf(T.BinaryType())
def _exchanged(whole: pd.Series, start: pd.Series, replaced: pd.Series, count: pd.Series) -> pd.Series:
    """The fingerprint after the beginning of a sequence, all but its last ``count`` turns, was exchanged."""
    return pd.Series([((int.from_bytes(w) + (int.from_bytes(s) - int.from_bytes(r)) * pow(BASE, n, PRIME)) % PRIME).to_bytes(16)
                      for w, s, r, n in zip(whole, start, replaced, count.tolist())], dtype=object)


@F.pandas_udf(T.BinaryType())
def _without_last(whole: pd.Series, digest: pd.Series) -> pd.Series:
    return pd.Series([((int.from_bytes(w) - int.from_bytes(d)) * _UNBASE % PRIME).to_bytes(16)
                      for w, d in zip(whole, digest)], dtype=object)


@F.pandas_udf(T.BinaryType())
def _appended(first: pd.Series, count: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series([b if a is None else appended(a, n, b) for a, n, b in zip(first, count.tolist(), second)], dtype=object)


def _fingerprinted(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, print, digest, n_chars)``: every turn's place from 1, and the fingerprint up to it."""
    order = ["conv_id", "turn", "role", "text"]
    role, text = text_or_empty("role"), text_or_empty("text")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text")).where("conv_id is not null")
    digest = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    parts = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", digest.alias("digest"), F.char_length("text").cast("long").alias("n_chars")).mapInArrow(
        _scanned, "part int, conv_id long, place long, print binary, digest binary, n_chars long"), "turns")
    # conversations that go on from one part to the next: at most one for each part
    edges = parts.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last")).orderBy("part").collect()
    split = sorted({a["last"] for a, b in zip(edges, edges[1:]) if a["last"] == b["first"]})
    if not split:
        return parts.drop("part")
    spark = turns.sparkSession
    pieces = parts.join(F.broadcast(spark.createDataFrame([(c,) for c in split], "conv_id long")), "conv_id").groupBy(
        "conv_id", "part").agg(F.max(F.struct("place", "print")).alias("end")).orderBy("conv_id", "part").collect()
    before, now = [], None
    for conv, part, (count, print_) in pieces:
        if now and now[0] == conv:
            before.append((conv, part, now[1], now[2]))
            now = (conv, now[1] + count, appended(now[2], count, print_))
        else:
            now = (conv, count, bytes(print_))
    earlier = spark.createDataFrame(before, "conv_id long, part int, before long, start binary")
    return parts.join(F.broadcast(earlier), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), _appended("start", "place", "print").alias("print"),
        "digest", "n_chars")


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places and fingerprints within one part of the sorted turns."""
    part, now, place, value = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        places, prints = [], []
        for conv, digest in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if conv != now:
                now, place, value = conv, 0, 0
            place, value = place + 1, (value * BASE + int.from_bytes(digest)) % PRIME
            places.append(place)
            prints.append(value.to_bytes(16))
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(places), pa.int32()), batch.column(0), pa.array(places, pa.int64()),
             pa.array(prints, pa.binary()), batch.column(1), batch.column(2)],
            ["part", "conv_id", "place", "print", "digest", "n_chars"])


def _from_here_on(rows: DataFrame, values: list[str]) -> DataFrame:
    """``rows`` with each value replaced by its sum from this depth of the conversation to its end.

    Conversations are cut into ranges of rows; the sums of later ranges are added to those within one.
    """
    parts = written(rows.repartitionByRange("conv_id", "depth").withColumn("part", F.spark_partition_id()), "ranges")
    later = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("conv_id", "part").agg(*[F.sum(c).alias(c) for c in values]).select(
        "conv_id", "part", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in values])
    inside = Window.partitionBy("conv_id", "part").orderBy(F.desc("depth"))
    sums = [(F.sum(c).over(inside) + F.col(f"later_{c}")).alias(c) for c in values]
    kept = [c for c in rows.columns if c not in values]
    return parts.join(totals, ["conv_id", "part"]).select(*kept, *sums)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which come in runs, in order; only one run is held at a time."""
    now, digest = None, None

    def result(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int64(), pa.binary(), pa.string()))], ["depth", "print", "ends_sha256"])

    for batch in batches:
        done = []
        for depth, print_, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (depth, print_) == now:
                digest.update(b",")
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (depth, print_), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield result(done)
    if now:
        yield result([(*now, digest.hexdigest())])
