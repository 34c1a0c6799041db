"""Removal of passages that repeat across documents, by prefix-free parsing.

A rolling hash over every text picks triggers: in each string of ``LENGTH`` bytes, the place
with the smallest hash. Triggers cut the text into phrases; a phrase covers all such strings
with the same trigger, so equal strings always lie in phrases with equal triggers. Most
repeated text consists of whole phrases that repeat, which their digests show. Only the
phrases at the edges of repeated passages, each distinct one once, form a dictionary whose
suffixes are sorted as bytes; equal neighbours in that order are the remaining repeats.
Suffixes are compared to a depth of ``LENGTH``, which never reaches beyond a phrase, so the
order of the parse isn't needed to tell them apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import BYTE_CODES, mixed, text_or_empty, texts, with_ids
from mailsift.session import written

#: Length of a repeat in bytes, and of the strings that the rolling hash reads.
LENGTH, ROLL = 50, 16
#: Text bytes for each part of the phrase table, and dictionary phrases sorted at once.
PART_BYTES, PART_PHRASES = 16_000_000, 20_000
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row with an id.

    A byte of a text (in UTF-8; null is empty) is removed if it is covered by a string of
    ``LENGTH`` bytes that also starts in a document with a smaller id. ``n_spans`` counts the
    maximal removed runs and ``kept`` is what remains, as binary. Rows that repeat an id are
    judged against smaller ids only, never against each other.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).where(
        "id is not null")
    parts = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _parsed(batches, parts)

    marks = written(
        docs.mapInArrow(parsed, "part long, origin long, ids binary, triggers binary, phrases binary")
        .groupBy("part").applyInArrow(_compared, "origin long, ids binary, phrases binary, edges binary")
        .groupBy("origin").applyInArrow(_by_document, "id long, whole binary, edge binary"), "phrase-marks")
    spans = written(docs.join(marks, "id").mapInArrow(
        _marked, "id long, spans binary, start int, trigger long, phrase binary"), "phrases")
    edges = spans.where("phrase is not null")
    groups = -(-edges.count() // PART_PHRASES) or 1
    more = edges.withColumn("part", F.pmod("trigger", F.lit(groups))).groupBy("part").applyInArrow(
        _sorted_suffixes, "id long, spans binary")
    removed = written(spans.where("spans is not null").select("id", "spans").union(more).groupBy("id").agg(
        F.collect_list("spans").alias("spans"), F.sum(F.octet_length("spans")).alias("size")), "repeats")
    return with_ids(docs, removed, "left", F.col("size") / 8).mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def phrases(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (of the strings that start in it), trigger hash and digest of each phrase of a text."""
    if len(data) < LENGTH:
        nothing = np.zeros(0, np.uint64)
        return nothing.astype(np.int64), nothing.astype(np.int64), nothing, nothing
    codes = BYTE_CODES[data]
    rolled, width, factor = codes, 1, _FACTOR
    while width < ROLL:
        rolled = rolled[:-width] * np.uint64(factor) + rolled[width:]
        width, factor = width * 2, factor * factor & _MASK
    least, width, window = mixed(rolled), 1, LENGTH - ROLL + 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[:width - window], least[window - width:])
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    ends = np.append(starts[1:], len(least))
    # the phrase's bytes, each by its place, from sums over the whole text
    reach = ends - starts + LENGTH - 1
    place = np.arange(int(reach.max()), dtype=np.uint64)
    digests = np.zeros(len(starts), np.uint64)
    if reach.max() <= 4 * LENGTH:
        taken = np.minimum(starts[:, None] + place.astype(np.int64), len(data) - 1)
        digests = np.where(place < reach[:, None], codes[taken] * mixed(place + np.uint64(_FACTOR)), np.uint64(0)).sum(1)
    else:  # text with a period keeps one trigger for long
        for i, (a, n) in enumerate(zip(starts, reach)):
            digests[i] = (codes[a:a + n] * mixed(place[:n] + np.uint64(_FACTOR))).sum()
    return starts, ends, least[starts], mixed(digests + reach.astype(np.uint64) * np.uint64(_FACTOR))


def _parsed(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Triggers and digests of a batch's distinct phrases, dealt by trigger; repeats in the batch are marked here."""
    origin = TaskContext.get().partitionId() << 32
    for batch, contents in texts(batches):
        ids = batch.column(0).to_numpy()
        found = [phrases(data)[2:] for data in contents]
        doc = np.repeat(ids, [len(x[0]) for x in found])
        trigger, digest = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((doc, digest))
        doc, trigger, digest = doc[order], trigger[order], digest[order]
        new = np.concatenate(([True], digest[1:] != digest[:-1]))[:len(digest)]
        first = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
        again = doc > first
        rows = [(-1 - origin, doc[again], np.zeros(0, np.uint64), digest[again])]
        doc, trigger, digest = doc[new], trigger[new], digest[new]
        part = (trigger >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        rows += [(i, doc[x], trigger[x].astype(np.uint32), digest[x])
                 for i in range(parts) if len(x := order[cuts[i]:cuts[i + 1]])]
        names = ["part", "origin", "ids", "triggers", "phrases"]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([origin] * len(rows), pa.int64()),
             *(pa.array([r[k].tobytes() for r in rows], pa.binary()) for k in (1, 2, 3))], names)
        origin += 1


def _compared(part: pa.Table) -> pa.Table:
    """Which phrases an earlier document has, and which others share their trigger with another phrase."""
    origin = part["origin"].to_numpy()
    ids, digests = ([np.frombuffer(x.as_py(), t) for x in part[c]] for c, t in (("ids", np.int64), ("phrases", np.uint64)))
    if part["part"][0].as_py() < 0:
        whole = [(o, i, d, np.zeros(len(i), np.uint8)) for o, i, d in zip(origin.tolist(), ids, digests)]
    else:
        trigger = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in part["triggers"]])
        source = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
        doc, digest = np.concatenate(ids), np.concatenate(digests)
        order = np.lexsort((doc, digest, trigger))
        doc, digest, trigger, source = doc[order], digest[order], trigger[order], source[order]
        new_trigger = np.concatenate(([True], trigger[1:] != trigger[:-1]))
        new = new_trigger | np.concatenate(([True], digest[1:] != digest[:-1]))
        at = np.flatnonzero(new)
        again = doc > doc[at][np.cumsum(new) - 1]
        groups = np.flatnonzero(new_trigger)
        sizes = np.diff(np.append(groups, len(doc)))
        shared = np.repeat((np.add.reduceat(new.astype(np.int64), groups) > 1)
                           & (np.minimum.reduceat(doc, groups) != np.maximum.reduceat(doc, groups)), sizes)
        keep = again | (shared & new)
        order = np.flatnonzero(keep)[np.argsort(source[keep], kind="stable")]
        cuts = np.searchsorted(source[order], np.arange(len(ids) + 1))
        whole = [(int(origin[i]), doc[x], digest[x], (~again[x]).astype(np.uint8))
                 for i in range(len(ids)) if len(x := order[cuts[i]:cuts[i + 1]])]
    return pa.table({"origin": pa.array([r[0] for r in whole], pa.int64())} | {
        c: pa.array([r[k].tobytes() for r in whole], pa.binary()) for k, c in ((1, "ids"), (2, "phrases"), (3, "edges"))})


def _by_document(rows: pa.Table) -> pa.Table:
    """The marks of one batch of documents, a row for each document."""
    ids, digests, edges = (np.concatenate([np.frombuffer(x.as_py(), t) for x in rows[c]])
                           for c, t in (("ids", np.int64), ("phrases", np.uint64), ("edges", np.uint8)))
    order = np.argsort(ids, kind="stable")
    ids, digests, edges = ids[order], digests[order], edges[order] > 0
    names, cuts = np.unique(ids, return_index=True)
    spans = list(zip(cuts, [*cuts[1:], len(ids)]))
    return pa.table({
        "id": names, "whole": pa.array([digests[a:b][~edges[a:b]].tobytes() for a, b in spans], pa.binary()),
        "edge": pa.array([digests[a:b][edges[a:b]].tobytes() for a, b in spans], pa.binary())})


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed spans from whole phrases, and the text of phrases at edges."""
    for batch, contents in texts(batches):
        rows = []
        for doc, data, whole, edge in zip(batch.column(0).to_pylist(), contents, batch.column(2), batch.column(3)):
            starts, ends, triggers, digests = phrases(data)
            again = np.isin(digests, np.frombuffer(whole.as_py(), np.uint64))
            if again.any():
                rows.append((doc, merged(starts[again], ends[again] + LENGTH - 1).tobytes(), None, None, None))
            for i in np.flatnonzero(np.isin(digests, np.frombuffer(edge.as_py(), np.uint64)) & ~again):
                rows.append((doc, None, int(starts[i]), int(triggers[i] >> np.uint64(1)),
                             data[starts[i]:ends[i] + LENGTH - 1].tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["id", "spans", "start", "trigger", "phrase"])


def merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sorted spans joined where they touch, as rows of start and end."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)
    return np.stack((starts[new], ends[last]), 1).astype(np.int32)


def _sorted_suffixes(part: pa.Table) -> pa.Table:
    """Sort all suffixes of the phrases to a depth of ``LENGTH``; equal ones repeat the smallest document."""
    sizes = np.array([len(x.as_py()) for x in part["phrase"]])
    data = np.frombuffer(b"".join(part["phrase"].to_pylist()), np.uint8)
    suffixes = sizes - LENGTH + 1
    phrase = np.repeat(np.arange(len(sizes)), suffixes)
    inside = np.arange(len(phrase)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    at = (np.cumsum(sizes) - sizes)[phrase] + inside
    strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]).view(f"S{LENGTH}")[:, 0]
    order = np.argsort(strings, kind="stable")
    doc = part["id"].to_numpy()[phrase]
    new = np.flatnonzero(np.concatenate(([True], strings[order][1:] != strings[order][:-1])))
    first = np.repeat(np.minimum.reduceat(doc[order], new), np.diff(np.append(new, len(order))))
    again = np.sort(order[doc[order] > first])
    starts = part["start"].to_numpy()[phrase[again]] + inside[again]
    owners = doc[again]
    cuts = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1]))) if len(owners) else []
    rows = [(int(owners[a]), merged(starts[a:b], starts[a:b] + LENGTH).tobytes())
            for a, b in zip(cuts, [*cuts[1:], len(owners)])]
    return pa.table({"id": pa.array([r[0] for r in rows], pa.int64()), "spans": pa.array([r[1] for r in rows], pa.binary())})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, contents in texts(batches):
        rows = []
        for data, spans in zip(contents, batch.column(2).to_pylist()):
            kept, removed, count = data.tobytes(), 0, 0
            if spans:
                gone = np.frombuffer(b"".join(spans), np.int32).reshape(-1, 2)
                gone = merged(gone[:, 0], gone[:, 1])
                edges = [0, *gone.ravel().tolist(), len(data)]
                kept = b"".join(kept[a:b] for a, b in zip(edges[::2], edges[1::2]))
                removed, count = len(data) - len(kept), len(gone)
            rows.append((len(data), removed, count, kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"])
