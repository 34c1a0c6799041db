"""Packing tokenized documents into training sequences of a fixed length.

Every task tokenizes its documents and packs the pieces best-fit, largest first. Full and
nearly full sequences are final. Each task hands its emptiest sequences to a tree of
merges, where they are items of further best-fit rounds. Best fit leaves a task at most
one sequence that is half empty, so a merge of ``FAN`` groups has at most ``FAN`` items to
place and needs no more than the ``FAN`` emptiest sequences of each group to place them in.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import text_or_empty, with_ids
from mailsift.session import written

LENGTH, END, FAN = 1024, 2, 8
#: Pieces that a task packs at once.
PIECES = 200_000
#: The split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PACKED = ("doc_id long, piece int, start long, length long, ids_crc32 long, id long, offset long, unit long, "
           "fill long, open boolean")


class Tokenizer(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, with a bounded memory of words seen.

    The vocabulary never joins what a single space separates, so a text is split there and
    each part is looked up. ``added`` are tokens outside the ranks, such as an end mark; a text
    is cut at them first. The ids are those of the ``tokenizers`` library for the same vocabulary.
    """

    KEPT = 100_000
    _across = re.compile(r"\s | $")

    def __init__(self, ranks: bytes, added: dict[str, int]) -> None:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encode = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(a): int(b) for a, b in pairs}).encode_ordinary
        self.added = {token: array("I", [i]).tobytes() for token, i in added.items()}
        # the longest of those that start at one place counts; without any, nothing matches
        self.cuts = re.compile("(" + ("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)") + ")")

    def __missing__(self, part: str) -> bytes:
        ids = array("I", self.encode(" " + part)).tobytes()
        if len(part) < 64 and len(self) < self.KEPT:
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        parts = self.cuts.split(text)
        return b"".join(self.added[part] if i % 2 else self.plain(part) for i, part in enumerate(parts))

    def plain(self, text: str) -> bytes:
        if self._across.search(text):  # white space next to a space is split by what follows it
            return array("I", self.encode(text)).tobytes()
        first, *rest = text.split(" ")
        return array("I", self.encode(first)).tobytes() + b"".join(map(self.__getitem__, rest))


def packed(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of ``docs``.

    A document is its token ids and the end token; a null text is the end token alone. Only
    what exceeds ``LENGTH`` tokens is cut, so that all pieces but the first are full. Rows are
    packed one by one: a repeated row is packed again, one without an id under a null id.
    ``vocabulary`` is the path of the rank file, read on the driver with the added tokens of the
    ``.json`` file of the same name.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    added = added_tokens(os.path.splitext(vocabulary)[0] + ".json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed_locally(batches, ranks, added)

    pieces = written(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
                     .mapInArrow(pack, _PACKED), "pieces")
    moved = _merged(pieces.where("open").groupBy("id").agg(F.first("unit").alias("unit"), F.first("fill").alias("fill")))
    return with_ids(pieces, moved, "left").select(
        F.col("doc_id").alias(id_col), "piece", "start", "length", "ids_crc32",
        F.coalesce("now", "id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def added_tokens(path: str) -> dict[str, int]:
    """The ids of a vocabulary's added tokens, all of which stand for exactly their own characters."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["added_tokens"]
    if any(t[rule] for t in tokens for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
    return {t["content"]: t["id"] for t in tokens}


def best_fit(sizes: np.ndarray, room: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin and the offset of every item, and the fill of every bin: largest first, into the tightest gap."""
    where, offsets, fills = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_gap: list[list[int]] = [[] for _ in range(room + 1)]
    gaps = 0  # bit g is set while a bin has a gap of g
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, chosen = room, len(fills)
            fills.append(0)
        where[i], offsets[i] = chosen, room - gap
        fills[chosen] = room - gap + size
        if gap > size:
            by_gap[gap - size].append(chosen)
            gaps |= 1 << (gap - size)
    return where, offsets, np.array(fills, np.int64)


def _emptiest(fills: np.ndarray) -> np.ndarray:
    """Whether each bin goes on to the next merge."""
    out = np.zeros(len(fills), bool)
    out[np.argsort(fills, kind="stable")[:FAN + 1]] = True
    return out & (fills < LENGTH)


def _packed_locally(batches: Iterator[pa.RecordBatch], ranks: bytes, added: dict[str, int]) -> Iterator[pa.RecordBatch]:
    tokenizer, unit, bins, rows = Tokenizer(ranks, added), TaskContext.get().partitionId(), 0, []

    def flushed() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
        where, offsets, fills = best_fit(columns[3].to_numpy())
        goes_on = _emptiest(fills)
        columns += map(pa.array, ((unit << 33) + bins + where, offsets, np.full(len(rows), unit), fills[where], goes_on[where]))
        return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _PACKED.split(", ")])

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = tokenizer.ids(text.as_py()) + array("I", [END]).tobytes()
            n = len(ids) // 4
            cuts = [0, *range((n - 1) % LENGTH + 1, n + 1, LENGTH)]
            rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        if len(rows) >= PIECES:
            yield flushed()
            bins, rows = bins + len(rows), []
    if rows:
        yield flushed()


def _merged(bins: DataFrame) -> DataFrame:
    """``(id, now, shift)``: where each handed-on sequence ended up. ``bins`` has id, unit and fill."""
    state = written(bins.select("id", F.col("id").alias("now"), F.lit(0).cast("long").alias("shift"), "unit", "fill",
                                F.lit(True).alias("open")), "merge")
    units = (state.agg(F.max("unit")).first()[0] or 0) + 1
    final = state.where("not open")
    while True:
        state = written(state.where("open").withColumn("unit", F.floor(F.col("unit") / FAN)).groupBy("unit").applyInPandas(
            _merge, state.schema), "merge")
        units = -(-units // FAN)
        if units <= 1:
            return final.union(state).select("id", "now", "shift")
        final = final.union(state.where("not open"))


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    _, first, item = np.unique(group["now"], return_index=True, return_inverse=True)
    where, offsets, fills = best_fit(group["fill"].to_numpy()[first])
    name = np.zeros(len(fills), np.int64)
    name[where[::-1]] = group["now"].to_numpy()[first][::-1]
    bin_of = where[item]
    return group.assign(now=name[bin_of], shift=group["shift"] + offsets[item], fill=fills[bin_of],
                        open=_emptiest(fills)[bin_of])


def default_vocabulary() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
