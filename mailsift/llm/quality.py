"""A quality classifier for documents: a byte-level convolutional network in numpy.

A text is read as UTF-8 bytes, cut into overlapping chunks that together cover all of it.
Learned filters slide over each chunk; the largest response of each filter in the chunk
goes through a small dense layer to the chunk's log-odds, and the mean over all chunks is
the document's. The network is trained here, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import text_or_empty, texts
from mailsift.session import written

CHUNK, STEP = 512, 496
WIDTH, STRIDE = 8, 2
FILTERS, HIDDEN = 32, 16
#: Training reads the whole texts of at most so many labelled documents.
SAMPLE_DOCUMENTS = 2000
#: A byte as its eight bits, -1 or 1; what lies behind the end of a text is 0.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


@dataclass
class Network:
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.dense, self.dense_bias, self.out, self.out_bias]


def chunks(data: np.ndarray) -> np.ndarray:
    """All chunks of a text as rows of bits; an empty text is one empty chunk."""
    n = max(1, -(-(len(data) - (CHUNK - STEP)) // STEP))
    bits = np.zeros((STEP * (n - 1) + CHUNK, 8), np.float32)
    bits[:len(data)] = _BITS[data]
    return np.lib.stride_tricks.as_strided(bits, (n, CHUNK * 8), (STEP * 32, 4))


def _windows(rows: np.ndarray) -> np.ndarray:
    """The places of each chunk that the filters look at: (chunks, places, WIDTH * 8)."""
    places = (CHUNK - WIDTH) // STRIDE + 1
    a, b = rows.strides
    return np.lib.stride_tricks.as_strided(rows, (len(rows), places, WIDTH * 8), (a, STRIDE * 8 * b, b))


def log_odds(net: Network, rows: np.ndarray) -> np.ndarray:
    """The log-odds of label 1 for every chunk."""
    out = []
    for at in range(0, len(rows), 64):
        response = (_windows(rows[at:at + 64]) @ net.filters).max(1) + net.bias
        hidden = np.maximum(np.maximum(response, 0) @ net.dense + net.dense_bias, 0)
        out.append(hidden @ net.out + net.out_bias[0])
    return np.concatenate(out)


def fit(parts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int = 12, seed: int = 7) -> Network:
    """Train on the bytes of single chunks with Adam; with no or only one label, the result is that label's constant."""
    rng = np.random.default_rng(seed)
    net = Network(*(x.astype(np.float32) for x in (
        rng.normal(0, 0.15, (WIDTH * 8, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.25, (FILTERS, HIDDEN)),
        np.zeros(HIDDEN), rng.normal(0, 0.25, HIDDEN), np.zeros(1))))
    if len(np.unique(labels)) < 2:
        net.out[:] = 0
        net.out_bias[:] = 0 if not len(labels) else 4 if labels[0] else -4
        return net
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step, total = 0, epochs * -(-len(parts) // 64)
    for _ in range(epochs):
        order = rng.permutation(len(parts))
        for at in range(0, len(order), 64):
            pick = order[at:at + 64]
            windows = _windows(np.concatenate([chunks(parts[i])[:1] for i in pick]))
            response = windows @ net.filters
            best = response.argmax(1)
            pooled = np.take_along_axis(response, best[:, None], 1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            before = active @ net.dense + net.dense_bias
            hidden = np.maximum(before, 0)
            score = 1 / (1 + np.exp(-(hidden @ net.out + net.out_bias[0])))
            error = ((score - labels[pick]) * weights[pick] / len(pick)).astype(np.float32)
            to_hidden = error[:, None] * net.out * (before > 0)
            to_pool = to_hidden @ net.dense.T * (pooled > 0)
            seen = np.take_along_axis(windows, best[:, :, None], 1)  # what each filter responded to most
            slopes = [np.einsum("cf,cfw->wf", to_pool, seen), to_pool.sum(0), active.T @ to_hidden,
                      to_hidden.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            rate = 0.004 * (1 - step / (total + 1))
            for p, g, (m, v) in zip(net.parameters(), slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return net


def train(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Network:
    """Fit the network on ``labels`` (0 or 1) of documents for which ``learn``, a condition on ``id``, holds.

    It takes ``SAMPLE_DOCUMENTS`` labelled documents in a fixed pseudo-random order and all chunks
    of each, which together weigh as much as any other document. Null labels and ids are left
    out; of repeated labels the smallest counts.
    """
    sample = written(
        labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & learn)
        .groupBy("id").agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS), "labels")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).join(
        F.broadcast(sample), "id").mapInArrow(_sampled, "id long, label int, chunk binary, share float").toPandas()
    rows = rows.sort_values(["id", "chunk"], kind="stable")
    return fit([np.frombuffer(x, np.uint8) for x in rows["chunk"]], rows["label"].to_numpy(np.float32), rows["share"].to_numpy(np.float32))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, contents in texts(batches):
        ids, labels, rows = batch.column(0).to_pylist(), batch.column(2).to_pylist(), []
        for doc, label, data in zip(ids, labels, contents):
            n = max(1, -(-(len(data) - (CHUNK - STEP)) // STEP))
            rows += [(doc, label, data[i * STEP:i * STEP + CHUNK].tobytes(), 1 / n) for i in range(n)]
        columns = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int32(), pa.binary(), pa.float32()))], ["id", "label", "chunk", "share"])


def scored(docs: DataFrame, net: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for each whole text; a null text counts as empty.

    A column that is called ``score_col`` already is replaced.
    """
    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series([document_score(net, np.frombuffer(x, np.uint8)) for x in column], dtype="float64")

    return docs.withColumn(score_col, score(text_or_empty(text_col).cast("binary")))


def document_score(net: Network, data: np.ndarray) -> float:
    """One probability for a whole text: the mean log-odds of its chunks, weighted by their bytes."""
    total, size, reach = 0.0, 0, 256 * STEP
    for at in range(0, max(1, len(data) - (CHUNK - STEP)), reach):
        part = data[at:at + reach + CHUNK - STEP]
        odds = log_odds(net, chunks(part))
        own = np.full(len(odds), STEP)
        own[-1] = max(1, len(part) - STEP * (len(odds) - 1))
        total, size = total + float(odds @ own), size + int(own.sum())
    return float(1 / (1 + np.exp(-np.clip(total / size, -30, 30))))
