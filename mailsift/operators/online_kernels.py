"""Per-partition online learners that run inside ``mapInPandas`` tasks.

These are the only Python loops over rows in the library: the passive-
aggressive and SGD updates are sequential by definition, each step depending
on the last. A task receives the rows of one or more shards sorted by
``(shard, order)`` as Arrow batches, so memory stays bounded by one batch plus
the weight vector. The module imports only NumPy and pandas and is shipped to
the workers by value.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd

OUT_COLUMNS = ["shard", "segment", "n_rows", "weights", "intercept"]


class _Shard:
    def __init__(self, start: dict, d: int):
        self.w = np.array(start["weights"], dtype=np.float64) if start["weights"] else np.zeros(d)
        self.scale = 1.0
        self.b = float(start["intercept"])
        self.t = int(start["t"])
        self.n = 0

    def weights(self) -> np.ndarray:
        return self.w * self.scale


def _pa_step(s: _Shard, idx, val, y: float, c: float, intercept_decay: float) -> None:
    nrm2 = float(np.dot(val, val))
    if nrm2 > 0.0:
        p = float(np.dot(s.w[idx], val)) + s.b
        loss = max(0.0, 1.0 - y * p)
        tau = min(c, loss / nrm2)
        if tau != 0.0:
            s.w[idx] += tau * y * val
            s.b += intercept_decay * tau * y


def _sgd_step(s: _Shard, idx, val, y: float, alpha: float, t0: float, intercept_decay: float) -> None:
    p = s.scale * float(np.dot(s.w[idx], val)) + s.b
    eta = 1.0 / (alpha * (t0 + s.t))
    s.scale *= 1.0 - eta * alpha
    if y * p <= 1.0:
        s.w[idx] += (eta * y / s.scale) * val
        s.b += intercept_decay * eta * y
    if s.scale < 1e-9:
        s.w *= s.scale
        s.scale = 1.0
    s.t += 1


def run_online(batches, params_json: str):
    """``mapInPandas`` body: one model row per (shard, segment) present in the partition.

    Input columns: ``shard``, ``segment``, ``label``, ``idx`` (array<int>),
    ``val`` (array<double>), sorted by shard, segment and row order. A segment
    is a training batch; the model carries over from one segment to the next
    within a shard, and each emitted row is the model after that segment.
    """
    params = json.loads(params_json)
    kind = params["kind"]
    d = int(params["d"])
    start = params["start"]
    cur = None
    cur_key = None
    out = []

    def flush():
        out.append({
            "shard": cur_key[0], "segment": cur_key[1], "n_rows": cur.n,
            "weights": cur.weights().tolist(), "intercept": cur.b,
        })

    for pdf in batches:
        shards = pdf["shard"].to_numpy()
        segments = pdf["segment"].to_numpy()
        labels = pdf["label"].to_numpy()
        idxs = pdf["idx"].to_numpy()
        vals = pdf["val"].to_numpy()
        for r in range(len(pdf)):
            key = (int(shards[r]), int(segments[r]))
            if key != cur_key:
                if cur is not None:
                    flush()
                    same_shard = cur_key[0] == key[0]
                else:
                    same_shard = False
                if same_shard:
                    carry = {"weights": cur.weights().tolist(), "intercept": cur.b, "t": cur.t}
                    cur = _Shard(carry, d)
                else:
                    cur = _Shard(start, d)
                cur_key = key
            y = 2.0 * float(labels[r]) - 1.0
            idx = np.asarray(idxs[r], dtype=np.int64)
            val = np.asarray(vals[r], dtype=np.float64)
            if kind == "pa":
                _pa_step(cur, idx, val, y, params["c"], params["intercept_decay"])
            else:
                _sgd_step(cur, idx, val, y, params["alpha"], params["t0"], params["intercept_decay"])
            cur.n += 1
    if cur is not None:
        flush()
    if out:
        yield pd.DataFrame(out, columns=OUT_COLUMNS)


def run_side_by_side(batches, params_json: str):
    """``mapInPandas`` body: several classifiers learn from the same rows of a shard.

    Input columns: ``shard``, ``kind``, ``label``, ``idx``, ``val``, sorted so that each shard begins with
    the models it starts from (``kind`` set; bucket -1 is the intercept), followed by its examples.
    Yields every non-zero weight times the number of the shard's examples; shards without any yield nothing.
    """
    params = json.loads(params_json)
    now, models = None, {}

    def result():
        for kind, s in models.items():
            if s.n:
                weights = s.weights()
                idx = np.flatnonzero(weights)
                yield pd.DataFrame({"kind": kind, "idx": np.append(idx, -1).astype(np.int32),
                                    "weight": np.append(weights[idx], s.b) * s.n})

    for pdf in batches:
        for shard, kind, label, idx, val in zip(*(pdf[c].to_numpy() for c in pdf.columns)):
            if shard != now:
                yield from result()
                now = shard
                models = {r["kind"]: _Shard({"weights": None, "intercept": 0.0, "t": params["t"]}, r["d"]) for r in params["rules"]}
            idx = np.asarray(idx, dtype=np.int64)
            if kind is not None:
                inner = idx >= 0
                models[kind].w[idx[inner]] = val[inner]
                models[kind].b = float(val[~inner].sum())
                continue
            y = 2.0 * float(label) - 1.0
            for r in params["rules"]:
                s = models[r["kind"]]
                if r["kind"] == "pa":
                    _pa_step(s, idx, val, y, r["c"], r["intercept_decay"])
                else:
                    _sgd_step(s, idx, val, y, r["alpha"], r["t0"], r["intercept_decay"])
                s.n += 1
    yield from result()


def run_by_owner(batches, params_json: str):
    """``mapInPandas`` body: every owner's copy of a filter predicts each row and then learns from it.

    Input columns: the owner, ``label``, ``idx``, ``val``, sorted by owner and row order. An owner's first row may
    have no label: its ``val`` are then the weights to start from, with the intercept at the end.
    Yields the owner, its rows, the mistakes of its own and of the shared filter, and its filter.
    """
    params = json.loads(params_json)
    rule, shared = params["rule"], np.array(params["weights"])
    columns = ["mailbox_id", "n", "own_errors", "shared_errors", "weights", "intercept"]
    now, s, own_errors, shared_errors, out = None, None, 0, 0, []

    def finish():
        if s is not None and s.n:
            out.append((now, s.n, own_errors, shared_errors, s.weights().tolist(), s.b))

    for pdf in batches:
        for owner, label, idx, val in zip(*(pdf[c].to_numpy() for c in pdf.columns)):
            if s is None or owner != now:
                finish()
                now, own_errors, shared_errors = owner, 0, 0
                s = _Shard({"weights": params["weights"], "intercept": params["intercept"], "t": 0}, rule["d"])
            val = np.asarray(val, dtype=np.float64)
            if pd.isna(label):
                s.w, s.b = val[:-1].copy(), float(val[-1])
                continue
            idx = np.asarray(idx, dtype=np.int64)
            own_errors += int((float(np.dot(s.w[idx], val)) + s.b > 0) != (label == 1))
            shared_errors += int((float(np.dot(shared[idx], val)) + params["intercept"] > 0) != (label == 1))
            _pa_step(s, idx, val, 2.0 * float(label) - 1.0, rule["c"], rule["intercept_decay"])
            s.n += 1
        if len(out) >= 1000:
            yield pd.DataFrame(out, columns=columns)
            out.clear()
    finish()
    if out:
        yield pd.DataFrame(out, columns=columns)
