"""Keyed state function that keeps the first delivery of every feed line.

Used with ``groupBy(<id range>).applyInPandasWithState``. The state key is a
range of ``RANGE`` consecutive line ids and the state a bitmap of the ids in
that range already delivered (``RANGE / 8`` bytes). For each range touched by
a micro-batch, the function gets the range's rows in Arrow chunks and, with
vectorized pandas steps, drops lines delivered in earlier micro-batches, keeps
the earliest copy of each new line by ``(arrived_at, batch_seq)`` and marks
those lines as delivered.

Senders number lines consecutively, so a micro-batch touches few ranges and
the per-call cost is shared by thousands of lines; scattered ids degrade to
about one call per line, never to a wrong answer. Memory per call is bounded
by one chunk plus at most ``RANGE`` candidate rows, however often a line is
replayed. The module imports only NumPy and pandas and is shipped to the
workers by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

FEED_COLUMNS = ["line_id", "batch_seq", "arrived_at", "sent_at", "value"]
RANGE = 4096
RANGE_COLUMN = "line_range"
STATE_SCHEMA = "seen binary"


def keep_first(key, chunks, state):
    base = int(key[0]) * RANGE
    if state.exists:
        seen = np.unpackbits(np.frombuffer(bytes(state.get[0]), dtype=np.uint8)).astype(bool)
    else:
        seen = np.zeros(RANGE, dtype=bool)
    best = None
    for pdf in chunks:
        if len(pdf) == 0:
            continue
        off = pdf["line_id"].to_numpy(dtype=np.int64) - base
        fresh = pdf[~seen[off]]
        if len(fresh) == 0:
            continue
        cand = fresh if best is None else pd.concat([best, fresh], ignore_index=True)
        cand = cand.sort_values(["line_id", "arrived_at", "batch_seq"], kind="mergesort", na_position="last")
        best = cand.drop_duplicates("line_id", keep="first")
    if best is None:
        return
    seen[best["line_id"].to_numpy(dtype=np.int64) - base] = True
    state.update((np.packbits(seen).tobytes(),))
    yield best[FEED_COLUMNS]
