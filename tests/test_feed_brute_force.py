"""Feed decoding and validation against a plain-Python decoder over the real feed tables."""

import json
import os

import pytest

from mailsift.plans import feeds

# what Python's str.strip() removes: ASCII white space, \x1c-\x1f, NEL and the Unicode spaces
WHITE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


class Obj(list):
    """A JSON object as its (key, value) pairs, repeated keys and order kept."""


def as_text(v):
    if v is None or isinstance(v, str):
        return v

    def plain(x):
        if isinstance(x, Obj):
            return {k: plain(y) for k, y in x}
        if isinstance(x, list):
            return [plain(y) for y in x]
        return x
    return json.dumps(plain(v), separators=(",", ":"), ensure_ascii=False)


def brute_validate(line_id, value):
    """Rows (line_id, pos, subject, message, category, reason) for one line."""
    if value is None or value.strip(WHITE) == "":
        return []
    try:
        env = json.loads(value, object_pairs_hook=Obj)
    except ValueError:
        return [(line_id, None, None, None, None, "bad_json")]
    if not isinstance(env, Obj) or any(not isinstance(r, Obj) for _, r in env):
        return [(line_id, None, None, None, None, "bad_json")]
    out = []
    for pos, (_, rec) in enumerate(env):
        vals = [as_text(v) for _, v in rec]
        s, m, c = (vals + [None, None, None])[:3]
        reason = "field_count" if len(vals) != 3 else ("null_field" if None in (s, m, c) else None)
        out.append((line_id, pos, s, m, c, reason))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["train_feed", "score_feed"])
def test_validation_matches_python_json(spark, data_dir, folder, table):
    base = os.path.join(data_dir, folder)
    rows = spark.read.parquet(os.path.join(base, f"{table}.parquet")).collect()
    first = {}
    for r in rows:
        k = (r["arrived_at"], r["batch_seq"], r["value"])
        if r["line_id"] not in first or k < first[r["line_id"]]:
            first[r["line_id"]] = k
    want = sorted((x for lid, (_, _, v) in first.items() for x in brute_validate(lid, v)), key=repr)
    got = feeds.validated(spark, base, table).select("line_id", "pos", "subject", "message", "category", "reason")
    got = sorted((tuple(r) for r in got.collect()), key=repr)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]
