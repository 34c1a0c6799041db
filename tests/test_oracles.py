"""Each query with reference SQL equals that SQL run on DuckDB over the same tables."""

import os

import duckdb
import pytest

from mailsift.plans import archive, feeds
from mailsift.plans.oracles import ORACLES

TABLES = ["mail_archive", "train_feed", "score_feed", "stop_words", "label_map"]


def norm(v):
    if isinstance(v, float):
        return round(v + 0.0, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def query_fn(name):
    for mod in (archive, feeds):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, folder, name):
    df = query_fn(name)(spark, folder)
    cols = df.columns
    got = sorted((norm(tuple(r[c] for c in cols)) for r in df.collect()), key=repr)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(ORACLES[name])
    want_cols = [d[0] for d in rel.description]
    assert want_cols == cols
    want = sorted((norm(tuple(r)) for r in rel.fetchall()), key=repr)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]
