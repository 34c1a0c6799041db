import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from conftest import murmur3_32
from mailsift.functions.murmur import with_murmur3
from mailsift.functions.text import ascii_tokens
from mailsift.operators.buckets import term_counts
from mailsift.operators.features import feature_cells, hash_counts, hash_features, term_stats
from mailsift.plans import archive


def hashes(spark, toks):
    df = spark.createDataFrame([(t,) for t in toks], "tok string")
    return {r["tok"]: r["h"] for r in with_murmur3(df, "tok", "h").collect()}


def test_known_vectors(spark):
    got = hashes(spark, ["foo", "hello", "free", "cash", "now", "café"])
    assert got == {"foo": -156908512, "hello": 613153351, "free": 1363043438, "cash": -1755936491,
                   "now": 1153501715, "café": 605818632}


def test_matches_reference_on_random_tokens(spark):
    rnd = random.Random(7)
    alphabet = "abcxyz_09éßжλ日本😀"
    toks = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 60))) for _ in range(1500)})
    got = hashes(spark, toks)
    assert all(got[t] == murmur3_32(t.encode("utf-8")) for t in toks)


def _vec(spark, text, d, normalized=True):
    df = spark.createDataFrame([(1, text)], "msg_id long, message string")
    fn = hash_features if normalized else hash_counts
    return [(c["idx"], c["val"]) for c in fn(df, d).first()["features"]]


def test_hash_vector_example(spark):
    assert _vec(spark, "Free cash, FREE now! a", 100, False) == [(15, 1), (38, 2), (91, -1)]
    got = _vec(spark, "Free cash, FREE now! a", 100)
    want = [(15, 0.408248), (38, 0.816497), (91, -0.408248)]
    assert [i for i, _ in got] == [i for i, _ in want]
    assert all(abs(a - b) < 1e-6 for (_, a), (_, b) in zip(got, want))


def test_cancelled_and_empty_vectors_keep_their_row(spark):
    assert _vec(spark, "free cash", 1, False) == []
    assert _vec(spark, "a ! b", 100) == []
    df = spark.createDataFrame([(1, ""), (2, "free cash")], "msg_id long, message string")
    assert sorted(r["msg_id"] for r in hash_counts(df, 1).collect()) == [1, 2]


def _brute_counts(text, d):
    out = {}
    for tok in re.findall(r"[^\W]{2,}", text.lower()):
        h = murmur3_32(tok.encode("utf-8"))
        idx = abs(h) % d
        out[idx] = out.get(idx, 0) + (1 if h >= 0 else -1)
    return sorted((k, v) for k, v in out.items() if v != 0)


def test_counts_match_brute_force_on_archive(spark, odd_dir):
    from mailsift.sources.tables import archive_messages

    m = archive_messages(spark, odd_dir, "message")
    got = {r["msg_id"]: [(c["idx"], c["val"]) for c in r["features"]] for r in hash_counts(m, 100).collect()}
    texts = {r["msg_id"]: r["message"] for r in m.collect()}
    assert set(got) == set(texts)
    bad = [k for k, t in texts.items() if got[k] != _brute_counts(t, 100)]
    assert not bad


def test_norms_are_zero_or_one_and_repartition_invariant(spark, sf01):
    from mailsift.sources.tables import archive_messages

    m = archive_messages(spark, sf01, "message")
    a = hash_features(m, 100)
    norms = a.select(F.aggregate("features", F.lit(0.0), lambda acc, c: acc + c["val"] * c["val"]).alias("n"))
    assert norms.where((F.abs(F.col("n") - 1) > 1e-9) & (F.col("n") != 0)).count() == 0
    b = hash_features(m.repartition(3), 100)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_vectors_need_no_other_row(spark):
    df = spark.range(10).selectExpr("id as msg_id", "concat('free cash ', id + 10) as message")
    plan = hash_features(df, 100)._jdf.queryExecution().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_cells_need_one_norm_for_each_vector(spark):
    df = spark.range(10).selectExpr("id as msg_id", "concat('free cash ', id + 10) as message")
    plan = feature_cells(hash_features(df, 100))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1


def test_cells_of_empty_null_and_repeated_vectors(spark):
    rows = [(1, [(3, 0.6), (7, 0.8)]), (1, [(3, 0.6), (7, 0.8)]), (2, []), (3, None), (None, [(5, 1.0)])]
    df = spark.createDataFrame(rows, "msg_id long, features array<struct<idx:int,val:double>>")
    got = feature_cells(df)
    assert got.columns == ["msg_id", "idx", "val"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        2 * [(1, 3, 0.6), (1, 7, 0.8)] + [(None, 5, 1.0)], key=str)


def test_terms_are_counted_per_message_and_in_all(spark):
    df = spark.createDataFrame([(1, "b a b"), (1, "b"), (2, "a a"), (2, ""), (2, None)], "part int, message string")
    got = {(r["part"], r["term"]): (r["term_freq"], r["doc_freq"]) for r in term_stats(df, ascii_tokens(F.col("message")), ["part"]).collect()}
    assert got == {(1, "a"): (1, 1), (1, "b"): (3, 2), (2, "a"): (2, 1)}
    counts = df.select(term_counts(ascii_tokens(F.col("message")), pa.array(["b", "c", "a"])).alias("v")).collect()
    assert [[tuple(c) for c in r["v"]] for r in counts] == [[(0, 2.0), (2, 1.0)], [(0, 1.0)], [(2, 2.0)], [], []]


def test_assembled_vectors_need_one_norm_each(spark, tmp_path):
    # made-up mail with a null and an empty text, and a message that comes twice
    rows = [(1, "free cash now"), (1, "free cash now"), (2, "cash cash x"), (3, None), (4, "")]
    spark.createDataFrame(rows, "msg_id long, message string").write.parquet(f"{tmp_path}/mail_archive.parquet")
    found = archive.assemble_features(spark, str(tmp_path))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
    got = {r["msg_id"]: (r["size"], [tuple(c) for c in r["features"]]) for r in found.collect()}
    hashed = {i: _vec(spark, text, 100) for i, text in rows if text}
    # "cash" is the one term of two messages
    assert got == {1: (101, hashed[1] + [(100, 1.0)]), 2: (101, hashed[2] + [(100, 2.0)]), 3: (101, []), 4: (101, [])}
