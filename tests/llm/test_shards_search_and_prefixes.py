"""Sharding, lexical search and the conversation trie against brute force, with nulls, ties, repeats and empty tables.

All texts and chat turns are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import conversation_trie, lexical_search, sharding

WORDS = "Amber birch CEDAR delta ember fjord grove heath inlet jetty knoll larch marsh été 漢字 x1".split()


# ------------------------------------------------------------------ sharding


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000, 4097])
def test_shuffled_numbers_are_a_permutation_that_can_be_undone(n):
    rows = np.arange(n)
    out = sharding.shuffled(rows, n, seed=3)
    assert sorted(out.tolist()) == rows.tolist()
    assert sharding.shuffled(out, n, seed=3, back=True).tolist() == rows.tolist()
    assert n < 64 or out.tolist() != sharding.shuffled(rows, n, seed=4).tolist()


def test_every_row_has_a_place_that_can_be_computed(spark):
    rows = spark.createDataFrame([(i % 97, None if i % 5 == 0 else "t", i) for i in range(500)] + [(None, "t", -1)],
                                 "doc_id long, text string, slot long")
    got = sharding.sharded(rows.repartition(7), ["doc_id", "text"], shards=3, seed=1).collect()
    assert len(got) == 501 and set(got[0].asDict()) == {"doc_id", "text", "shard", "slot"}
    by_shard = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(3)}
    assert all(slots == list(range(167)) for slots in by_shard.values())
    order = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""), r["slot"] * 3 + r["shard"]) for r in got)
    places = sharding.shuffled(np.arange(501), 501, seed=1)
    # equal rows may change places, so that the places of each kind of row are compared
    for kind in {k for k, _ in order}:
        at = [i for i, (k, _) in enumerate(order) if k == kind]
        assert sorted(p for k, p in order if k == kind) == sorted(places[at].tolist())
    assert sharding.sharded(rows.limit(0), ["doc_id"]).count() == 0


def test_written_shards_hold_their_rows(spark, tmp_path):
    placed = sharding.sharded(spark.range(100), ["id"], shards=4)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    assert {(r["id"], r["shard"], r["slot"]) for r in spark.read.parquet(str(tmp_path / "shards")).collect()} == {
        (r["id"], r["shard"], r["slot"]) for r in placed.collect()}


# ------------------------------------------------------------------ lexical search


def searched(docs, items, k):
    def terms(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    found = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in found:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    rnd = random.Random(3)
    docs = [(i, rnd.choice([" ", "-", "\n"]).join(rnd.choices(WORDS, weights=range(1, 17), k=rnd.randint(1, 40)))) for i in range(900)]
    docs += [(900 + i, docs[7][1]) for i in range(30)] + [(1000, None), (1001, ""), (1002, "?!"), (1003, "rare amber " * 3000)]
    items = [(i, " ".join(rnd.choices(WORDS + ["unseen"], k=rnd.randint(1, 8)))) for i in range(40)]
    items += [(50, None), (51, "..."), (52, "rare"), (53, "unseen only")]
    # small trees, several groups of items and several passes
    for name, value in {"TREE_TERMS": 12, "TREE_CELLS": 2000, "LEAF": 8, "PASS_BYTES": 600}.items():
        monkeypatch.setattr(lexical_search, name, value)
    tables = (spark.createDataFrame(docs, "doc_id long, text string").withColumn("id", F.lit("x")),
              spark.createDataFrame([*items, items[0], (None, "amber")], "item_id long, text string").withColumn("rank", F.lit("x")))
    got = [tuple(r) for r in lexical_search.ranked(*tables, k=7).collect()]
    assert sorted(got) == searched(docs, items, 7)
    assert lexical_search.ranked(tables[0].limit(0), tables[1]).count() == 0
    assert lexical_search.ranked(tables[0], tables[1].limit(0)).count() == 0


def test_no_document_exceeds_the_bound_of_its_ball():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2_000_000_000, (500, 20)) * (rng.random((500, 20)) < 0.3)
    tree = lexical_search.BallTree(np.arange(500), values)
    for size in (1, 4, 20):
        asked = rng.choice(20, size, replace=False)
        bounds = tree.bounds(asked)
        assert all(tree.values[a:b, asked].sum(1).max() <= bound for (a, b, _), bound in zip(tree.balls, bounds))


# ------------------------------------------------------------------ conversations


def trie(rows):
    own = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    nodes = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        whole = own.get(c - c % 100, [])[:h] + turns[h:]
        for d in range(len(whole) + 1):
            nodes.setdefault(tuple(whole[:d]), []).append((c, d == len(whole)))
    out = []
    for key, found in nodes.items():
        below = [k for k in nodes if k[:len(key)] == key]
        parents = {k[:-1] for k in nodes if k}
        ends = ",".join(map(str, sorted(c for c, end in found if end)))
        out.append((min(found)[0], len(key), min(nodes[key[:-1]])[0] if key else None, len(found),
                    sum(len(k) == len(key) + 1 for k in below), sum(k not in parents for k in below),
                    sum((len(nodes[k]) - 1) * len(k[-1][1]) for k in below if k), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def conversations():
    rnd = random.Random(9)
    texts = ["hello", "hi there", "a question", "", None, "an answer", "thanks 漢字"]
    rows = [(c, t, rnd.choice(["user", "assistant", None]), rnd.choice(texts)) for c in range(95, 330)
            for t in range(rnd.randint(1, 9))]
    rows += [(400 + c, t, "user", texts[t]) for c in range(60) for t in range(4)]  # copies
    rows += [(500, t, "user", f"turn {t}") for t in range(600)] + [(501, t, "user", f"turn {t}") for t in range(600)]  # very long
    rows += [(600, None, "user", "b"), (600, None, None, "a"), (600, 1, "user", "c"), (600, 1, "user", "c"), (None, 1, "user", "lost")]
    rnd.shuffle(rows)
    return rows


def test_trie_equals_brute_force(spark):
    rows = conversations()
    # the brute force compares all nodes with each other, so that it gets shorter long conversations
    rows = [r for r in rows if r[0] not in (500, 501) or r[1] < 80]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x"))
    conv = F.col("conv_id")
    got = conversation_trie.prefix_trie(table, conv - conv % 100, F.crc32(conv.cast("string")) % 6, 5)
    assert sorted((tuple(r) for r in got.collect()), key=str) == trie(rows)
    assert conversation_trie.prefix_trie(table.limit(0), conv - conv % 100, F.lit(0), 5).count() == 0


def test_long_conversations_are_split_over_tasks_and_joined_again(spark):
    table = spark.createDataFrame(conversations(), "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = conversation_trie._fingerprinted(table).where("conv_id in (500, 501)").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    by_conv = {c: sorted((r["place"], bytes(r["print"])) for r in got if r["conv_id"] == c) for c in (500, 501)}
    assert [p for p, _ in by_conv[500]] == list(range(1, 601)) and by_conv[500] == by_conv[501]
    assert len({p for _, p in by_conv[500]}) == 600
