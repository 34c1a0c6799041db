"""Corpus operators against brute force on small tables with nulls, empty texts, ties and repeats.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import (
    licences, lines, main_text, minhash, mixing, neighbours, packing, passages, quality, simhash,
)

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch marsh north ocean pines quarry".split()


@pytest.fixture(scope="module")
def corpus():
    """Texts with exact and near copies, shared passages, and odd rows."""
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 120))) for _ in range(60)]
    texts += [texts[3], texts[3].upper(), texts[8] + " end"]
    for _ in range(25):
        words = rnd.choice(texts[:20]).split()
        words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[1] + "\n" + texts[2], "x" * 400, "ab " * 200, "é漢" * 60, None, "", " \n\t", "one", "one two"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    # extra columns whose names the operators use themselves
    return spark.createDataFrame(corpus, "doc_id long, text string").withColumns(
        {"id": F.lit("x"), "part": F.lit(1), "n_repeated": F.lit("y"), "score": F.lit(0)})


def groups(items, linked):
    root = {i: i for i in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in items:
        for b in items:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in items}


def test_near_duplicates(docs, corpus):
    sets = {}
    for i, text in corpus:
        words = (text or "").replace("\n", " ").lower().split() if text != "é漢" * 60 else [text]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    want = groups(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    got = {r["doc_id"]: r for r in minhash.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_near_duplicates_read_sets_again_only_for_buckets_of_several_blocks(spark, monkeypatch):
    rnd, rows = random.Random(3), []
    base = [f"word{i}" for i in range(120)]
    for i in range(60):
        words = list(base)
        for at in rnd.sample(range(120), 1 if i % 3 else 9):  # a close copy, or one that is near but not linked
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, " ".join(f"{i}and{k}" for k in range(40))) for i in range(20)]
    rows += [(200 + i, text + " end") for i, text in rows[60:]] + [(7, rows[7][1]), (None, rows[7][1]), (300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    read, links = [], minhash._links

    def noted(members, sets, percent):
        read.append({r["class"] for r in sets.select("class").collect()})
        return links(members, sets, percent)

    monkeypatch.setattr(minhash, "_links", noted)
    want = sorted(map(tuple, minhash.near_duplicates(docs).collect()))
    assert len(read) == 1
    monkeypatch.setattr(minhash, "BLOCK", 8)
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == want
    assert len(read) == 3 and read[2] and read[2] < read[1] and max(read[2]) < 100


def test_repeated_passages(docs, corpus):
    seen, want = set(), {}
    for i, text in corpus:
        data, gone, own = (text or "").encode(), set(), set()
        for p in range(len(data) - 49):
            own.add(data[p:p + 50])
            if data[p:p + 50] in seen:
                gone.update(range(p, p + 50))
        seen |= own
        kept = bytes(x for k, x in enumerate(data) if k not in gone)
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), kept)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in passages.without_repeats(docs).collect()}
    assert got == want
    assert passages.without_repeats(docs.where("false")).count() == 0


def test_repeated_lines(spark):
    line = "a line that is long enough to be compared with others"
    rows = [(1, f"{line}\nshort"), (2, f"{line}!\nnew\n{line}"), (3, f"{line} and more than that\nshort"), (4, None), (5, ""),
            (None, line)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x"))
    found = lines.without_repeated_lines(df)
    assert found.columns == ["doc_id", "text", "id", "n_repeated"]
    assert {r["doc_id"]: (r["text"], r["n_repeated"]) for r in found.collect()} == {
        1: (f"{line}\nshort", 0), 2: ("new", 2), 3: (f"{line} and more than that", 1), 4: (None, 0), 5: ("", 0),
        None: (line, 0)}
    assert lines.without_repeated_lines(df.where("false")).count() == 0


def test_short_lines_repeat_only_if_equal(spark):
    rows = [(1, "All rights reserved.\n\nPage 12\nshort"), (2, "Page 34\n\nAll rights reserved.\n \nshort\nend"),
            (3, "short\nPage 12\n \nA line of 24 characters"), (4, "A line of 25 characters!")]
    found = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["text"], r["n_repeated"]) for r in found.collect()} == {
        1: (rows[0][1], 0), 2: ("Page 34\n\n \nend", 2), 3: (" \nA line of 24 characters", 2), 4: ("", 1)}


def test_packing_is_whole_and_tight(docs, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed(docs, packing.default_vocabulary()).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    filled = rows.groupby("sequence_id").length.sum()
    assert filled.max() <= 1024 and len(filled) <= -(-filled.sum() // 1024) + 1
    for i, text in corpus:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for r in rows[rows.doc_id == i].itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        assert rows[rows.doc_id == i].length.sum() == len(ids)


def test_added_tokens_in_a_text_keep_their_id():
    from tokenizers import Tokenizer

    path = packing.default_vocabulary()
    with open(path, "rb") as file:
        ours = packing.Tokenizer(file.read(), packing.added_tokens(path.replace(".tiktoken", ".json")))
    theirs = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    end = "<|endoftext|>"
    for text in (end, f"one{end}two", f"one {end} two  {end}\n{end}{end} ", f"<|{end}|>", "<|endoftext |>", f" {end}  a b", ""):
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == ids
        assert ids.count(50256) == text.count(end)


def test_budgets_pass_to_siblings_first(spark):
    supply = {("a", "x"): 100, ("a", "y"): 1000, ("b", "x"): 1000, ("b", None): 1000}
    rows = [(n, d, s, 10) for d, s in supply for n in range(supply[d, s] // 10)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, n long, domain string, source string, t long")
    got = mixing.mixed_documents(df, {"domain": F.col("domain"), "source": F.col("source")}, F.col("t"), {}, share=1600 / 3100,
                                 epochs=1).groupBy("domain", "source").agg(F.sum("taken")).collect()
    assert {(r[0], r[1]): r[2] for r in got} == {("a", "x"): 100, ("a", "y"): 700, ("b", "x"): 400, ("b", ""): 400}


def test_mixing_repeats_documents_and_loses_none(spark):
    import corpus_pipeline

    rows = [(i, "word " * n, lang, source) for i, (n, lang, source) in enumerate(
        [(10, "en", "a")] * 60 + [(10, "de", "a")] * 20 + [(2000, "en", "b")] + [(10, "de", "b")] * 30 + [(10, "fr", None)] * 5)]
    rows += [(None, "no id", "en", "a"), (7, "same id", "de", "b"), (900, " ", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.mixed_to_weights(spark, docs, "")
    assert found.columns == docs.columns
    copies = {tuple(r)[:4]: r["count"] for r in found.groupBy(*docs.columns).count().collect()}
    assert set(copies) == {r for r in rows if r[0] != 900}
    assert copies[rows[80]] == 1
    # source a may give as much as b, 2,667 words or 3.3 times its own; the one without a name runs out first
    assert {copies[r] for r in rows[:80]} == {3, 4} and all(copies[r] == 4 for r in rows[111:116])


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 16))
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (None, [1.0] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 300, 20):
        scores = np.einsum("ij,j->i", vectors, vectors[q])
        assert got.pop(q) == [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
    assert not got


def test_fingerprints(docs, corpus):
    got = {r["doc_id"]: r for r in simhash.edited_fingerprints(docs).collect()}
    texts = {i: t or "" for i, t in corpus}
    order = sorted(texts, reverse=True)
    for a, b in zip(order, order[1:] + order[:1]):
        half = len(texts[a]) // 2
        edited = texts[a][:len(texts[a]) - half] + texts[b][:half]
        assert got[a]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert edited != texts[a] or got[a]["near_edited"] == 1
    assert got[3]["fingerprint"] == got[60]["fingerprint"] == got[61]["fingerprint"]


def test_fingerprints_within_a_radius(spark):
    rnd = random.Random(2)
    base = [rnd.getrandbits(128) for _ in range(20)]
    prints = base + [x ^ sum(1 << b for b in rnd.sample(range(128), rnd.randint(0, 5))) for x in base * 3]
    signed = [(i, *(h - (1 << 64) if h >> 63 else h for h in (x >> 64, x & (1 << 64) - 1))) for i, x in enumerate(prints)]
    df = spark.createDataFrame(signed, "id long, high long, low long")
    got = {(r["query_id"], r["id"], r["distance"]) for r in simhash.within_radius(df, df).collect()}
    assert got == {(i, j, d) for i, x in enumerate(prints) for j, y in enumerate(prints) if (d := (x ^ y).bit_count()) <= 3}


def test_quality_on_held_out_texts(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(500):
        words = [rnd.choice(WORDS) for _ in range(rnd.randint(5, 200))]
        rows.append((i, " ".join(w + "###" if i % 4 == 0 else w for w in words), int(i % 4 != 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = quality.train(df, df, F.col("id") < 350)
    scores = {r["doc_id"]: r["score"] for r in quality.scored(df, net).collect()}
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in rows[350:]]) > 0.95
    assert 0 <= quality.scored(spark.createDataFrame([(None,)], "text string"), net).first()["score"] <= 1
    assert quality.train(df, df.where("false"), F.lit(True)).out_bias[0] == 0


def test_licences_in_other_spellings(spark):
    mit = next(t for name, t in licences.KNOWN if name == "MIT" and len(t) > 100)
    rows = [(1, mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 Someone")), (2, "Text.\nreleased under the mit LICENCE\nEnd."),
            (3, "Released under the MIT License"), (4, None), (5, ""), (6, "Not released under the MIT License.")]
    found = licences.licensed(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark))
    got = {r["doc_id"]: (r["licence"], r["notices"]) for r in found.collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: ("MIT", ["MIT"]), 4: (None, []), 5: (None, []), 6: (None, [])}


def test_whole_licences_and_wrapped_notices(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    rows = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            text = file.read()
        licence = name.removesuffix(".txt").removesuffix(".university")
        rows[len(rows)] = (licence, text)
        rows[len(rows)] = (licence, " \n".join(text.split("\n")).upper())
    rows[100] = (None, """# A made-up file
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
code""")
    known = licences.known_licences(spark)
    df = spark.createDataFrame([(i, text) for i, (_, text) in rows.items()], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licences.licensed(df, known).collect()}
    assert {i: r["licence"] for i, r in got.items()} == {i: licence for i, (licence, _) in rows.items()}
    assert got[100]["notices"] == ["GPL-3.0-or-later"]


def test_main_text_of_pages():
    body = "A first paragraph with enough words in it to count as text. " * 3
    page = f"""<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>{body}<p>Short.<form>Name</form>
    <script>x("</p>")</script></article><section id="comments"><article><p>{body}</p></article></section><aside>{body}</aside>
    <footer>Imprint</footer></body></html>"""
    assert main_text.main_text(page) == "\n\n".join(["Title & more", " ".join(body.split()), "Short."])
    assert main_text.main_text(f"<body><div class=ad>Buy<article><p>{body}</article>") == " ".join(body.split())
    assert [main_text.main_text(x) for x in (None, "", "<", "<p>")].count("") >= 3
    assert main_text.main_text("plain &lt; text") == unescape("plain &lt; text")


def test_labels_of_a_page_count_as_whole_names():
    body = " ".join(["A paragraph with enough words in it to count as text."] * 4)
    side, comments = "<div class='left-sidebar'><p>Other pages</p></div>", f"<div id=comments><p>{body * 3}</p></div>"
    for start, end in (("<div class='content no-sidebar'>", f"</div>{side}"), ("<article class='post has-comments'>", f"</article>{side}"),
                       ("<div class='widget'>", "</div>"), ("<table><tr><td class=notice>", "</table>")):
        assert main_text.main_text(f"<body>{start}<p>{body}</p><p>{body}</p>{end}{comments}</body>") == f"{body}\n\n{body}"


def test_pages_wrapped_in_a_form_keep_their_text():
    body = " ".join(["A paragraph with enough words in it to count as text."] * 4)
    ad = "<div class=ad><p>Buy this now, it is cheap and good.</p></div>"
    page = f"<body><form action=/><nav>Home</nav>{ad}<div><p>{body}</p><p>{body}</p></div></form></body>"
    assert main_text.main_text(page) == f"{body}\n\n{body}"
    assert main_text.main_text(f"<body><div><p>{body}</p></div><form><p>Your name</p></form>") == body


def test_a_title_in_its_own_block_stays():
    body = " ".join(["A paragraph with enough words in it to count as text."] * 6)
    links = "<div><a href=/a>One</a> <a href=/b>Two</a> <a href=/c>Three</a></div>"
    page = f"<body>{links}<div class=head><h1>The title</h1></div><div><p>{body}</p><p>{body}</p></div></body>"
    assert main_text.main_text(page) == f"The title\n\n{body}\n\n{body}"
