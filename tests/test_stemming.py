import re

from pyspark.sql import functions as F

from mailsift.functions import snowball
from mailsift.functions.porter import stem
from mailsift.operators.stemming import stem_tokens
from mailsift.plans import archive

# Words with the stems worked by hand from the published rules.
GOLDEN = {"caresses": "caress", "ponies": "poni", "hopping": "hop", "relational": "relat", "ties": "ti",
          "fairly": "fairli", "generously": "gener", "skies": "ski", "agreed": "agre", "motoring": "motor",
          "conflated": "conflat", "filing": "file", "happy": "happi", "sky": "sky", "generalizations": "gener",
          "oscillators": "oscil", "electrical": "electr", "adoption": "adopt", "controll": "control"}


def test_porter_golden_words():
    assert {w: stem(w) for w in GOLDEN} == GOLDEN


def test_corpus_job_keeps_order_repeats_and_empty_messages(spark):
    rows = [(1, "Ponies hopping, ponies!"), (2, ""), (3, "a ! b"), (4, "relational ties fairly")]
    df = spark.createDataFrame(rows, "msg_id long, message string")
    toks = F.regexp_extract_all(F.lower("message"), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)
    got = {r["msg_id"]: r["stems"] for r in stem_tokens(df, "msg_id", toks).collect()}
    assert got == {1: ["poni", "hop", "poni"], 2: [], 3: [], 4: ["relat", "ti", "fairli"]}


def test_archive_stems_match_direct_stemming(spark, odd_dir):
    got = {r["msg_id"]: r["stems"] for r in archive.porter_stems(spark, odd_dir).collect()}
    msgs = archive.Archive(spark, odd_dir).messages().select("msg_id", "message").collect()
    assert len(got) == len(msgs)
    bad = [r["msg_id"] for r in msgs
           if got[r["msg_id"]] != [stem(t) for t in re.findall(r"[^\W]{2,}", r["message"].lower())]]
    assert not bad


# Snowball English stems of the same kind of words, worked from the published rules.
SNOWBALL = {"caresses": "caress", "ponies": "poni", "hopping": "hop", "relational": "relat", "ties": "tie",
            "fairly": "fair", "generously": "generous", "skies": "sky", "consolingly": "consol",
            "knightly": "knight", "cried": "cri", "kiwis": "kiwi", "innings": "inning", "dying": "die",
            "generation": "generat", "luxuriating": "luxuri", "conspiracy": "conspiraci"}


def test_snowball_golden_words():
    assert {w: snowball.stem(w) for w in SNOWBALL} == SNOWBALL


def test_archive_snowball_stems_match_direct_stemming(spark, odd_dir):
    got = {r["msg_id"]: r["stems"] for r in archive.snowball_stems(spark, odd_dir).collect()}
    msgs = archive.Archive(spark, odd_dir).messages().select("msg_id", "message").collect()
    bad = [r["msg_id"] for r in msgs
           if got[r["msg_id"]] != [snowball.stem(t) for t in re.findall(r"[^\W]{2,}", r["message"].lower())]]
    assert not bad
