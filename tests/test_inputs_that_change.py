"""Archive jobs see what the tables hold now, and the decoder accepts nothing but JSON objects."""

import datetime as dt
import os
import tempfile

import pytest

from mailsift.plans import archive
from mailsift.sources import feed

MAIL = "msg_id long, mailbox_id long, received_at timestamp, subject string, message string, category string"


def add_mail(spark, base, first, texts):
    rows = [(first + i, 1, dt.datetime(2026, 3, 2, 23, 30), "s", text, label) for i, (text, label) in enumerate(texts)]
    spark.createDataFrame(rows, MAIL).write.mode("append").parquet(os.path.join(base, "mail_archive.parquet"))


@pytest.fixture
def base(spark):
    folder = tempfile.mkdtemp(prefix="mailsift-mail-")
    spark.createDataFrame([("ham", 0), ("spam", 1)], "category string, label int").write.parquet(
        os.path.join(folder, "label_map.parquet"))
    return folder


def test_new_mail_is_seen_and_nothing_stays_cached(spark, base):
    add_mail(spark, base, 0, [("win cash", "spam"), ("team lunch", "ham")] * 5)
    assert archive.featurize_examples(spark, base).count() == 10
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    archive.gaussian_nb_fit(spark, base).collect()
    add_mail(spark, base, 100, [("win cash", "spam"), ("team lunch", "ham")] * 5)
    assert archive.featurize_examples(spark, base).count() == 20
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_labels_without_tokens_have_a_vocabulary_of_none(spark, base):
    add_mail(spark, base, 0, [("", "spam"), ("team lunch", "ham")])
    got = {r["label"]: r["n_distinct"] for r in archive.approx_vocabulary_size(spark, base).collect()}
    assert got == {0: 2, 1: 0, None: 2}


def test_days_are_utc_in_any_session(spark, base):
    add_mail(spark, base, 0, [("a b", "spam")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = archive.daily_spam_share(spark, base).first()["day"]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert archive.daily_spam_share(spark, base).first()["day"] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("line", [
    '{"a":{"s":"x","m":"y","c":"ham"}}}', '{"a":{"s":"x","m":"y","c":"ham"}} {"b":{"s":"x","m":"y","c":"ham"}}',
    '{"a":{"s":"x","m":"y","c":"ham"}},"x":{"a":{"s":"x","m":"y","c":"ham"}}',
    '{"a":{"s":"x","m":"y","c":"ham"}},"end":1,"line":{"a":{"s":"x","m":"y","c":"ham"}}',
    '{"a":{"s":"x","m":"y","c":"ham"}},{"a":{"s":"x","m":"y","c":"ham"}}', '{"a":{"s":"x","m":"y","c":"ham"}}] {"a":1}',
    '{"a":{"s":"x","m":"y","c":"ham"}},{"1":{}}] {"a":1}',
    '{"a":{"s":"x","m":"y","c":"ham"}} more }', "{'a':{'s':'x','m':'y','c':'ham'}}", '{"a":{"s":NaN,"m":"y","c":"ham"}}',
])
def test_lines_that_are_not_one_json_object_are_rejected_whole(spark, line):
    rows = feed.validate(spark.createDataFrame([(1, 0, line)], "line_id long, batch_seq long, value string")).collect()
    assert [(r["reason"], r["raw"]) for r in rows] == [("bad_json", line)]
