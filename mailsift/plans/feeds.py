"""Jobs over the raw training and scoring feeds, as tables.

A feed row is one delivery of a line. A line delivered again after a sender
restart keeps its ``line_id`` and counts once, at its first arrival, whose
``batch_seq`` is its batch. Decoding, validation and the per-batch jobs here
are the same transformations the streaming jobs apply to each micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions.text import remove_stop_words
from mailsift.operators.labels import frequency_index, label_of
from mailsift.operators.ranking import dense_rank_index
from mailsift.plans.archive import vocabulary
from mailsift.session import scratch_dir
from mailsift.sources import feed
from mailsift.sources.tables import feed_lines, label_index, stop_words

FEEDS = {"train": "train_feed", "score": "score_feed"}


def unique_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return feed.first_arrivals(feed_lines(spark, base_dir, name))


def validated(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Every line and record of a feed with its reason (null when valid)."""
    return feed.validate(unique_lines(spark, base_dir, name))


def valid_messages(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``(line_id, pos, batch_seq, subject, message, category)`` of the valid records."""
    return validated(spark, base_dir, name).where(F.col("reason").isNull()).select(
        "line_id", "pos", "batch_seq", "subject", "message", "category")


def labelled_messages(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Valid records with a label; the unlabelled ones are left out."""
    idx = label_index(spark, base_dir)
    m = valid_messages(spark, base_dir, name).withColumn("label", label_of(F.col("category"), idx))
    return m.where(F.col("label").isNotNull())


def decode_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every well-formed training-feed line, in order."""
    lines = unique_lines(spark, base_dir, "train_feed")
    return feed.decode(lines).select("line_id", "pos", "batch_seq", "subject", "message", "category", "n_fields")


def validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-feed records split into valid messages and rejects with a reason.

    Valid messages and rejects are written to their own tables; the result
    reads both back.
    """
    out = scratch_dir(spark, "validate")
    v = validated(spark, base_dir, "train_feed").select(
        "line_id", "pos", "subject", "message", "category", "reason", "raw")
    v.where(F.col("reason").isNull()).write.mode("overwrite").parquet(os.path.join(out, "messages"))
    v.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "messages")).unionByName(
        spark.read.parquet(os.path.join(out, "quarantine")))


def split_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score-feed payloads split at line breaks into non-blank pieces; replays kept as copies.

    Copies are numbered by arrival. Only keys are sorted for that; the payloads stay out of it. Rows
    that are equal in every column share a number.
    """
    delivery = ["line_id", "arrived_at", "batch_seq", "digest"]
    rows = feed_lines(spark, base_dir, "score_feed").where("value is not null").withColumn("digest", F.xxhash64("value"))
    copies = dense_rank_index(rows.select(*delivery).distinct(), ["line_id"], [F.col(c).asc() for c in delivery[1:]], "copy")
    return rows.join(copies, delivery).select(
        "line_id", F.col("copy").cast("int").alias("copy"),
        F.posexplode(feed.split_pieces(F.col("value"))).alias("seq", "piece"),
    ).select("line_id", "copy", F.col("seq").cast("int").alias("seq"), "piece")


def _rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = []
    for tag, name in FEEDS.items():
        v = validated(spark, base_dir, name).where(F.col("reason").isNotNull())
        parts.append(v.select(F.lit(tag).alias("feed"), "line_id", "batch_seq", "pos", "reason", "raw"))
    return parts[0].unionByName(parts[1])


def reject_reasons_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejects per feed, batch and reason, for data-quality monitoring."""
    return _rejects(spark, base_dir).groupBy("feed", "batch_seq", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected line or record of both feeds, written to one quarantine table."""
    out = os.path.join(scratch_dir(spark, "quarantine"), "rejects")
    _rejects(spark, base_dir).select("feed", "line_id", "pos", "reason", "raw") \
        .write.mode("overwrite").partitionBy("feed").parquet(out)
    return spark.read.parquet(out).select("feed", "line_id", "pos", "reason", "raw")


def remove_stop_words_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-feed messages without exact English stop words."""
    words = stop_words(spark, base_dir, "english")
    m = valid_messages(spark, base_dir, "train_feed")
    return m.select("line_id", "pos", remove_stop_words(F.col("message"), words).alias("text"))


def stream_fit_vocabulary_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The term vocabulary of each scoring-feed batch (terms in two or more of its messages)."""
    m = valid_messages(spark, base_dir, "score_feed")
    return vocabulary(m, ["batch_seq"], None).select(
        "batch_seq", "term", "idx", "term_freq", "doc_freq")


def index_labels_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-ordered label index of each scoring batch against the fixed index."""
    idx = label_index(spark, base_dir)
    m = valid_messages(spark, base_dir, "score_feed")
    per = frequency_index(m.select("batch_seq", "category"), ["batch_seq"], keep_empty=True)
    fixed = label_of(F.col("category"), idx)
    return per.select(
        "batch_seq", "category", "n", F.col("label").alias("batch_label"), fixed.alias("fixed_label"),
    ).withColumn("swapped", F.col("fixed_label").isNotNull() & (F.col("fixed_label") != F.col("batch_label")))


def label_balance_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spam and ham counts per training-feed batch, with running totals."""
    m = labelled_messages(spark, base_dir, "train_feed")
    per = m.groupBy("batch_seq", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    # the window runs over the aggregated (batch, label) counts, not over messages
    w = Window.partitionBy("label").orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("n_total", F.sum("n").over(w).cast("bigint"))



def late_arrivals_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and arrival interval: deliveries, those sent before the interval began, and how far back.

    Sizes the window that a replay must cover, so repeated deliveries count.
    """
    def interval(time: str) -> Column:
        return F.floor(F.unix_micros(time) / 5_000_000)

    late = interval("arrived_at") - interval("sent_at")
    feeds = [feed_lines(spark, base_dir, table).withColumn("feed", F.lit(name)) for name, table in FEEDS.items()]
    return feeds[0].union(feeds[1]).groupBy("feed", "batch_seq").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(late > 0).alias("n_late"),
        F.count_if(F.col("sent_at").isNull()).alias("n_unknown"),
        F.greatest(F.max(F.coalesce(late, F.lit(0))), F.lit(0)).cast("bigint").alias("max_batches_late"))
