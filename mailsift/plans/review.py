"""Reports for people who look after a mail filter: labels to check, and reasons for its verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.murmur import with_murmur3
from mailsift.functions.text import message_text, word_tokens
from mailsift.functions.vectors import dense
from mailsift.operators import features as feat
from mailsift.operators import linear as lin
from mailsift.operators.left_out import left_out_margins
from mailsift.plans.archive import BATCHES, D, N_SHARDS, Archive, batch_of, shard_of
from mailsift.session import written
from mailsift.sources import feed
from mailsift.sources.tables import feed_lines

WIDE = 100_000
TOP_WORDS = 5


def suspect_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive messages whose label is probably wrong, with how much better the other label explains them.

    Each message is judged by a naive Bayes model of all other texts, so that neither it nor its
    copies can vouch for their own label. Messages without tokens are never listed.
    """
    mail = Archive(spark, base_dir).messages().where("label is not null").select(
        "msg_id", "label", "message", F.sha2("message", 256).alias("text"))
    examples = written(feat.hash_features(mail, D, key_cols=("msg_id", "label", "text")), "labelled-vectors")
    margins = left_out_margins(examples, "text", D)
    # only texts that speak against one of the labels are joined
    against = written(margins.where("margin <> 0").select(
        "text", (F.col("margin") < 0).cast("int").alias("label"), F.abs("margin").alias("margin")), "suspect-texts")
    return examples.select("msg_id", "label", "text").join(against, ["text", "label"]).select("msg_id", "label", "margin")


def archive_filter(spark: SparkSession, base_dir: str, d: int = WIDE) -> DataFrame | None:
    """``(idx, weight)`` of a PA-I classifier that learned from all labelled archive mail, or None without any.

    Bucket -1 holds the intercept; weights that are 0 have no row. Each batch is learned in four shards.
    """
    examples = Archive(spark, base_dir, d).vectors().where("label is not null").withColumn("batch_id", batch_of())
    counts = {r["batch_id"]: r["count"] for r in examples.groupBy("batch_id").count().collect()}
    state, seen = None, 0
    for b in (b for b in BATCHES if b in counts):
        state = written(lin.next_weights(examples.where(F.col("batch_id") == b), [lin.OnlineRule("pa", d)], shard_of(), N_SHARDS,
                                         ["msg_id"], counts[b], seen, state), "archive-filter")
        seen += counts[b]
    return None if state is None else state.select("idx", "weight")


def explained(messages: DataFrame, key_cols: list[str], weights: DataFrame, d: int, top: int = TOP_WORDS) -> DataFrame:
    """Per flagged message its ``top`` words with the highest contributions to the score: ``(*key_cols, rank, token, contribution, score)``.

    ``weights`` are those of :func:`archive_filter`, at most ``d + 1`` rows, which go to every task as one constant. A
    message is flagged if its score is above 0. The contributions of all its words and the intercept make
    up the score. Words that speak for ham are left out, so that a message may have fewer rows, or none.
    """
    words = messages.select(*key_cols, F.explode(word_tokens(message_text(F.col("message")))).alias("token")).groupBy(
        *key_cols, "token").agg(F.count(F.lit(1)).alias("n"))
    cells = with_murmur3(words, "token", "hash").select(
        *key_cols, "token", (F.abs("hash") % d).cast("int").alias("idx"), F.when(F.col("hash") >= 0, F.col("n")).otherwise(-F.col("n")).alias("n"))
    # a constant, because joining on a hash makes the planner expand the steps that compute it
    found = {r["idx"]: r["weight"] for r in weights.collect()}
    weight = dense([found.get(i, 0.0) for i in range(d)])[F.col("idx")]
    weighed = cells.withColumn("part", F.col("n") * weight)
    buckets = weighed.groupBy(*key_cols, "idx").agg(
        F.sum("n").alias("sum"), F.sum("part").alias("part"), F.collect_list(F.struct("part", "token")).alias("words"))
    scored = buckets.groupBy(*key_cols).agg(
        F.sqrt(F.sum(F.col("sum") * F.col("sum"))).alias("norm"), F.sum("part").alias("dot"), F.flatten(F.collect_list("words")).alias("words"))
    flagged = scored.where("norm > 0").withColumn(
        "score", F.col("dot") / F.col("norm") + F.lit(found.get(-1, 0.0))).where("score > 0")
    ranked = F.array_sort(F.transform("words", lambda w: F.struct(
        (-F.round(w["part"] / F.col("norm"), 6)).alias("lowered"), w["token"].alias("token"))))
    return flagged.select(*key_cols, "score", F.posexplode(F.slice(F.filter(ranked, lambda w: w["lowered"] < 0), 1, top)).alias("at", "word")).select(
        *key_cols, (F.col("at") + 1).alias("rank"), "word.token", (-F.col("word.lowered")).alias("contribution"), "score")


def explain_flagged_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every incoming message that the filter flags, the five words that weighed most.

    The filter learns from the whole labelled archive, at 100,000 buckets.
    """
    weights = archive_filter(spark, base_dir)
    if weights is None:
        weights = spark.createDataFrame([], "idx int, weight double")
    lines = feed.first_arrivals(feed_lines(spark, base_dir, "score_feed"))
    return explained(feed.validate(lines).where("reason is null"), ["line_id", "pos"], weights, WIDE)
