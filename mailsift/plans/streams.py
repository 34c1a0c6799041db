"""Streaming jobs over feeds: ingest, train, score and monitor.

``ingest``, ``train``, ``score`` and ``batch_summary`` run a Structured
Streaming query over a feed path (a folder the feed writer fills with Parquet
files, or a pattern; see :func:`mailsift.streaming.jobs.feed_stream`) until it
is drained, then return the tables the query wrote. Every run keeps its
checkpoint and outputs under ``work_dir``; running again with the same
``work_dir`` resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import CLUSTER_STOP_LIST, word_tokens
from mailsift.operators import naive_bayes as nb
from mailsift.operators.drift import drift_from
from mailsift.operators.features import feature_settings, hash_features
from mailsift.operators.labels import label_of
from mailsift.operators.linear import LinearModel, learned_by_mailbox
from mailsift.operators.ranking import dense_rank_index
from mailsift.operators.similar import resembling
from mailsift.plans.archive import score_archive, spam_by_mailbox
from mailsift.session import scratch_dir, written
from mailsift.sources import feed
from mailsift.sources.tables import archive_messages, feed_lines, label_index, stop_words, table_glob
from mailsift.streaming import jobs
from mailsift.streaming.store import ModelStore

D = 100


def _paths(work_dir: str) -> dict:
    return {k: os.path.join(work_dir, k) for k in ("checkpoint", "messages", "quarantine", "models", "metrics",
                                                   "summary", "vectors", "verdicts")}


def ingest(spark: SparkSession, feed_dir: str, work_dir: str) -> DataFrame:
    """Valid messages of the feed, once per (line_id, pos); rejects go to ``quarantine``."""
    p = _paths(work_dir)
    jobs.run_stream(jobs.feed_stream(spark, feed_dir), jobs.IngestHandler(p["messages"], p["quarantine"]),
                    p["checkpoint"])
    return read_epochs(spark, p["messages"],
                       "line_id bigint, pos int, batch_seq bigint, subject string, message string, category string")


def ingest_text(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """Messages and rejects of a stream of text files with one JSON object per line.

    Lines have no ids, so a line that arrives twice counts twice. Only ``\\n`` ends a line.
    Messages and rejects are tables of their own; the result holds both: ``(pos, subject,
    message, category, reason, raw)``, the last two null for messages.
    """
    p = _paths(work_dir)
    jobs.run_stream(spark.readStream.option("lineSep", "\n").text(path),
                    jobs.TextIngestHandler(p["messages"], p["quarantine"]), p["checkpoint"])
    messages = read_epochs(spark, p["messages"], "pos int, subject string, message string, category string")
    rejects = read_epochs(spark, p["quarantine"], "pos int, reason string, raw string")
    return messages.unionByName(rejects, allowMissingColumns=True)


def read_epochs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows written by a handler under ``root/epoch=<id>``, without the epoch column."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", epoch bigint").parquet(root).drop("epoch")


def _exists(spark: SparkSession, path: str) -> bool:
    jp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jp)


def train(spark: SparkSession, feed_dir: str, kind: str, index: dict, work_dir: str, d: int = D,
          max_files_per_trigger: int | None = None, stop_list: Iterable[str] | None = None, shards: int = 1,
          init: str = "k-means++") -> ModelStore:
    """Train ``kind`` over the feed, one stored version per non-empty batch, saved with its text settings."""
    p = _paths(work_dir)
    store = ModelStore(spark, p["models"])
    handler = jobs.TrainHandler(spark, kind, store, index, d, p["quarantine"], p["vectors"], stop_list=stop_list,
                                shards=shards, init=init)
    jobs.run_stream(jobs.feed_stream(spark, feed_dir, max_files_per_trigger), handler, p["checkpoint"])
    return store


def train_filter(spark: SparkSession, feed_dir: str, index: dict, features: dict, work_dir: str) -> ModelStore:
    """Train the naive Bayes spam filter over the feed, at any width, and save it with its text settings."""
    p = _paths(work_dir)
    store = ModelStore(spark, p["models"])
    handler = jobs.FilterTrainHandler(store, index, features, p["quarantine"])
    jobs.run_stream(jobs.feed_stream(spark, feed_dir), handler, p["checkpoint"])
    return store


def train_linear_filter(spark: SparkSession, feed_dir: str, index: dict, features: dict, work_dir: str, shards: int = 4) -> ModelStore:
    """Train both linear classifiers over the feed, at any width, a version per batch saved with its text settings."""
    p = _paths(work_dir)
    store = ModelStore(spark, p["models"])
    handler = jobs.LinearFilterTrainHandler(store, index, features, p["vectors"], p["quarantine"], shards)
    jobs.run_stream(jobs.feed_stream(spark, feed_dir), handler, p["checkpoint"])
    return store


def classify(spark: SparkSession, feed_dir: str, store: ModelStore, work_dir: str) -> DataFrame:
    """The newest naive Bayes model's verdict on every valid record of the feed, with the model's own text settings."""
    return _judged(spark, feed_dir, jobs.load_nb(store).predict, jobs.load_config(store, "gaussian_nb"), work_dir,
                   "n_tokens int, prediction int")


def classify_linear(spark: SparkSession, feed_dir: str, store: ModelStore, work_dir: str) -> DataFrame:
    """What the newest version of each linear classifier says of every valid record of the feed."""
    models = jobs.load_linear_filter(store)

    def predict(vectors: DataFrame) -> DataFrame:
        return vectors.select("*", *[(m.margin(F.col("features")) > 0).cast("int").alias(kind) for kind, m in models])

    return _judged(spark, feed_dir, predict, jobs.load_config(store, "linear"), work_dir, "pa int, sgd int")


def assign_clusters(spark: SparkSession, feed_dir: str, store: ModelStore, work_dir: str) -> DataFrame:
    """The nearest of the newest centres for every valid record of the feed."""
    return _judged(spark, feed_dir, jobs.load_kmeans(store).assign, jobs.load_config(store, "kmeans"), work_dir, "cluster int")


def score_drift(spark: SparkSession, known_feed: str, feed_dir: str, store: ModelStore, work_dir: str) -> DataFrame:
    """Per batch of the feed, how far its spam scores have moved from those of the known feed: ``(batch_seq, n, drift, alarm)``.

    No labels are needed. Each batch has its own partition of the drift table under ``work_dir``, which is
    replaced when the batch is judged again. Without a model of both labels there are no rows.
    """
    table, schema = os.path.join(work_dir, "drift"), "n bigint, drift double, alarm boolean, batch_seq bigint"
    model = jobs.load_nb(store) if store.latest("gaussian_nb") else None
    if model and {0, 1} <= set(model.labels):
        def spam_score(vectors: DataFrame) -> DataFrame:
            ham, spam = (model.score(F.col("features"), model.labels.index(k)) for k in (0, 1))
            return vectors.withColumn("score", F.round(spam - ham, 6))

        config = jobs.load_config(store, "gaussian_nb")
        known, new = (_judged(spark, path, spam_score, config, os.path.join(work_dir, name), "score double")
                      for path, name in ((known_feed, "known"), (feed_dir, "new")))
        drift_from(known, new, "batch_seq").coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_seq").parquet(table)
    found = spark.read.schema(schema).parquet(table) if _exists(spark, table) else spark.createDataFrame([], schema)
    return found.select("batch_seq", "n", "drift", "alarm")


def _judged(spark: SparkSession, feed_dir: str, predict, config: dict, work_dir: str, columns: str) -> DataFrame:
    """``predict`` applied to every valid record of the feed, with its line, batch and label."""
    p = _paths(work_dir)
    handler = jobs.VerdictHandler(predict, config, p["verdicts"], p["quarantine"])
    jobs.run_stream(jobs.feed_stream(spark, feed_dir), handler, p["checkpoint"])
    names = [c.split()[0] for c in columns.split(", ")]
    return read_epochs(spark, p["verdicts"], f"line_id bigint, pos int, label int, {columns}, batch_seq bigint").select(
        "line_id", "pos", "batch_seq", "label", *names)


def linear_versions(store: ModelStore, kind: str) -> DataFrame:
    """``(batch_seq, batches_seen, rows_seen, weights, intercept)`` of every stored version."""
    schema = "batch_seq bigint, batches_seen bigint, rows_seen bigint, weights array<double>, intercept double"
    if not store.complete_ids(kind):
        return store.spark.createDataFrame([], schema)
    return store.read_versions(kind).join(store.metadata(kind).withColumnRenamed("batch_id", "version"), "version").select(
        F.col("version").alias("batch_seq"), "batches_seen", "rows_seen", "weights", "intercept")


def nb_final_state(store: ModelStore) -> DataFrame:
    """The newest naive Bayes version as ``(label, idx, n, mean, var, epsilon)``."""
    meta = store.latest("gaussian_nb")
    return nb.with_variance(store.read_state("gaussian_nb", meta["batch_id"]))


def kmeans_final(store: ModelStore) -> DataFrame:
    s = jobs.load_kmeans(store)
    return store.spark.createDataFrame([(c, s.counts[c], s.centers[c]) for c in range(len(s.centers))],
                                       "cluster int, n bigint, center array<double>")


def score(spark: SparkSession, feed_dir: str, store: ModelStore, kind: str, work_dir: str,
          max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the feed batch by batch with the newest stored ``kind`` model; per-batch metrics.

    Width, stop list and labels are those that the model was trained and saved with.
    """
    p = _paths(work_dir)
    if kind == "gaussian_nb":
        predict = jobs.load_nb(store).predict
    elif kind == "kmeans":
        predict = jobs.load_kmeans(store).assign
    else:
        predict = jobs.load_linear(store, kind).predict
    handler = jobs.ScoreHandler(predict, jobs.load_config(store, kind), p["metrics"], p["quarantine"], clusters=kind == "kmeans")
    jobs.run_stream(jobs.feed_stream(spark, feed_dir, max_files_per_trigger), handler, p["checkpoint"])
    return read_metrics(spark, p["metrics"], clusters=kind == "kmeans")


def read_metrics(spark: SparkSession, metrics_dir: str, clusters: bool = False) -> DataFrame:
    """The metrics table as it is: the rows of every scored batch."""
    schema = "n bigint, raw double, aligned double" if clusters else \
        "row_name string, precision double, recall double, f1 double, support bigint, accuracy double"
    if not _exists(spark, metrics_dir):
        return spark.createDataFrame([], "batch_seq bigint, " + schema)
    table = spark.read.schema(schema + ", batch_seq bigint").parquet(metrics_dir)
    return table.select("batch_seq", *table.drop("batch_seq").columns)


def batch_summary(spark: SparkSession, feed_dir: str, work_dir: str) -> DataFrame:
    """What each non-empty batch of the feed holds, with its 1-based rank among such batches."""
    p = _paths(work_dir)
    jobs.run_stream(jobs.feed_stream(spark, feed_dir), jobs.BatchSummaryHandler(p["summary"]), p["checkpoint"])
    parts = read_epochs(spark, p["summary"], "batch_seq bigint, n_lines bigint, n_valid bigint, n_rejects bigint")
    s = parts.groupBy("batch_seq").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_lines", "n_valid", "n_rejects")])
    # the batch count grows for as long as the stream runs: rank with a global sort, not one window task
    ranked = dense_rank_index(s.where(F.col("n_lines") > 0), [], [F.col("batch_seq").asc()], "seq")
    return ranked.select("batch_seq", (F.col("seq") + 1).cast("bigint").alias("seq"), "n_lines", "n_valid",
                         "n_rejects")


# ------------------------------------------------------------------ jobs over the feed tables
#
# Each job below streams a feed table (``<base_dir>/train_feed.parquet`` or
# ``score_feed.parquet``) through the same handlers, with a fresh work folder
# under the session's checkpoint folder.


def _train_table(spark: SparkSession, base_dir: str, kind: str, shards: int = 1) -> ModelStore:
    work = scratch_dir(spark, f"train-{kind}")
    return train(spark, table_glob(base_dir, "train_feed"), kind, label_index(spark, base_dir), work, shards=shards)


def _score_table(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    store = _train_table(spark, base_dir, kind)
    work = scratch_dir(spark, f"score-{kind}")
    return score(spark, table_glob(base_dir, "score_feed"), store, kind, work)


def ingest_feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid training-feed messages, ingested as a stream, once per (line_id, pos)."""
    return ingest(spark, table_glob(base_dir, "train_feed"), scratch_dir(spark, "ingest"))


def stream_train_passive_aggressive(spark: SparkSession, base_dir: str) -> DataFrame:
    """PA-I trained over the training feed stream; the stored version of every batch."""
    return linear_versions(_train_table(spark, base_dir, "pa"), "pa")


def stream_train_sgd_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """SGD linear SVM trained over the training feed stream; the stored version of every batch."""
    return linear_versions(_train_table(spark, base_dir, "sgd"), "sgd")


def stream_train_passive_aggressive_sharded(spark: SparkSession, base_dir: str) -> DataFrame:
    """PA-I trained over the training feed stream in four shards per batch; the stored version of every batch."""
    return linear_versions(_train_table(spark, base_dir, "pa", shards=4), "pa")


def stream_train_gaussian_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes trained over the training feed stream; the final class moments."""
    return nb_final_state(_train_table(spark, base_dir, "gaussian_nb"))


def stream_train_minibatch_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mini-batch k-means over the training feed stream; the final centres."""
    return kmeans_final(_train_table(spark, base_dir, "kmeans"))


def stream_score_gaussian_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch metrics of the scoring feed under the streamed naive Bayes model."""
    return _score_table(spark, base_dir, "gaussian_nb")


def metrics_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics table that scoring with the streamed naive Bayes model fills, one partition per batch.

    A batch that is scored again replaces its own partition.
    """
    return _score_table(spark, base_dir, "gaussian_nb")


def stream_score_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch metrics of the scoring feed under the streamed PA-I model."""
    return _score_table(spark, base_dir, "pa")


def stream_score_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch cluster agreement of the scoring feed under the streamed k-means centres."""
    return _score_table(spark, base_dir, "kmeans")


def classify_feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spam filter as a whole: learn from the training feed, then judge every message of the scoring feed.

    English stop words are dropped and tokens stemmed, by one configuration that is saved with the model.
    """
    features = feature_settings(100_000, stop_words=stop_words(spark, base_dir, "english"), stemmer="snowball")
    store = train_filter(spark, table_glob(base_dir, "train_feed"), label_index(spark, base_dir), features,
                         scratch_dir(spark, "filter"))
    return classify(spark, table_glob(base_dir, "score_feed"), store, scratch_dir(spark, "verdicts"))


def classify_feed_messages_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both linear classifiers learn from the training feed in four shards, then judge every message of the scoring feed.

    Texts are read as by :func:`classify_feed_messages`.
    """
    features = feature_settings(100_000, stop_words=stop_words(spark, base_dir, "english"), stemmer="snowball")
    store = train_linear_filter(spark, table_glob(base_dir, "train_feed"), label_index(spark, base_dir), features,
                                scratch_dir(spark, "linear-filter"))
    return classify_linear(spark, table_glob(base_dir, "score_feed"), store, scratch_dir(spark, "linear-verdicts"))


def cluster_feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two groups of messages found in the training feed without labels, and the group of every scoring-feed message."""
    store = train(spark, table_glob(base_dir, "train_feed"), "kmeans", label_index(spark, base_dir), scratch_dir(spark, "clusters"),
                  d=5000, stop_list=CLUSTER_STOP_LIST, init="separated")
    return assign_clusters(spark, table_glob(base_dir, "score_feed"), store, scratch_dir(spark, "assigned"))


def score_drift_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch of incoming mail, how far its spam scores have moved from those of the training mail."""
    return score_drift(spark, table_glob(base_dir, "train_feed"), table_glob(base_dir, "score_feed"),
                       _train_table(spark, base_dir, "gaussian_nb"), scratch_dir(spark, "drift"))


def personal_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mailbox, the mistakes of a filter that goes on learning from its mail, next to those of the shared filter.

    Both start as the PA-I model streamed from the training feed. Messages without a delivery time are left out.
    """
    index, store = label_index(spark, base_dir), _train_table(spark, base_dir, "pa")
    shared = jobs.load_linear(store, "pa") if store.latest("pa") else LinearModel.zero(D)
    mail = archive_messages(spark, base_dir, "mailbox_id", "received_at", "category", "message").withColumn(
        "label", label_of(F.col("category"), index)).where("label is not null and received_at is not null")
    vectors = hash_features(mail, D, key_cols=("msg_id", "mailbox_id", "received_at", "label"))
    return written(learned_by_mailbox(vectors, shared), "personal-filters").select("mailbox_id", "n", "own_errors", "shared_errors")


def accuracy_on_unseen_mail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the filter knows spam or only recognises copies: each judged message, and if training mail nearly repeats it.

    A report of the number of records and the accuracy for seen and for unseen mail is written as a table of its
    own (:func:`accuracy_by_seen`), in the folder ``report`` beside the verdicts.
    """
    index, work = label_index(spark, base_dir), scratch_dir(spark, "unseen-mail")

    def valid(name: str) -> DataFrame:
        return feed.validate(feed.first_arrivals(feed_lines(spark, base_dir, name))).where("reason is null").withColumn(
            "tokens", word_tokens(F.col("message")))

    verdicts = classify(spark, table_glob(base_dir, "score_feed"), _train_table(spark, base_dir, "gaussian_nb"), work).where("label is not null")
    known = valid("train_feed").where(label_of(F.col("category"), index).isNotNull())
    seen = resembling(valid("score_feed").select(F.struct("line_id", "pos").alias("id"), "tokens"), known)
    judged = written(verdicts.join(seen.select("id.*", "seen"), ["line_id", "pos"]).select(
        "line_id", "pos", "label", "prediction", "seen"), "judged-mail")
    accuracy_by_seen(judged).coalesce(1).write.parquet(os.path.join(work, "report"))
    return judged


def accuracy_by_seen(judged: DataFrame) -> DataFrame:
    """``(seen, n, accuracy)`` of the rows of :func:`accuracy_on_unseen_mail`."""
    return judged.groupBy("seen").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def stream_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each non-empty batch of the training feed stream holds."""
    return batch_summary(spark, table_glob(base_dir, "train_feed"), scratch_dir(spark, "batches"))


def score_archive_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archive message classified by the naive Bayes model streamed from the training feed."""
    return score_archive(spark, base_dir, _train_table(spark, base_dir, "gaussian_nb"))


def predicted_spam_by_mailbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mailbox, how many archive messages the streamed model flags as spam."""
    return spam_by_mailbox(score_archive_messages(spark, base_dir))


def predicted_share_by_mailbox_and_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mailbox and UTC day: the share of mail flagged by the streamed model and the share labelled spam."""
    mail = archive_messages(spark, base_dir, "received_at", "category").withColumn(
        "label", label_of(F.col("category"), label_index(spark, base_dir)))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day")
    return score_archive_messages(spark, base_dir).join(mail, "msg_id").groupBy("mailbox_id", day).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == 1).cast("double")).alias("predicted_share"),
        F.count("label").alias("n_labelled"), F.avg((F.col("label") == 1).cast("double")).alias("labelled_share"))
