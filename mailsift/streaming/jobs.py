"""Structured Streaming jobs over a feed of JSON lines.

The feed lands as Parquet files of ``(line_id, batch_seq, arrived_at, sent_at,
value)`` rows, one or more files per arrival interval. :func:`feed_stream`
reads it with a fixed schema and drops replayed lines with keyed streaming
state (the first delivery of a ``line_id`` wins; the state is a bitmap of
delivered ids per id range, partitioned by range). Each micro-batch then goes to a ``foreachBatch`` handler
that works on ordinary DataFrames:

* :class:`IngestHandler` writes valid messages and rejects,
* :class:`TrainHandler` updates a model once per logical batch (``batch_seq``)
  and stores one version per non-empty batch in a
  :class:`~mailsift.streaming.store.ModelStore`,
* :class:`ScoreHandler` scores messages with a model loaded once, and writes
  per-batch metrics partitioned by ``batch_seq``.

A micro-batch may hold several logical batches (an interval's files must land
before the trigger that reads them); they are handled in ``batch_seq`` order,
with one aggregation per micro-batch and all new versions written together. Handlers are idempotent: every output is keyed by the
micro-batch id or the logical batch and written with overwrite semantics, and a
training batch always starts from the newest *complete* version below it, so a
replayed micro-batch rewrites the same content.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import word_tokens
from mailsift.operators import features as feat
from mailsift.operators import kmeans as km
from mailsift.operators import linear as lin
from mailsift.operators import metrics
from mailsift.operators import naive_bayes as nb
from mailsift.operators.labels import label_of
from mailsift.sources import feed
from mailsift.sources.tables import FEED_SCHEMA
from mailsift.streaming import first_delivery
from mailsift.streaming.store import ModelStore

cloudpickle.register_pickle_by_value(first_delivery)

ORDER = ["line_id", "pos"]


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, with replayed lines dropped.

    Deduplication is keyed streaming state
    (:func:`mailsift.streaming.first_delivery.keep_first`): a line's first
    delivery wins even when its copies share a micro-batch, and every id ever
    delivered is remembered, one bit per id, in state partitioned by id range.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    s = reader.parquet(path).select(*first_delivery.FEED_COLUMNS)
    size = first_delivery.RANGE
    # floor(line_id / RANGE) in exact integer arithmetic, negative ids included
    line_range = ((F.col("line_id") - F.pmod(F.col("line_id"), F.lit(size))) / F.lit(size)).cast("bigint")
    fn = first_delivery.keep_first
    return s.withColumn(first_delivery.RANGE_COLUMN, line_range).groupBy(first_delivery.RANGE_COLUMN) \
        .applyInPandasWithState(fn, FEED_SCHEMA, first_delivery.STATE_SCHEMA, "append", "NoTimeout")


def run_stream(stream: DataFrame, handler: Callable, checkpoint: str, available_now: bool = True,
               interval: str = "5 seconds") -> None:
    """Run ``handler`` on every micro-batch; with ``available_now`` stop when the input is drained."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _epoch_path(root: str, epoch: int) -> str:
    return os.path.join(root, f"epoch={int(epoch)}")


class _Prepared:
    """Validated records of one micro-batch, persisted for the duration of the batch."""

    def __init__(self, batch: DataFrame, index: dict, quarantine: str | None, epoch: int,
                 require_label: bool):
        # the micro-batch is computed once: its plan holds the keyed dedup state
        self.batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        v = feed.validate(self.batch.withColumn("line", F.col("value")), keep=["line_id", "batch_seq", "line"])
        v = v.withColumn("label", label_of(F.col("category"), index))
        if require_label:
            v = v.withColumn("reason", F.when(F.col("reason").isNull() & F.col("label").isNull(),
                                              F.lit("no_label")).otherwise(F.col("reason")))
        v = v.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("line"))).drop("line")
        self.rows = v.persist(StorageLevel.MEMORY_AND_DISK)
        if quarantine:
            self.rows.where(F.col("reason").isNotNull()).select(
                "line_id", "batch_seq", "pos", "reason", "raw"
            ).write.mode("overwrite").parquet(_epoch_path(quarantine, epoch))
        self.good = self.rows.where(F.col("reason").isNull())

    def batches(self) -> list[int]:
        return sorted(int(r["batch_seq"]) for r in self.good.select("batch_seq").distinct().collect())

    def vectors(self, settings: dict, *more_keys: str) -> DataFrame:
        """Hashed vectors keyed by ``(line_id, pos, batch_seq, label)``, with ``n_tokens`` if named as one more key.

        Records are spread over the tasks by ``line_id`` first, as a few files may hold them all.
        """
        m = self.good.select(*ORDER, "batch_seq", "label", feed_message(F.col("message")).alias("message"))
        m = m.withColumn("n_tokens", F.size(word_tokens(feat.cleaned(settings, F.col("message"))))) if more_keys else m
        return feat.features_by(settings, m.repartition("line_id"), key_cols=(*ORDER, "batch_seq", "label", *more_keys))

    def release(self) -> None:
        self.rows.unpersist()
        self.batch.unpersist()


def feed_message(col):
    return F.coalesce(col, F.lit(""))


class IngestHandler:
    """Writes each micro-batch's valid messages and rejects, keyed by micro-batch id."""

    def __init__(self, messages_dir: str, quarantine_dir: str):
        self.messages_dir = messages_dir
        self.quarantine_dir = quarantine_dir

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        p = _Prepared(batch, {}, self.quarantine_dir, epoch, require_label=False)
        try:
            p.good.select("line_id", "pos", "batch_seq", "subject", "message", "category") \
                .write.mode("overwrite").parquet(_epoch_path(self.messages_dir, epoch))
        finally:
            p.release()


class TextIngestHandler:
    """Writes the messages and rejects of plain text lines, which have no ids, keyed by micro-batch id."""

    def __init__(self, messages_dir: str, quarantine_dir: str):
        self.messages_dir = messages_dir
        self.quarantine_dir = quarantine_dir

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        rows = feed.validate(batch, keep=[]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows.where("reason is null").select("pos", "subject", "message", "category") \
                .write.mode("overwrite").parquet(_epoch_path(self.messages_dir, epoch))
            rows.where("reason is not null").select("pos", "reason", "raw") \
                .write.mode("overwrite").parquet(_epoch_path(self.quarantine_dir, epoch))
        finally:
            rows.unpersist()


class RecentBatches:
    """The rows of a stream's newest logical batches, for batches that arrive over several micro-batches.

    Every micro-batch writes one table: its own rows and those of the ``keep`` newest batches before
    it. So a batch that gains rows can be worked on again from all of them, at a cost that doesn't
    grow with the stream's age. Rows that come later still count in the oldest batch that is kept.
    A replayed micro-batch starts from the table before it and replaces its own; earlier tables are
    deleted if this object wrote them.
    """

    def __init__(self, root: str, keep: int = 12):
        self.root = root
        self.keep = keep
        self.written: list[str] = []

    def add(self, rows: DataFrame, epoch: int) -> tuple[DataFrame, dict[int, int]]:
        """All rows from the first batch with new ones on, and the number of rows of each of these batches."""
        spark = rows.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        known = [int(f.getPath().getName().split("=")[1]) for f in (fs.listStatus(folder) if fs.exists(folder) else [])]
        rows = rows.withColumn("fresh", F.lit(True))
        before = max((e for e in known if e < epoch), default=None)
        if before is not None:
            old = spark.read.schema(rows.schema).parquet(_epoch_path(self.root, before))
            newest = sorted(r["batch_seq"] for r in old.select("batch_seq").distinct().collect())[-self.keep:]
            if len(newest) == self.keep:
                rows = rows.withColumn("batch_seq", F.greatest("batch_seq", F.lit(newest[0])))
            if newest:
                rows = rows.union(old.where(F.col("batch_seq") >= newest[0]).withColumn("fresh", F.lit(False)))
        path = _epoch_path(self.root, epoch)
        rows.write.mode("overwrite").parquet(path)
        if path not in self.written:
            self.written.append(path)
        while len(self.written) > 2:
            fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written.pop(0)), True)

        found = spark.read.schema(rows.schema).parquet(path)
        counts = found.groupBy("batch_seq").agg(F.count(F.lit(1)).alias("n"), F.max("fresh").alias("fresh")).collect()
        first = min((r["batch_seq"] for r in counts if r["fresh"]), default=None)
        if first is None:
            return found.where("false").drop("fresh"), {}
        return found.where(F.col("batch_seq") >= first).drop("fresh"), {
            r["batch_seq"]: r["n"] for r in sorted(counts) if r["batch_seq"] >= first}


class FilterTrainHandler:
    """Trains naive Bayes at any width, one model version per micro-batch with labelled messages.

    Each version adds the micro-batch to the version before it and is saved with the text settings,
    for scoring to use. Nothing but the label counts passes through the driver.
    """

    kind = "gaussian_nb"

    def __init__(self, store: ModelStore, index: dict, features: dict, quarantine_dir: str | None):
        self.store = store
        self.config = {"features": features, "labels": index, "learner": {"kind": self.kind}}
        self.quarantine_dir = quarantine_dir

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        p = _Prepared(batch, self.config["labels"], self.quarantine_dir, epoch, require_label=True)
        sums = nb.class_sums(p.vectors(self.config["features"]), []).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = int(sums.where("idx < 0").agg(F.sum("s1")).first()[0] or 0)
            if n:
                meta = self.store.latest(self.kind, below=epoch)
                whole = sums if meta is None else sums.unionByName(nb.as_sums(self.store.read_state(self.kind, meta["batch_id"])))
                seen = (meta["batches_seen"], meta["rows_seen"]) if meta else (0, 0)
                self.store.write_many(self.kind, nb.state_from_sums(whole).withColumn("version", F.lit(epoch).cast("bigint")),
                                      [(epoch, seen[0] + 1, seen[1] + n)], self.config)
        finally:
            sums.unpersist()
            p.release()


class LinearFilterTrainHandler:
    """Trains the linear classifiers at any width, side by side, one stored version per non-empty batch.

    Weights are a table by bucket, from which the next batch starts. Every batch is learned in
    ``shards`` and stored before the next one begins, so a stop loses no finished batch.
    """

    kind = "linear"

    def __init__(self, store: ModelStore, index: dict, features: dict, vectors_dir: str, quarantine_dir: str | None, shards: int):
        self.store = store
        self.rules = [lin.OnlineRule(kind, features["buckets"]) for kind in ("pa", "sgd")]
        self.config = {"features": features, "labels": index,
                       "learner": {"kind": self.kind, "rules": [r.config() for r in self.rules], "shards": shards}}
        self.recent = RecentBatches(vectors_dir)
        self.quarantine_dir = quarantine_dir
        self.shards = shards

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        p = _Prepared(batch, self.config["labels"], self.quarantine_dir, epoch, require_label=True)
        try:
            vecs, counts = self.recent.add(p.vectors(self.config["features"]), epoch)
        finally:
            p.release()
        meta = self.store.latest(self.kind, below=min(counts)) if counts else None
        seen, rows = (meta["batches_seen"], meta["rows_seen"]) if meta else (0, 0)
        state = self.store.read_state(self.kind, meta["batch_id"]) if meta else None
        for b, n in counts.items():
            weights = lin.next_weights(vecs.where(F.col("batch_seq") == b), self.rules, feed_shard(self.shards), self.shards,
                                       ORDER, n, rows, state)
            seen, rows = seen + 1, rows + n
            self.store.write_many(self.kind, weights.withColumn("version", F.lit(b)), [(b, seen, rows)], self.config)
            state = self.store.read_state(self.kind, b)


def feed_shard(shards: int) -> Column:
    """The shard that learns from a record: neighbouring lines go together."""
    return F.pmod(F.expr("line_id div 10"), F.lit(shards))


class VerdictHandler:
    """Writes what a model says of every valid record, labelled or not, by micro-batch and ``batch_seq``.

    ``predict`` adds its columns to a vector table. Text settings and labels are those saved with
    the model (``config``). A replayed micro-batch replaces its own rows.
    """

    def __init__(self, predict: Callable[[DataFrame], DataFrame], config: dict, verdicts_dir: str, quarantine_dir: str | None):
        self.predict = predict
        self.config = config
        self.verdicts_dir = verdicts_dir
        self.quarantine_dir = quarantine_dir

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        p = _Prepared(batch, self.config["labels"], self.quarantine_dir, epoch, require_label=False)
        try:
            self.predict(p.vectors(self.config["features"], "n_tokens")).drop("features") \
                .write.mode("overwrite").partitionBy("batch_seq").parquet(_epoch_path(self.verdicts_dir, epoch))
        finally:
            p.release()


class TrainHandler:
    """Updates one model kind batch by batch and stores a version per non-empty batch.

    ``kind`` is ``'gaussian_nb'``, ``'pa'``, ``'sgd'`` or ``'kmeans'``. Linear
    rules run one sequential pass per batch in ``(line_id, pos)`` order, or with
    ``shards`` above 1 as many passes side by side, whose models are averaged. Each
    version is saved with its text settings and labels, which scoring takes from there.

    A logical batch may arrive over several micro-batches: when it gains rows, it and
    the batches after it are trained again from all their rows (:class:`RecentBatches`),
    so the versions don't depend on how the feed's files fall into triggers.

    ``init`` chooses how k-means begins: with single points (``k-means++``), or with the means of
    groups (``separated``), after which a centre that almost no points are near is placed anew.
    """

    def __init__(self, spark: SparkSession, kind: str, store: ModelStore, index: dict, d: int,
                 quarantine_dir: str | None, vectors_dir: str, k: int = 2, seed: int = 2018,
                 stop_list: Iterable[str] | None = None, shards: int = 1, init: str = "k-means++"):
        self.features = feat.feature_settings(d, stop_list)
        self.shards = shards
        self.recent = RecentBatches(vectors_dir)
        self.spark = spark
        self.kind = kind
        self.store = store
        self.index = index
        self.d = d
        self.quarantine_dir = quarantine_dir
        self.k = k
        self.seed = seed
        self.init = init
        self.rule = lin.OnlineRule(kind, d) if kind in ("pa", "sgd") else None

    def config(self) -> dict:
        learner = {**self.rule.config(), "shards": self.shards} if self.rule else {"kind": self.kind}
        if self.kind == "kmeans":
            learner.update({"k": self.k, "seed": self.seed, "init": self.init})
        return {"features": self.features, "labels": self.index, "learner": learner}

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        p = _Prepared(batch, self.index, self.quarantine_dir, epoch, require_label=self.kind != "kmeans")
        try:
            vecs, counts = self.recent.add(p.vectors(self.features), epoch)
        finally:
            p.release()
        if counts:
            {"gaussian_nb": self._nb, "kmeans": self._kmeans}.get(self.kind, self._linear)(vecs, counts)

    def _previous(self, b: int):
        meta = self.store.latest(self.kind, below=b)
        seen = (meta["batches_seen"], meta["rows_seen"]) if meta else (0, 0)
        return meta, seen

    def _nb(self, vecs: DataFrame, counts: dict[int, int]) -> None:
        """The states of all batches from one aggregation, added up in order."""
        meta, (bs, rs) = self._previous(min(counts))
        start = self.store.read_state(self.kind, meta["batch_id"]) if meta else None
        states = nb.next_states(nb.class_sums(vecs, ["batch_seq"]), "batch_seq", set(self.index.values()), self.d, start)
        metas = []
        for b, n in counts.items():
            bs, rs = bs + 1, rs + n
            metas.append((b, bs, rs))
        self.store.write_many(self.kind, states, metas, self.config())

    def _linear(self, vecs: DataFrame, counts: dict[int, int]) -> None:
        """Every batch in order, starting from the newest complete version below the first."""
        batches = list(counts)
        meta, (bs, rs) = self._previous(batches[0])
        if meta is None:
            start = lin.LinearModel.zero(self.d)
        else:
            st = self.store.read_state(self.kind, meta["batch_id"]).first()
            start = lin.LinearModel(list(st["weights"]), float(st["intercept"]), int(st["t"]), rs)
        if self.shards == 1:
            steps = lin.fit_sequential(vecs, self.rule, batches, ORDER, "batch_seq", start)
        else:
            steps = lin.fit_sharded(vecs, self.rule, batches, feed_shard(self.shards), self.shards, start, ORDER, "batch_seq")
        states = self.spark.createDataFrame([(b, m.weights, m.intercept, m.t) for b, m in steps],
                                            "version bigint, weights array<double>, intercept double, t bigint")
        metas = [(b, bs + i, m.rows_seen) for i, (b, m) in enumerate(steps, 1)]
        self.store.write_many(self.kind, states, metas, self.config())

    def _kmeans(self, vecs: DataFrame, counts_by_batch: dict[int, int]) -> None:
        meta, (bs, rs) = self._previous(min(counts_by_batch))
        pts_all = vecs.select("batch_seq", F.xxhash64("line_id", "pos").alias("msg_id"), "features")
        state = None
        if meta is not None:
            got = sorted(self.store.read_state(self.kind, meta["batch_id"]).collect(), key=lambda r: r["cluster"])
            state = km.KMeansState([list(r["center"]) for r in got], [int(r["n"]) for r in got],
                                   [int(r["seed_msg_id"]) for r in got])
        rows, metas = [], []
        for b in counts_by_batch:
            pts = pts_all.where(F.col("batch_seq") == b)
            if self.init == "separated":
                if state is None or km.starved(state):
                    state = km.separated_centers(pts, self.k, self.d, self.seed)
            elif state is None:
                state = km.seed_centers(pts, self.k, self.d, self.seed)
            counts, sums = km.batch_sums(pts, state, self.d)
            state = km.update(state, counts, sums)
            bs, rs = bs + 1, rs + sum(counts.values())
            rows += [(b, c, state.seed_ids[c], state.counts[c], state.centers[c]) for c in range(self.k)]
            metas.append((b, bs, rs))
        states = self.spark.createDataFrame(
            rows, "version bigint, cluster int, seed_msg_id bigint, n bigint, center array<double>")
        self.store.write_many(self.kind, states, metas, self.config())


class ScoreHandler:
    """Scores labelled messages with a model loaded once and writes per-batch metrics.

    ``predict`` adds ``prediction`` (classifiers) or ``cluster`` (k-means) to a
    vector table. ``config`` is what the model was saved with: its text settings and
    labels are applied here too. The metrics table has a partition per batch, which is
    replaced when the batch is scored again. Counts of the newest batches are kept beside it
    (:class:`RecentBatches`), so that a batch that arrives over several triggers is counted whole.
    """

    def __init__(self, predict: Callable[[DataFrame], DataFrame], config: dict, metrics_dir: str,
                 quarantine_dir: str | None, clusters: bool = False):
        self.recent = RecentBatches(metrics_dir.rstrip("/") + "-counts")
        self.predict = predict
        self.config = config
        self.metrics_dir = metrics_dir
        self.quarantine_dir = quarantine_dir
        self.clusters = clusters

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        p = _Prepared(batch, self.config["labels"], self.quarantine_dir, epoch, require_label=True)
        try:
            scored = self.predict(p.vectors(self.config["features"]))
            counts = metrics.confusion(scored, ["batch_seq"], "label", "cluster" if self.clusters else "prediction")
            counts, _ = self.recent.add(counts, epoch)
        finally:
            p.release()
        counts = counts.groupBy("batch_seq", "label", "prediction").agg(F.sum("n").alias("n"))
        report = metrics.agreement_from_confusion if self.clusters else metrics.report_from_confusion
        report(counts, ["batch_seq"]).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_seq").parquet(self.metrics_dir)


class BatchSummaryHandler:
    """Per logical batch: distinct lines, valid records and rejects.

    Counts are written per micro-batch (overwritten on replay) and summed per
    batch when read, so a batch whose files land across two triggers still
    counts every line once.
    """

    def __init__(self, summary_dir: str):
        self.summary_dir = summary_dir

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lines = batch.groupBy("batch_seq").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
            v = feed.validate(batch, keep=["line_id", "batch_seq"]).groupBy("batch_seq").agg(
                F.sum(F.col("reason").isNull().cast("bigint")).cast("bigint").alias("n_valid"),
                F.sum(F.col("reason").isNotNull().cast("bigint")).cast("bigint").alias("n_rejects"))
            out = lines.join(v, "batch_seq", "left").select(
                "batch_seq", "n_lines", F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
                F.coalesce("n_rejects", F.lit(0)).cast("bigint").alias("n_rejects"))
            out.write.mode("overwrite").parquet(_epoch_path(self.summary_dir, epoch))
        finally:
            batch.unpersist()


# ------------------------------------------------------------------ models


def load_config(store: ModelStore, kind: str) -> dict:
    """The ``features``, ``labels`` and ``learner`` settings saved with the newest version."""
    meta = store.latest(kind)
    if meta is None:
        raise ValueError(f"no complete {kind} version")
    return json.loads(meta["config"])


def load_nb(store: ModelStore, kind: str = "gaussian_nb") -> nb.GaussianNBModel:
    meta = store.latest(kind)
    if meta is None:
        raise ValueError("no complete naive Bayes version")
    rows = nb.with_variance(store.read_state(kind, meta["batch_id"])).collect()
    return nb.GaussianNBModel.from_rows(rows, json.loads(meta["config"])["features"]["buckets"])


def load_linear_filter(store: ModelStore) -> list[tuple[str, lin.LinearModel]]:
    """The newest version of both classifiers trained by :class:`LinearFilterTrainHandler`, by kind."""
    d, meta = load_config(store, "linear")["features"]["buckets"], store.latest("linear")
    weights = {"pa": [0.0] * d, "sgd": [0.0] * d}
    bias = dict.fromkeys(weights, 0.0)
    for r in store.read_state("linear", meta["batch_id"]).collect():
        if r["idx"] < 0:
            bias[r["kind"]] = r["weight"]
        else:
            weights[r["kind"]][r["idx"]] = r["weight"]
    return [(kind, lin.LinearModel(w, bias[kind], rows_seen=int(meta["rows_seen"]))) for kind, w in weights.items()]


def load_linear(store: ModelStore, kind: str) -> lin.LinearModel:
    meta = store.latest(kind)
    if meta is None:
        raise ValueError(f"no complete {kind} version")
    st = store.read_state(kind, meta["batch_id"]).first()
    return lin.LinearModel(list(st["weights"]), float(st["intercept"]), int(st["t"]), int(meta["rows_seen"]))


def load_kmeans(store: ModelStore, kind: str = "kmeans") -> km.KMeansState:
    meta = store.latest(kind)
    if meta is None:
        raise ValueError("no complete k-means version")
    rows = sorted(store.read_state(kind, meta["batch_id"]).collect(), key=lambda r: r["cluster"])
    return km.KMeansState([list(r["center"]) for r in rows], [int(r["n"]) for r in rows],
                          [int(r["seed_msg_id"]) for r in rows])
