"""Jobs over the labelled mail archive: featurization, training, scoring and evaluation.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame. The archive is split by message
id, a rule that depends on nothing but the id:

* held out: ``msg_id % 10 >= 7``; training otherwise,
* training batch: ``(msg_id div 10) % 4``, taken in order 0..3,
* shard for the sharded linear learners: ``(msg_id div 40) % 4``.

Vectors are the 100-bucket hashed unit vectors unless a job says otherwise.
Trained models go to a :class:`~mailsift.streaming.store.ModelStore` under the
session's checkpoint folder together with their feature settings, and
evaluation reads them back from there.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import (
    CLUSTER_STOP_LIST, ascii_tokens, drop_words, normalize_category, remove_stop_words as strip_stop_words,
    whitespace_tokens, word_tokens,
)
from mailsift.operators import features as feat
from mailsift.operators import kmeans as km
from mailsift.operators import linear as lin
from mailsift.operators import naive_bayes as nb
from mailsift.operators import metrics, pca, ranking, sketches
from mailsift.operators.buckets import term_counts
from mailsift.operators.labels import frequency_index, label_of
from mailsift.session import scratch_dir, written
from mailsift.sources.tables import archive_messages, label_index, stop_words
from mailsift.streaming.store import ModelStore

D = 100
BATCHES = [0, 1, 2, 3]
N_SHARDS = 4
KMEANS_K = 2
KMEANS_SEED = 2018
SPLIT_SEED = 2018
TRAIN_SHARE = 0.7
VOCAB_CAP = 262_144


def held_out(key: str = "msg_id") -> Column:
    return F.pmod(F.col(key), F.lit(10)) >= 7


def batch_of(key: str = "msg_id") -> Column:
    return F.pmod(F.floor(F.col(key) / 10), F.lit(4)).cast("bigint")


def shard_of(key: str = "msg_id") -> Column:
    return F.pmod(F.floor(F.col(key) / 40), F.lit(4)).cast("bigint")


class Archive:
    """Shared, lazily built inputs of the archive jobs for one session and folder."""

    def __init__(self, spark: SparkSession, base_dir: str, d: int = D):
        self.spark = spark
        self.base = base_dir
        self.d = d
        self._cache: dict = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def index(self) -> dict[str, int]:
        return self._memo("index", lambda: label_index(self.spark, self.base))

    def messages(self) -> DataFrame:
        """``(msg_id, message, category, label)``, one row per message."""
        return self._memo("messages", lambda: archive_messages(self.spark, self.base, "message", "category")
                          .withColumn("label", label_of(F.col("category"), self.index)))

    def vectors(self) -> DataFrame:
        """``(msg_id, label, features)`` for every message, written once per job for reuse."""
        def build():
            m = self.messages().select("msg_id", "label", "message")
            vectors = feat.hash_features(m, self.d, key_cols=("msg_id", "label"))
            path = scratch_dir(self.spark, "vectors")
            vectors.write.parquet(path)
            return self.spark.read.schema(vectors.schema).parquet(path)
        return self._memo("vectors", build)

    def examples(self) -> DataFrame:
        """Labelled training examples with ``batch_id`` and ``shard``."""
        return self._memo("examples", lambda: self.vectors().where(
            ~held_out() & F.col("label").isNotNull()).select(
            "msg_id", batch_of().alias("batch_id"), shard_of().alias("shard"), "label", "features"))

    def points(self) -> DataFrame:
        """All training messages (labelled or not) as k-means / PCA points."""
        return self._memo("points", lambda: self.vectors().where(~held_out()).select(
            "msg_id", batch_of().alias("batch_id"), "features"))

    def heldout(self) -> DataFrame:
        return self._memo("heldout", lambda: self.vectors().where(held_out()).select(
            "msg_id", batch_of().alias("batch_id"), "label", "features"))

    @property
    def store(self) -> ModelStore:
        return self._memo("store", lambda: ModelStore(self.spark, scratch_dir(self.spark, "models")))

    def config(self, learner: dict) -> dict:
        return {"features": feat.feature_settings(self.d), "labels": self.index, "learner": learner}

    # ------------------------------------------------------------ learners

    def train_nb(self, batches: Iterable[int] = BATCHES) -> ModelStore:
        """Naive Bayes, a stored version after each batch: the version before it with the batch's sums added."""
        def build():
            sums = written(nb.class_sums(self.examples(), ["batch_id"]), "class-sums")
            rows = {r["batch_id"]: int(r["n"]) for r in sums.where("idx < 0").groupBy("batch_id").agg(F.sum("s1").alias("n")).collect()}
            config = self.config({"kind": "gaussian_nb", "epsilon_scale": nb.EPSILON_SCALE})
            state, seen = None, 0
            for i, b in enumerate(batches):
                if b in rows:
                    new = nb.next_states(sums.where(F.col("batch_id") == b), "batch_id", set(self.index.values()), self.d, state)
                elif state is not None:
                    new = state.withColumn("version", F.lit(b).cast("bigint"))
                else:
                    continue
                seen += rows.get(b, 0)
                self.store.write_many("gaussian_nb", new, [(b, i + 1, seen)], config)
                state = self.store.read_state("gaussian_nb", b)
            return self.store
        return self._memo("nb", build)

    def nb_model(self) -> nb.GaussianNBModel:
        """The newest stored version; without labelled mail, a model without classes."""
        store = self.train_nb()
        meta = store.latest("gaussian_nb")
        rows = nb.with_variance(store.read_state("gaussian_nb", meta["batch_id"])).collect() if meta else []
        return nb.GaussianNBModel.from_rows(rows, self.d)

    def linear_fit(self, kind: str, sharded: bool, batches: Iterable[int] = BATCHES) -> list[tuple[int, lin.LinearModel]]:
        """A linear classifier, stored after each batch."""
        def build():
            rule = lin.OnlineRule(kind, self.d)
            name = f"{kind}_sharded" if sharded else kind
            config = self.config(dict(rule.config(), shards=N_SHARDS if sharded else 1))
            model, out = None, []
            for i, b in enumerate(batches):
                rows = self.examples().where(F.col("batch_id") == b)
                if sharded:
                    [(_, model)] = lin.fit_sharded(rows, rule, [b], F.col("shard"), N_SHARDS, model)
                else:
                    [(_, model)] = lin.fit_sequential(rows, rule, [b], ["msg_id"], start=model)
                state = self.spark.createDataFrame([(b, list(model.weights), float(model.intercept), int(model.t))],
                                                   "version bigint, weights array<double>, intercept double, t bigint")
                self.store.write_many(name, state, [(b, i + 1, model.rows_seen)], config)
                out.append((b, model))
            return out
        return self._memo(("linear", kind, sharded), build)

    def linear_model(self, kind: str, sharded: bool) -> lin.LinearModel:
        self.linear_fit(kind, sharded)
        name = f"{kind}_sharded" if sharded else kind
        meta = self.store.latest(name)
        row = self.store.read_state(name, meta["batch_id"]).first()
        return lin.LinearModel(list(row["weights"]), float(row["intercept"]), int(row["t"]), int(meta["rows_seen"]))

    def kmeans_seeds(self) -> km.KMeansState:
        return self._memo("kseed", lambda: km.seed_centers(
            self.points().where(F.col("batch_id") == 0), KMEANS_K, self.d, KMEANS_SEED))

    def kmeans_fit(self, batches: Iterable[int] = BATCHES) -> None:
        """Mini-batch k-means, stored after each batch."""
        def build():
            state, seen, points = self.kmeans_seeds(), 0, self.points()
            config = self.config({"kind": "kmeans", "k": KMEANS_K, "seed": KMEANS_SEED, "init": "k-means++"})
            for i, b in enumerate(batches):
                counts, sums = km.batch_sums(points.where(F.col("batch_id") == b), state, self.d)
                state, seen = km.update(state, counts, sums), seen + sum(counts.values())
                rows = self.spark.createDataFrame(
                    [(b, c, state.seed_ids[c], state.counts[c], state.centers[c]) for c in range(KMEANS_K)],
                    "version bigint, cluster int, seed_msg_id bigint, n bigint, center array<double>")
                self.store.write_many("kmeans", rows, [(b, i + 1, seen)], config)
        return self._memo("kfit", build)

    def kmeans_final(self) -> km.KMeansState:
        self.kmeans_fit()
        meta = self.store.latest("kmeans")
        rows = sorted(self.store.read_state("kmeans", meta["batch_id"]).collect(), key=lambda r: r["cluster"])
        return km.KMeansState([list(r["center"]) for r in rows], [int(r["n"]) for r in rows],
                              [int(r["seed_msg_id"]) for r in rows])

    # ------------------------------------------------------------ scoring

    def nb_predictions(self) -> DataFrame:
        return self.nb_model().predict(self.heldout())

    def majority(self) -> tuple[int, int, float]:
        def build():
            lab = self.messages().where(F.col("label").isNotNull())
            counts = lab.groupBy(held_out().alias("h"), "label").count().collect()
            train = {int(r["label"]): int(r["count"]) for r in counts if not r["h"]}
            test = {int(r["label"]): int(r["count"]) for r in counts if r["h"]}
            if train:
                best = max(sorted(train), key=lambda k: (train[k], -k))
            else:
                best = min(self.index.values()) if self.index else 0
            n = sum(test.values())
            acc = test.get(best, 0) / n if n else 0.0
            return best, n, acc
        return self._memo("majority", build)


def _report_with_accuracy(scored: DataFrame) -> DataFrame:
    return metrics.classification_report(scored).select(
        "row_name", "precision", "recall", "f1", "support", "accuracy")


def _model_rows(res: list[tuple[int, lin.LinearModel]], spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(int(b), list(m.weights), float(m.intercept), int(m.rows_seen)) for b, m in res],
        "batch_id bigint, weights array<double>, intercept double, rows_seen bigint")


# ==================================================================== jobs


def hash_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed, signed, unit-length vectors with 100 buckets for every message."""
    return feat.hash_features(archive_messages(spark, base_dir, "message"), D)


def hash_features_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed unit-length vectors with 100,000 buckets, the width used for class scoring."""
    return feat.hash_features(archive_messages(spark, base_dir, "message"), 100_000)


def hash_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed hashed token counts with 100 buckets, before normalization."""
    return feat.hash_counts(archive_messages(spark, base_dir, "message"), D)


def l2_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each count vector scaled to unit length, with its norm."""
    counts = feat.hash_counts(archive_messages(spark, base_dir, "message"), D)
    return feat.normalized(counts, with_norm=True).select("msg_id", "norm", "features")


def hash_features_stoplist(spark: SparkSession, base_dir: str) -> DataFrame:
    """5,000-bucket unit vectors after the fixed clustering stop list."""
    return feat.hash_features(archive_messages(spark, base_dir, "message"), 5_000, stop_list=CLUSTER_STOP_LIST)


def feature_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per message and non-zero bucket of the 100-bucket vectors."""
    return feat.feature_cells(hash_features(spark, base_dir))


def featurize_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled messages as training examples: label and 100-bucket vector.

    The feature settings and label index are saved next to the output.
    """
    a = Archive(spark, base_dir)
    out_dir = scratch_dir(spark, "examples")
    ex = a.vectors().where(F.col("label").isNotNull()).select("msg_id", "label", "features")
    ex.write.mode("overwrite").parquet(f"{out_dir}/examples")
    spark.createDataFrame([(json.dumps(a.config({}), sort_keys=True),)], "settings string") \
        .coalesce(1).write.mode("overwrite").json(f"{out_dir}/settings")
    return spark.read.parquet(f"{out_dir}/examples")


def project_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text and label of each labelled message."""
    a = Archive(spark, base_dir)
    return a.messages().where(F.col("label").isNotNull()).select("msg_id", "message", "label")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 70/30 split that depends only on the seed and the message id."""
    a = Archive(spark, base_dir)
    u = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(SPLIT_SEED)), F.col("msg_id").cast("string"))), 1, 13),
               16, 10).cast("double") / F.lit(float(16 ** 13))
    return a.messages().where(F.col("label").isNotNull()).select(
        "msg_id", "label", (u < TRAIN_SHARE).alias("is_train"))


def index_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's raw category and its fixed label (null when unmatched)."""
    a = Archive(spark, base_dir)
    return a.messages().select("msg_id", "category", "label")


def index_labels_by_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories ranked by message count, most frequent first."""
    return frequency_index(archive_messages(spark, base_dir, "category")).select("category", "n", "label")


def distinct_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels present in each training batch, with counts."""
    a = Archive(spark, base_dir)
    m = a.messages().where(~held_out() & F.col("label").isNotNull())
    return m.groupBy(batch_of().alias("batch_id"), "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def gaussian_nb_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class moments of Gaussian naive Bayes over all training examples."""
    return nb.fit(Archive(spark, base_dir).examples(), D)


def gaussian_nb_state_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes state after each batch, each a stored version merged from the previous one."""
    a = Archive(spark, base_dir)
    return a.train_nb().read_versions("gaussian_nb").select(
        F.col("version").cast("bigint").alias("batch_id"), "label", "idx", "n", "mean", "m2")


def sgd_svm_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear SVM, one sequential SGD pass per batch."""
    a = Archive(spark, base_dir)
    return _model_rows(a.linear_fit("sgd", False), spark)


def sgd_svm_fit_sharded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear SVM, four SGD shards per batch averaged by row count."""
    a = Archive(spark, base_dir)
    return _model_rows(a.linear_fit("sgd", True), spark)


def passive_aggressive_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """PA-I classifier, one sequential pass per batch."""
    a = Archive(spark, base_dir)
    return _model_rows(a.linear_fit("pa", False), spark)


def passive_aggressive_fit_sharded(spark: SparkSession, base_dir: str) -> DataFrame:
    """PA-I, four shards per batch averaged by row count."""
    a = Archive(spark, base_dir)
    return _model_rows(a.linear_fit("pa", True), spark)


def kmeans_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two k-means++ seeds from the first training batch."""
    a = Archive(spark, base_dir)
    s = a.kmeans_seeds()
    return spark.createDataFrame([(c, s.seed_ids[c], s.centers[c]) for c in range(KMEANS_K)],
                                 "cluster int, seed_msg_id bigint, center array<double>")


def minibatch_kmeans_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mini-batch k-means (k = 2) over the training batches."""
    a = Archive(spark, base_dir)
    s = a.kmeans_final()
    return spark.createDataFrame([(c, s.seed_ids[c], s.counts[c], s.centers[c]) for c in range(KMEANS_K)],
                                 "cluster int, seed_msg_id bigint, n bigint, center array<double>")


def pca_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training messages on the two leading principal components."""
    a = Archive(spark, base_dir)
    return pca.project(a.points(), a.d, 2).select("msg_id", "pc1", "pc2")


def cluster_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projection of training messages with their final k-means cluster, for a scatter plot.

    Cluster and projection are both read off a message's own vector, in one pass without a join.
    """
    a = Archive(spark, base_dir)
    assigned = a.kmeans_final().assign(a.points())
    return pca.project(assigned, a.d, 2, key_cols=("msg_id", "cluster")).select("msg_id", "pc1", "pc2", "cluster")


def gaussian_nb_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes class of every held-out message."""
    return Archive(spark, base_dir).nb_predictions().select("msg_id", "prediction")


def linear_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margins and classes of held-out messages under the PA-I and SGD models."""
    a = Archive(spark, base_dir)
    h = a.heldout()
    parts = []
    for kind in ("pa", "sgd"):
        m = a.linear_model(kind, False)
        parts.append(m.predict(h).select("msg_id", F.lit(kind).alias("kind"), "margin", "prediction"))
    return parts[0].unionByName(parts[1])


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest final k-means centre of every held-out message."""
    a = Archive(spark, base_dir)
    return a.kmeans_final().assign(a.heldout()).select("msg_id", "cluster", "sq_dist")


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes accuracy per held-out batch and overall (batch_id null)."""
    p = Archive(spark, base_dir).nb_predictions().where(F.col("label").isNotNull())
    agg = p.rollup("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum((F.col("label") == F.col("prediction")).cast("bigint")).cast("bigint").alias("n_correct"))
    return agg.select("batch_id", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of naive Bayes on held-out messages."""
    p = Archive(spark, base_dir).nb_predictions()
    return metrics.classification_report(p).select("row_name", "precision", "recall", "f1", "support")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes predictions against true labels."""
    return metrics.confusion(Archive(spark, base_dir).nb_predictions())


def cluster_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means cluster ids scored against labels, raw and best-aligned."""
    a = Archive(spark, base_dir)
    return metrics.agreement(a.kmeans_final().assign(a.heldout()))


def majority_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of always predicting the most frequent training label."""
    best, n, acc = Archive(spark, base_dir).majority()
    return spark.createDataFrame([(best, n, float(acc))], "majority_label int, n bigint, accuracy double")


def holdout_eval_gaussian_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out report of naive Bayes trained over the four batches (model saved and reloaded)."""
    return _report_with_accuracy(Archive(spark, base_dir).nb_predictions())


def holdout_eval_passive_aggressive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out report of four-shard PA-I."""
    a = Archive(spark, base_dir)
    return _report_with_accuracy(a.linear_model("pa", True).predict(a.heldout()))


def holdout_eval_sgd_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out report of the four-shard SGD linear SVM."""
    a = Archive(spark, base_dir)
    return _report_with_accuracy(a.linear_model("sgd", True).predict(a.heldout()))


def holdout_eval_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mini-batch k-means clusters scored against held-out labels."""
    return cluster_agreement(spark, base_dir)


def compare_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of every classifier kind trained on the same batches."""
    a = Archive(spark, base_dir)
    h = a.heldout().where(F.col("label").isNotNull())
    verdicts = {"gaussian_nb": F.col("prediction")}
    for kind in ("pa", "sgd"):
        for name, sharded in ((kind, False), (f"{kind}_sharded", True)):
            verdicts[name] = (a.linear_model(kind, sharded).margin(F.col("features")) > 0).cast("int")
    # one pass over the held-out mail for all classifiers
    scored = a.nb_model().predict(h).select("label", F.inline(F.array(
        *[F.struct(F.lit(name).alias("kind"), verdict.alias("prediction")) for name, verdict in verdicts.items()])))
    acc = scored.groupBy("kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    best, n, macc = a.majority()
    maj = spark.createDataFrame([("majority", n, float(macc))], "kind string, n bigint, accuracy double")
    return acc.unionByName(maj)


def learning_curve_gaussian_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out naive Bayes accuracy after each training batch (epsilon from the rows seen so far).

    One pass over the held-out rows scores every batch's model side by side.
    """
    a = Archive(spark, base_dir)
    scored = a.heldout().where(F.col("label").isNotNull())
    store = a.train_nb()
    steps = [(m["batch_id"], m["rows_seen"]) for m in store.versions("gaussian_nb")]
    models = nb.with_variance(store.read_versions("gaussian_nb"), ["version"]).collect() if steps else []
    for b, _ in steps:
        model = nb.GaussianNBModel.from_rows([r for r in models if r["version"] == b], a.d)
        scored = model.predict(scored).withColumnRenamed("prediction", f"p{b}")
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n")]
    aggs += [F.sum((F.col("label") == F.col(f"p{b}")).cast("bigint")).alias(f"c{b}") for b, _ in steps]
    row = scored.agg(*aggs).first()
    n = int(row["n"])
    rows = [(b, s_, n, (int(row[f"c{b}"] or 0) / n) if n else 0.0) for b, s_ in steps]
    return spark.createDataFrame(rows, "batch_id bigint, rows_seen bigint, n bigint, accuracy double")


def model_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train every model kind over batches 0..3, saving a version after each; return the metadata."""
    a = Archive(spark, base_dir)
    a.train_nb()
    a.linear_fit("pa", False)
    a.linear_fit("sgd", False)
    a.kmeans_fit()
    meta = None
    for kind in ("gaussian_nb", "pa", "sgd", "kmeans"):
        m = a.store.metadata(kind)
        meta = m if meta is None else meta.unionByName(m)
    return meta.select("kind", "batch_id", "batches_seen", "rows_seen", "config")


def model_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load PA-I versions by batch count (1..4) and the newest complete one (requested null)."""
    a = Archive(spark, base_dir)
    a.linear_fit("pa", False)
    rows = []
    for req in (1, 2, 3, 4, None):
        meta = a.store.latest("pa", batches_seen=req)
        if meta is None:
            continue
        st = a.store.read_state("pa", meta["batch_id"]).first()
        rows.append((req, int(meta["batches_seen"]), list(st["weights"]), float(st["intercept"])))
    return spark.createDataFrame(rows, "requested bigint, batches_seen bigint, weights array<double>, intercept double")


# ------------------------------------------------------------ text jobs


def remove_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages without exact English stop words, word order kept."""
    words = stop_words(spark, base_dir, "english")
    m = archive_messages(spark, base_dir, "message")
    return m.select("msg_id", strip_stop_words(F.col("message"), words).alias("text"))


def regex_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased messages split on runs of non-ASCII-word characters."""
    m = archive_messages(spark, base_dir, "message")
    return m.select("msg_id", ascii_tokens(F.col("message")).alias("tokens"))


def word_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case Unicode word tokens of two or more characters."""
    m = archive_messages(spark, base_dir, "message")
    return m.select("msg_id", word_tokens(F.col("message")).alias("tokens"))


def whitespace_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subject and message lower-cased and split at every single white-space character."""
    m = archive_messages(spark, base_dir, "subject", "message")
    return m.select("msg_id", whitespace_tokens(F.col("subject")).alias("subject_tokens"),
                    whitespace_tokens(F.col("message")).alias("message_tokens"))


def filter_stop_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace-tokenized subjects without English stop words, ignoring case."""
    words = stop_words(spark, base_dir, "english")
    m = archive_messages(spark, base_dir, "subject")
    return m.select("msg_id", drop_words(whitespace_tokens(F.col("subject")), words, ignore_case=True).alias("tokens"))


def empty_vector_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose 100-bucket vector is empty, with their token count."""
    m = archive_messages(spark, base_dir, "message")
    v = feat.hash_counts(m.select("msg_id", "message"), D).where(F.size("features") == 0)
    n = m.select("msg_id", F.size(word_tokens(F.col("message"))).cast("int").alias("n_tokens"))
    return v.join(n, "msg_id").select("msg_id", "n_tokens")


def token_frequencies_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 tokens per class by the number of labelled messages containing them."""
    a = Archive(spark, base_dir)
    lab = a.messages().where(F.col("label").isNotNull()).select("msg_id", "label", "message")
    stats = feat.term_stats(lab, word_tokens(F.col("message")), ["label"]).withColumnRenamed("term", "token")
    top = ranking.top_k(stats, ["label"], [F.col("doc_freq").desc(), F.col("token").asc()], 20, "token")
    return top.select("label", "rank", "token", "doc_freq", "term_freq")


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct word tokens per label and over all messages (label null)."""
    a = Archive(spark, base_dir)
    m = a.messages().select("label", F.explode_outer(word_tokens(F.col("message"))).alias("token"))
    return sketches.distinct_per_group(m, "label", "token")


def approx_top_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens found in more than 1% of all messages."""
    m = archive_messages(spark, base_dir, "message")
    return sketches.frequent_tokens(m, "msg_id", word_tokens(F.col("message")), 0.01)


def fit_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms in at least two messages, ranked by total count (ties by term), capped at 262,144."""
    m = archive_messages(spark, base_dir, "message")
    return vocabulary(m, [], VOCAB_CAP)


def vocabulary(messages: DataFrame, group_cols: list[str], cap: int | None) -> DataFrame:
    """Terms in at least two messages of their group, with 0-based ``idx`` by term_freq desc, term asc."""
    stats = feat.term_stats(messages, ascii_tokens(F.col("message")), group_cols).where(F.col("doc_freq") >= 2)
    ranked = ranking.dense_rank_index(stats, group_cols, [F.col("term_freq").desc(), F.col("term").asc()], "idx")
    if cap is not None:
        ranked = ranked.where(F.col("idx") < cap)
    return ranked.select(*group_cols, "term", F.col("idx").cast("int").alias("idx"), "term_freq", "doc_freq")


def count_vectorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of each vocabulary term in each message."""
    m = archive_messages(spark, base_dir, "message")
    return m.select("msg_id", term_counts(ascii_tokens(F.col("message")), vocabulary_terms(m)).alias("features"))


def vocabulary_terms(m: DataFrame) -> pa.Array:
    """The terms of the vocabulary by ``idx``: at most ``VOCAB_CAP``, which go to every task as one constant."""
    return vocabulary(m, [], VOCAB_CAP).select("idx", "term").toArrow().sort_by("idx")["term"].combine_chunks()


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed vector followed by the vocabulary count vector (indices shifted by 100)."""
    m = archive_messages(spark, base_dir, "message")
    terms = vocabulary_terms(m)
    # counted first: a Python function after the normalization makes Spark merge its steps, with a norm for every cell
    counted = m.withColumn("counts", term_counts(ascii_tokens(F.col("message")), terms))
    both = feat.hash_features(counted, D, key_cols=("msg_id", "counts"))
    shifted = F.transform("counts", lambda c: F.struct((c["idx"] + D).cast("int").alias("idx"), c["val"].alias("val")))
    return both.select("msg_id", F.lit(D + len(terms)).cast("int").alias("size"), F.concat("features", shifted).alias("features"))


# ------------------------------------------------------------ scoring with a stored model


def score_archive(spark: SparkSession, base_dir: str, store: ModelStore) -> DataFrame:
    """Classify every archive message with the newest naive Bayes version in ``store``.

    Labelled or not, empty text included, with the text settings saved with the model. The predictions are written as a
    table, which the result reads back.
    """
    from mailsift.streaming.jobs import load_config, load_nb

    model = load_nb(store)
    m = archive_messages(spark, base_dir, "mailbox_id", "message")
    v = feat.features_by(load_config(store, "gaussian_nb")["features"], m, key_cols=("msg_id", "mailbox_id"))
    out = os.path.join(scratch_dir(spark, "archive-predictions"), "predictions")
    model.predict(v).select("msg_id", "mailbox_id", "prediction").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def spam_by_mailbox(predictions: DataFrame) -> DataFrame:
    """Per mailbox: messages, predicted spam and their share.

    A plain ``groupBy(mailbox_id)``: partial aggregation counts a catch-all
    mailbox holding a large share of all mail inside every task before the
    shuffle, so it costs no more than any other mailbox.
    """
    return predictions.groupBy("mailbox_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(F.col("prediction").cast("bigint")).cast("bigint").alias("n_spam"),
    ).withColumn("share", F.col("n_spam") / F.col("n"))


# ------------------------------------------------------------ data quality and trends


def category_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw category spelling with its normalized form, fixed label and message count.

    Shows which case, white-space and junk variants reach the label index and
    which are left unlabelled; a null category is one row with nulls.
    """
    a = Archive(spark, base_dir)
    m = a.messages().select("category", "label")
    return m.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.first("label").alias("label")
    ).select("category", normalize_category(F.col("category")).alias("normalized"), "label", "n")


def daily_spam_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC delivery day: messages, labelled messages, spam among them and its share.

    Messages without a delivery time form the row with a null day.
    """
    index = label_index(spark, base_dir)
    m = archive_messages(spark, base_dir, "received_at", "category").withColumn(
        "label", label_of(F.col("category"), index))
    # from the epoch, so that the session's time zone doesn't move the day
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day")
    agg = m.groupBy(day).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count("label").cast("bigint").alias("n_labelled"),
        F.sum((F.col("label") == F.lit(index.get("spam", 1))).cast("bigint")).cast("bigint").alias("n_spam"),
    )
    return agg.select("day", "n", "n_labelled", F.coalesce("n_spam", F.lit(0)).cast("bigint").alias("n_spam"),
                      F.when(F.col("n_labelled") > 0, F.coalesce("n_spam", F.lit(0)) / F.col("n_labelled"))
                      .alias("spam_share"))


def porter_stems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Porter stems of every message's word tokens, in order (repeats kept; empty list without tokens)."""
    from mailsift.operators.stemming import stem_tokens

    m = archive_messages(spark, base_dir, "message")
    return stem_tokens(m, "msg_id", word_tokens(F.col("message")), "porter")


def snowball_stems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snowball English stems of every message's word tokens, in order (repeats kept)."""
    from mailsift.operators.stemming import stem_tokens

    m = archive_messages(spark, base_dir, "message")
    return stem_tokens(m, "msg_id", word_tokens(F.col("message")), "snowball")
