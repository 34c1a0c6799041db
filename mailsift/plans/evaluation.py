"""How a mail filter would have done: cut-offs to choose from, and a replay of the archive by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import features as feat
from mailsift.operators import naive_bayes as nb
from mailsift.operators.labels import label_of
from mailsift.operators.roc import roc_curve
from mailsift.plans.archive import D, Archive
from mailsift.session import scratch_dir, written
from mailsift.sources.tables import archive_messages, label_index


def roc_curve_by_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each classifier, the spam caught at each whole percentage of wrongly flagged ham.

    Naive Bayes and the sharded linear classifiers learn from the training batches and are judged on
    held-out mail. Without both ham and spam to learn from there are no rows.
    """
    a = Archive(spark, base_dir)
    bayes = a.nb_model()
    if not {0, 1} <= set(bayes.labels):
        return spark.createDataFrame([], "kind string, ham_percent int, cutoff double, recall double, auc double")
    vec = F.col("features")
    margins = {"gaussian_nb": bayes.score(vec, bayes.labels.index(1)) - bayes.score(vec, bayes.labels.index(0)),
               "pa": a.linear_model("pa", True).margin(vec), "sgd": a.linear_model("sgd", True).margin(vec)}
    scores = a.heldout().where(F.col("label").isin(0, 1)).select("label", F.inline(F.array(
        *[F.struct(F.lit(kind).alias("kind"), margin.alias("score")) for kind, margin in margins.items()])))
    return roc_curve(scores, scratch_dir(spark, "scores"))


def test_then_train_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each UTC day's labelled mail, judged by a naive Bayes model of all earlier days, as a live filter would.

    The first day has no row, as nothing comes before it. Messages without a delivery time are left out.
    """
    index = label_index(spark, base_dir)
    mail = archive_messages(spark, base_dir, "message", "received_at", "category").select(
        "msg_id", "message", label_of(F.col("category"), index).alias("label"),
        F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day")).where(
        "label is not null and day is not null")
    vectors = written(feat.hash_features(mail, D, key_cols=("msg_id", "day", "label")), "vectors-by-day")
    sums = written(nb.class_sums(vectors, ["day"]), "sums-by-day")
    # one row per day, which Spark broadcasts as long as the written table is small
    models = written(nb.earlier_models(sums, "day", sorted(set(index.values())), D), "models-by-day")
    judged = vectors.join(models, "day").select(
        "day", "n_trained", "label", nb.predicted_by(F.col("model"), F.col("features")).alias("prediction"))
    return judged.groupBy("day", "n_trained").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("flagged_ham"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("missed_spam"))
