"""From raw documents to training sequences, in five stages.

Every stage takes ``(spark, docs, base_dir)`` and works on all documents that the one before
kept. Its result is written as Parquet and read again, so a lost executor costs no earlier
stage. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import lines, minhash, mixing, packing, quality, queries
from mailsift.llm.documents import chosen
from mailsift.session import written
from mailsift.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, does not reject."""
    net = quality.train(docs, read_table(spark, base_dir, "labels"), ~queries.held_out("id"))
    return quality.scored(docs, net, score_col="__score").where("__score >= 0.5").drop("__score")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those of which nothing remains go."""
    found = lines.without_repeated_lines(docs).where("n_repeated = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("n_repeated") > 0, F.char_length("text").cast("long"))
                                 .otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with a shingle similarity of 0.8 or more."""
    found = minhash.near_duplicates(docs, percent=80)
    return chosen(docs, written(found.where("not kept").select(F.col("doc_id").alias("id")).distinct(), "copies"), "left_anti")


def mixed_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document that has words, repeated where its domain, language or source is short of its target weight."""
    return mixing.repeated_documents(docs, queries.source_tree(docs), queries.words(), queries.TARGET_WEIGHTS)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed(docs, packing.default_vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_to_weights),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` of a corpus folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
