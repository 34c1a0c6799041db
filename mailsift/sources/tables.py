"""Readers for the mail tables, with the column pruning each job needs.

``mail_archive`` is a labelled export of delivered mail in which a re-export
repeats whole rows under the same ``msg_id``; :func:`archive_messages` keeps
one row per id. The deduplication is a ``groupBy(msg_id)`` with partial
aggregation, so even an id repeated a billion times costs one row per map
task in the shuffle. Its output is hash-partitioned by ``msg_id``, which later
per-message aggregations reuse without another shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import message_text, normalize_category

FEED_SCHEMA = "line_id bigint, batch_seq bigint, arrived_at timestamp, sent_at timestamp, value string"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def table_glob(base_dir: str, name: str) -> str:
    """A path pattern that matches exactly one table's file or folder.

    A file stream source needs a folder or a pattern; this lets a table stored
    as a single file be read as a stream.
    """
    return os.path.join(base_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def archive_messages(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """One row per ``msg_id`` of ``mail_archive`` with the requested columns.

    ``message`` is returned with null replaced by the empty string.
    """
    wanted = [c for c in cols if c != "msg_id"]
    raw = read_table(spark, base_dir, "mail_archive").select("msg_id", *wanted)
    out = raw.groupBy("msg_id").agg(*[F.first(c).alias(c) for c in wanted])
    if "message" in wanted:
        out = out.withColumn("message", message_text(F.col("message")))
    return out


def label_index(spark: SparkSession, base_dir: str) -> dict[str, int]:
    """The fixed category-to-label index of ``label_map``, normalized."""
    rows = (
        read_table(spark, base_dir, "label_map")
        .select(normalize_category(F.col("category")).alias("category"), "label")
        .collect()
    )
    return {r["category"]: int(r["label"]) for r in rows}


def stop_words(spark: SparkSession, base_dir: str, list_name: str = "english") -> list[str]:
    """The words of one stop list from the ``stop_words`` table."""
    rows = (
        read_table(spark, base_dir, "stop_words")
        .where(F.col("list_name") == list_name)
        .select("word")
        .distinct()
        .collect()
    )
    return sorted(r["word"] for r in rows if r["word"] is not None)


def feed_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw feed table (``train_feed`` or ``score_feed``) with its fixed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(base_dir, name))
