"""The operators applied to whole tables of a corpus folder, each ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import (
    conversation_trie, lexical_search, licences, lines, main_text, minhash, mixing, neighbours, packing, passages, quality,
    sharding, simhash,
)
from mailsift.llm.documents import text_or_empty
from mailsift.sources.tables import read_table

#: Weights by level and value; all other values weigh 1.
TARGET_WEIGHTS = {"lang": {"en": 3.0}}


def words() -> Column:
    """The number of white-space separated words, the unit of the source budgets."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))


def source_tree(docs: DataFrame) -> dict[str, Column]:
    """Domains, then languages and sources; in a table without a ``domain`` column every source is a domain."""
    return {"domain": F.col("domain" if "domain" in docs.columns else "source"), "lang": F.col("lang"), "source": F.col("source")}


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies (similarity 0.85 or more), and the one to keep of each group."""
    return minhash.near_duplicates(read_table(spark, base_dir, "documents"), percent=85)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; a fixed third of the ids is never learned from."""
    docs = read_table(spark, base_dir, "documents")
    net = quality.train(docs, read_table(spark, base_dir, "labels"), ~held_out("id"))
    return quality.scored(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(column: str) -> Column:
    return F.crc32(F.col(column).cast("string")) % 3 == 1


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of each document repeat an earlier one, and a digest of what remains."""
    found = lines.without_repeated_lines(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_repeated", F.char_length("text").alias("n_kept_chars"),
                        F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A corpus as large as the given one, with as much from each domain and half of that English."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.mixed_documents(docs, source_tree(docs), words(), TARGET_WEIGHTS)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.packed(read_table(spark, base_dir, "documents"), packing.default_vocabulary())


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every twentieth vector."""
    return neighbours.nearest(read_table(spark, base_dir, "embeddings"), F.col("id") % 20 == 0)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how close each is to an edited version and to its neighbour."""
    return simhash.edited_fingerprints(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extracted(read_table(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that documents are or state in a line."""
    return licences.licensed(read_table(spark, base_dir, "documents"), licences.known_licences(spark))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of what remains."""
    found = passages.without_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How conversations share their first turns, once the head of each is taken from its hundred's first one.

    The head's length, up to five turns, depends on the conversation's id.
    """
    conv = F.col("conv_id")
    return conversation_trie.prefix_trie(read_table(spark, base_dir, "conversations"), base=conv - conv % 100,
                                         n_head=F.crc32(conv.cast("string")) % 6, longest_head=5)


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match the text of each benchmark item best."""
    return lexical_search.ranked(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards with equally many rows."""
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"), F.crc32(text_or_empty()).alias("text_crc32"))
    return sharding.sharded(rows, by=["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
