"""Document fingerprints by SimHash, in DataFrame operations only.

The terms of a text are its pairs of neighbouring words; a term weighs as much as it has
letters, up to 15, each time it occurs. Every bit of a term's 128-bit hash votes with that
weight for or against the same bit of the fingerprint, so texts that share most of their
terms get fingerprints that differ in few bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import text_or_empty
from mailsift.operators.ranking import dense_rank_index
from mailsift.session import written

BITS, MOST_WEIGHT = 128, 15
_PAIR = (1 << 32) | 1


def fingerprints(texts: DataFrame, *keys: str, along: tuple[str, ...] = ()) -> DataFrame:
    """``(keys..., high, low, along...)``: the fingerprint of ``text`` for each key, as two longs.

    Case and the kind of white space do not count. Rows with equal keys are one text. An
    empty text has the fingerprint of an empty word. ``along`` are columns of longs to keep.
    """
    words = F.split(F.lower("text"), r"\s+")

    def term(a: Column, b: Column) -> Column:
        return F.struct(F.xxhash64(a, b).alias("h0"), F.xxhash64(F.lit(1), b, a).alias("h1"),
                        F.least(F.lit(MOST_WEIGHT), F.length(a) + F.coalesce(F.length(b), F.lit(0)) + 1)
                        .cast("long").alias("w"))

    # the last word is paired with null
    terms = texts.select(*keys, *along, words.alias("words")).select(
        *keys, *along, F.inline(F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), term)))
    # one long counts the votes for two bits, 32 bits apart
    votes = [F.sum(F.shiftrightunsigned(f"h{half}", i).bitwiseAND(F.lit(_PAIR)) * F.col("w")).alias(f"v{half}_{i}")
             for half in range(2) for i in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("w").alias("all"), *votes, *[F.max(c).alias(c) for c in along])

    def bits(half: int) -> Column:
        def bit(i: int) -> Column:
            count = F.col(f"v{half}_{i % 32}")
            count = F.shiftrightunsigned(count, 32) if i >= 32 else count.bitwiseAND(F.lit(0xFFFFFFFF))
            return F.shiftleft((count * 2 > F.col("all")).cast("long"), i)
        return reduce(Column.bitwiseOR, map(bit, range(64)))

    return counted.select(*keys, bits(0).alias("high"), bits(1).alias("low"), *along)


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """In how many of the 128 bits two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """``(query_id, id, distance)`` for all fingerprints within ``radius`` bits of a query's.

    Both tables have ``(id, high, low)``. Of ``radius + 1`` blocks of bits at least one is equal
    in such a pair. Each block in turn leads a permuted table, which is joined on it. Equal
    fingerprints are searched once and joined to their ids at the end. ``radius`` is 1, 3 or 7.
    """
    if radius not in (1, 3, 7):
        raise ValueError("radius must be 1, 3 or 7")
    width = BITS // (radius + 1)

    def tables(df: DataFrame, prefix: str) -> DataFrame:
        blocks = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("high" if i * width < 64 else "low", i * width % 64)
                           .bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1)).alias("lead"))
                  for i in range(radius + 1)]
        return df.select("high", "low").distinct().select(
            F.col("high").alias(f"{prefix}_high"), F.col("low").alias(f"{prefix}_low"), F.inline(F.array(*blocks)))

    apart = distance(*map(F.col, ("q_high", "q_low", "p_high", "p_low")))
    near = tables(queries, "q").join(tables(prints, "p"), ["block", "lead"]).where(apart <= radius).select(
        "q_high", "q_low", "p_high", "p_low", apart.alias("distance")).distinct()
    return near.join(queries.toDF("query_id", "q_high", "q_low"), ["q_high", "q_low"]).join(
        prints.toDF("id", "p_high", "p_low"), ["p_high", "p_low"]).select("query_id", "id", "distance")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint of each text reacts to replacing its second half.

    The last ``floor(n_chars / 2)`` characters give way to as many, or all, from the start of the
    next document by descending id; the first follows the last. A null text counts as empty, rows
    without an id are left out, and of rows that repeat an id the smallest text counts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).where(
        "id is not null").groupBy("id").agg(F.min("text").alias("text"))
    sizes = docs.select("id", F.char_length("text").cast("long").alias("n_chars"))
    ranked = written(dense_rank_index(sizes, [], [F.col("id").desc()], "at"), "order")
    n = ranked.count()
    following = ranked.select(F.pmod(F.col("at") - 1, F.lit(max(n, 1))).alias("at"), F.col("id").alias("next_id"))
    order = written(ranked.join(following, "at").select("id", "next_id", "n_chars"), "next")
    half = F.floor(F.col("n_chars") / 2)
    heads = docs.withColumnRenamed("id", "next_id").join(order, "next_id").select(
        "id", "next_id", "n_chars", F.substring("text", F.lit(1), half.cast("int")).alias("head"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), "head")
    versions = docs.join(heads, "id").select("id", F.inline(F.array(
        F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), edited.alias("text")))))
    parts = [f"sha{i}" for i in range(4)]
    digest = versions.withColumn("sha", F.sha2("text", 256)).select(
        "id", "version", "text", *[F.conv(F.substring("sha", 16 * i + 1, 16), 16, -10).cast("long").alias(c)
                                   for i, c in enumerate(parts)])
    prints = written(fingerprints(digest, "id", "version", along=tuple(parts)), "fingerprints")

    def name(*longs: str) -> Column:
        return F.concat(*[F.lower(F.lpad(F.hex(c), 16, "0")) for c in longs])

    own = prints.where("version = 0").select("id", "high", "low")
    changed = prints.where("version = 1").select("id", F.col("high").alias("edited_high"), F.col("low").alias("edited_low"), *parts)
    after = own.toDF("next_id", "next_high", "next_low")
    return order.join(own, "id").join(changed, "id").join(after, "next_id").select(
        F.col("id").alias(id_col), "n_chars", name(*parts).alias("edited_sha256"), name("high", "low").alias("fingerprint"),
        name("edited_high", "edited_low").alias("edited_fingerprint"),
        (1 - distance(*map(F.col, ("high", "low", "edited_high", "edited_low"))) / BITS).alias("near_edited"),
        (1 - distance(*map(F.col, ("high", "low", "next_high", "next_low"))) / BITS).alias("near_next"))
