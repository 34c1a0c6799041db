"""Removal of lines that repeat across a corpus, allowing a few edits, in DataFrame operations only.

Two lines within ``edits`` edits of each other share at least one of ``edits + 1``
segments: if one line is cut into that many parts, an edit can spoil only one part each,
and an untouched part starts near its old place in the other line. So every line is
indexed by its segments and probes the segments of lines as long as itself or a little
shorter, at the few starts that can matter. Candidates are verified by a banded edit
distance. All keys are hashes; only lines that have a candidate are moved as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.documents import text_or_empty, with_ids
from mailsift.operators.components import connected_components
from mailsift.session import written

EDITS = 2
#: In shorter lines, a few edits make another line ("Page 12", "Page 34"), so that only equal ones repeat.
MIN_LENGTH = 20


def without_repeated_lines(docs: DataFrame, edits: int = EDITS, min_length: int = MIN_LENGTH,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines that repeat an earlier line, followed by ``n_repeated``, their number.

    Lines connected by at most ``edits`` edits (Levenshtein) form a class, of which the first
    by document id and place stays. Lines end at ``\\n``. Those under ``min_length`` characters (20 unless
    another length is given) repeat only lines equal to them, and blank lines stay. A null text stays null. Rows that
    repeat an id lose the same lines; rows without an id lose none. A column that is called ``n_repeated`` already is replaced.
    """
    lines = docs.select(F.col(id_col).cast("long").alias("doc"), F.posexplode(F.split(text_or_empty(text_col), "\n"))
                        .alias("place", "line")).where(F.col("line").rlike(r"\S") & F.col("doc").isNotNull()) \
        .withColumn("id", F.xxhash64("line"))
    places = written(lines.select("doc", "place", "id").distinct(), "lines")
    classes = connected_components(_links(lines.where(F.char_length("line") >= min_length).select("id", "line"), edits))
    placed = places.join(classes, "id", "left").select(
        "doc", "place", F.coalesce("component_id", "id").alias("class"))
    first = placed.groupBy("class").agg(F.min(F.struct("doc", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = written(
        placed.join(first.where("n > 1"), "class").where(F.struct("doc", "place") != F.col("first"))
        .groupBy(F.col("doc").alias("id")).agg(F.array_sort(F.collect_list("place")).alias("drop")), "repeated-lines")

    columns = [c for c in docs.columns if c != "n_repeated"]
    joined = with_ids(docs.select(F.struct(*columns).alias("row"), F.col(id_col).cast("long").alias("id")),
                      repeated, "left", F.size("drop"))
    text = F.when(F.col("drop").isNull(), F.col("row")[text_col]).otherwise(_without(F.col("row")[text_col], F.col("drop")))
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns],
                         F.coalesce(F.size("drop"), F.lit(0)).alias("n_repeated"))


def _without(text: Column, drop: Column) -> Column:
    """The text without the lines at the sorted places ``drop``, joined from the runs between them."""
    def runs(lines: Column) -> Column:
        return F.flatten(F.zip_with(
            F.concat(F.array(F.lit(-1)), drop), F.concat(drop, F.array(F.size(lines))),
            lambda before, after: F.slice(lines, before + 2, after - before - 1)))

    # the one-element array makes the split lines a variable, so that they are split once
    return F.array_join(F.transform(F.array(F.split(text, "\n")), runs)[0], "\n")


def _probes(edits: int) -> Column:
    """Every (key, own) of a line: the segments it is found by (own) and those it looks for."""
    parts, length = edits + 1, F.char_length("line")
    keys = []
    for shorter in range(edits + 1):
        of = length - shorter
        size, longer = F.floor(of / parts), of % parts
        for i in range(parts):
            start = i * size + F.greatest(F.lit(0), i - parts + longer)
            width = size + F.when(longer >= parts - i, 1).otherwise(0)
            # the edits before the segment move it by up to i, those behind it by up to edits - i
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                part = F.substring("line", (start + shift + 1).cast("int"), width.cast("int"))
                keys.append(F.struct(F.xxhash64(F.lit(i), of, part).alias("key"),
                                     F.lit(shorter == 0 and shift == 0).alias("own")))
    return F.array(*keys)


def _links(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs ``(a, b)`` of different lines, by id, within ``edits`` edits."""
    probes = written(lines.select("id", F.inline(_probes(edits))), "line-keys")
    shared = written(probes.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max("own").alias("own"))
                     .where("own and low <> high").select(F.col("key").alias("id")), "segments")
    found = written(with_ids(probes.select(F.col("key").alias("id"), F.col("id").alias("line"), "own"), shared)
                    .groupBy("id", "line").agg(F.max("own").alias("own")), "probes")
    wanted = written(found.select(F.col("line").alias("id")).distinct(), "line-ids")
    text = with_ids(lines, wanted).groupBy(F.col("id").alias("line")).agg(F.min("line").alias("text"))
    found = written(found.join(text, "line"), "line-texts")

    def near(a: str, b: str) -> Column:
        return F.levenshtein(a, b, edits) >= 0

    # a large group hangs together by the first line of its bucket; then only lines outside it are compared
    centres = found.where("own").groupBy("id").agg(F.min("line").alias("a"), F.min_by("text", "line").alias("text_a"))
    links = written(found.join(centres, "id").where((F.col("line") != F.col("a")) & near("text", "text_a")).select(
        "a", F.col("line").alias("b")).distinct(), "line-links")
    parts = found.join(connected_components(links).select(F.col("id").alias("line"), F.col("component_id").alias("part")),
                       "line", "left").withColumn("part", F.coalesce("part", "line"))
    main = parts.groupBy("id", "part").count().groupBy("id").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    outside = parts.join(main, "id").where("part <> main").select(
        "id", F.col("line").alias("a"), F.col("own").alias("own_a"), F.col("text").alias("text_a"), F.col("part").alias("part_a"))
    return links.union(outside.join(parts, "id").where(
        (F.col("part") != F.col("part_a")) & (F.col("own") | F.col("own_a")) & near("text", "text_a")).select(
        "a", F.col("line").alias("b")).distinct())
