"""Decoding and validation of the raw JSON feeds.

A feed line is one JSON object whose values are message records; the keys are
discarded. A record binds by position: first value subject, second message,
third category. Parsing is ``from_json`` into ``map<string, map<string,string>>``,
which keeps document order and repeated keys at both levels, gives the JSON
text of numbers, booleans and nested values, and gives null for the whole line
when the line is not an object or a record is not an object. The parser itself
would stop at the end of the first value, so the line is parsed as the first of
two array elements. The second is named for the line's hash: the array has two
elements, the second by that name, only if the line is exactly one JSON value.

Every function here is a stateless DataFrame transformation, so the same code
decodes a static table and each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import WHITE

ENVELOPE_TYPE = "map<string,map<string,string>>"
REASONS = ("bad_json", "field_count", "null_field")
BLANK_PATTERN = rf"^[{WHITE}]*$"
# A well-formed line is one object: '{' ... '}' with only white space around it.
OBJECT_PATTERN = r"(?s)^\s*\{.*\}\s*$"


def first_arrivals(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: its earliest delivery (a replayed line counts once).

    ``groupBy(line_id)`` with a ``min`` of ``(arrived_at, batch_seq, value)``:
    partial aggregation collapses replays inside each task, so a line delivered
    many times still costs one shuffled row per task.
    """
    first = F.min(F.struct("arrived_at", "batch_seq", "value")).alias("f")
    return lines.groupBy("line_id").agg(first).select(
        "line_id", F.col("f.batch_seq").alias("batch_seq"), F.col("f.arrived_at").alias("arrived_at"),
        F.col("f.value").alias("value"),
    )


def is_blank(value: Column) -> Column:
    return value.isNull() | value.rlike(BLANK_PATTERN)


def parsed(lines: DataFrame) -> DataFrame:
    """Add ``env`` (the parsed envelope or null) and ``line_state``: 'blank', 'bad_json' or 'ok'."""
    name = F.xxhash64("value").cast("string")
    whole = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(',{"'), name, F.lit('":{}}]')), f"array<{ENVELOPE_TYPE}>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    is_one = (F.size("whole") == 2) & F.map_contains_key(F.get("whole", F.lit(1)), name)
    staged = lines.withColumn("whole", whole).withColumn("env", F.when(is_one, F.get("whole", F.lit(0)))).drop("whole")
    bad = (
        F.col("env").isNull()
        | ~F.col("value").rlike(OBJECT_PATTERN)
        | F.exists(F.map_values(F.col("env")), lambda r: r.isNull())
    )
    state = F.when(is_blank(F.col("value")), F.lit("blank")).when(bad, F.lit("bad_json")).otherwise(F.lit("ok"))
    return staged.withColumn("line_state", state)


def records(parsed_lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of each well-formed line: ``pos``, fields bound by position, ``n_fields``."""
    ok = parsed_lines.where(F.col("line_state") == "ok")
    exploded = ok.select(*keep, F.posexplode(F.map_values(F.col("env"))).alias("pos", "rec"))
    vals = F.map_values(F.col("rec"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.get(vals, 0).alias("subject"),
        F.get(vals, 1).alias("message"),
        F.get(vals, 2).alias("category"),
        F.size(F.col("rec")).cast("int").alias("n_fields"),
    )


def decode(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of the well-formed lines, in order; blank, malformed lines and ``{}`` give none."""
    keep = keep or ["line_id", "batch_seq"]
    return records(parsed(lines), keep)


def record_reason(n_fields: Column, subject: Column, message: Column, category: Column) -> Column:
    return (
        F.when(n_fields != 3, F.lit("field_count"))
        .when(subject.isNull() | message.isNull() | category.isNull(), F.lit("null_field"))
    )


def validate(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every line and record in exactly one row, with ``reason`` null for valid records.

    Output: ``(*keep, pos, subject, message, category, reason, raw)``; ``raw`` is
    the whole line for a reject and null for a valid record. A malformed line
    is one ``bad_json`` row with ``pos`` null. One pass: each line is parsed
    once and yields an array of output rows, which is exploded.
    """
    keep = ["line_id", "batch_seq"] if keep is None else keep
    p = parsed(lines)
    null_s = F.lit(None).cast("string")

    def out_row(pos, subject, message, category, reason):
        return F.struct(pos.cast("int").alias("pos"), subject.alias("subject"), message.alias("message"),
                        category.alias("category"), reason.alias("reason"))

    def rec_row(rec, i):
        vals = F.map_values(rec)
        subject, message, category = F.get(vals, 0), F.get(vals, 1), F.get(vals, 2)
        return out_row(i, subject, message, category, record_reason(F.size(rec), subject, message, category))

    recs = F.transform(F.map_values(F.col("env")), rec_row)
    bad = F.array(out_row(F.lit(None), null_s, null_s, null_s, F.lit("bad_json")))
    rows = (F.when(F.col("line_state") == "ok", recs)
            .when(F.col("line_state") == "bad_json", bad))
    out = p.select(*keep, "value", F.explode(rows).alias("r"))
    return out.select(
        *keep, "r.pos", "r.subject", "r.message", "r.category", "r.reason",
        F.when(F.col("r.reason").isNotNull(), F.col("value")).alias("raw"),
    )


def split_pieces(value: Column) -> Column:
    """Pieces of a payload split at '\\n', without empty or white-space-only pieces."""
    return F.filter(F.split(value, "\n", -1), lambda s: ~is_blank(s))
