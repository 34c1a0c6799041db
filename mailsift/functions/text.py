"""Text expressions: tokenizers, stop-word filters and category normalization.

All are built-in Spark expressions (regular expressions and higher-order
array functions), so they run inside the JVM. Patterns are passed as literal
columns to avoid SQL string escaping.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() and str.strip() treat as white space:
# ASCII white space, Unicode separators, vertical tab, \x1c-\x1f and NEL.
WHITE = r"\s\p{Z}\x0b\x1c-\x1f\x85"
WORD_PATTERN = rf"[^{WHITE}]+"
EDGE_WHITE_PATTERN = rf"^[{WHITE}]+|[{WHITE}]+$"

# Hashing tokenizer: maximal runs of two or more Unicode letters, digits or underscores.
UNICODE_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Regex tokenizer: runs of ASCII letters, digits and underscore (one character is enough).
ASCII_TOKEN_PATTERN = r"[A-Za-z0-9_]+"
# Whitespace tokenizer separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPLIT_CHARS = r"[ \t\n\x0B\f\r]"

# Stop list used with the 5,000-bucket clustering features.
CLUSTER_STOP_LIST = (
    "an the me my myself we our ours ourselves theirs themselves "
    "what which who whom this that these those"
).split()


def message_text(col: Column) -> Column:
    """A message body where null counts as empty text."""
    return F.coalesce(col, F.lit(""))


def normalize_category(col: Column) -> Column:
    """Trim white space (Unicode spaces too) and lower-case; null stays null."""
    return F.lower(F.regexp_replace(col, F.lit(EDGE_WHITE_PATTERN), F.lit("")))


def word_tokens(col: Column) -> Column:
    """Lower-case Unicode word tokens of two or more characters, in order."""
    return F.regexp_extract_all(F.lower(col), F.lit(UNICODE_TOKEN_PATTERN), 0)


def ascii_tokens(col: Column) -> Column:
    """Lower-case, then split on runs of anything but ASCII letters, digits and '_'."""
    return F.regexp_extract_all(F.lower(col), F.lit(ASCII_TOKEN_PATTERN), 0)


def whitespace_tokens(col: Column) -> Column:
    """Lower-case and split at every single white-space character.

    Empty tokens between adjacent separators and at the start are kept,
    trailing empty tokens are dropped, an empty string gives one empty token
    and null stays null.
    """
    low = F.lower(col)
    stripped = F.regexp_replace(low, F.lit(SPLIT_CHARS + "+$"), F.lit(""))
    return (
        F.when(low.isNull(), F.lit(None).cast("array<string>"))
        .when(low == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SPLIT_CHARS, -1))
    )


def words(col: Column) -> Column:
    """Maximal runs of non-white-space characters, as Python's str.split()."""
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)


def drop_words(tokens: Column, stop_words: Iterable[str], ignore_case: bool = False) -> Column:
    """Remove tokens found in ``stop_words``, keeping order and repeats."""
    stops = sorted(set(w.lower() for w in stop_words) if ignore_case else set(stop_words))
    if not stops:
        return tokens
    if ignore_case:
        return F.filter(tokens, lambda t: ~F.lower(t).isin(stops))
    return F.filter(tokens, lambda t: ~t.isin(stops))


def remove_stop_words(col: Column, stop_words: Iterable[str]) -> Column:
    """Drop exact (case-sensitive) stop words and join the rest with one space."""
    return F.array_join(drop_words(words(col), stop_words), " ")
