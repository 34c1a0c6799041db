from pyspark.sql import functions as F

from mailsift.functions.text import (
    ascii_tokens, drop_words, normalize_category, remove_stop_words, whitespace_tokens, word_tokens,
)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("x")).first()["x"]


def test_tokenizers(spark):
    assert one(spark, ascii_tokens, "Café naïve a_b I") == ["caf", "na", "ve", "a_b", "i"]
    assert one(spark, word_tokens, "Café naïve a_b I") == ["café", "naïve", "a_b"]
    assert one(spark, word_tokens, "") == []
    assert one(spark, word_tokens, "Привет мир ΕΛΛΑΔΑ 東京 😀x") == ["привет", "мир", "ελλαδα", "東京"]


def test_whitespace_tokens_keep_inner_and_leading_empties(spark):
    assert one(spark, whitespace_tokens, "A  b") == ["a", "", "b"]
    assert one(spark, whitespace_tokens, " a b  ") == ["", "a", "b"]
    assert one(spark, whitespace_tokens, "") == [""]
    assert one(spark, whitespace_tokens, "  \t") == []
    assert one(spark, whitespace_tokens, "a b") == ["a b"]
    assert one(spark, whitespace_tokens, None) is None


def test_remove_stop_words_is_exact(spark):
    got = one(spark, lambda c: remove_stop_words(c, ["the", "is"]), "The cash is the cash, the,")
    assert got == "The cash cash, the,"
    assert one(spark, lambda c: remove_stop_words(c, ["the"]), "  the the\tthe ") == ""


def test_drop_words_ignoring_case_keeps_empty_tokens(spark):
    got = one(spark, lambda c: drop_words(whitespace_tokens(c), ["The", "a"], ignore_case=True), "THE  cat A")
    assert got == ["", "cat"]


def test_normalize_category(spark):
    vals = [" Spam\t", "HAM\r\n", " ham", "spam/ham", None, "  "]
    got = [one(spark, normalize_category, v) for v in vals]
    assert got == ["spam", "ham", "ham", "spam/ham", None, ""]
