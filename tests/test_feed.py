from mailsift.sources import feed

# Made-up feed lines for the test, covering well-formed, malformed and partial envelopes.
LINES = [
    '{"0":{"subject":"Prize","message":"Free cash, FREE now! a","spam/ham":"spam"},'
    '"1":{"subject":"Today","message":"lunch meeting","spam/ham":"ham"}}',
    '{"0":{"z":"s","a":"m","k":"ham"}}',
    '{"0":{"a":"s","b":7,"c":"ham"}}',
    "{}",
    "",
    "   ",
    "oops",
    "[1]",
    '{"0":{"a":"s","b":"m","c":"ham"},"1":5}',
    '{"0":{"a":"s","b":null,"c":"ham"}}',
    '{"0":{"a":"s","b":"m"}}',
    '{"0":{"a":"s","b":"m","c":"x"},"0":{"a":"t","b":"n","c":"y"}}',
    '  {"0":{"a":"s","b":"m","c":"x"}}\r',
    '{"0":{"a":"s","b":"m","c":"x"}',
]


def lines_df(spark):
    rows = [(i, 0, None, None, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, batch_seq long, arrived_at timestamp, sent_at timestamp, value string")


def test_decode_binds_by_position(spark):
    got = {(r["line_id"], r["pos"]): (r["subject"], r["message"], r["category"], r["n_fields"])
           for r in feed.decode(lines_df(spark)).collect()}
    assert got[(0, 0)] == ("Prize", "Free cash, FREE now! a", "spam", 3)
    assert got[(0, 1)] == ("Today", "lunch meeting", "ham", 3)
    assert got[(1, 0)] == ("s", "m", "ham", 3)
    assert got[(2, 0)] == ("s", "7", "ham", 3)
    assert got[(11, 0)][2] == "x" and got[(11, 1)][2] == "y"
    assert (12, 0) in got
    assert not any(k[0] in (3, 4, 5, 6, 7, 8, 13) for k in got)


def test_validate_reasons(spark):
    got = {(r["line_id"], r["pos"]): (r["reason"], r["raw"]) for r in feed.validate(lines_df(spark)).collect()}
    assert got[(0, 0)] == (None, None)
    for line in (6, 7, 8, 13):
        assert got[(line, None)] == ("bad_json", LINES[line])
    assert got[(9, 0)][0] == "null_field"
    assert got[(10, 0)][0] == "field_count"
    assert not any(k[0] in (3, 4, 5) for k in got)
    assert len(got) == 13


def test_first_arrivals_keep_earliest_copy(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 30, 9, 0, 0)
    rows = [(1, 3, t0 + dt.timedelta(seconds=20), None, "b"), (1, 0, t0, None, "b"), (2, 1, t0, None, "c")]
    df = spark.createDataFrame(rows, "line_id long, batch_seq long, arrived_at timestamp, sent_at timestamp, value string")
    got = {r["line_id"]: r["batch_seq"] for r in feed.first_arrivals(df).collect()}
    assert got == {1: 0, 2: 1}
