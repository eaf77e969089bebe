import datetime as dt

from hypothesis import given, settings, strategies as st

from keyflux.functions import decode_long, encode_long, fold_case, occurrence_line, split_fields, utc_date


def test_long_round_trip_extremes(spark):
    values = [0, 1, -1, 255, 256, 2**63 - 1, -2**63, 12, -12]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    rows = df.select("n", encode_long("n").alias("b")).select("n", "b", decode_long("b").alias("back")).collect()
    for r in rows:
        assert len(r.b) == 8
        assert bytes(r.b) == r.n.to_bytes(8, "big", signed=True)
        assert r.back == r.n


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-2**63, max_value=2**63 - 1), min_size=1, max_size=20))
def test_long_round_trip_any(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = [r[0] for r in df.select(decode_long(encode_long("n"))).collect()]
    assert got == values


def test_decode_rejects_other_widths(spark):
    df = spark.createDataFrame([(b"",), (b"\x00\x00\x00\x01",), (None,)], "b binary")
    assert [r[0] for r in df.select(decode_long("b")).collect()] == [None, None, None]


def test_split_fields_drops_trailing_delimiters(spark):
    cases = {"a:b:c": ["a", "b", "c"], "a:": ["a"], "a::": ["a"], ":": [""], "::": [""],
             ":b": ["", "b"], "a::c": ["a", "", "c"], " u : c": [" u ", " c"], "": [""]}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: list(r.f) for r in df.select("v", split_fields("v").alias("f")).collect()}
    assert got == cases


def test_fold_case_is_unicode_and_keeps_padding(spark):
    df = spark.createDataFrame([("AZURE",), (" Azure",), ("Türkis",), ("ROSÉ",), ("",), ("İ",)], "v string")
    got = [r[0] for r in df.select(fold_case("v")).collect()]
    assert got == ["azure", " azure", "türkis", "rosé", "", "i̇"]


def test_occurrence_line_is_plural_for_one(spark):
    df = spark.createDataFrame([("azure", 1), ("teal", -3)], "k string, n long")
    assert [r[0] for r in df.select(occurrence_line("k", "n")).collect()] == [
        "azure occurred 1 times.", "teal occurred -3 times."]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r[0] for r in df.select(utc_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2026, 3, 2), dt.date(1970, 1, 1)]
