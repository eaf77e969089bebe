import datetime as dt

import pytest

from keyflux.operators import fold_values, keep_with_delimiter, key_by_value
from keyflux.sources import read_lines
from keyflux.sources.kafka import counts_to_kafka, from_kafka, strings_to_kafka
from keyflux.sources.logs import read_log
from tests.helpers import bag, log


def test_kafka_rows_decode_to_a_log(spark):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # made-up Kafka records for the test
    rows = [("Night Warden".encode(), "Teal".encode(), "t", 0, 7, ts), (None, "Türkis".encode(), "t", 0, 8, ts)]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = from_kafka(raw).collect()
    assert [(r.seq, r.key, r.value) for r in got] == [(7 << 16, "Night Warden", "Teal"), (8 << 16, None, "Türkis")]
    assert got[0].arrived == (got[0].ts, 0, 7)
    assert bytes(from_kafka(raw, binary=True).first().value) == b"Teal"
    several = raw.selectExpr("key", "value", "explode(array(0, 1, 2)) AS partition", "offset", "timestamp")
    assert from_kafka(several).select("seq").distinct().count() == 6


def test_counts_and_strings_encode_for_kafka(spark):
    df = spark.createDataFrame([("azure", 258)], "key string, n long")
    r = counts_to_kafka(df).first()
    assert bytes(r.key) == b"azure" and bytes(r.value) == (258).to_bytes(8, "big")
    s = strings_to_kafka(spark.createDataFrame([("k", "é")], "key string, value string")).first()
    assert bytes(s.value) == "é".encode()


def test_record_operators(spark):
    df = log(spark, ["Blue", "a:b", " RED"])
    assert bag(key_by_value(fold_values(df)).select("key", "value")) == bag(
        [("blue", "blue"), ("a:b", "a:b"), (" red", " red")])
    assert [r.value for r in keep_with_delimiter(df).collect()] == ["a:b"]


def test_text_lines_keep_carriage_returns(spark, scratch):
    path = f"{scratch}/roster.txt"
    # made-up roster lines for the test
    with open(path, "wb") as fh:
        fh.write("﻿a:Ann\r\nb:Bo\n\nc\n".encode())
    # the reader drops the byte-order mark that starts the file
    assert [r.line for r in read_lines(spark, path).collect()] == ["a:Ann\r", "b:Bo", "", "c"]


def test_reading_a_log_does_not_shuffle_it(spark, data_root):
    rows = read_log(spark, f"{data_root}/sf0.001/colour_events.parquet").select("seq")
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_positions_must_be_kept_to_drop_copies(spark):
    from keyflux.operators import drop_copies
    with pytest.raises(ValueError):
        drop_copies(log(spark, ["a"]).select("value"))
