"""Topics that the jobs write are read back with the library's own readers."""

import pytest
from pyspark.errors import PySparkException

from keyflux.__main__ import start_live
from keyflux.plans import colour_counts, count_topic, favourite_colours
from keyflux.sources import LOG_SCHEMA, append_records, land_log, read_count_topic, read_log, stream_log
from keyflux.sources.schemas import SchemaMismatch
from tests.helpers import bag, keyed_log


@pytest.mark.parametrize(("job", "table", "values", "want"), [
    (colour_counts.run_colour_counter, "colour_events", ["Red", "red", "Teal"], [("red", 2), ("teal", 1)]),
    (favourite_colours.run_favourite_colour_counter, "choice_events", ["u:red", "u:teal"], [("red", 0), ("teal", 1)])])
def test_replayed_topic(spark, scratch, job, table, values, want):
    keyed_log(spark, [(i, None, v) for i, v in enumerate(values)]).write.parquet(f"{scratch}/{table}.parquet")
    job(spark, scratch, f"{scratch}/out")
    once = read_count_topic(spark, f"{scratch}/out/counts_topic").count()
    job(spark, scratch, f"{scratch}/out")
    topic = read_count_topic(spark, f"{scratch}/out/counts_topic")
    assert topic.count() == once
    assert bag(count_topic.totals(topic)) == bag(want)


def test_live_topic(spark, scratch):
    for records in ([(1, None, "Red"), (2, None, "red")], [(3, None, "RED"), (4, None, "teal")]):
        keyed_log(spark, records).write.mode("append").parquet(f"{scratch}/in")
        for query in start_live(spark, "colour_counter", f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", {"availableNow": True}):
            query.awaitTermination()
    assert bag(count_topic.totals(read_count_topic(spark, f"{scratch}/out/counts_topic"))) == bag([("red", 3), ("teal", 1)])


def test_every_file_is_checked(spark, scratch):
    log = keyed_log(spark, [(1, "a", "b")])
    log.write.parquet(f"{scratch}/log")
    log.selectExpr("*", "1 AS extra").write.mode("append").parquet(f"{scratch}/log")
    with pytest.raises(SchemaMismatch, match="extra"):
        read_log(spark, f"{scratch}/log", LOG_SCHEMA)


def test_every_file_has_all_columns(spark, scratch):
    log = keyed_log(spark, [(1, "a", "b"), (2, None, None)])
    log.write.parquet(f"{scratch}/log")
    assert bag(land_log(spark, f"{scratch}/log")) == bag(log)
    for name in log.columns:
        log.write.parquet(f"{scratch}/{name}")
        log.drop(name).write.mode("append").parquet(f"{scratch}/{name}")
        with pytest.raises(PySparkException, match=f"lacks the column '{name}'"):
            read_log(spark, f"{scratch}/{name}").collect()
        with pytest.raises(PySparkException, match=f"lacks the column '{name}'"):
            follow = stream_log(spark, f"{scratch}/{name}").writeStream.format("noop").option("checkpointLocation", f"{scratch}/cp_{name}")
            follow.trigger(availableNow=True).start().awaitTermination()
    # a job that doesn't use the column goes on
    assert read_log(spark, f"{scratch}/key").select("value").count() == 4


def test_a_second_replay_adds_only_new_records(spark, scratch):
    append_records(keyed_log(spark, [(1, "a", "x"), (1, "b", "y"), (2, None, "z")]), f"{scratch}/log")
    append_records(keyed_log(spark, [(1, "a", "x"), (1, "c", "new"), (2, None, "z"), (3, None, "new")]), f"{scratch}/log")
    assert bag(read_log(spark, f"{scratch}/log").select("seq", "key", "value")) == bag(
        [(1, "a", "x"), (1, "b", "y"), (2, None, "z"), (1, "c", "new"), (3, None, "new")])
