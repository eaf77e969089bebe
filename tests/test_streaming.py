"""Live jobs driven round by round over files the tests write.  Each round
lands one file and runs the query to the end of its input on the same
checkpoint; the round's output is what its batches published."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyflux.functions import decode_long, preference_sentence
from keyflux.plans import hero_printer
from keyflux.sources import LOG_SCHEMA, TOPIC_SCHEMA, append_log, read_log, stream_log
from keyflux.sources.kafka import in_arrival_order
from keyflux.streaming import (
    BatchFolders, LiveTable, latest_updates, read_batches, read_live_table, start_colour_counter, start_favourite_counter, start_hero_table,
    start_latest_choice, start_printer,
)
from keyflux.streaming.favourites import CountMembers
from keyflux.streaming.live_table import _versions
from keyflux.streaming.printer import named_events
from tests.helpers import T0, bag, keyed_log, log, plan_text


class Rounds:
    def __init__(self, spark, folder, start):
        self.spark, self.folder, self.start, self.seen = spark, folder, start, -1

    def feed(self, df):
        df.write.mode("append").parquet(f"{self.folder}/in")
        for q in self.start(stream_log(self.spark, f"{self.folder}/in", LOG_SCHEMA)):
            q.awaitTermination()

    def published(self, path, decode=True):
        df = read_batches(self.spark, f"{self.folder}/{path}").filter(F.col("batch_id") > self.seen)
        self.seen = max(self.seen, read_batches(self.spark, f"{self.folder}/{path}").agg(F.max("batch_id")).first()[0])
        if decode:
            df = df.select("key", decode_long("value").alias("n"))
        return df.drop("batch_id")


def _counter(spark, scratch):
    def start(s):
        return list(start_colour_counter(s, f"{scratch}/topic", f"{scratch}/q", f"{scratch}/cp"))
    return Rounds(spark, scratch, start)


def test_live_occurrence_counter_rounds(spark, scratch):
    r = _counter(spark, scratch)
    r.feed(log(spark, ["Blue", "Green"], start=1, key="key"))
    assert bag(r.published("topic")) == bag([("blue", 1), ("green", 1)])
    r.feed(log(spark, ["Blue", "Red"], start=3, key="key"))
    assert bag(r.published("topic")) == bag([("blue", 2), ("red", 1)])
    # a copy of an earlier record, delivered again in a later batch, counts once
    r.feed(log(spark, ["Blue", None], start=3, key="key").filter("seq = 3").unionByName(
        log(spark, [None], start=9)))
    assert r.published("topic").count() == 0
    assert [row.seq for row in read_batches(spark, f"{scratch}/q").collect()] == [9]


def test_live_member_counter_rounds_and_zeros(spark, scratch):
    def start(s):
        return list(start_favourite_counter(s, f"{scratch}/topic", f"{scratch}/q", f"{scratch}/cp"))
    r = Rounds(spark, scratch, start)
    r.feed(log(spark, ["user1:green", "user2:yellow"], start=1, key="a-key"))
    assert bag(r.published("topic")) == bag([("green", 1), ("yellow", 1)])
    r.feed(log(spark, ["user1:red", "user3:yellow"], start=3, key="a-key"))
    assert bag(r.published("topic")) == bag([("green", 0), ("red", 1), ("yellow", 2)])
    # several moves in one batch, a late record and a malformed one
    r.feed(log(spark, ["user3:cyan", "user3:blue", "u:"], start=10).unionByName(
        log(spark, ["user1:pink"], start=2)))
    assert bag(r.published("topic")) == bag([("yellow", 1), ("cyan", 0), ("blue", 1), ("pink", 0)])
    assert [row.value for row in read_batches(spark, f"{scratch}/q").collect()] == ["u:"]


def test_member_counts_are_summed_up_once_for_all_writers(spark, scratch):
    plans = []
    publish = lambda counts, batch_id: plans.append(plan_text(counts, "simple"))
    batch = spark.createDataFrame([("u", "red", 1), ("u", "blue", 2), ("v", "blue", 3)], "user string, colour string, seq long")
    CountMembers(scratch, publish)(batch, 0)
    assert "Aggregate" not in plans[0].split("InMemoryRelation")[0]
    assert bag(read_live_table(spark, f"{scratch}/members").select("key", "n")) == bag([("red", 0), ("blue", 2)])


def test_small_batches_of_choices_are_stored_in_few_files(spark, scratch):
    batch = spark.range(200).selectExpr("concat('u', id) AS user", "'red' AS colour", "id AS seq")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        CountMembers(scratch, BatchFolders(f"{scratch}/topic"))(batch, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(read_live_table(spark, f"{scratch}/choices").inputFiles()) < 10
    assert read_batches(spark, f"{scratch}/topic").select(decode_long("value")).first()[0] == 200


def test_late_choices_publish_only_the_colours_they_name(spark, scratch):
    counter = CountMembers(scratch, BatchFolders(f"{scratch}/topic"))
    batches = [[("u", "red", 5), ("v", "red", 6)], [("u", "blue", 2), ("u", "teal", 3), ("v", "grey", 8), ("v", "teal", 7)]]
    for batch_id in (0, 1, 1):  # the last one is repeated
        counter(spark.createDataFrame(batches[batch_id], "user string, colour string, seq long"), batch_id)
    published = read_batches(spark, f"{scratch}/topic").select("batch_id", "key", decode_long("value").alias("n"))
    assert bag(published) == bag([(0, "red", 2), (1, "blue", 0), (1, "teal", 0), (1, "grey", 1), (1, "red", 1)])


def test_live_latest_choice_keeps_highest_position(spark, scratch):
    r = Rounds(spark, scratch, lambda s: [start_latest_choice(s, f"{scratch}/t", f"{scratch}/cp")])
    r.feed(log(spark, ["u:red", "v:blue"], start=5))
    r.feed(log(spark, ["u:green"], start=1))
    assert bag(read_live_table(spark, f"{scratch}/t")) == bag(
        [("u", "red", 5), ("v", "blue", 6)])


def test_live_hero_table_applies_deletes(spark, scratch):
    r = Rounds(spark, scratch, lambda s: [start_hero_table(s, f"{scratch}/t", f"{scratch}/cp")])
    r.feed(keyed_log(spark, [(1, "a", "A"), (2, "b", "B")]))
    r.feed(keyed_log(spark, [(3, "a", None), (4, "b", "B2")]))
    table = read_live_table(spark, f"{scratch}/t").select("key", "value")
    assert bag(table) == bag([("b", "B2")])


def _printer(spark, scratch, **more):
    return start_printer(stream_log(spark, f"{scratch}/heroes", LOG_SCHEMA), stream_log(spark, f"{scratch}/in", LOG_SCHEMA),
                         f"{scratch}/out", f"{scratch}/cp", **more)


def test_live_printer_follows_the_table_log(spark, scratch):
    def published(after):
        _printer(spark, scratch).awaitTermination()
        return bag(read_batches(spark, f"{scratch}/out").filter(F.col("batch_id") > after).drop("batch_id"))

    append_log(keyed_log(spark, [(1, "a-user-key", "a-user-value"), (2, "gone", "G")]).select("key", "value"), f"{scratch}/heroes", seq=2)
    keyed_log(spark, [(3, "a-user-key", "yellow"), (4, "nobody", "red"), (5, "gone", "x")]).write.parquet(f"{scratch}/in")
    assert published(-1) == bag([(3, "a-user-key", "a-user-value now likes 'yellow' the most"),
                                 (5, "gone", "G now likes 'x' the most")])
    last = read_batches(spark, f"{scratch}/out").agg(F.max("batch_id")).first()[0]
    # a rename, a delete, an outdated name and new events arrive together; position order decides
    keyed_log(spark, [(6, "a-user-key", "Renamed"), (8, "gone", None), (1, "gone", "Old")]).write.mode("append").parquet(f"{scratch}/heroes")
    keyed_log(spark, [(7, "a-user-key", "red"), (9, "gone", "y"), (5, "a-user-key", "early")]).write.mode(
        "append").parquet(f"{scratch}/in")
    assert published(last) == bag([(7, "a-user-key", "Renamed now likes 'red' the most"),
                                   (5, "a-user-key", "a-user-value now likes 'early' the most")])
    last += 1
    keyed_log(spark, [(4, "a-user-key", "late"), (10, "gone", "z")]).write.mode("append").parquet(f"{scratch}/in")
    assert published(last) == bag([(4, "a-user-key", "Renamed now likes 'late' the most")])


def test_live_printer_writes_misses(spark, scratch):
    # made-up aliases and names for the test
    keyed_log(spark, [(1, "a", "Ann"), (4, "a", None)]).write.parquet(f"{scratch}/heroes")
    keyed_log(spark, [(2, "a", "Teal"), (3, None, "x"), (5, "a", "Jade"), (6, "b", "Red"), (7, "a", None)]) \
        .write.parquet(f"{scratch}/in")
    _printer(spark, scratch, misses=f"{scratch}/misses").awaitTermination()
    assert bag(read_batches(spark, f"{scratch}/out").drop("batch_id")) == bag([(2, "a", "Ann now likes 'Teal' the most")])
    assert bag(read_batches(spark, f"{scratch}/misses").drop("batch_id")) == bag(
        [(3, "null_key"), (5, "no_hero"), (6, "no_hero"), (7, "null_value")])


def test_live_printer_runs_no_python_per_alias(spark):
    events = keyed_log(spark, [(1, "a", "x")])
    plan = named_events(events, events, events)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "CartesianProduct" not in plan


def test_live_printer_agrees_with_a_join(spark, scratch, data_root):
    updates = read_log(spark, f"{data_root}/sf0.001/hero_updates.parquet")
    events = read_log(spark, f"{data_root}/sf0.001/hero_colour_events.parquet")
    updates.write.parquet(f"{scratch}/heroes")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{scratch}/in")
    _printer(spark, scratch).awaitTermination()  # the table is there before the events flow
    for part in ("seq % 2 = 0", "seq % 2 = 1"):
        events.filter(part).write.mode("append").parquet(f"{scratch}/in")
        _printer(spark, scratch).awaitTermination()
    got = read_batches(spark, f"{scratch}/out").select("seq", "key", "value")
    want = hero_printer.enriched_current(events, updates).select("seq", "key", preference_sentence("name", "value"))
    assert want.count() > 0 and bag(got) == bag(want)


def test_live_table_stays_compact_and_keeps_the_latest(spark, scratch):
    table = LiveTable(scratch, "key string, value string, seq long", fan=2)
    rows = lambda *r: spark.createDataFrame(r, table.columns)
    for i in range(9):
        table.upsert(rows(("a", f"v{i}", i), (f"k{i}", "x", i)), i)
        # parts of 1, 2, 4 and 8 batches
        assert len(_versions(spark, scratch)[0].parts) == (i + 1).bit_count()
    table.upsert(rows(("a", "late", 3), ("k1", None, 20)), 9)
    table.upsert(rows(("k1", "older than the delete", 10)), 10)
    want = bag([("a", "v8", 8), *((f"k{i}", "x", i) for i in range(9) if i != 1)])
    assert bag(read_live_table(spark, scratch)) == want
    # A repeated batch finds the table as it was and leaves the same rows, also in a new run.
    for again in (table, LiveTable(scratch, table.columns, fan=2)):
        assert again.before(spark, 10).filter("key = 'k1'").first().seq == 20
        again.upsert(rows(("k1", "older than the delete", 10)), 10)
        assert bag(read_live_table(spark, scratch)) == want


@pytest.mark.parametrize("start, values, want", [
    (start_colour_counter, ["Red", "red", "Teal", "RED"], [("red", 3), ("teal", 1)]),
    (start_favourite_counter, ["u:red", "v:red", "u:teal", "w:red"], [("red", 2), ("teal", 1)])])
@pytest.mark.parametrize("failing", range(3))
def test_a_batch_that_fails_part_way_counts_once(spark, scratch, monkeypatch, start, values, want, failing):
    """The second batch fails after its counts were published or a table was updated, and runs again."""
    calls = iter(range(100))
    upsert = LiveTable.upsert

    def stop(batch_id):
        if batch_id == 1 and next(calls) == failing:
            raise RuntimeError("stopped by the test")

    def upsert_and_stop(table, changes, batch_id):
        upsert(table, changes, batch_id)
        stop(batch_id)

    def publish(batch, batch_id):
        BatchFolders(f"{scratch}/topic")(batch, batch_id)
        stop(batch_id)

    monkeypatch.setattr(LiveTable, "upsert", upsert_and_stop)
    for i in (0, 2):
        log(spark, values[i:i + 2], start=i).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run = lambda: start(stream_log(spark, f"{scratch}/in", LOG_SCHEMA, 1), publish, f"{scratch}/q", f"{scratch}/cp")
    counts, quarantine = run()
    with pytest.raises(StreamingQueryException):
        counts.awaitTermination()
    quarantine.awaitTermination()
    for query in run():
        query.awaitTermination()
    topic = read_batches(spark, f"{scratch}/topic").select("batch_id", "key", decode_long("value").alias("n"))
    assert bag(latest_updates(topic, "key", ["n"])) == bag(want)


def test_live_choices_of_several_partitions(spark, scratch):
    """Offsets of different partitions don't compare; the time at which the topic took a record does."""
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    for rows in ([(2, 1, at(20), None, "u:blue"), (5, 0, at(5), None, "v:red")], [(9, 0, at(10), None, "u:red"), (3, 1, at(5), None, "v:teal")]):
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        for query in start_favourite_counter(in_arrival_order(stream_log(spark, f"{scratch}/in", TOPIC_SCHEMA)), f"{scratch}/topic",
                                             f"{scratch}/q", f"{scratch}/cp", order="arrived"):
            query.awaitTermination()
    topic = read_batches(spark, f"{scratch}/topic").select("batch_id", "key", decode_long("value").alias("n"))
    assert bag(latest_updates(topic, "key", ["n"])) == bag([("blue", 1), ("red", 0), ("teal", 1)])
