import pytest

from keyflux.plans import count_topic, roster
from keyflux.plans.hero_printer import favourite_totals, heroes, latest_colour
from keyflux.sources import LOG_SCHEMA, SchemaMismatch, land_log
from tests.helpers import bag, keyed_log


def test_table_applies_deletes_after_choosing_latest(spark):
    # made-up aliases and names for the test
    updates = keyed_log(spark, [(1, "a", "A"), (2, "a", None), (3, "b", "B"), (4, "b", "B2"),
                                (5, "c", None), (6, "c", "C"), (7, None, "x")])
    assert bag(heroes(updates)) == bag([("b", "B2"), ("c", "C")])


def test_hero_colour_tables(spark):
    events = keyed_log(spark, [(1, "h", "Teal"), (2, "h", None), (3, "g", "Teal"), (4, "g", "Azure"),
                               (5, "k", ""), (6, None, "Jade")])
    assert bag(latest_colour(events)) == bag([("g", "Azure", 4), ("k", "", 5)])
    assert bag(favourite_totals(events)) == bag([("Teal", 0), ("Azure", 1), ("", 1)])


def test_roster_parse_conflicts_and_rejects(spark):
    # made-up roster lines for the test
    lines = ["a:Ann\r", "b : Bo", "c:Cy:retired", "nodelim", "d:", "", "e:E1", "e:E2", "a:Ann\r", "f:F", "f:F"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert bag(roster.entries(df)) == bag([("a", "Ann\r"), ("b ", " Bo"), ("c", "Cy"), ("f", "F")])
    assert bag(roster.rejects(df)) == bag([("nodelim", "malformed"), ("d:", "malformed"), ("", "malformed"),
                                           ("e:E1", "conflict"), ("e:E2", "conflict")])


def test_count_topic_decode_and_totals(spark):
    def b(n):
        return n.to_bytes(8, "big", signed=True)
    rows = [(1, "azure", b(5)), (2, "azure", b(3)), (3, "teal", b(-2)), (4, "teal", None),
            (5, None, b(1)), (6, "jade", b"\x00\x00\x00\x07"), (7, "jade", b""), (8, " azure", b(2**63 - 1))]
    df = spark.createDataFrame(rows, "seq long, key string, value binary").selectExpr(
        "seq", "timestamp'2026-03-02 00:00:00' AS ts", "key", "value")
    assert bag(count_topic.totals(df)) == bag([("azure", 3), (" azure", 2**63 - 1)])
    assert bag(count_topic.rejects(df)) == bag([(5, "null_key"), (6, "bad_width"), (7, "bad_width")])
    assert bag(count_topic.report(df)) == bag([(1, "azure occurred 5 times."), (2, "azure occurred 3 times."),
                                              (3, "teal occurred -2 times."),
                                              (8, f" azure occurred {2**63 - 1} times.")])


def test_landing_checks_the_declared_schema(spark, scratch):
    good = keyed_log(spark, [(1, "k", "v"), (1, "k", "v"), (2, None, None)])
    good.write.parquet(f"{scratch}/good")
    assert land_log(spark, f"{scratch}/good").count() == 2
    good.selectExpr("CAST(seq AS string) AS seq", "ts", "key", "value").write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaMismatch, match="seq"):
        land_log(spark, f"{scratch}/bad", LOG_SCHEMA)


def test_roster_load_round_trips_through_the_table_log(spark, scratch):
    # made-up roster lines for the test
    lines = ["a:Ann", "b:Bo\r", "c", "d:D1", "d:D2"]
    path = f"{scratch}/roster.txt"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    log_path = f"{scratch}/heroes"
    roster.run_roster_load(spark, path, log_path, f"{scratch}/quarantine")
    roster.run_roster_load(spark, path, log_path, f"{scratch}/quarantine2")
    keyed_log(spark, [(7, "a", "Teal")]).write.parquet(f"{scratch}/events")
    roster.run_roster_load(spark, path, log_path, f"{scratch}/quarantine3", sharing=[f"{scratch}/events"])
    log = spark.read.parquet(log_path)
    assert sorted(r.seq for r in log.select("seq").distinct().collect()) == [1, 2, 8]
    assert bag(heroes(log)) == bag([("a", "Ann"), ("b", "Bo\r")])
    assert bag(spark.read.parquet(f"{scratch}/quarantine")) == bag(
        [("c", "malformed"), ("d:D1", "conflict"), ("d:D2", "conflict")])


def test_changelog_topic_round_trips(spark, data_root, scratch):
    import os
    from keyflux.plans import colour_counts
    from keyflux.sources import read_log
    log = read_log(spark, os.path.join(data_root, "sf0.001", "colour_events.parquet"))
    colour_counts.changelog_topic(log).write.parquet(f"{scratch}/topic")
    topic = spark.read.parquet(f"{scratch}/topic").selectExpr("seq", "CAST(NULL AS timestamp) AS ts", "key", "value")
    assert bag(count_topic.decoded(topic)) == bag(colour_counts.changelog(log))
    assert bag(count_topic.totals(topic)) == bag(colour_counts.totals(log))


def test_roster_drift_reports_each_kind_of_difference(spark):
    # made-up roster lines and table log for the test
    lines = spark.createDataFrame([(x,) for x in ["a:Ann", "b:Bo", "c:Cy", "d:D1", "d:D2"]], "line string")
    updates = keyed_log(spark, [(1, "a", "Ann"), (2, "b", "bo"), (3, "e", "Eve"), (4, "c", "Cy"), (5, "c", None)])
    assert bag(roster.drift(lines, updates)) == bag([
        ("b", "Bo", "bo", "renamed"), ("c", "Cy", None, "missing_in_table"),
        ("e", None, "Eve", "missing_in_roster"), ("d", None, None, "conflict")])
