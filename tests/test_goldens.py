"""Golden cases of the three pipelines and the edge cases of their operators,
replayed in batch.  Each case feeds records in rounds; in batch the rounds are one log
and the changelog rows of a round are those at its positions."""

from keyflux.plans import colour_counts, favourite_colours, hero_printer
from tests.helpers import bag, keyed_log, log


def test_occurrence_counter_rounds(spark):
    # round 1: Blue, Green; round 2: Blue, Red (the input key is ignored)
    df = colour_counts.changelog(log(spark, ["Blue", "Green", "Blue", "Red"], key="key"))
    rows = {r.seq: (r.key, r.n) for r in df.collect()}
    assert {rows[1], rows[2]} == {("blue", 1), ("green", 1)}
    assert {rows[3], rows[4]} == {("blue", 2), ("red", 1)}


def test_occurrence_edges(spark):
    df = log(spark, ["Red", "RED", " red", "", None, "Red"])
    assert bag(colour_counts.totals(df)) == bag([("red", 3), (" red", 1), ("", 1)])
    assert [r.seq for r in colour_counts.rejects(df).collect()] == [5]


def test_occurrence_copies_count_once(spark):
    df = log(spark, ["Blue", "Blue"])
    df = df.unionByName(df.filter("seq = 1"))
    assert bag(colour_counts.changelog(df)) == bag([(1, "blue", 1), (2, "blue", 2)])
    assert bag(colour_counts.totals(df)) == bag([("blue", 2)])


def test_favourite_counter_rounds(spark):
    # round 1: user1:green, user2:yellow; round 2: user1:red, user3:yellow
    df = log(spark, ["user1:green", "user2:yellow", "user1:red", "user3:yellow"], key="a-key")
    rows = bag(favourite_colours.changelog(df, rows_per_slice=1))
    assert rows == bag([(1, "green", 1), (2, "yellow", 1),
                        (3, "red", 1), (3, "green", 0), (4, "yellow", 2)])
    assert bag(favourite_colours.totals(df)) == bag([("green", 0), ("red", 1), ("yellow", 2)])


def test_favourite_edges(spark):
    df = log(spark, ["u:red", "u:cyan", "u:blue", "ab", "", "u:Red", "v:red"])
    assert bag(favourite_colours.totals(df)) == bag(
        [("red", 1), ("cyan", 0), ("blue", 0), ("Red", 1)])
    # re-choosing the same colour gives one row with the unchanged count
    again = log(spark, ["u:red", "u:red"])
    assert bag(favourite_colours.changelog(again)) == bag([(1, "red", 1), (2, "red", 1)])
    assert bag(favourite_colours.deltas(again)) == bag([(1, "red", 1), (2, "red", 1), (2, "red", -1)])


def test_favourite_rejects_and_parse(spark):
    df = log(spark, ["a:b:c", ":b", "a::c", "a:", "a::", ":", None, "plain"])
    assert bag(favourite_colours.pairs(df)) == bag([(1, "a", "b"), (2, "", "b"), (3, "a", "")])
    assert bag(favourite_colours.rejects(df)) == bag([(4, "a:"), (5, "a::"), (6, ":"), (7, None)])


def test_printer_rounds(spark):
    updates = keyed_log(spark, [(1, "a-user-key", "a-user-value")])
    events = keyed_log(spark, [(2, "a-user-key", "yellow"), (3, "a-user-key", "red")])
    assert bag(hero_printer.sentences(events, updates)) == bag([
        (2, "a-user-key", "a-user-value now likes 'yellow' the most"),
        (3, "a-user-key", "a-user-value now likes 'red' the most")])


def test_printer_edges(spark):
    # made-up aliases and names for the test
    updates = keyed_log(spark, [(2, "late", "L"), (1, "u", "Ann"), (4, "u", "Anne"), (6, "u", None)])
    events = keyed_log(spark, [(1, "late", "x"), (3, "u", "a"), (5, "u", "b"), (7, "u", "c"),
                               (8, None, "d"), (9, "u", None), (10, "U", "e")])
    assert bag(hero_printer.enriched(events, updates)) == bag([(3, "u", "a", "Ann"), (5, "u", "b", "Anne")])
    assert bag(hero_printer.misses(events, updates)) == bag([
        (1, "no_hero"), (7, "no_hero"), (8, "null_key"), (9, "null_value"), (10, "no_hero")])
