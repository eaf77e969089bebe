"""Physical plan properties that matter at scale."""

import os

import pytest

from keyflux.plans import colour_counts, count_topic, favourite_colours, hero_printer, roster
from tests.helpers import plan_text

BATCH = [
    colour_counts.colour_counter, colour_counts.colour_totals, colour_counts.colour_coalesced_daily,
    favourite_colours.favourite_colour_counter, favourite_colours.favourite_colour_totals,
    favourite_colours.choice_deltas, favourite_colours.favourite_coalesced_daily,
    favourite_colours.favourite_switches, hero_printer.favourite_colour_printer,
    hero_printer.printer_misses, hero_printer.hero_colour_enriched_current, hero_printer.hero_favourite_totals,
    roster.hero_roster_load, roster.hero_roster_rejects, count_topic.count_topic_totals,
]


@pytest.fixture()
def data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", BATCH, ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm(spark, data, job):
    text = plan_text(job(spark, data))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


@pytest.mark.parametrize("job", [colour_counts.colour_counter, favourite_colours.favourite_colour_counter,
                                 favourite_colours.choice_deltas, hero_printer.favourite_colour_printer,
                                 hero_printer.printer_misses])
def test_ordered_replays_need_no_join(spark, data, job):
    """Running totals, previous values and as-of lookups carry state through
    leading rows, not by joining results back."""
    assert "Join" not in plan_text(job(spark, data), "simple")


def test_scans_read_only_needed_columns_and_push_filters(spark, data):
    text = plan_text(colour_counts.colour_totals(spark, data))
    assert "ReadSchema: struct<seq:bigint,value:string>" in text
    assert "IsNotNull(value)" in text
    text = plan_text(hero_printer.hero_colour_event_counts(spark, data))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("ts:" not in line for line in schemas)
    assert "IsNotNull(key)" in text and "IsNotNull(value)" in text


def test_aggregates_combine_before_the_shuffle(spark, data):
    simple = plan_text(favourite_colours.favourite_colour_totals(spark, data), "simple")
    assert "partial_max" in simple and "partial_sum" in simple
