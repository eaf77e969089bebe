"""Laws the jobs obey on the landed tables, checked without check SQL."""

import os

import pytest
from pyspark.sql import functions as F

from keyflux.plans import colour_counts, favourite_colours, hero_printer
from keyflux.sources import read_log


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_occurrence_laws(spark, folder):
    log = read_log(spark, os.path.join(folder, "colour_events.parquet"))
    readable = log.filter(F.col("value").isNotNull()).select("seq").distinct().count()
    totals = {r.key: r.n for r in colour_counts.totals(log).collect()}
    assert sum(totals.values()) == readable and min(totals.values()) >= 1
    changelog = colour_counts.changelog(log).groupBy("key").agg(
        F.max("n").alias("top"), F.count(F.lit(1)).alias("rows")).collect()
    assert {r.key: r.top for r in changelog} == totals
    assert all(r.top == r.rows for r in changelog)  # per key n runs 1, 2, 3, ...


def test_member_count_laws(spark, folder):
    log = read_log(spark, os.path.join(folder, "choice_events.parquet"))
    users = favourite_colours.pairs(log).select("user").distinct().count()
    totals = {r.key: r.n for r in favourite_colours.totals(log).collect()}
    assert sum(totals.values()) == users and min(totals.values()) >= 0
    deltas = favourite_colours.deltas(log).groupBy("key").agg(F.sum("delta").alias("n")).collect()
    assert {r.key: r.n for r in deltas} == totals
    last = favourite_colours.changelog(log).groupBy("key").agg(F.max_by("n", "seq").alias("n")).collect()
    assert {r.key: r.n for r in last} == totals
    assert favourite_colours.changelog(log).filter("n < 0").count() == 0


def test_enrichment_laws(spark, folder):
    events = read_log(spark, os.path.join(folder, "hero_colour_events.parquet"))
    updates = read_log(spark, os.path.join(folder, "hero_updates.parquet"))
    enriched = hero_printer.enriched(events, updates).count()
    misses = hero_printer.misses(events, updates).count()
    assert enriched + misses == events.count()
    current = hero_printer.enriched_current(events, updates)
    assert current.join(hero_printer.heroes(updates), "key", "left_anti").count() == 0
