"""Every batch job against its check SQL in DuckDB, over the landed tables."""

import os

import pytest

from keyflux.plans import colour_counts as cc, count_topic as ct, favourite_colours as fc
from keyflux.plans import hero_printer as hp, ingest as ig, roster as ro
from tests.oracle import compare

JOBS = {
    "colour_counter": (cc.colour_counter, cc.COLOUR_COUNTER_SQL),
    "colour_totals": (cc.colour_totals, cc.COLOUR_TOTALS_SQL),
    "colour_rejects": (cc.colour_rejects, cc.COLOUR_REJECTS_SQL),
    "colour_coalesced_daily": (cc.colour_coalesced_daily, cc.COLOUR_COALESCED_DAILY_SQL),
    "colour_count_report": (cc.colour_count_report, cc.COLOUR_COUNT_REPORT_SQL),
    "colour_changelog_topic": (cc.colour_changelog_topic, cc.COLOUR_CHANGELOG_TOPIC_SQL),
    "favourite_colour_counter": (fc.favourite_colour_counter, fc.FAVOURITE_COLOUR_COUNTER_SQL),
    "favourite_colour_totals": (fc.favourite_colour_totals, fc.FAVOURITE_COLOUR_TOTALS_SQL),
    "choice_parse": (fc.choice_parse, fc.CHOICE_PARSE_SQL),
    "choice_rejects": (fc.choice_rejects, fc.CHOICE_REJECTS_SQL),
    "latest_choice": (fc.latest_choice, fc.LATEST_CHOICE_SQL),
    "choice_deltas": (fc.choice_deltas, fc.CHOICE_DELTAS_SQL),
    "favourite_count_report": (fc.favourite_count_report, fc.FAVOURITE_COUNT_REPORT_SQL),
    "favourite_changelog_topic": (fc.favourite_changelog_topic, fc.FAVOURITE_CHANGELOG_TOPIC_SQL),
    "favourite_coalesced_daily": (fc.favourite_coalesced_daily, fc.FAVOURITE_COALESCED_DAILY_SQL),
    "favourite_colour_printer": (hp.favourite_colour_printer, hp.FAVOURITE_COLOUR_PRINTER_SQL),
    "hero_colour_enriched": (hp.hero_colour_enriched, hp.HERO_COLOUR_ENRICHED_SQL),
    "hero_colour_enriched_current": (hp.hero_colour_enriched_current, hp.HERO_COLOUR_ENRICHED_CURRENT_SQL),
    "printer_misses": (hp.printer_misses, hp.PRINTER_MISSES_SQL),
    "printer_report": (hp.printer_report, hp.PRINTER_REPORT_SQL),
    "hero_table": (hp.hero_table, hp.HERO_TABLE_SQL),
    "hero_colour_event_counts": (hp.hero_colour_event_counts, hp.HERO_COLOUR_EVENT_COUNTS_SQL),
    "hero_latest_colour": (hp.hero_latest_colour, hp.HERO_LATEST_COLOUR_SQL),
    "hero_favourite_totals": (hp.hero_favourite_totals, hp.HERO_FAVOURITE_TOTALS_SQL),
    "choice_payload_export": (hp.choice_payload_export, hp.CHOICE_PAYLOAD_EXPORT_SQL),
    "hero_roster_load": (ro.hero_roster_load, ro.HERO_ROSTER_LOAD_SQL),
    "hero_roster_rejects": (ro.hero_roster_rejects, ro.HERO_ROSTER_REJECTS_SQL),
    "count_topic_decode": (ct.count_topic_decode, ct.COUNT_TOPIC_DECODE_SQL),
    "count_topic_rejects": (ct.count_topic_rejects, ct.COUNT_TOPIC_REJECTS_SQL),
    "count_topic_totals": (ct.count_topic_totals, ct.COUNT_TOPIC_TOTALS_SQL),
    "count_topic_report": (ct.count_topic_report, ct.COUNT_TOPIC_REPORT_SQL),
    "colour_log_ingest": (ig.colour_log_ingest, ig.COLOUR_LOG_INGEST_SQL),
    "choice_log_ingest": (ig.choice_log_ingest, ig.CHOICE_LOG_INGEST_SQL),
    "palette_lines": (ig.palette_lines, ig.PALETTE_LINES_SQL),
    "palette_colours": (ig.palette_colours, ig.PALETTE_COLOURS_SQL),
    "colour_palette_check": (cc.colour_palette_check, cc.COLOUR_PALETTE_CHECK_SQL),
    "hero_roster_drift": (ro.hero_roster_drift, ro.HERO_ROSTER_DRIFT_SQL),
    "favourite_switches": (fc.favourite_switches, fc.FAVOURITE_SWITCHES_SQL),
    "sentence_topic_report": (hp.sentence_topic_report, hp.SENTENCE_TOPIC_REPORT_SQL),
    "hero_timeline": (hp.hero_timeline, hp.HERO_TIMELINE_SQL),
    "hero_profile": (hp.hero_profile, hp.HERO_PROFILE_SQL),
    "colour_migration": (fc.colour_migration, fc.COLOUR_MIGRATION_SQL),
    "colour_counts_audit": (ct.colour_counts_audit, ct.COLOUR_COUNTS_AUDIT_SQL),
    "hero_name_history": (hp.hero_name_history, hp.HERO_NAME_HISTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_check_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = JOBS[name]
    assert compare(job(spark, data_dir), data_dir, sql) is None


def test_sliced_replay_equals_one_slice(spark, data_root):
    """Results do not depend on how the positions are sliced."""
    from keyflux.sources import read_log
    log = read_log(spark, os.path.join(data_root, "sf0.001", "choice_events.parquet"))
    whole = sorted(fc.changelog(log, rows_per_slice=2**62).collect())
    assert sorted(fc.changelog(log, rows_per_slice=50).collect()) == whole
    colours = read_log(spark, os.path.join(data_root, "sf0.001", "colour_events.parquet"))
    assert sorted(cc.changelog(colours, rows_per_slice=50).collect()) == sorted(cc.changelog(colours, rows_per_slice=2**62).collect())
