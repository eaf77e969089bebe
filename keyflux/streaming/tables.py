"""Live tables maintained from a changelog: upserts and deletes per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keyflux.operators import latest_by_key
from keyflux.plans.count_topic import classified
from keyflux.streaming.live_table import LiveTable
from keyflux.streaming.sinks import Writer, start_query, writer

HEROES = "key string, value string, seq long"


def newest(rows: DataFrame, value: str = "value") -> DataFrame:
    """Per non-null key, the row with the highest position; a null value is a delete."""
    return latest_by_key(rows.filter(F.col("key").isNotNull()), "key", "seq", [value], order_out="seq")


def start_hero_table(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Keep the live table of aliases and names from its log; a null name deletes the alias."""
    table = LiveTable(table_path, HEROES)
    return start_query(stream, "hero_table", checkpoint, lambda batch, n: table.upsert(newest(batch), n), trigger)


def start_count_topic_totals(stream: DataFrame, table_path: str, quarantine: str | Writer,
                             checkpoint: str, trigger: dict | None = None):
    """Keep the live table ``(key, n, seq)`` of current totals from the counts
    topic; tombstones delete keys and malformed records go to quarantine as
    ``(seq, reason)``."""
    table = LiveTable(table_path, "key string, n long, seq long")
    rows = classified(stream)
    good = rows.filter(F.col("reason").isNull()).select("seq", "key", "n")
    bad = rows.filter(F.col("reason").isNotNull()).select("seq", "reason")
    return (start_query(good, "count_topic_totals", f"{checkpoint}/table",
                        lambda batch, n: table.upsert(newest(batch, "n"), n), trigger),
            start_query(bad, "count_topic_rejects", f"{checkpoint}/quarantine", writer(quarantine), trigger))
