"""Live enrichment: a keyed stream joined with a table that keeps following
its own log.

One query follows both logs.  It keeps the table's current names as a live table
and joins each batch of events with it.  Updates that arrive in the same batch
are applied in the order of positions, so an event sees the name as it stood
then.  All of it is joins and windows, and a popular alias is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keyflux.functions import preference_sentence
from keyflux.operators import heavy_keys, lookup_as_of
from keyflux.streaming.live_table import LiveTable
from keyflux.streaming.sinks import Writer, start_query, writer
from keyflux.streaming.tables import HEROES, newest


def named_events(events: DataFrame, updates: DataFrame | None, heroes: DataFrame) -> DataFrame:
    """Every event as ``(seq, key, value, name)``; the name is null if it finds no hero.

    ``heroes`` is the table before the batch and ``updates`` are the batch's own
    table rows, or None if it has none.  Updates older than the row that the
    table holds change nothing.
    """
    held = heroes.select("key", F.col("value").alias("_held"), F.col("seq").alias("_since"))
    complete = F.col("key").isNotNull() & F.col("value").isNotNull()
    looked = events.filter(complete).join(held, "key", "left").drop("_since")
    name = F.col("_held")
    if updates is not None:
        newer = updates.filter(F.col("key").isNotNull()).join(held, "key", "left").filter(
            F.col("_since").isNull() | (F.col("seq") >= F.col("_since")))
        newer = newer.select("key", "seq", F.struct(F.col("value").alias("name")).alias("value"))
        looked = lookup_as_of(looked, newer, out="_found", heavy=heavy_keys(looked, "key"))
        name = F.when(F.col("_found").isNotNull(), F.col("_found.name")).otherwise(name)
    incomplete = events.filter(~complete).select("seq", "key", "value", F.lit(None).cast("string").alias("name"))
    return looked.select("seq", "key", "value", name.alias("name")).unionByName(incomplete)


def start_printer(updates: DataFrame, events: DataFrame, out: str | Writer, checkpoint: str,
                  trigger: dict | None = None, misses: str | Writer | None = None, table_path: str | None = None):
    """Start the enrichment: sentences ``(seq, key, value)`` go to ``out``.

    Events that give no sentence go to ``misses`` as ``(seq, reason)``:
    ``null_key``, ``null_value`` or ``no_hero``.  The live table of names lies in
    ``table_path``, by default below the checkpoint.
    """
    table = LiveTable(table_path or f"{checkpoint}/heroes", HEROES)
    write, miss = writer(out), None if misses is None else writer(misses)
    columns = ["seq", "key", "value"]
    both = updates.select(*columns, F.lit(True).alias("update")).unionByName(
        events.select(*columns, F.lit(False).alias("update")))

    def enrich(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        changes = batch.filter("update").drop("update")
        changed = not changes.isEmpty()
        looked = named_events(batch.filter("NOT update").drop("update"), changes if changed else None,
                              table.before(batch.sparkSession, batch_id)).persist()
        try:
            write(looked.filter(F.col("name").isNotNull()).select(
                "seq", "key", preference_sentence("name", "value").alias("value")), batch_id)
            if miss:
                reason = (F.when(F.col("key").isNull(), F.lit("null_key"))
                           .when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("no_hero")))
                miss(looked.filter(F.col("name").isNull()).select("seq", reason.alias("reason")), batch_id)
            if changed:
                table.upsert(newest(changes), batch_id)
        finally:
            looked.unpersist()
            batch.unpersist()
    return start_query(both, "favourite_colour_printer", f"{checkpoint}/sentences", enrich, trigger)
