"""Enrichment: who is behind each keyed event.

Two logs share one position sequence: ``hero_updates``, the table log of
alias -> real name (a null name deletes the alias), and
``hero_colour_events``, a stream of alias -> colour.  Each event is enriched
with the hero's name as it stood at that event (an update at the same
position counts as earlier); later renames revise nothing.  Keys match
exactly: case and white space count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflux.functions import alias_line, pair_payload, preference_sentence
from keyflux.operators import (
    count_by_key, current_members, current_table, drop_copies, heavy_keys, latest_by_key, lookup_as_of, lookup_current, previous_value,
)
from keyflux.plans.favourite_colours import LATEST_CHOICE_SQL, latest_choice
from keyflux.sources import append_records, read_log, table_path, write_lines, write_table

EVENTS = "hero_colour_events"
UPDATES = "hero_updates"


def _complete(events: DataFrame) -> DataFrame:
    return events.filter(F.col("key").isNotNull() & F.col("value").isNotNull())


def _looked_up(events: DataFrame, updates: DataFrame, out: str = "name") -> DataFrame:
    return lookup_as_of(events, updates, out=out, heavy=heavy_keys(events, "key"))


def enriched(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Events with the hero's name at that point: ``(seq, key, value, name)``.
    Events with a null key or value, or without a hero then, give nothing."""
    looked = _looked_up(_complete(events).select("seq", "key", "value"), updates)
    return looked.filter(F.col("name").isNotNull()).select("seq", "key", "value", "name")


def sentences(events: DataFrame, updates: DataFrame) -> DataFrame:
    """The output log keyed by alias: ``(seq, key, value)`` with value
    ``<name> now likes '<colour>' the most``."""
    return enriched(events, updates).select(
        "seq", "key", preference_sentence("name", "value").alias("value"))


def report(events: DataFrame, updates: DataFrame) -> DataFrame:
    """``(seq, line)`` with line ``<alias> alias <sentence>``."""
    return sentences(events, updates).select("seq", alias_line("key", "value").alias("line"))


def published_report(log: DataFrame) -> DataFrame:
    """``(seq, line)`` for every record of a sentence log that was published
    earlier; nothing is computed again, and a record delivered twice counts once."""
    return drop_copies(log.select("seq", "key", "value")).select("seq", alias_line("key", "value").alias("line"))


def misses(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Events that produce no sentence, with the first reason that applies:
    ``null_key``, ``null_value`` or ``no_hero`` (no hero at that event,
    including deleted ones and keys that differ only by case or space)."""
    looked = _looked_up(events.select("seq", "key", "value"), updates)
    reason = (F.when(F.col("key").isNull(), F.lit("null_key"))
               .when(F.col("value").isNull(), F.lit("null_value"))
               .when(F.col("name").isNull(), F.lit("no_hero")))
    return looked.select("seq", reason.alias("reason")).filter(F.col("reason").isNotNull())


def heroes(updates: DataFrame) -> DataFrame:
    """The hero table now: ``(key, value)`` per present alias."""
    return current_table(updates, "key", "seq", "value").select("key", "value")


def history(updates: DataFrame) -> DataFrame:
    """What each alias went through in the table log:
    ``(key, versions, inserts, renames, resends, deletes, reinserts, present)``.

    In position order, a row with a name is an ``insert`` when it is the
    alias's first row, a ``reinsert`` after a delete, a ``resend`` when it
    repeats the current name exactly and a ``rename`` otherwise (case and
    padding count); a row without a name is a ``delete``.  ``present`` tells
    whether the alias has a name after its last row.
    """
    rows = updates.filter(F.col("key").isNotNull()).select("seq", "key", "value")
    prev = previous_value(rows, "key", "seq", "value", "_before", heavy=heavy_keys(rows, "key"), found="_had")
    named, had, before = F.col("value").isNotNull(), F.col("_had"), F.col("_before")

    def count(cond):
        return F.sum(cond.cast("long")).alias

    return prev.groupBy("key").agg(
        F.count(F.lit(1)).alias("versions"),
        count(named & ~had)("inserts"),
        count(named & had & before.isNotNull() & (before != F.col("value")))("renames"),
        count(named & had & (before == F.col("value")))("resends"),
        count(~named)("deletes"),
        count(named & had & before.isNull())("reinserts"),
        F.max_by(named, F.col("seq")).alias("present"))


def timeline(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Who liked which colour under which name, and for how long:
    ``(key, from_seq, to_seq, name, colour)``.

    A row is the longest stretch of positions in which a hero has both a name
    and a colour and neither changes.  ``to_seq`` is the first position after
    it, null while it lasts.
    """
    names, colours = (log.filter(F.col("key").isNotNull()).select("key", "seq", "value") for log in (updates, events))
    # At each change of one side, the other side is as it stood then.
    named = _looked_up(colours.withColumnRenamed("value", "colour"), names)
    coloured = _looked_up(names.withColumnRenamed("value", "name"), colours, "colour")
    both = named.select("key", "seq", "name", "colour").unionByName(coloured.select("key", "seq", "name", "colour")).distinct()
    state = F.when(F.col("name").isNotNull() & F.col("colour").isNotNull(), F.struct("name", "colour"))
    states = both.select("key", "seq", state.alias("state"))
    heavy = heavy_keys(names.unionByName(colours), "key")
    starts = previous_value(states, "key", "seq", "state", "_before", heavy=heavy).filter(
        ~F.col("state").eqNullSafe(F.col("_before"))).select("key", "seq", "state")
    # The next change ends a stretch: the previous one, seen from the end.
    ends = previous_value(starts.withColumn("_back", -F.col("seq")), "key", "_back", "seq", "to_seq", heavy=heavy)
    return ends.filter(F.col("state").isNotNull()).select(
        "key", F.col("seq").alias("from_seq"), "to_seq", "state.name", "state.colour")


def profiles(events: DataFrame, updates: DataFrame, choices: DataFrame) -> DataFrame:
    """One row per hero that any log knows: ``(alias, name, choice_colour, stream_colour)``.

    ``choices`` has ``(user, colour)``, the latest choice of each user.
    """
    columns = ["name", "choice_colour", "stream_colour"]
    parts = [heroes(updates).toDF("alias", "name"), choices.select("user", "colour").toDF("alias", "choice_colour"),
             latest_colour(events).select("key", "value").toDF("alias", "stream_colour")]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.groupBy("alias").agg(*[F.max(c).alias(c) for c in columns])


def enriched_current(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Events joined with the hero table's final state: ``(seq, key, value, name)``."""
    table = heroes(updates).withColumnRenamed("value", "name")
    return lookup_current(_complete(events).select("seq", "key", "value"), table, "key") \
        .select("seq", "key", "value", "name")


def event_counts(events: DataFrame) -> DataFrame:
    """Events per alias over all history: ``(key, n)``."""
    return count_by_key(_complete(events).select("key"), "key", "n")


def latest_colour(events: DataFrame) -> DataFrame:
    """Each alias's latest colour ``(key, value, seq)``; a null colour deletes."""
    latest = latest_by_key(events.filter(F.col("key").isNotNull()), "key", "seq", ["value"], order_out="seq")
    return latest.filter(F.col("value").isNotNull()).select("key", "value", "seq")


def favourite_totals(events: DataFrame) -> DataFrame:
    """Heroes currently holding each colour, zeros included: ``(key, n)``."""
    return current_members(events, "key", "value", "seq")


def payload_export(events: DataFrame) -> DataFrame:
    """The stream re-emitted as ``user:colour`` payloads: ``(seq, value)``."""
    return _complete(events).select("seq", pair_payload("key", "value").alias("value"))


# -- jobs over a data folder -------------------------------------------------

def _events(spark: SparkSession, data_dir: str, *present: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, EVENTS), present=present)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, UPDATES))


def favourite_colour_printer(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentences(_events(spark, data_dir), _updates(spark, data_dir))


def hero_colour_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(_events(spark, data_dir), _updates(spark, data_dir))


def hero_colour_enriched_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_current(_events(spark, data_dir), _updates(spark, data_dir))


def printer_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return misses(_events(spark, data_dir), _updates(spark, data_dir))


def printer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(_events(spark, data_dir), _updates(spark, data_dir))


def sentence_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_report(read_log(spark, table_path(data_dir, "sentence_topic")))


def hero_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return heroes(_updates(spark, data_dir))


def hero_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline(_events(spark, data_dir), _updates(spark, data_dir))


def hero_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(_events(spark, data_dir), _updates(spark, data_dir), latest_choice(spark, data_dir))


def hero_colour_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_counts(_events(spark, data_dir, "key", "value"))


def hero_latest_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_colour(_events(spark, data_dir))


def hero_favourite_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourite_totals(_events(spark, data_dir))


def hero_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(_updates(spark, data_dir))


def choice_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_export(_events(spark, data_dir))


def run_favourite_colour_printer(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Replay both logs: append to the sentence log and write the misses side table."""
    events, updates = _events(spark, data_dir), _updates(spark, data_dir)
    append_records(sentences(events, updates), f"{out_dir}/sentences")
    write_table(misses(events, updates), f"{out_dir}/misses")


def run_printer_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_lines(report(_events(spark, data_dir), _updates(spark, data_dir)), f"{out_dir}/report")


def run_sentence_topic_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_lines(sentence_topic_report(spark, data_dir).select("line"), f"{out_dir}/report")


def run_choice_payload_export(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Append the payloads to a log in the choice log's schema."""
    payloads = _complete(_events(spark, data_dir)).select(
        "seq", "ts", F.lit(None).cast("string").alias("key"), pair_payload("key", "value").alias("value"))
    append_records(payloads, f"{out_dir}/choice_log")


# Check SQL (DuckDB) for the jobs above, over the landed tables as views.
_AS_OF = """
WITH s AS (SELECT seq, key, value FROM hero_colour_events),
u AS (SELECT seq, key, value,
             lead(seq) OVER (PARTITION BY key ORDER BY seq) AS next_seq
      FROM hero_updates WHERE key IS NOT NULL),
hit AS (
  SELECT s.seq, s.key, s.value, u.value AS name
  FROM s JOIN u ON s.key = u.key AND u.seq <= s.seq AND (u.next_seq IS NULL OR s.seq < u.next_seq)
  WHERE s.value IS NOT NULL AND u.value IS NOT NULL
)
"""

HERO_COLOUR_ENRICHED_SQL = _AS_OF + "SELECT seq, key, value, name FROM hit"

FAVOURITE_COLOUR_PRINTER_SQL = _AS_OF + \
    "SELECT seq, key, name || ' now likes ''' || value || ''' the most' AS value FROM hit"

PRINTER_REPORT_SQL = _AS_OF + \
    "SELECT seq, key || ' alias ' || name || ' now likes ''' || value || ''' the most' AS line FROM hit"

PRINTER_MISSES_SQL = _AS_OF + """
SELECT s.seq, CASE WHEN s.key IS NULL THEN 'null_key'
                   WHEN s.value IS NULL THEN 'null_value'
                   ELSE 'no_hero' END AS reason
FROM s LEFT JOIN hit ON s.seq = hit.seq
WHERE hit.seq IS NULL
"""

_CURRENT = """
WITH heroes AS (
  SELECT key, value FROM (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r
    FROM hero_updates WHERE key IS NOT NULL)
  WHERE r = 1 AND value IS NOT NULL
)
"""

HERO_TABLE_SQL = _CURRENT + "SELECT key, value FROM heroes"

HERO_COLOUR_ENRICHED_CURRENT_SQL = _CURRENT + """
SELECT e.seq, e.key, e.value, h.value AS name
FROM hero_colour_events e JOIN heroes h ON e.key = h.key
WHERE e.value IS NOT NULL
"""

HERO_COLOUR_EVENT_COUNTS_SQL = """
SELECT key, count(*) AS n FROM hero_colour_events
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

HERO_LATEST_COLOUR_SQL = """
SELECT key, value, seq FROM (
  SELECT key, value, seq, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r
  FROM hero_colour_events WHERE key IS NOT NULL)
WHERE r = 1 AND value IS NOT NULL
"""

HERO_FAVOURITE_TOTALS_SQL = """
WITH cur AS (
  SELECT key, value FROM (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r
    FROM hero_colour_events WHERE key IS NOT NULL)
  WHERE r = 1 AND value IS NOT NULL
),
named AS (SELECT DISTINCT value FROM hero_colour_events WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT named.value AS key, count(cur.key) AS n
FROM named LEFT JOIN cur ON named.value = cur.value GROUP BY named.value
"""

CHOICE_PAYLOAD_EXPORT_SQL = """
SELECT seq, key || ':' || value AS value FROM hero_colour_events
WHERE key IS NOT NULL AND value IS NOT NULL
"""

HERO_NAME_HISTORY_SQL = """
WITH r AS (
  SELECT key, seq, value,
         lag(value) OVER (PARTITION BY key ORDER BY seq) AS before,
         row_number() OVER (PARTITION BY key ORDER BY seq) > 1 AS had,
         row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1 AS last
  FROM hero_updates WHERE key IS NOT NULL
)
SELECT key, count(*) AS versions,
       CAST(sum(CASE WHEN value IS NOT NULL AND NOT had THEN 1 ELSE 0 END) AS BIGINT) AS inserts,
       CAST(sum(CASE WHEN value IS NOT NULL AND had AND before IS NOT NULL AND before <> value
                THEN 1 ELSE 0 END) AS BIGINT) AS renames,
       CAST(sum(CASE WHEN value IS NOT NULL AND had AND before = value THEN 1 ELSE 0 END) AS BIGINT) AS resends,
       CAST(sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS deletes,
       CAST(sum(CASE WHEN value IS NOT NULL AND had AND before IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS reinserts,
       bool_or(last AND value IS NOT NULL) AS present
FROM r GROUP BY key
"""

SENTENCE_TOPIC_REPORT_SQL = """
SELECT DISTINCT seq, key || ' alias ' || value AS line FROM sentence_topic
"""

HERO_TIMELINE_SQL = """
WITH points AS (SELECT key, seq FROM hero_updates WHERE key IS NOT NULL
                UNION SELECT key, seq FROM hero_colour_events WHERE key IS NOT NULL),
states AS (
  SELECT p.key, p.seq, CASE WHEN n.value IS NOT NULL AND c.value IS NOT NULL
                            THEN {'name': n.value, 'colour': c.value} END AS state
  FROM points p ASOF LEFT JOIN hero_updates n ON p.key = n.key AND p.seq >= n.seq
                ASOF LEFT JOIN hero_colour_events c ON p.key = c.key AND p.seq >= c.seq
),
starts AS (
  SELECT * FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY key ORDER BY seq)
),
stretches AS (SELECT *, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS to_seq FROM starts)
SELECT key, seq AS from_seq, to_seq, state.name AS name, state.colour AS colour FROM stretches WHERE state IS NOT NULL
"""

HERO_PROFILE_SQL = f"""
WITH names AS ({HERO_TABLE_SQL}),
choices AS ({LATEST_CHOICE_SQL}),
colours AS ({HERO_LATEST_COLOUR_SQL})
SELECT coalesce(n.key, c."user", s.key) AS alias, n.value AS name, c.colour AS choice_colour, s.value AS stream_colour
FROM names n FULL JOIN choices c ON n.key = c."user" FULL JOIN colours s ON s.key = coalesce(n.key, c."user")
"""
