"""Current-choice counts: how many users hold each value right now.

The log carries ``user:colour`` payloads (the key is ignored).  Each valid
record sets its user's current colour; counts per colour go up for the new
colour and down for the one the user left, so a colour that loses its last
user shows 0 instead of vanishing.  Parsing follows
``keyflux.operators.records.parse_pairs``: values without ``':'`` are
dropped silently, null values and ``'u:'``-style values are malformed and
quarantined, and nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyflux.functions import encode_long, occurrence_line, utc_date
from keyflux.operators import (
    current_members, drop_copies, heavy_keys, latest_by_key, malformed_pairs, membership_deltas,
    parse_pairs, previous_value, running_total, valid_pairs,
)
from keyflux.operators.ordering import ROWS_PER_SLICE
from keyflux.sources import append_records, read_log, table_path, write_lines, write_table

LOG = "choice_events"


def parsed(log: DataFrame) -> DataFrame:
    """Every record with ``status``, ``user`` and ``colour`` (see parse_pairs)."""
    return parse_pairs(log.select("seq", "ts", "value"), "value", "user", "colour")


def choices(log: DataFrame) -> DataFrame:
    """Valid records as ``(seq, ts, user, colour)``; copies not yet removed."""
    return valid_pairs(parsed(log)).select("seq", "ts", "user", "colour")


def pairs(log: DataFrame) -> DataFrame:
    """Staging table: one row per distinct valid record, ``(seq, user, colour)``."""
    return drop_copies(choices(log).select("seq", "user", "colour"))


def rejects(log: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct malformed record, ``(seq, value)``."""
    return drop_copies(malformed_pairs(parsed(log)).select("seq", "value"))


def latest(log: DataFrame) -> DataFrame:
    """Each user's latest colour: ``(user, colour, seq)``.  Copies need no
    removal: they share the winning position and the colour."""
    return latest_by_key(choices(log), "user", "seq", ["colour"], order_out="seq") \
        .select("user", "colour", "seq")


def deltas(log: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Signed membership changes ``(seq, key, delta)``: +1 into the chosen
    colour and, after the user's first choice, -1 out of the previous one."""
    valid = choices(log).select("seq", "user", "colour")
    heavy = heavy_keys(valid, "user", rows_per_slice=rows_per_slice)
    return membership_deltas(valid, "user", "colour", "seq", distinct_order=True, heavy=heavy)


def totals(log: DataFrame) -> DataFrame:
    """Members per colour now, zeros included: ``(key, n)``."""
    return current_members(choices(log), "user", "colour", "seq")


def changelog(log: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """The count changelog ``(seq, key, n)``: after each record, the new count
    of its colour and, when the user moved, of the colour left behind.  A
    re-choice of the same colour gives one row with the unchanged count.

    Two big shuffles, as the problem needs: by user to find each record's
    previous colour, and by colour for the running counts.  Only users and
    colours with more than ``rows_per_slice`` records are cut into slices.
    """
    valid = choices(log).select("seq", "user", "colour")
    users, colours = (heavy_keys(valid, key, rows_per_slice=rows_per_slice) for key in ("user", "colour"))
    net = membership_deltas(valid, "user", "colour", "seq", distinct_order=True, net=True, heavy=users)
    return running_total(net, "key", "seq", amount="delta", out="n", heavy=colours).select("seq", "key", "n")


def _with_previous(log: DataFrame, found: str | None = None) -> DataFrame:
    """Valid records with the colour that their user held before in ``_before``."""
    valid = choices(log).select("seq", "user", "colour")
    return previous_value(valid, "user", "seq", "colour", "_before", heavy=heavy_keys(valid, "user"), distinct_order=True, found=found)


def switches(log: DataFrame) -> DataFrame:
    """How restless each user is: ``(user, choices, switches)``.

    ``choices`` counts the user's distinct valid records and ``switches``
    those that moved them to a different colour than the one they held.
    """
    moved = (F.col("_had") & (F.col("_before") != F.col("colour"))).cast("long")
    return _with_previous(log, "_had").groupBy("user").agg(F.count(F.lit(1)).alias("choices"), F.sum(moved).alias("switches"))


def migration(log: DataFrame) -> DataFrame:
    """Where colours win and lose users: ``(from_colour, to_colour, moves, users)``.

    A move is a choice of another colour than the user's choice before.  Moves
    are first summed per user, so ``users`` needs no second look at the log.
    """
    moves = _with_previous(log).filter(F.col("_before") != F.col("colour")).groupBy(
        F.col("_before").alias("from_colour"), F.col("colour").alias("to_colour"), "user").agg(F.count("*").alias("moves"))
    return moves.groupBy("from_colour", "to_colour").agg(F.sum("moves").alias("moves"), F.count("*").alias("users"))


def changelog_topic(log: DataFrame) -> DataFrame:
    """The changelog in the counts topic's format ``(seq, key, value)``."""
    return changelog(log).select("seq", "key", encode_long("n").alias("value"))


def report(log: DataFrame) -> DataFrame:
    """Current counts as lines such as ``Teal occurred 0 times.``"""
    return totals(log).select(occurrence_line("key", "n").alias("line"))


def coalesced(log: DataFrame, period=None) -> DataFrame:
    """Member counts coalesced to one update per touched colour per period:
    ``(period, key, n)``.

    A period (by default the UTC date of ``ts``) publishes the counts that
    hold once every record stamped in it or earlier is applied, each user
    holding the colour of their highest-position such record.  A colour is
    touched in a period when a record of that period names it or when a user
    leaves it then.  Late and broken stamps simply fall in their own periods.

    Work per user is one row per period after a partial aggregate, so a
    prolific user costs no more than a quiet one.
    """
    per = utc_date("ts") if period is None else period
    valid = choices(log).withColumn("period", per)
    last_in_period = valid.groupBy("user", "period").agg(
        F.max_by(F.struct("colour", "seq"), F.col("seq")).alias("_last"))
    upto = Window.partitionBy("user").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holding = last_in_period.withColumn(
        "_now", F.max_by(F.col("_last"), F.col("_last.seq")).over(upto)["colour"])
    holding = holding.withColumn("_before", F.lag("_now").over(Window.partitionBy("user").orderBy("period")))
    moved = holding.filter(F.col("_before").isNull() | (F.col("_before") != F.col("_now")))
    enter = moved.select("period", F.col("_now").alias("key"), F.lit(1).cast("long").alias("d"))
    leave = moved.filter(F.col("_before").isNotNull()) \
        .select("period", F.col("_before").alias("key"), F.lit(-1).cast("long").alias("d"))
    named = valid.select("period", F.col("colour").alias("key"), F.lit(0).cast("long").alias("d"))
    per_period = named.unionByName(enter).unionByName(leave).groupBy("period", "key") \
        .agg(F.sum("d").alias("d"))
    running = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.select("period", "key", F.sum("d").over(running).cast("long").alias("n"))


# -- jobs over a data folder -------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, LOG))


def favourite_colour_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog(_log(spark, data_dir))


def favourite_colour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals(_log(spark, data_dir))


def choice_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs(_log(spark, data_dir))


def choice_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(_log(spark, data_dir))


def latest_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest(_log(spark, data_dir))


def choice_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return deltas(_log(spark, data_dir))


def favourite_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(_log(spark, data_dir))


def favourite_changelog_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog_topic(_log(spark, data_dir))


def favourite_coalesced_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return coalesced(_log(spark, data_dir))


def favourite_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    return switches(_log(spark, data_dir))


def colour_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration(_log(spark, data_dir))


def run_favourite_colour_counter(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Replay the whole log: append to the counts topic and write the quarantine."""
    log = _log(spark, data_dir)
    append_records(changelog_topic(log), f"{out_dir}/counts_topic")
    write_table(rejects(log), f"{out_dir}/quarantine")


def run_choice_parse(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the staging table of parsed pairs and the quarantine."""
    log = _log(spark, data_dir)
    write_table(pairs(log), f"{out_dir}/staging")
    write_table(rejects(log), f"{out_dir}/quarantine")


def run_favourite_count_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_lines(report(_log(spark, data_dir)), f"{out_dir}/report")


# Check SQL (DuckDB) for the jobs above, over the landed tables as views.
_PARSED = """
WITH recs AS (SELECT DISTINCT seq, value FROM choice_events),
parsed AS (
  SELECT seq, value, string_split(rtrim(value, ':'), ':') AS f FROM recs
),
pairs AS (
  SELECT seq, f[1] AS "user", f[2] AS colour FROM parsed
  WHERE value IS NOT NULL AND contains(value, ':') AND len(f) >= 2
)
"""

CHOICE_PARSE_SQL = _PARSED + 'SELECT seq, "user", colour FROM pairs'

CHOICE_REJECTS_SQL = _PARSED + """
SELECT seq, value FROM parsed
WHERE value IS NULL OR (contains(value, ':') AND len(f) < 2)
"""

LATEST_CHOICE_SQL = _PARSED + """
SELECT "user", colour, seq FROM pairs
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) = 1
"""

CHOICE_DELTAS_SQL = _PARSED + """
SELECT seq, colour AS key, CAST(1 AS BIGINT) AS delta FROM pairs
UNION ALL
SELECT seq, prev, CAST(-1 AS BIGINT) FROM (
  SELECT seq, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS prev FROM pairs)
WHERE prev IS NOT NULL
"""

FAVOURITE_COLOUR_TOTALS_SQL = _PARSED + """,
latest AS (SELECT "user", colour FROM pairs
           QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) = 1)
SELECT g.colour AS key, count(l."user") AS n
FROM (SELECT DISTINCT colour FROM pairs) g LEFT JOIN latest l ON g.colour = l.colour
GROUP BY 1
"""

FAVOURITE_COUNT_REPORT_SQL = _PARSED + """,
latest AS (SELECT "user", colour FROM pairs
           QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) = 1)
SELECT g.colour || ' occurred ' || CAST(count(l."user") AS VARCHAR) || ' times.' AS line
FROM (SELECT DISTINCT colour FROM pairs) g LEFT JOIN latest l ON g.colour = l.colour
GROUP BY g.colour
"""

_CHANGELOG = _PARSED + """,
moves AS (
  SELECT seq, colour, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS prev FROM pairs
),
net AS (
  SELECT seq, colour AS key, CASE WHEN prev = colour THEN 0 ELSE 1 END AS delta FROM moves
  UNION ALL
  SELECT seq, prev, -1 FROM moves WHERE prev IS NOT NULL AND prev <> colour
),
changelog AS (
  SELECT seq, key, CAST(sum(delta) OVER (PARTITION BY key ORDER BY seq) AS BIGINT) AS n FROM net
)
"""

FAVOURITE_COLOUR_COUNTER_SQL = _CHANGELOG + "SELECT seq, key, n FROM changelog"

FAVOURITE_CHANGELOG_TOPIC_SQL = _CHANGELOG + \
    "SELECT seq, key, unhex(lpad(hex(n), 16, '0')) AS value FROM changelog"

FAVOURITE_SWITCHES_SQL = _PARSED + """
SELECT "user", count(*) AS choices,
       CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> colour THEN 1 ELSE 0 END) AS BIGINT) AS switches
FROM (SELECT "user", colour, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS prev FROM pairs)
GROUP BY "user"
"""

FAVOURITE_COALESCED_DAILY_SQL = """
WITH recs AS (SELECT DISTINCT seq, ts, value FROM choice_events),
parsed AS (
  SELECT seq, ts, value, string_split(rtrim(value, ':'), ':') AS f FROM recs
),
pairs AS (
  SELECT seq, CAST(timezone('UTC', ts) AS DATE) AS period, f[1] AS "user", f[2] AS colour FROM parsed
  WHERE value IS NOT NULL AND contains(value, ':') AND len(f) >= 2
),
last_in_period AS (
  SELECT "user", period, arg_max(colour, seq) AS colour, max(seq) AS last_seq FROM pairs GROUP BY 1, 2
),
holding AS (
  SELECT "user", period,
         arg_max(colour, last_seq) OVER (PARTITION BY "user" ORDER BY period
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS now
  FROM last_in_period
),
moves AS (
  SELECT period, now, lag(now) OVER (PARTITION BY "user" ORDER BY period) AS before FROM holding
),
marks AS (
  SELECT period, now AS key, 1 AS d FROM moves WHERE before IS NULL OR before <> now
  UNION ALL
  SELECT period, before, -1 FROM moves WHERE before IS NOT NULL AND before <> now
  UNION ALL
  SELECT period, colour, 0 FROM pairs
),
per_period AS (SELECT period, key, sum(d) AS d FROM marks GROUP BY 1, 2)
SELECT period, key, CAST(sum(d) OVER (PARTITION BY key ORDER BY period) AS BIGINT) AS n FROM per_period
"""

COLOUR_MIGRATION_SQL = _PARSED + """
SELECT prev AS from_colour, colour AS to_colour, count(*) AS moves, count(DISTINCT "user") AS users
FROM (SELECT "user", colour, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS prev FROM pairs)
WHERE prev <> colour GROUP BY 1, 2
"""
