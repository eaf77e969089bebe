"""Occurrence counts: how often each value has occurred, ignoring case.

The log's key is ignored.  Each record's value is lower-cased and becomes its
key; a record with a null value cannot be read and goes to quarantine.  A
record delivered twice (same position) counts once.  Nothing is trimmed, so
``' azure'``, ``'azure'`` and ``''`` are three keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyflux.functions import encode_long, fold_case, occurrence_line, utc_date
from keyflux.operators import count_by_key, drop_copies, fold_values, key_by_value, heavy_keys, running_total
from keyflux.operators.ordering import ROWS_PER_SLICE
from keyflux.sources import append_records, read_log, table_path, write_lines, write_table

LOG = "colour_events"


def _readable(log: DataFrame) -> DataFrame:
    return log.filter(F.col("value").isNotNull())


def changelog(log: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Every record's new running total: ``(seq, key, n)``.

    ``n`` counts the records with the same folded key up to and including
    this one in log order.  The rows of a value with a large share of the log
    are spread over several tasks (see ``keyflux.operators.ordering``).
    """
    heavy = heavy_keys(key_by_value(fold_values(_readable(log))), "key", rows_per_slice=rows_per_slice)
    recs = drop_copies(_readable(log).select("seq", "value"))
    keyed = key_by_value(fold_values(recs)).select("seq", "key")
    return running_total(keyed, "key", "seq", out="n", heavy=heavy).select("seq", "key", "n")


def totals(log: DataFrame) -> DataFrame:
    """Current total per folded key: ``(key, n)``."""
    recs = key_by_value(fold_values(drop_copies(_readable(log).select("seq", "value"))))
    return count_by_key(recs, "key", "n")


def rejects(log: DataFrame) -> DataFrame:
    """Records that cannot be counted (null value): ``(seq, ts)``."""
    return drop_copies(log.filter(F.col("value").isNull()).select("seq", "ts"))


def coalesced(log: DataFrame, period=None) -> DataFrame:
    """One total per key per period, as a commit interval of one period would
    publish them: ``(period, key, n)``.

    ``period`` maps a row to its period; by default the UTC date of ``ts``.
    ``n`` counts the key's records in that period and every earlier one.
    Only the small ``(period, key)`` aggregate is windowed, one row per
    period for each key.
    """
    per = utc_date("ts") if period is None else period
    recs = drop_copies(_readable(log).select("seq", "ts", "value"))
    per_period = recs.groupBy(per.alias("period"), fold_case("value").alias("key")) \
        .agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.select("period", "key", F.sum("c").over(upto).cast("long").alias("n"))


def report(log: DataFrame) -> DataFrame:
    """Current totals as lines such as ``azure occurred 3 times.``"""
    return totals(log).select(occurrence_line("key", "n").alias("line"))


def palette_check(log: DataFrame, palette: DataFrame) -> DataFrame:
    """Current totals flagged by whether the colour is on the colour list:
    ``(key, n, on_palette)``.  Values off the list are typos, padding and
    junk worth a look; ``palette`` is the output of
    ``keyflux.plans.ingest.colours``.  Both sides are aggregates, so the join
    moves one row per distinct colour."""
    listed = palette.select(F.col("colour").alias("key"), F.lit(True).alias("on_palette"))
    return (totals(log).join(listed, "key", "left")
                       .select("key", "n", F.coalesce("on_palette", F.lit(False)).alias("on_palette")))


def changelog_topic(log: DataFrame) -> DataFrame:
    """The changelog in the counts topic's format: ``(seq, key, value)`` with
    ``value`` the 8-byte big-endian count."""
    return changelog(log).select("seq", "key", encode_long("n").alias("value"))


# -- jobs over a data folder -------------------------------------------------

def _log(spark: SparkSession, data_dir: str, *present: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, LOG), present=present)


def colour_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog(_log(spark, data_dir))


def colour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals(_log(spark, data_dir, "value"))


def colour_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(_log(spark, data_dir))


def colour_coalesced_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return coalesced(_log(spark, data_dir))


def colour_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(_log(spark, data_dir))


def colour_changelog_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog_topic(_log(spark, data_dir))


def colour_palette_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from keyflux.plans.ingest import palette_colours
    return palette_check(_log(spark, data_dir), palette_colours(spark, data_dir))


def run_colour_counter(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Replay the whole log: append to the counts topic and write the quarantine."""
    log = _log(spark, data_dir)
    append_records(changelog_topic(log), f"{out_dir}/counts_topic")
    write_table(rejects(log), f"{out_dir}/quarantine")


def run_colour_count_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_lines(report(_log(spark, data_dir)), f"{out_dir}/report")


# Check SQL (DuckDB) for the jobs above, over the landed tables as views.
# DuckDB lower-cases with the simple Unicode mapping; the full mapping Spark
# applies differs only for U+0130, which becomes 'i' + U+0307, so the SQL
# spells that one out (word-final sigma, the other difference, is context
# dependent and left aside).

_FOLD = "lower(replace(value, chr(304), 'i' || chr(775)))"

COLOUR_TOTALS_SQL = """
SELECT {fold} AS key, count(*) AS n
FROM (SELECT DISTINCT seq, value FROM colour_events WHERE value IS NOT NULL)
GROUP BY 1
""".replace("{fold}", _FOLD)

COLOUR_COUNTER_SQL = """
SELECT seq, {fold} AS key,
       row_number() OVER (PARTITION BY {fold} ORDER BY seq) AS n
FROM (SELECT DISTINCT seq, value FROM colour_events WHERE value IS NOT NULL)
""".replace("{fold}", _FOLD)

COLOUR_REJECTS_SQL = """
SELECT DISTINCT seq, ts FROM colour_events WHERE value IS NULL
"""

COLOUR_COALESCED_DAILY_SQL = """
SELECT period, key,
       CAST(sum(c) OVER (PARTITION BY key ORDER BY period) AS BIGINT) AS n
FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS period, {fold} AS key, count(*) AS c
      FROM (SELECT DISTINCT seq, ts, value FROM colour_events WHERE value IS NOT NULL)
      GROUP BY 1, 2)
""".replace("{fold}", _FOLD)

COLOUR_COUNT_REPORT_SQL = """
SELECT key || ' occurred ' || CAST(n AS VARCHAR) || ' times.' AS line
FROM (SELECT {fold} AS key, count(*) AS n
      FROM (SELECT DISTINCT seq, value FROM colour_events WHERE value IS NOT NULL)
      GROUP BY 1)
""".replace("{fold}", _FOLD)

COLOUR_CHANGELOG_TOPIC_SQL = """
SELECT seq, key, unhex(lpad(hex(n), 16, '0')) AS value
FROM (SELECT seq, {fold} AS key,
             row_number() OVER (PARTITION BY {fold} ORDER BY seq) AS n
      FROM (SELECT DISTINCT seq, value FROM colour_events WHERE value IS NOT NULL))
""".replace("{fold}", _FOLD)

COLOUR_PALETTE_CHECK_SQL = """
WITH totals AS (
  SELECT {fold} AS key, count(*) AS n
  FROM (SELECT DISTINCT seq, value FROM colour_events WHERE value IS NOT NULL) GROUP BY 1
),
listed AS (
  SELECT DISTINCT lower(w) AS colour
  FROM (SELECT trim(regexp_replace(line, '^\ufeff', '')) AS w FROM palette)
  WHERE w <> '' AND NOT starts_with(w, '#')
)
SELECT t.key, t.n, l.colour IS NOT NULL AS on_palette
FROM totals t LEFT JOIN listed l ON t.key = l.colour
""".replace("{fold}", _FOLD)
