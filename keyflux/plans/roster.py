"""Bulk load of the roster text file (``alias:real name`` lines) into the
hero table log.

A line is parsed like a choice payload: trailing ``':'`` removed, split at
each ``':'``, alias is field 1, name field 2, later fields ignored; fewer
than two fields is malformed.  Nothing is trimmed, so padding and carriage
returns stay.  A text file has no line order, so when an alias is listed with
two different names there is no "last one": all of its lines are rejected as
a conflict.  Identical repeats count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflux.functions import has_delimiter, leading_field, strip_trailing
from keyflux.sources import append_log, read_lines, table_path, write_table

LINES = "hero_lines"


def parsed(lines: DataFrame, line: str = "line", delimiter: str = ":") -> DataFrame:
    """``(line, key, value, ok)`` for every line; key and value are null
    unless ``ok``."""
    stripped = strip_trailing(line, delimiter)
    ok = F.coalesce(has_delimiter(stripped, delimiter), F.lit(False))
    return lines.select(
        F.col(line).alias("line"),
        F.when(ok, leading_field(stripped, 0, delimiter)).alias("key"),
        F.when(ok, leading_field(stripped, 1, delimiter)).alias("value"),
        ok.alias("ok"))


def _names_per_key(rows: DataFrame) -> DataFrame:
    # Two different names for a key show up as min != max; both aggregates
    # combine partially, so no key's lines are ever gathered in one place.
    return rows.filter("ok").groupBy("key").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def entries(lines: DataFrame) -> DataFrame:
    """One ``(key, value)`` per alias listed with exactly one name."""
    names = _names_per_key(parsed(lines))
    return names.filter(F.col("lo") == F.col("hi")).select("key", F.col("lo").alias("value"))


def rejects(lines: DataFrame) -> DataFrame:
    """``(line, reason)`` per distinct rejected line: ``malformed`` or ``conflict``."""
    rows = parsed(lines)
    conflicted = _names_per_key(rows).filter(F.col("lo") != F.col("hi")).select("key")
    malformed = rows.filter(~F.col("ok")).select("line", F.lit("malformed").alias("reason"))
    conflict = rows.filter("ok").join(conflicted, "key", "left_semi") \
        .select("line", F.lit("conflict").alias("reason"))
    # A line is either malformed or parses; the two sets never share a line.
    return malformed.unionByName(conflict).distinct()


def drift(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Where the roster file and the current hero table disagree:
    ``(key, roster_name, table_name, status)`` with status
    ``missing_in_table``, ``missing_in_roster``, ``conflict`` (the roster lists
    several names) or ``renamed`` (names differ exactly, so case and padding
    count).  Aliases that agree get no row.
    Both sides can grow with the data, so this is a shuffled full outer join
    with no broadcast."""
    from keyflux.operators import current_table
    several = F.col("lo") != F.col("hi")
    roster = _names_per_key(parsed(lines)).select(
        "key", F.when(~several, F.col("lo")).alias("roster_name"), several.alias("several"))
    table = current_table(updates).select("key", F.col("value").alias("table_name"))
    status = (F.when(F.col("several"), F.lit("conflict"))
               .when(F.col("table_name").isNull(), F.lit("missing_in_table"))
               .when(F.col("roster_name").isNull(), F.lit("missing_in_roster"))
               .when(F.col("roster_name") != F.col("table_name"), F.lit("renamed")))
    return (roster.join(table, "key", "full_outer")
                  .select("key", "roster_name", "table_name", status.alias("status"))
                  .filter(F.col("status").isNotNull()))


# -- jobs over a data folder -------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, LINES), text=False)


def hero_roster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries(_lines(spark, data_dir))


def hero_roster_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(_lines(spark, data_dir))


def hero_roster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from keyflux.sources import read_log
    return drift(_lines(spark, data_dir), read_log(spark, table_path(data_dir, "hero_updates")))


def run_roster_load(spark: SparkSession, lines_path: str, log_path: str, quarantine_path: str,
                    text: bool = True, sharing: Sequence[str] = ()) -> None:
    """Load a roster text file: append its entries to the table log under
    one new position, above all logs in ``sharing`` as well, and write the
    rejected lines to quarantine."""
    lines = read_lines(spark, lines_path, text=text)
    write_table(rejects(lines), quarantine_path)
    append_log(entries(lines), log_path, sharing=sharing)


def run_hero_roster_load(spark: SparkSession, lines_path: str, out_dir: str, sharing: Sequence[str] = ()) -> None:
    """Load a roster text file into ``<out>/hero_table_log`` (appended, one
    new position) with rejected lines in ``<out>/quarantine``."""
    run_roster_load(spark, lines_path, f"{out_dir}/hero_table_log", f"{out_dir}/quarantine", sharing=sharing)


# Check SQL (DuckDB) for the jobs above, over the landed tables as views.
_PARSED = """
WITH p AS (
  SELECT line, string_split(rtrim(line, ':'), ':') AS f FROM hero_lines
),
r AS (SELECT line, len(f) >= 2 AS ok, CASE WHEN len(f) >= 2 THEN f[1] END AS key,
             CASE WHEN len(f) >= 2 THEN f[2] END AS value FROM p),
k AS (SELECT key, count(DISTINCT value) AS names FROM r WHERE ok GROUP BY key)
"""

HERO_ROSTER_LOAD_SQL = _PARSED + """
SELECT DISTINCT r.key, r.value FROM r JOIN k ON r.key = k.key WHERE r.ok AND k.names = 1
"""

HERO_ROSTER_REJECTS_SQL = _PARSED + """
SELECT DISTINCT line, 'malformed' AS reason FROM r WHERE NOT ok
UNION
SELECT DISTINCT r.line, 'conflict' FROM r JOIN k ON r.key = k.key WHERE r.ok AND k.names > 1
"""

HERO_ROSTER_DRIFT_SQL = _PARSED + """,
roster AS (SELECT k.key, k.names, CASE WHEN k.names = 1 THEN min(r.value) END AS value
           FROM r JOIN k ON r.key = k.key WHERE r.ok GROUP BY k.key, k.names),
heroes AS (
  SELECT key, value FROM (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM hero_updates WHERE key IS NOT NULL)
  WHERE rn = 1 AND value IS NOT NULL
)
SELECT coalesce(ro.key, h.key) AS key, ro.value AS roster_name, h.value AS table_name,
       CASE WHEN ro.names > 1 THEN 'conflict'
            WHEN h.key IS NULL THEN 'missing_in_table'
            WHEN ro.key IS NULL THEN 'missing_in_roster'
            ELSE 'renamed' END AS status
FROM roster ro FULL OUTER JOIN heroes h ON ro.key = h.key
WHERE h.key IS NULL OR ro.key IS NULL OR ro.names > 1 OR ro.value <> h.value
"""
