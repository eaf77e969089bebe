"""Reading the counts topic back: string keys and 8-byte big-endian counts.

A record is well formed when its key is not null and its value is either
null (a tombstone, which deletes the key) or exactly 8 bytes.  Everything
else is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflux.functions import decode_long, is_long_width, occurrence_line
from keyflux.operators import current_table
from keyflux.plans.colour_counts import COLOUR_TOTALS_SQL, colour_totals
from keyflux.sources import read_count_topic, table_path, write_lines, write_table

TOPIC = "count_topic"


def classified(topic: DataFrame) -> DataFrame:
    """Every record with ``reason`` (null when well formed) and decoded ``n``."""
    reason = (F.when(F.col("key").isNull(), F.lit("null_key"))
               .when(F.col("value").isNotNull() & ~is_long_width("value"), F.lit("bad_width")))
    return topic.select("seq", "ts", "key", "value", reason.alias("reason"),
                        decode_long("value").alias("n"))


def decoded(topic: DataFrame) -> DataFrame:
    """Well-formed records ``(seq, key, n)``; ``n`` is null for a tombstone."""
    return classified(topic).filter(F.col("reason").isNull()).select("seq", "key", "n")


def rejects(topic: DataFrame) -> DataFrame:
    """Malformed records ``(seq, reason)``."""
    return classified(topic).filter(F.col("reason").isNotNull()).select("seq", "reason")


def totals(topic: DataFrame) -> DataFrame:
    """Current total per key ``(key, n)``: the latest well-formed record
    wins, even when an earlier one held a larger count; a tombstone there
    removes the key."""
    return current_table(decoded(topic), "key", "seq", "n").select("key", "n")


def report(topic: DataFrame) -> DataFrame:
    """Every count update as ``(seq, line)``, tombstones left out."""
    return decoded(topic).filter(F.col("n").isNotNull()) \
        .select("seq", occurrence_line("key", "n").alias("line"))


def audit(topic: DataFrame, recount: DataFrame) -> DataFrame:
    """The topic's totals next to a recount ``(key, n)`` of the log:
    ``(key, log_n, topic_n, agrees)``, also for keys that only one side has."""
    sides = recount.select("key", F.col("n").alias("log_n")).join(
        totals(topic).select("key", F.col("n").alias("topic_n")), "key", "full")
    return sides.select("key", "log_n", "topic_n", F.coalesce(F.col("log_n") == F.col("topic_n"), F.lit(False)).alias("agrees"))


# -- jobs over a data folder -------------------------------------------------

def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_count_topic(spark, table_path(data_dir, TOPIC))


def count_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(_topic(spark, data_dir))


def count_topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(_topic(spark, data_dir))


def count_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals(_topic(spark, data_dir))


def count_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(_topic(spark, data_dir))


def colour_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit(_topic(spark, data_dir), colour_totals(spark, data_dir))


def run_count_topic_decode(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    topic = _topic(spark, data_dir)
    write_table(decoded(topic), f"{out_dir}/decoded")
    write_table(rejects(topic), f"{out_dir}/quarantine")


def run_count_topic_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_lines(report(_topic(spark, data_dir)).select("line"), f"{out_dir}/report")


# Check SQL (DuckDB) for the jobs above, over the landed tables as views.
# A count is rebuilt from its bytes as an unsigned big-endian number, then
# shifted into the signed range.
_DECODED = """
WITH d AS (
  SELECT seq, key, value,
         CASE WHEN value IS NULL THEN NULL
              WHEN substr(hex(value), 1, 1) >= '8'
              THEN CAST(CAST(CAST('0x' || hex(value) AS UHUGEINT) AS HUGEINT)
                        - CAST('18446744073709551616' AS HUGEINT) AS BIGINT)
              ELSE CAST(CAST('0x' || hex(value) AS UHUGEINT) AS BIGINT)
         END AS n
  FROM count_topic
  WHERE key IS NOT NULL AND (value IS NULL OR octet_length(value) = 8)
)
"""

COUNT_TOPIC_DECODE_SQL = _DECODED + "SELECT seq, key, n FROM d"

COUNT_TOPIC_TOTALS_SQL = _DECODED + """
SELECT key, n FROM (
  SELECT key, n, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r FROM d)
WHERE r = 1 AND value IS NOT NULL
"""

COUNT_TOPIC_REPORT_SQL = _DECODED + """
SELECT seq, key || ' occurred ' || CAST(n AS VARCHAR) || ' times.' AS line FROM d WHERE value IS NOT NULL
"""

COUNT_TOPIC_REJECTS_SQL = """
SELECT seq, CASE WHEN key IS NULL THEN 'null_key' ELSE 'bad_width' END AS reason
FROM count_topic
WHERE key IS NULL OR (value IS NOT NULL AND octet_length(value) <> 8)
"""

COLOUR_COUNTS_AUDIT_SQL = f"""
WITH log AS ({COLOUR_TOTALS_SQL}), topic AS ({COUNT_TOPIC_TOTALS_SQL})
SELECT coalesce(log.key, topic.key) AS key, log.n AS log_n, topic.n AS topic_n, coalesce(log.n = topic.n, false) AS agrees
FROM log FULL JOIN topic ON log.key = topic.key
"""
