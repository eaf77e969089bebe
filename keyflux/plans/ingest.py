"""Landing raw logs and text files as tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflux.functions import fold_case
from keyflux.sources import land_log, read_lines, table_path, write_table

# A byte-order mark that an editor may leave at the start of a text file.
BYTE_ORDER_MARK = "\ufeff"
# Lines starting with this mark are comments in the colour list.
COMMENT = "#"


def colour_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour log, one row per record, every column as stored."""
    return land_log(spark, table_path(data_dir, "colour_events"))


def choice_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The choice log, one row per record, every column as stored."""
    return land_log(spark, table_path(data_dir, "choice_events"))


def palette_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour list, one row per line, nothing parsed or removed."""
    return read_lines(spark, table_path(data_dir, "palette"), text=False)


def colours(lines: DataFrame) -> DataFrame:
    """The colour list as colours: ``(colour, lines)``.

    A byte-order mark and surrounding spaces are removed, blank lines and
    comment lines are skipped, and a colour is its lower-cased word, so
    ``Azure`` and ``azure`` are one colour; ``lines`` counts the lines that
    name it.
    """
    word = F.trim(F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, ""))
    words = lines.select(word.alias("w")).filter((F.col("w") != "") & ~F.col("w").startswith(COMMENT))
    return words.groupBy(fold_case("w").alias("colour")).agg(F.count(F.lit(1)).alias("lines"))


def palette_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour list, cleaned: one row per colour."""
    return colours(palette_lines(spark, data_dir))


def run_log_ingest(spark: SparkSession, log_path: str, out_path: str) -> None:
    """Check a raw log against its schema and write the landed table."""
    write_table(land_log(spark, log_path), out_path)


def run_colour_log_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    run_log_ingest(spark, table_path(data_dir, "colour_events"), f"{out_dir}/colour_log")


def run_choice_log_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    run_log_ingest(spark, table_path(data_dir, "choice_events"), f"{out_dir}/choice_log")


# Check SQL (DuckDB), over the landed tables as views.
COLOUR_LOG_INGEST_SQL = "SELECT DISTINCT seq, ts, key, value FROM colour_events"
CHOICE_LOG_INGEST_SQL = "SELECT DISTINCT seq, ts, key, value FROM choice_events"
PALETTE_LINES_SQL = "SELECT line FROM palette"
PALETTE_COLOURS_SQL = """
SELECT lower(w) AS colour, count(*) AS lines
FROM (SELECT trim(regexp_replace(line, '^\ufeff', '')) AS w FROM palette)
WHERE w <> '' AND NOT starts_with(w, '#')
GROUP BY 1
"""
