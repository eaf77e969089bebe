"""Writers: tables, text outputs and appends to a log."""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflux.sources.schemas import LOG_SCHEMA


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result table (quarantine, staging, landed log) as Parquet."""
    df.write.mode(mode).parquet(path)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one UTF-8 text line per row."""
    df.select(F.col(column).cast("string")).write.mode(mode).option("lineSep", "\n").text(path)


def append_records(df: DataFrame, path: str) -> None:
    """Append ``(seq, key, value)`` rows to a log, stamped with their ``ts`` or else the time of writing.

    Records whose position and key the log already has are left out, so a
    replay that runs again adds only what is new.
    """
    records = df.select("seq", "ts" if "ts" in df.columns else F.current_timestamp().alias("ts"), "key", "value")
    if next_seq(df.sparkSession, path) > 1:
        there = df.sparkSession.read.parquet(path).select(F.col("seq").alias("_seq"), F.col("key").alias("_key"))
        records = records.join(there, (F.col("seq") == F.col("_seq")) & F.col("key").eqNullSafe(F.col("_key")), "left_anti")
    records.write.mode("append").parquet(path)


def next_seq(spark: SparkSession, *log_paths: str) -> int:
    """The position after the last record of all given logs (1 if they are new)."""
    return max((_next_seq(spark, path) for path in log_paths), default=1)


def _next_seq(spark: SparkSession, log_path: str) -> int:
    where = urlparse(log_path)
    if where.scheme in ("", "file") and not os.path.exists(where.path):
        return 1
    try:
        top = spark.read.parquet(log_path).agg(F.max("seq")).first()[0]
    except AnalysisException as exc:  # a log that does not exist yet starts at 1
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return 1
        raise
    return 1 if top is None else int(top) + 1


def append_log(df: DataFrame, path: str, seq: int | None = None, sharing: Sequence[str] = ()) -> None:
    """Append ``(key, value)`` rows to a log under one new position.

    All rows of one load share ``seq`` (the next free position when None), so
    a later reader sees the load as a single step of the log.  ``sharing`` names
    the other logs of the same sequence; the new position is above theirs too,
    so that what was joined with this log before stays as it was.
    """
    spark = df.sparkSession
    pos = next_seq(spark, path, *sharing) if seq is None else seq
    out = df.select(
        F.lit(pos).cast("long").alias("seq"),
        F.current_timestamp().alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
    out.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields]).write.mode("append").parquet(path)
