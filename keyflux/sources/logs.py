"""Readers for logs landed as Parquet, text files and the counts topic.

Files stand in for topics: a topic's records land as Parquet files carrying
the log position ``seq``.  Batch readers replay a log from its first record;
``stream_log`` follows a folder as new files arrive.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from keyflux.sources.schemas import COUNT_TOPIC_SCHEMA, LINES_SCHEMA, LOG_SCHEMA, SchemaMismatch, check_schema


# What a column reads as in a file that lacks it: values that no record holds.
_TEXT, _NUMBER = secrets.token_hex(16), secrets.randbits(59)
ABSENT = {StringType(): f"'{_TEXT}'", BinaryType(): f"X'{_TEXT}'", LongType(): f"-{_NUMBER}L",
          TimestampType(): f"timestamp_micros({_NUMBER})"}


def _with_defaults(schema: StructType) -> StructType:
    defaults = {f.name: dict.fromkeys(("CURRENT_DEFAULT", "EXISTS_DEFAULT"), ABSENT[f.dataType]) for f in schema.fields}
    return StructType([StructField(f.name, f.dataType, True, defaults[f.name]) for f in schema.fields])


def _complete(log: DataFrame, path: str, schema: StructType) -> DataFrame:
    """A log read with ``_with_defaults``; fails at a file that lacks a column in use."""
    return log.select(*[
        F.when(F.col(f.name) == F.expr(ABSENT[f.dataType]), F.raise_error(F.lit(f"a file of {path} lacks the column {f.name!r}")))
         .otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_log(spark: SparkSession, path: str, schema: StructType = LOG_SCHEMA, present: Sequence[str] = ()) -> DataFrame:
    """Read a landed log and check it against its declared schema.

    The columns are taken from the files and compared with ``schema`` (see
    ``check_schema``) so a producer that changes a type or adds a column fails
    the job instead of being cast or dropped silently.  So does a file that
    lacks a column which the job uses.  Files may lie in folders below ``path``,
    such as those of a live job's batches.  Records with a null in a column of
    ``present`` are left out, by the scan itself where the files allow it.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    try:
        check_schema(reader.option("mergeSchema", True).parquet(path), schema)
    except PySparkException as exc:
        if exc.getCondition() and exc.getCondition().startswith("CANNOT_MERGE_SCHEMA"):
            raise SchemaMismatch(f"the files of {path} differ in their types") from exc
        raise
    log = reader.schema(_with_defaults(schema)).parquet(path)
    for name in present:
        log = log.filter(F.col(name).isNotNull())
    return _complete(log, path, schema)


def land_log(spark: SparkSession, path: str, schema: StructType = LOG_SCHEMA) -> DataFrame:
    """The raw log as a table: one row per record, every column as stored.

    A record delivered twice appears twice in the files, equal in every
    column; it is kept once.  Nothing else is changed: nulls, case, padding
    and junk values stay.
    """
    return read_log(spark, path, schema).distinct()


def read_count_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts topic (binary values) with its declared schema."""
    return read_log(spark, path, COUNT_TOPIC_SCHEMA)


def read_lines(spark: SparkSession, path: str, text: bool = True) -> DataFrame:
    """One row per line of a UTF-8 text source, as ``line``.

    With ``text=True`` the path is a text file and only ``\\n`` ends a line,
    so a carriage return before it stays part of the line; the reader drops
    a UTF-8 byte-order mark at the very start of a file.  With
    ``text=False`` the lines were already landed as a Parquet table with a
    ``line`` column and are returned exactly as stored.
    """
    if text:
        return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return check_schema(spark.read.parquet(path), LINES_SCHEMA)


def stream_log(spark: SparkSession, path: str, schema: StructType = LOG_SCHEMA,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of landed log files as a stream, oldest file first.

    The stream fails at a file that lacks a column which the job uses.
    """
    reader = spark.readStream.schema(_with_defaults(schema)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _complete(reader.parquet(path), path, schema)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
