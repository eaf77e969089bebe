"""Tables that live jobs keep up to date.

A table lies in a folder as a few parts.  Each micro-batch adds a part with the
rows it changed.  Four parts of one size become one of the next size, and so on:
a million batches leave at most thirty parts, and a row is written again ten
times in all, however large the table is.  A small version file names the current parts and is written last:
readers see a batch's changes as a whole or not at all.

The first column is the key and the last one orders the versions of a row: the
highest wins, also when it came earlier.  A null in the second column marks a
deleted key, which stays in the table so that a late row can't bring it back.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from keyflux.operators import latest_by_key

# Merges of one size after which the folder of a part is used again.
KEPT = 16
VERSION = "number long, query string, batch long, columns string, parts array<long>"


class Version(NamedTuple):
    """The state of a table after one micro-batch of a query."""

    number: int = 0
    query: str = ""
    batch: int = -1
    columns: str = ""
    parts: tuple[int, ...] = ()


class LiveTable:
    """The table in the folder ``path``; ``columns`` are its names and types.

    One job at a time may write it; ``fan`` parts are merged into one.  A part
    that is merged stays for twelve more batches at least, which is how long a
    reader can take.
    """

    def __init__(self, path: str, columns: str, fan: int = 4):
        self.path, self.columns, self.fan = path.rstrip("/"), columns, fan
        self._known: list[Version] | None = None

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All rows as the micro-batch finds them, deleted keys included.

        A repeated batch finds the same rows as the first time, although its
        changes may be in the table already.
        """
        return _rows(spark, self.path, self._before(spark, batch_id)._replace(columns=self.columns))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's changed rows, at most one for each key; a repeated batch replaces them.

        If ``changes`` lack the last column, it is the version's number.
        """
        spark = changes.sparkSession
        last = self._before(spark, batch_id)
        names = StructType.fromDDL(self.columns).names
        number = last.number + 1
        if names[-1] not in changes.columns:
            changes = changes.withColumn(names[-1], F.lit(number).cast("long"))
        size = 0  # as a power of ``fan``, in batches
        while number % self.fan ** (size + 1) == 0:
            size += 1
        # Of each smaller size there are fan - 1 parts by now, and they are the latest.
        kept = max(0, len(last.parts) - size * (self.fan - 1))
        parts, merged, rows = last.parts[:kept], last.parts[kept:], changes.select(*names)
        if merged:
            rows = _latest(_stored(spark, self.path, last._replace(columns=self.columns, parts=merged)).unionByName(rows))
        part = size * KEPT + number // self.fan ** size % KEPT
        rows.write.mode("overwrite").parquet(f"{self.path}/part={part}")
        version = Version(number, _query(spark), batch_id, self.columns, (*parts, part))
        fields = [F.array(*map(F.lit, v)) if isinstance(v, tuple) else F.lit(v) for v in version]
        row = spark.range(1, numPartitions=1).select(*[
            value.cast(field.dataType).alias(field.name) for value, field in zip(fields, StructType.fromDDL(VERSION))])
        # Two files take turns, so one is whole at any time.
        row.write.mode("overwrite").parquet(f"{self.path}/version/{number % 2}")
        self._known = [version, last]

    def changed(self, spark: SparkSession) -> DataFrame:
        """The rows of the last ``upsert``, for tables whose last column is the version's number."""
        version = self._known[0]
        rows = _stored(spark, self.path, version._replace(parts=version.parts[-1:]))
        return rows.filter(F.col(rows.columns[-1]) == version.number)

    def _before(self, spark: SparkSession, batch_id: int) -> Version:
        if self._known is None:
            self._known = _versions(spark, self.path)
        return next((v for v in self._known if (v.query, v.batch) != (_query(spark), batch_id)), Version())


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a live table, without deleted keys."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no live table in {path}")
    rows = _rows(spark, path, versions[0])
    return rows.filter(F.col(rows.columns[1]).isNotNull())


def _query(spark: SparkSession) -> str:
    """The id that a live query keeps across restarts on its checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def _versions(spark: SparkSession, path: str) -> list[Version]:
    """The last two versions, newest first."""
    files = spark.read.schema(VERSION).option("recursiveFileLookup", True).option("ignoreMissingFiles", True)
    try:
        found = files.parquet(f"{path}/version").collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted((Version(*row[:4], tuple(row.parts)) for row in found), reverse=True)


def _stored(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """The rows of all parts, with several versions of a key."""
    schema = StructType.fromDDL(version.columns)
    if not version.parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/part={part}" for part in version.parts])


def _rows(spark: SparkSession, path: str, version: Version) -> DataFrame:
    rows = _stored(spark, path, version)
    return rows if len(version.parts) < 2 else _latest(rows)


def _latest(rows: DataFrame) -> DataFrame:
    key, *values, order = rows.columns
    return latest_by_key(rows, key, order, values, order_out=order)
