"""Helpers that the corpus operations share."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def identified(docs: DataFrame, *columns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the named columns, the text, and a key for joins.

    The key is the pair (``row_id``, ``row_hash``): the id with null read as
    -1, and a hash of the text.  Rows that agree in both hold the same text,
    so repeated rows and repeated ids need no special case.
    """
    return docs.select(
        *[F.col(c) for c in columns],
        F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("row_id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("row_hash"),
        F.coalesce(F.col(text_col), F.lit("")).alias("row_text"))


def with_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The key of ``identified`` and the text, with all other columns in a struct ``row``.

    The struct keeps the columns apart from those that an operation adds,
    whatever their names are.  ``restored`` undoes it.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(
        F.struct(*others).alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("row_id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("row_hash"), F.col(text_col).alias("row_text"))


def restored(rows: DataFrame, columns: list[str], text: str = "row_text") -> DataFrame:
    """The original ``columns`` of rows from ``with_key``, with the text from column ``text``.

    A column ``n_chars`` follows the text.
    """
    own = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*[own[c].alias(c) if c in own else F.col("row")[c].alias(c) for c in columns])


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A number in (0, 1) that depends only on the given columns and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which all executors share.

    It is the one that ``spark.checkpoint.dir`` names.  A local session without
    that setting gets a temporary folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder and go on from there.

    It is stored as Parquet: compressed, and Spark knows its size when it plans
    joins.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
