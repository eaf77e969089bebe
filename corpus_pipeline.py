"""Prepare a corpus for training: filter, deduplicate, mix and pack documents.

    from corpus_pipeline import run
    run(spark, "/path/to/tables")

Every stage takes all rows that the one before returned.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from keyflux.llm import jaccard, language, mixing, packing, suffix_dedup
from keyflux.llm.common import read_table, shared_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.of_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return jaccard.one_of_each(docs)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 bytes and more, some 35 words, that occur more than once."""
    return suffix_dedup.without_repeats(docs, 200)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mixing.in_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.pack(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", remove_repeated_strings),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``.

    What a stage returns is written as Parquet below the shared checkpoint
    folder, and the next stage reads it from there.
    """
    docs = read_table(spark, folder, "documents")
    to = f"{shared_folder(spark)}/pipeline-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{to}/{name}")
        docs = spark.read.parquet(f"{to}/{name}")
    return docs
