"""Prepares a corpus for training: quality, duplicates, benchmark leaks, then packing.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before kept
and returns the documents that stay, with their columns; the last one returns packed
pieces.  ``run`` writes each result to the shared checkpoint folder as Parquet and hands
the written table on, so a lost executor never sends work back over a finished stage.
Rows without text stay in until duplicates are removed, where they count as equal texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.llm import decontaminate, exact, packing, quality, simhash
from stationstats.sources.sinks import materialize
from stationstats.sources.tables import read_table


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality model, trained on the given labels, accepts."""
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(quality.quality(model, docs) >= quality.ACCEPT)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id, and one row of it."""
    found = exact.find_duplicates(docs)
    return exact.keep_rows(docs, found)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id."""
    return simhash.keep_first(docs, simhash.near_duplicates(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat the wording of benchmark items."""
    overlap = decontaminate.overlap(read_table(spark, data_dir, "benchmark"), "text")
    return docs.filter(~overlap["contaminated"])


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in training windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
