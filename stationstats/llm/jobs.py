"""The operators applied to a folder of tables: each job takes ``(spark, data_dir)``.

``data_dir`` holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text) as
``<name>.parquet``.  A job sets the parameters meant for production and returns
checksums instead of texts, so its whole result can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, fresh_path
from ..sources.tables import read_table
from . import decontaminate, exact, language, lexical, licenses, packing, passages, quality, sharding, simhash, token_files

SHARDS = 24


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the rows with the same text stays."""
    return exact.find_duplicates(read_table(spark, data_dir, "documents"))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document under a reproducible shuffle into equal shards."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training windows of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and return what reading them back gives per document."""
    path = fresh_path(checkpoint_root(spark), "token_files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path)
    return token_files.read_tokens(spark, path, with_ids=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats the wording of benchmark items."""
    overlap = decontaminate.overlap(read_table(spark, data_dir, "benchmark"), "text")
    return read_table(spark, data_dir, "documents").select("doc_id", overlap.alias("o")).select(
        "doc_id", "o.n_words", "o.n_hit", F.size("o.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("o.items", ",").cast("binary"), 256).alias("items_sha256"), "o.contaminated")


def _held_out(col: str = "doc_id") -> Column:
    """Every fifth document by checksum of its id is kept from training."""
    return F.crc32(F.col(col).cast("string").cast("binary")) % 5 == 0


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.filter(~_held_out()))
    return docs.select("doc_id", _held_out().alias("held_out"), language.language(model, docs).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit(docs, read_table(spark, data_dir, "labels").filter(~_held_out()))
    return docs.select("doc_id", _held_out().alias("held_out"), quality.quality(model, docs).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return lexical.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or carries a notice of."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))
