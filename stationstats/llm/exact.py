"""Exact duplicates, found through a persistent index of text digests.

The index is a bucketed table of one row per distinct text, sorted by digest, so that
new data meets it in a sort-merge anti-join that leaves the index where it lies.  Only
digests the index lacks are appended; texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, fresh_path
from ..sources.sinks import materialize
from .frames import LOWER_ASCII, free_name, join_groups, map_rows, text_udf, utf8


def digest(text: bytes) -> str:
    """SHA-256 of a UTF-8 text with A-Z lower-cased."""
    return hashlib.sha256(text.translate(LOWER_ASCII)).hexdigest()


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SHA-256 of each text with A-Z lower-cased; a null text counts as empty."""
    def rows(stream):
        for key, text in stream:
            yield key, digest(text)

    return map_rows(docs.select(F.col(id_col).cast("long"), utf8(text_col)), rows, "doc_id long, digest string")


class DigestIndex:
    """The digests of all texts seen so far and the id kept for each.

    ``path`` is a folder all executors share.  Opening the same path with the same
    number of buckets, also from a later session, continues the index.  A merge with
    the index runs one task a bucket, so size them for the rows it will hold.  Use it in
    a ``with`` block, or call ``close``: that takes the table out of the session's
    catalog and leaves the folder as it is.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.buckets, self.table = spark, buckets, f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()

    def close(self) -> None:
        """Forget the table's name; its files stay for the next index on that path."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def rows(self) -> DataFrame:
        """The index: digest and keep_id."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate ``docs`` against the index and itself, and append its new texts.

        Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input
        row.  Of equal new texts the row with the largest id stays; a text that the
        index held before keeps its earlier id, and no row with another id stays.
        ``group_size`` counts the rows of ``docs`` with that text.

        Ids name the same row in every call, so a job that stops after this call and
        runs again gets the same result.  Null ids lose to all others.  A row without
        an id cannot be told from its repeat, and stays where the index holds its text
        without an id.  Of rows repeated with id and text every copy is marked alike;
        ``keep_rows`` then leaves one.
        """
        digests = materialize(text_digests(docs, id_col, text_col), "digests")
        groups = materialize(digests.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n")), "digest_groups")
        new = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        (new.select("digest", F.col("last_id").alias("keep_id"))
            .repartition(self.buckets, "digest").sortWithinPartitions("digest")
            .write.insertInto(self.table))
        known = groups.join(self.rows().hint("merge"), "digest").select("digest", "keep_id", "n")
        return join_groups(digests, materialize(known, "digest_groups"), "digest", "n").select(
            "doc_id", "keep_id", F.col("n").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"))


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``DigestIndex.add`` of one table to a new, empty index."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with DigestIndex(spark, fresh_path(checkpoint_root(spark), "digest_index"), buckets) as index:
        return index.add(docs, id_col, text_col)


def keep_rows(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns, given the result of ``DigestIndex.add``.

    Most texts are kept by an id that occurs once, and their rows pass through an
    anti-join on ids.  Only rows whose id is repeated are compared by text as well, so
    one row stays of each text that such an id is kept for.
    """
    ids = materialize(found.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max("kept").alias("kept")).filter("n > 1 OR NOT kept"), "dropped_ids")
    single = docs.join(ids, docs[id_col].eqNullSafe(ids["doc_id"]), "left_anti")
    several = ids.filter("n > 1").select(F.col("doc_id").alias("several_id"))
    name = free_name(docs, "text_digest")
    repeated = docs.join(several, docs[id_col].eqNullSafe(several["several_id"]), "left_semi").withColumn(
        name, text_udf(lambda: digest, "string")(utf8(text_col)))
    stays = found.filter("kept").select("doc_id", "text_sha256").distinct()
    return single.unionByName(
        repeated.join(stays, repeated[id_col].eqNullSafe(stays["doc_id"]) & (repeated[name] == stays["text_sha256"]), "left_semi")
        .dropDuplicates([id_col, name]).drop(name))
