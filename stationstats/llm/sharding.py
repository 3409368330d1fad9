"""Reproducible global shuffle into shards, where every row's place can be computed.

Rows are numbered in a fixed order; a keyed permutation of 0 to N-1 then gives each
number its place.  The permutation is a Feistel network over the next power of four,
walked until it lands below N, so it needs no table and can be inverted: given a shard
and a slot, ``row_at`` names the row number there without reading any data.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .frames import number_rows, ship_package, utf8

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit hash of each value (multiply and shift)."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The place of each number under the permutation of 0..n-1 that ``seed`` selects."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [(seed * ROUNDS + r + 1) * 0x2545F4914F6CDD1D % (1 << 64) for r in range(ROUNDS)]
    out = np.array(numbers, dtype=np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left, key) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, n: int, shards: int, seed: int = 0) -> int:
    """The row number that lies at ``slot`` of ``shard``."""
    return int(permute([slot * shards + shard], n, seed, inverse=True)[0])


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Deal all rows out to ``shards`` shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, row_number (by
    id, checksum and size, nulls first), shard and slot (0, 1, 2, ... within its shard).
    A null text counts as empty.  Repeated rows get places of their own.  The same rows
    and seed give the same places, however the table is stored.
    """
    sizes = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        (F.length(utf8(text_col)) + 8).cast("long").alias("size"),
                        F.crc32(utf8(text_col)).alias("text_crc32"))
    rows = number_rows(sizes, ["doc_id", "text_crc32", "size"], lambda df: materialize(df, "numbered"))
    n = rows.count()
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, seed))

    return rows.withColumn("_place", place("row_number")).select(
        "doc_id", "size", "text_crc32", "row_number", (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> str:
    """Write ``docs`` as one folder per shard, its rows in slot order; ids must be unique."""
    rows = docs.join(placed.select(F.col("doc_id").alias(id_col), "shard", "slot"), id_col)
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path))
    return path
