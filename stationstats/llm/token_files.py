"""Token files: one array of ids per segment, with document boundaries in Elias-Fano form.

A boundary list is monotone, so each entry is split into low bits, stored as they are,
and a high part, stored as the gaps between ones of a bit vector.  That takes about
2 + log2(ids per document) bits a document.  The position of every 256th one is kept
too, so ``Boundaries.select`` finds any offset by scanning a few bytes.

Segments are rows of a Parquet table and are written by Spark's own writer, so they
reach any store that the session can write to, and a task that runs again leaves no
half-written file behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import map_rows, starts
from .tokens import default_vocabulary, encoder

# Ids after which a segment is closed; a document is never split over segments.
SEGMENT_IDS = 1_000_000
SAMPLE = 256
_HEAD = struct.Struct("<QQB")


class Boundaries:
    """A monotone list of offsets, read from its Elias-Fano bytes."""

    def __init__(self, data: bytes):
        self.n, self.last, self.low_bits = _HEAD.unpack_from(data)
        at = _HEAD.size
        samples = -(-self.n // SAMPLE)
        self.samples = np.frombuffer(data, "<u8", samples, at)
        at += 8 * samples
        low = -(-self.n * self.low_bits // 8)
        self.low = np.frombuffer(data, np.uint8, low, at)
        self.high = np.frombuffer(data, np.uint8, offset=at + low)

    @staticmethod
    def encode(offsets: Iterable[int]) -> bytes:
        """Elias-Fano bytes of a non-decreasing list of offsets."""
        x = np.fromiter(offsets, dtype=np.uint64)
        n, last = len(x), int(x[-1]) if len(x) else 0
        bits = max(0, (last // max(n, 1)).bit_length() - 1)
        low = ((x[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        ones = (x >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        return b"".join([_HEAD.pack(n, last, bits), ones[::SAMPLE].astype("<u8").tobytes(),
                         np.packbits(low.ravel(), bitorder="little").tobytes(),
                         np.packbits(high, bitorder="little").tobytes()])

    def _lows(self, first: int, count: int) -> np.ndarray:
        """The low parts of ``count`` entries from ``first`` on."""
        begin, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[begin // 8:-(-end // 8)], bitorder="little")
        bits = bits[begin % 8:begin % 8 + end - begin].reshape(count, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Offset number ``i``: from the sampled one before it, scan to the right one."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, seen = at // 8, -int(np.bitwise_count(self.high[at // 8] & np.uint8((1 << at % 8) - 1)))
        while seen + (here := int(np.bitwise_count(self.high[byte]))) <= left:
            seen, byte = seen + here, byte + 1
        ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))
        return (byte * 8 + int(ones[left - seen]) - i << self.low_bits) + int(self._lows(i, 1)[0])

    def all(self) -> np.ndarray:
        """Every offset in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        return (ones - np.arange(self.n) << self.low_bits) + self._lows(0, self.n)


def write_tokens(docs: DataFrame, path: str, end_id: int = 0, vocabulary: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text", segment_ids: int = SEGMENT_IDS) -> str:
    """Tokenise all documents and write them as segments in ascending order of their id.

    Each document is followed by ``end_id``.  A null text counts as empty; a null id
    comes first, and equal ids follow each other in the order of their texts.  Ids take
    two bytes when the vocabulary allows, else four.  Texts are dealt out by ranges of
    the document id, so each task writes one stretch of the order.
    """
    source = vocabulary or default_vocabulary()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange(parts, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
               .withColumn("part", F.spark_partition_id()))

    def segment(part: int, first: int, keys: list, ends: list[int], held: list[bytes]) -> tuple:
        ids = np.frombuffer(b"".join(held), "<u4")
        width = 2 if ids.max() < 1 << 16 else 4
        return part, first, len(ids), width, keys, Boundaries.encode(ends), ids.astype(f"<u{width}").tobytes()

    def rows(stream: Iterator[tuple]) -> Iterator[tuple]:
        encode, end = encoder(source), end_id.to_bytes(4, "little")
        first, total, keys, ends, held = 0, 0, [], [], []
        for key, text, part in stream:
            held.append(encode(text or "") + end)
            total += len(held[-1]) // 4
            keys.append(key)
            ends.append(total)
            if total >= segment_ids:
                yield segment(part, first, keys, ends, held)
                first, total, keys, ends, held = first + total, 0, [], [], []
        if keys:
            yield segment(part, first, keys, ends, held)

    map_rows(ordered, rows, "part int, first_id long, n_ids long, width int, doc_ids array<long>, "
             "boundaries binary, ids binary", batch_rows=1).write.parquet(path)
    return path


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read token files back: one row per document with doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32, and with ``with_ids`` its ids as an array.
    """
    segments = spark.read.parquet(path)
    placed = segments.join(F.broadcast(starts(segments, "part", F.sum("n_ids"))), "part")

    def rows(stream: Iterator[tuple]) -> Iterator[tuple]:
        for base, width, keys, boundaries, data in stream:
            ids = np.frombuffer(data, f"<u{width}").astype("<u4")
            begin = 0
            for key, end in zip(keys, Boundaries(boundaries).all().tolist()):
                own = ids[begin:end]
                yield (key, base + begin, end - begin, zlib.crc32(own.tobytes()), *[own.tolist()][:with_ids])
                begin = end

    return map_rows(placed.select(F.col("_start") + F.col("first_id"), "width", "doc_ids", "boundaries", "ids"), rows,
                    "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
