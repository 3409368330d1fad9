"""Packing of tokenised documents into training windows of fixed length.

Documents are cut into whole windows and one rest.  Rests are packed online by the
sum-of-squares rule: each goes to the fill level at which the sum of squared counts of
partly filled windows, per level, ends up least.  That keeps windows of all levels at
hand and so leaves few gaps.  The state is one array of counts per level.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .frames import map_rows, ship_package
from .tokens import default_vocabulary, encoder

WINDOW = 2048
# Pieces that one packer places, on average; its memory is bounded by this, and the
# few windows it leaves partly filled weigh little against so many.
PIECES_PER_PACKER = 100_000


def cut_pieces(docs: DataFrame, window: int = WINDOW, end_id: int = 1, vocabulary: str | None = None,
               id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into pieces of up to ``window`` ids.

    Returns doc_id, start, length, ids_crc32 and doc_tokens per piece, and with
    ``with_ids`` the ids themselves as little-endian 32-bit integers.  A null text
    counts as empty and still gives its end id.
    """
    path, end = vocabulary or default_vocabulary(), end_id.to_bytes(4, "little")

    def rows(stream):
        encode = encoder(path)
        for key, text in stream:
            ids = encode(text or "") + end
            for at in range(0, len(ids), 4 * window):
                piece = ids[at:at + 4 * window]
                yield (key, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *[piece][:with_ids])

    return map_rows(docs.select(F.col(id_col).cast("long"), text_col), rows,
                    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
                    + ", ids binary" * with_ids)


def place_pieces(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares placement in the given order: each piece's window number and offset."""
    count = np.zeros(window + 1, dtype=np.int64)
    open_at: list[list[int]] = [[] for _ in range(window + 1)]
    where, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    used, never = 0, np.iinfo(np.int64).max
    for i, size in enumerate(lengths.tolist()):
        # Moving a window from level h to h + size changes the sum by 2 (n[h+size] - n[h] + 1);
        # empty and full windows count for nothing.
        rise = 2 * (count[size:] - count[:window + 1 - size] + 1)
        rise[count[:window + 1 - size] == 0] = never
        rise[0] = 2 * count[size] + 1
        if size == window:
            rise[0] = 0
        elif count[window - size]:
            rise[-1] = 1 - 2 * count[window - size]
        level = int(rise.argmin())
        if level:
            count[level] -= 1
            where[i] = open_at[level].pop()
        else:
            where[i], used = used, used + 1
        offset[i] = level
        if level + size < window:
            count[level + size] += 1
            open_at[level + size].append(where[i])
    return where, offset


def pack(pieces: DataFrame, window: int = WINDOW, per_packer: int = PIECES_PER_PACKER) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; pieces keep their columns.

    Pieces are dealt at random to packers of about ``per_packer`` pieces, which work
    side by side, so no group grows with the input or with repeated documents.  Pass a
    stored table, so that a task that runs again sees the same pieces.
    """
    ship_package(pieces.sparkSession)
    packers = max(1, round(pieces.count() / per_packer))
    kept = [c for c in pieces.columns if c != "ids"]
    dealt = pieces.select(*kept, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(packers)).alias("packer"))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        where, offset = place_pieces(group["length"].to_numpy(), window)
        return (group.drop_columns("packer")
                .append_column("sequence_id", pa.array((group["packer"].to_numpy() << 32) + where))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"{c} {t}" for c, t in dealt.drop("packer").dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("packer").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, window: int = WINDOW, end_id: int = 1, vocabulary: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack a table of documents: one row per piece with its window and offset."""
    return pack(materialize(cut_pieces(docs, window, end_id, vocabulary, id_col, text_col), "pieces"), window)


def windows(packed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The training windows themselves: sequence_id and its ids, without padding.

    ``pieces`` comes from ``cut_pieces`` with ids; document ids must be unique.
    """
    parts = packed.select("doc_id", "start", "sequence_id", "offset").join(
        pieces.select("doc_id", "start", "ids"), ["doc_id", "start"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda out, part: F.concat(out, part["ids"])).alias("ids"))
