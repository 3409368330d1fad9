"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are cut into blocks.  If two differ in at most d bits, then at least
``blocks - d`` blocks agree, so every choice of that many blocks becomes a join key and
no close pair is missed.  Equal fingerprints are one node throughout, and inside a key
only a spanning forest of the close pairs is kept, so copies never turn into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .components import components
from .frames import LOWER_ASCII, free_name, join_groups, map_rows, text_udf, utf8

SHINGLE_WORDS = 4
MAX_BITS = 4
# Six blocks give 15 keys of 21 bits; more blocks give more and longer keys, for more rows.
BLOCKS = 6
# Fingerprints compared with each other in one go; larger keys are split into slices.
SLICE = 4096
_STEP = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer, 0 without words."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _STEP):
        end = min(n, at + _STEP)
        runs = zip(*(words[at + i:end + i] for i in range(shingle_words))) if len(words) > shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (long) of every row; a null text has no words."""
    def rows(stream):
        for key, text in stream:
            yield key, fingerprint(text, shingle_words)

    return map_rows(docs.select(F.col(id_col).cast("long"), utf8(text_col)), rows, "doc_id long, fingerprint long")


def _forest(values: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the values which chains of close pairs connect."""
    left = np.array(values, dtype=np.int64).view(np.uint64)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count(left ^ value) <= max_bits
            if near.any():
                reached.extend(left[near])
                yield from ((int(value.view(np.int64)), int(x)) for x in left[near].view(np.int64))
                left = left[~near]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``max_bits`` bits."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << cuts[b + 1]) - (1 << cuts[b]) for b in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sized = keyed.withColumn("n", F.count("*").over(Window.partitionBy("choice", "bits"))).filter("n > 1")
    # Every pair of slices of a key is a unit of work, so each pair of its values meets in one.
    own = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("n") / SLICE))
    units = sized.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / SLICE) - 1)))
    unit = ["choice", "bits", "first", "second"]
    units = units.select("choice", "bits", F.least("own", "other").alias("first"),
                         F.greatest("own", "other").alias("second"), "fingerprint")

    def rows(stream):
        for _, group in groupby(stream, key=lambda r: r[:4]):
            yield from _forest([r[4] for r in group], max_bits)

    return map_rows(units.repartition(*unit).sortWithinPartitions(*unit), rows, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id of every row.

    Rows are linked when their fingerprints differ in ``max_bits`` bits or fewer, and
    component_id is the smallest id that a row reaches over links, itself included.
    Null and empty texts have fingerprint 0 and are linked like any other.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = materialize(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "fingerprint_groups")
    roots = components(close_links(groups, max_bits))
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", "n", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(least, "root").select("fingerprint", "n", "component_id"), "fingerprint_groups")
    return join_groups(prints, named, "fingerprint", "n").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, found: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns, given the result of ``near_duplicates``.

    Of each group the smallest id stays, and null ids stay only in groups without any
    other.  An id may stand for several texts: each is then judged by its own
    fingerprint, which is computed again for such rows alone.
    """
    goes = ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = materialize(found.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(goes).alias("goes")).filter("goes"), "dropped_ids")
    stays = docs.join(ids, docs[id_col].eqNullSafe(ids["doc_id"]), "left_anti")
    several = ids.filter("n > 1").select(F.col("doc_id").alias("several_id"))
    name = free_name(docs, "text_print")
    repeated = docs.join(several, docs[id_col].eqNullSafe(several["several_id"]), "left_semi").withColumn(
        name, text_udf(lambda: partial(fingerprint, shingle_words=shingle_words), "long")(utf8(text_col)))
    gone = found.filter(goes).select("doc_id", "fingerprint").distinct()
    return stays.unionByName(repeated.join(
        gone, repeated[id_col].eqNullSafe(gone["doc_id"]) & (repeated[name] == gone["fingerprint"]), "left_anti").drop(name))
