"""Hard negatives: for an anchor and one of its positives, the most similar rows of other labels.

Vectors are indexed by an inverted multi-index.  Each half of a vector has a codebook of
its own, and a cell holds the vectors that share both codes.  An anchor's score in a cell
is at most the sum of two half scores: that with each half's centre, and that with the
farthest offset from it.  A heap visits the cells by this sum, highest first, and a
search stops once no cell left can change any of its windows.  Results are exact.

The index is cut into blocks of bounded size.  Each task holds one group of anchors and
streams blocks past it, so neither the rows nor the anchors have to fit into one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .frames import map_rows, ship_package

# Rows per block of the index, anchors per group, and the most tasks that a group's search is spread over.
BLOCK_ROWS, GROUP_ROWS, BANDS = 8192, 1024, 256
# Centres per half, and the rows that they are fitted on (those with the least hash of their id).
CENTRES, FIT_ROWS, FIT_TURNS = 16, 20_000, 8
# Rows scored at a time while cells are visited.
STEP_ROWS = 512
# Components are multiplied by this and rounded down, so scores are whole numbers.
SCALE = 256


def whole(vectors) -> np.ndarray:
    """Vectors with their components as whole numbers."""
    return np.floor(np.asarray(vectors, float) * SCALE)


def fit_centres(vectors: np.ndarray, centres: int = CENTRES, turns: int = FIT_TURNS) -> np.ndarray:
    """Centres of one half by k-means, begun at rows spread evenly over the given ones."""
    found = vectors[np.linspace(0, len(vectors) - 1, min(centres, len(vectors))).astype(int)].astype(float)
    for _ in range(turns):
        code = nearest(vectors, found)
        for i in range(len(found)):
            if (code == i).any():
                found[i] = vectors[code == i].mean(0)
    return found


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centre."""
    return ((centres ** 2).sum(1) - 2 * vectors @ centres.T).argmin(1)


class Block:
    """Rows of the index in the order of their cells."""

    def __init__(self, ids: bytes, labels: bytes, codes: bytes, vectors: bytes, books: tuple[np.ndarray, np.ndarray]):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.vectors = whole(np.frombuffer(vectors, np.float32).reshape(len(self.ids), -1))
        codes = np.frombuffer(codes, np.int16).reshape(-1, 2)
        first, second = codes[:, 0], codes[:, 1]
        self.books, self.half = books, books[0].shape[1]
        n = len(books[1])
        self.ends = np.searchsorted(first.astype(int) * n + second, np.arange(len(books[0]) * n + 1)).tolist()
        self.n = n
        # How far a row of each code lies from its centre at most.
        self.radii = []
        for code, book, part in ((first, books[0], self.vectors[:, :self.half]), (second, books[1], self.vectors[:, self.half:])):
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.sqrt(((part - book[code]) ** 2).sum(1)))
            self.radii.append(radius)

    def half_scores(self, vector: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both halves the least and the largest score that a row of each code can have."""
        out = []
        for book, radius, part in zip(self.books, self.radii, (vector[:self.half], vector[self.half:])):
            centre, spread = book @ part, np.sqrt(part @ part) * radius
            # A little wider, as the bounds themselves are rounded.
            slack = 1e-9 * (np.abs(centre) + spread) + 1e-6
            out.append((centre - spread - slack, centre + spread + slack))
        return out


def cells_by_score(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codes by falling sum of their halves' largest scores, as (sum, code, code)."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    a, b = first[rows].tolist(), second[columns].tolist()
    rows, columns = rows.tolist(), columns.tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        low, i, j = heappop(heap)
        yield -low, rows[i], columns[j]
        if j + 1 < len(b):
            heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


class WindowSearch:
    """The best ``size`` rows of an anchor in each of its windows of scores, over all blocks seen so far.

    ``same`` tells whether rows of the anchor's own label are sought, or those of others.
    """

    def __init__(self, key: int, label: int, vector: np.ndarray, windows: list[tuple[float, float]], size: int, same: bool):
        self.key, self.label, self.vector, self.windows, self.size, self.same = key, label, vector, windows, size, same
        self.found: list[list[tuple[int, int]]] = [[] for _ in windows]
        # A row must score this much to change a window; none changes an empty one.
        self.least = [low if low <= high else math.inf for low, high in windows]
        self.high = max(high for _, high in windows)

    def take(self, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> None:
        fits = ((labels == self.label) == self.same) & (scores >= min(self.least)) & (scores <= self.high) & (ids != self.key)
        if not fits.any():
            return
        scores, ids = scores[fits], ids[fits]
        for i, (_, high) in enumerate(self.windows):
            own = (scores >= self.least[i]) & (scores <= high)
            if own.any():
                self.found[i] = sorted([*self.found[i], *zip((-scores[own]).astype(int).tolist(), ids[own].tolist())])[:self.size]
                if len(self.found[i]) == self.size:
                    self.least[i] = float(-self.found[i][-1][0])

    def search(self, block: Block) -> None:
        """Visit the block's cells until none left can change a window."""
        (low_a, high_a), (low_b, high_b) = block.half_scores(self.vector)
        pieces, held = [], 0
        for bound, i, j in cells_by_score(high_a, high_b):
            if bound < min(self.least):
                break
            begin, end = block.ends[i * block.n + j:i * block.n + j + 2]
            # A cell whose rows all score above every window is passed over.
            if begin == end or low_a[i] + low_b[j] > self.high:
                continue
            pieces.append((begin, end))
            held += end - begin
            if held >= STEP_ROWS:
                self._score(block, pieces)
                pieces, held = [], 0
        if pieces:
            self._score(block, pieces)

    def _score(self, block: Block, pieces: list[tuple[int, int]]) -> None:
        self.take(*(np.concatenate(c) for c in zip(*[
            (block.vectors[a:b] @ self.vector, block.labels[a:b], block.ids[a:b]) for a, b in pieces])))


def build_blocks(rows: DataFrame, books: tuple[np.ndarray, np.ndarray], blocks: int) -> DataFrame:
    """The index: one row per block with the ids, labels, codes and vectors of its rows, in the order of their cells."""
    half = books[0].shape[1]

    def pack(pdf):
        vectors = np.stack(pdf["vector"]).astype(np.float32)
        exact = whole(vectors)
        codes = np.stack([nearest(exact[:, :half], books[0]), nearest(exact[:, half:], books[1])], 1).astype(np.int16)
        order = np.lexsort((pdf["id"], codes[:, 1], codes[:, 0]))
        packed = {c: [values[order].tobytes()] for c, values in (
            ("ids", pdf["id"].to_numpy(np.int64)), ("labels", pdf["label"].to_numpy(np.int64)), ("codes", codes), ("vectors", vectors))}
        return type(pdf)({"block": pdf["block"].to_numpy()[:1], **packed})

    return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block").applyInPandas(
        pack, "block int, ids binary, labels binary, codes binary, vectors binary")


def search_windows(anchors: DataFrame, index: DataFrame, books: tuple[np.ndarray, np.ndarray], groups: int, bands: int,
                   size: int, same: bool) -> DataFrame:
    """The best ``size`` rows in each window of each anchor: anchor, window, rank, id, score.

    ``anchors`` has id, label, vector and windows, an array of (low, high).  Every pair of a
    group of anchors and a band of blocks is one piece of work, which holds the group and
    one block at a time; its findings are at most ``size`` rows a window.
    """
    here = anchors.withColumn("grp", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))))
    blocks = index.withColumn("band", F.col("block") % bands).withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    columns = ["grp", "band", "block", "id", "label", "vector", "windows", "ids", "labels", "codes", "vectors"]
    work = here.unionByName(blocks, allowMissingColumns=True).select(*columns).repartition("grp", "band").sortWithinPartitions(
        "grp", "band", F.asc_nulls_first("block"))

    def run(stream: Iterator[tuple]) -> Iterator[tuple]:
        for _, rows in groupby(stream, key=itemgetter(0, 1)):
            searches = []
            for _, _, block, key, label, vector, windows, *packed in rows:
                if block is None:
                    searches.append(WindowSearch(key, label, whole(np.float32(vector)), [(w["low"], w["high"]) for w in windows], size, same))
                elif searches:
                    held = Block(*packed, books)
                    for one in searches:
                        one.search(held)
            for one in searches:
                for i, found in enumerate(one.found):
                    yield from ((one.key, i, key, -score) for score, key in found)

    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return map_rows(work, run, "anchor long, window int, id long, score long").withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and positive the hardest negatives whose score is ``low`` to ``high`` percent of the positive's.

    ``anchor`` marks the rows to search for.  A score is the inner product of two vectors
    whose components are multiplied by ``SCALE`` and rounded down; it is exact below 2^53.
    An anchor's positives are the ``positives`` rows of its own label with the highest
    scores, and its negatives rows of other labels; equal scores go by ascending id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows without an id or label, and vectors that are null, empty, hold a null or
    non-finite component, or have another length than most take no part.  Of rows that
    share an id, the one with the least label and vector counts.  Positives without a
    negative in range give no row.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vector = F.col(vector_col).cast("array<float>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         vector.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    length = usable.select(F.mode(F.size("vector"), True)).first()[0] or 1
    stored = materialize(usable.filter(F.size("vector") == length).groupBy("id").agg(
        F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "vectors")

    n_rows, n_anchors = stored.agg(F.count("*"), F.count_if("anchor")).first()
    sample = [r["vector"] for r in stored.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("vector").collect()] or [[0.0] * length]
    fitted = whole(np.array(sample, np.float32))
    books = tuple(fit_centres(part) for part in (fitted[:, :length // 2], fitted[:, length // 2:]))
    blocks, groups = max(1, math.ceil(n_rows / BLOCK_ROWS)), max(1, math.ceil(n_anchors / GROUP_ROWS))
    index = materialize(build_blocks(stored, books, blocks), "vector_blocks")

    def windows(least: Column, most: Column) -> Column:
        return F.struct(least.cast("double").alias("low"), most.cast("double").alias("high"))

    anchors = stored.filter("anchor").select("id", "label", "vector")
    anywhere = F.array(windows(F.lit(-math.inf), F.lit(math.inf)))
    near = materialize(search_windows(anchors.withColumn("windows", anywhere), index, books, groups, min(BANDS, blocks),
                                      positives, same=True).select(
        "anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # At most ``positives`` windows an anchor, in the order of its positives.
    score = F.col("positive_score")
    ranges = near.groupBy("anchor").agg(F.array_sort(F.collect_list(
        F.struct("window", windows(score * low / 100, score * high / 100).alias("range")))).alias("w"))
    sought = anchors.join(ranges, F.col("id") == F.col("anchor")).select("id", "label", "vector", F.col("w.range").alias("windows"))
    far = search_windows(sought, index, books, groups, min(BANDS, blocks), negatives, same=False)
    return far.join(near, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
