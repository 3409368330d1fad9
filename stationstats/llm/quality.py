"""Text quality scores from document statistics.

A Gaussian-kernel ridge model is approximated by random Fourier features: cosines of
random projections, whose inner products approach the kernel.  The normal equations are
then sums over rows, so each partition adds up its own and only those sums are gathered.
Isotonic regression on rows kept aside turns raw scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .frames import map_rows, ship_package

# Labelled rows used for fitting; rows beyond are left out by a hash of their id.
TRAINING_ROWS = 40_000
FOURIER_FEATURES = 300
RIDGE = 1e-3
ACCEPT = 0.3
_SYMBOLS = str.maketrans({c: "#" for c in "#$%&*+=<>@^~\\/_{}[]"})


def statistics(text: str | None) -> list[float]:
    """Numbers that describe how a text is written, in any language; zeros for an empty one."""
    words = text.split() if text else []
    if not words:
        return [0.0] * 16
    n, size = len(words), len(text)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x]
    bare = text.translate(_SYMBOLS)
    letters = "".join(words)
    upper = sum(map(str.isupper, words))
    joined = letters.encode("utf-8", "replace")
    return [
        1.0, np.log1p(n), np.log1p(len(letters) / n), len(counts) / n, counts.most_common(1)[0][1] / n,
        sum(map(str.__eq__, words, words[1:])) / n, upper / n, sum(map(str.istitle, words)) / n,
        sum(map(str.isalpha, words)) / n, bare.count("#") / size, text.count("!") / n, text.count("|") / n,
        (text.count(".") + text.count(",")) / n, np.log1p(n / max(1, len(lines))), len(set(lines)) / max(1, len(lines)),
        min(1.5, len(zlib.compress(joined, 1)) / len(joined)),
    ]


N_STATISTICS = len(statistics(""))


@dataclass
class Model:
    """Scaling, random projection, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant."""
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.projection + self.phase
        return np.hstack([np.cos(z) * np.sqrt(2 / len(self.phase)), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Scores before calibration."""
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return np.clip(np.interp(self.raw(x), *self.steps), 0.0, 1.0)


def isotonic(x: np.ndarray, total: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the non-decreasing means closest to ``total / n`` along ``x``."""
    pools: list[list[float]] = []
    for at, t, k in sorted(zip(x.tolist(), total.tolist(), n.tolist())):
        pools.append([at * k, t, k])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        rows: int = TRAINING_ROWS, width: int = FOURIER_FEATURES, seed: int = 0) -> Model:
    """Learn from ``labels`` (id and 0 or 1); at most ``rows`` of them are used.

    Null labels, and labels of ids that ``docs`` lacks, are left out.  Without any
    usable label every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    drawn = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")).dropna() \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    # At most ``rows`` pairs of numbers, so they go to where the texts are.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "doc_id")

    def describe(stream: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, label in stream:
            yield statistics(text), label, zlib.crc32(b"%d" % key) % 4 == 0

    table = materialize(map_rows(texts.select("doc_id", "text", "label"), describe,
                                 "x array<double>, label double, aside boolean"), "statistics")
    moments = table.agg(F.count("*"), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    rng = np.random.default_rng(seed)
    mean, scale = (np.array(moments[1 + i * N_STATISTICS:1 + (i + 1) * N_STATISTICS], dtype=float) for i in (0, 1))
    model = Model(mean, np.where(scale > 1e-9, scale, 1.0), rng.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, width)),
                  rng.uniform(0, 2 * np.pi, width), np.zeros(width + 1), (np.array([0.0]), np.array([0.5])))
    if not moments[0]:
        model.mean = np.zeros(N_STATISTICS)
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, right = np.zeros((width + 1, width + 1)), np.zeros(width + 1)
        for batch in batches:
            z = model.features(np.array(batch["x"].to_pylist()).reshape(-1, N_STATISTICS))
            gram += z.T @ z
            right += z.T @ batch["label"].to_numpy()
        yield pa.record_batch({"sums": [np.append(gram.ravel(), right).tobytes()]})

    fitted = table.filter("NOT aside").coalesce(16).mapInArrow(equations, "sums binary")
    sums = sum(np.frombuffer(r[0]) for r in fitted.toLocalIterator())
    gram, right = sums[:-width - 1].reshape(width + 1, width + 1), sums[-width - 1:]
    model.weights = np.linalg.solve(gram + RIDGE * np.trace(gram) / (width + 1) * np.eye(width + 1), right)

    def scored(stream: Iterator[tuple]) -> Iterator[tuple]:
        for x, label in stream:
            yield float(model.raw(np.array([x]))[0]), label

    # Calibration needs the order of scores only; thousandths keep what is gathered small.
    bins = map_rows(table.filter("aside").select("x", "label"), scored, "raw double, label double") \
        .groupBy(F.round("raw", 3).alias("raw")).agg(F.sum("label").alias("total"), F.count("*").alias("n")).toArrow()
    if len(bins):
        model.steps = isotonic(*(bins[c].to_numpy() for c in ("raw", "total", "n")))
    return model


def quality(model: Model, docs: DataFrame, text_col: str = "text") -> Column:
    """A column with the probability (0 to 1) that a text has label 1; null and empty texts are scored alike."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = np.array([statistics(t) for t in batch.to_pylist()]).reshape(-1, N_STATISTICS)
            yield pa.array(model.score(x))

    return F.arrow_udf(run, "double")(F.col(text_col))
