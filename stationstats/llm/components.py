"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach, as (node, root).

    ``links`` has two columns ``a`` and ``b`` of one type.  Large-star and small-star
    steps alternate: each ties the neighbours of a node to the least of them, until
    every node hangs on its root.  Steps never add links, take about log(n) turns, and
    each turn is written to the shared checkpoint folder, so lineage stays short.
    """
    edges = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = _stored(edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .unionByName(low.select("a", F.col("low").alias("b"))))
        # The links form stars, and stay as they are, once a turn changes none of them.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        before = state


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("a != b").distinct(), "links")
