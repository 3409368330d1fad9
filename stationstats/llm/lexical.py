"""Ranked search without an index: the documents that best match the words of given items.

All terms of the items form one Aho-Corasick automaton whose patterns are guarded by a
space on both sides, so a scan of a text gives the number of times each term occurs as a
whole word.  One scan stores these few numbers per document; corpus counts and
scores are then taken from them, and each task keeps only its best documents per item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .decontaminate import words
from .frames import map_rows, ship_package, utf8

# Terms of the items of one search, repeats included; more items are searched for block by block.
# An automaton of so many different terms takes about 500 MB.
BLOCK_TERMS = 1_000_000
# Documents scored at a time, and the most pairs of a term and an item that this may take.
BATCH_DOCS, BATCH_PAIRS = 64, 1 << 22
# Weight of a document's length against the mean length, in hundredths.
LENGTH_SHARE = 25
TOP = 20


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[dict[str, Counter]]:
    """The terms of each item with their repeats, in blocks of about ``BLOCK_TERMS``.

    Rows that share an id are one item, and equal rows count once.
    """
    rows = items.select(F.col(id_col).alias("key"), utf8(text_col).alias("text")).distinct().orderBy("key")
    block: dict[str, Counter] = {}
    size = 0
    for key, group in groupby(rows.toLocalIterator(), key=itemgetter("key")):
        own = Counter(w for r in group for w in words(bytes(r["text"])))
        if block and size + own.total() > BLOCK_TERMS:
            yield block
            block, size = {}, 0
        block[key] = own
        size += own.total()
    if block:
        yield block


@lru_cache(maxsize=1)
def _automaton(terms: Broadcast) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms.value):
        # One character per byte of UTF-8.
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    if len(automaton):
        automaton.make_automaton()
    return automaton


def count_terms(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[int], list[int]]:
    """The number of words of a text, the numbers of the terms it has, and how often it has each."""
    own = words(text)
    line = f" {b' '.join(own).decode('latin-1')} "
    counts = Counter(map(itemgetter(1), automaton.iter(line))) if len(automaton) else {}
    return len(own), list(counts.keys()), list(counts.values())


class ItemScores:
    """Scores of documents for all items, from the terms that each document has."""

    def __init__(self, owners: list[tuple[list[int], list[int]]], weights: list[int], n_items: int, n_docs: int, n_words: int):
        self.begin = np.cumsum([0, *(len(items) for items, _ in owners)])
        self.items = np.fromiter((i for items, _ in owners for i in items), np.int64)
        # A term counts once for each time that the item has it.
        self.weights = np.fromiter((w * n for (_, times), w in zip(owners, weights) for n in times), np.int64)
        self.n_items, self.n_docs, self.n_words = n_items, n_docs, n_words

    def of(self, docs: list[tuple[int, list[int], list[int]]]) -> np.ndarray:
        """One row per document and one column per item; whole numbers, exact below 2^53."""
        terms = np.fromiter((t for _, own, _ in docs for t in own), np.int64)
        often = np.fromiter((n for *_, times in docs for n in times), np.int64)
        length = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * self.n_docs // self.n_words for n, *_ in docs], np.int64)
        row = np.repeat(np.arange(len(docs)), [len(own) for _, own, _ in docs])
        share = 1_000_000_000 * often // (1000 * often + 12 * length[row])
        # Every term of a document once for each item that has it.
        wide = self.begin[terms + 1] - self.begin[terms]
        at = np.repeat(self.begin[terms] - np.cumsum(wide) + wide, wide) + np.arange(wide.sum())
        place = np.repeat(row, wide) * self.n_items + self.items[at]
        scores = np.bincount(place, weights=self.weights[at] * np.repeat(share, wide), minlength=len(docs) * self.n_items)
        return scores.reshape(len(docs), self.n_items)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: item id, rank, document id, score.

    A term's weight falls with the number of documents that have it, and its repeats in a
    document count less and less, the longer the document the less.  Equal scores are
    ranked by ascending document id, null ids last.  Rows that share an id are scored each
    on its own.  Null and empty texts have no terms and are never found; an item without
    terms finds nothing.  Terms are runs of digits, ASCII letters and characters beyond
    ASCII, with A-Z lower-cased.

    Each block of items is one search over all documents, so neither the driver nor an
    executor holds more than one block, however many items there are.
    """
    ship_package(docs.sparkSession)
    item_kind, doc_kind = (df.schema[c].dataType.simpleString() for df, c in ((items, item_col), (docs, id_col)))
    found = [search_block(docs, block, item_kind, top, id_col, text_col) for block in item_blocks(items, item_col, item_text)]
    none = docs.sparkSession.createDataFrame([], f"item {item_kind}, rank int, doc {doc_kind}, score long")
    return reduce(DataFrame.unionByName, found, none).withColumnsRenamed({"item": item_col, "doc": id_col})


def search_block(docs: DataFrame, items: dict[str, Counter], item_kind: str, top: int, id_col: str,
                 text_col: str) -> DataFrame:
    """The search of :func:`search` for items given as terms: item, rank, doc, score."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    vocabulary = sorted({t for terms in items.values() for t in terms})
    terms = spark.sparkContext.broadcast(vocabulary)

    def scan(stream: Iterator[tuple]) -> Iterator[tuple]:
        automaton = _automaton(terms)
        for key, text in stream:
            yield key, *count_terms(text, automaton)

    counted = materialize(map_rows(docs.select(F.col(id_col).alias("doc"), utf8(text_col).alias("text")), scan,
                                   f"doc {kind}, n long, terms array<int>, times array<int>").filter("n > 0"), "term_counts")
    n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the items.
    held = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))]
    owners: dict[bytes, tuple[list[int], list[int]]] = {t: ([], []) for t in vocabulary}
    for i, own in enumerate(items.values()):
        for term, n in own.items():
            owners[term][0].append(i)
            owners[term][1].append(n)
    shared = spark.sparkContext.broadcast(ItemScores(list(owners.values()), weights, len(items), n_docs, n_words))

    def best(stream: Iterator[tuple]) -> Iterator[tuple]:
        scorer = shared.value
        step = max(1, min(BATCH_DOCS, BATCH_PAIRS // max(1, len(scorer.items))))
        kept: list[list[tuple]] = [[] for _ in range(scorer.n_items)]
        least = np.ones(scorer.n_items)
        while rows := list(islice(stream, step)):
            scores = scorer.of([r[1:] for r in rows])
            better = scores >= least
            for item in np.flatnonzero(better.any(0)).tolist():
                kept[item] += [(-int(scores[at, item]), rows[at][0] is None, rows[at][0])
                               for at in np.flatnonzero(better[:, item]).tolist()]
                if len(kept[item]) >= top:
                    kept[item] = sorted(kept[item])[:top]
                    least[item] = -kept[item][-1][0]
        for item, found in enumerate(kept):
            yield from ((item, doc, -score) for score, _, doc in found)

    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = map_rows(counted, best, f"number int, doc {kind}, score long").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    # One row per item of the block.
    names = spark.createDataFrame(list(enumerate(items)), f"number int, item {item_kind}")
    return ranked.join(F.broadcast(names), "number").select("item", "rank", "doc", "score")
