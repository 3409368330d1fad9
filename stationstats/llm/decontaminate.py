"""Benchmark decontamination: which words of a document repeat a benchmark's wording.

Benchmark items are cut into windows of consecutive words, which become the patterns of
an Aho-Corasick automaton over word numbers.  Each document is scanned once, whatever
the number of patterns, and hits are mapped back to character offsets in the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from .frames import LOWER_ASCII, ship_package, utf8

WINDOW_WORDS = 13
# A document is contaminated when hits make up a share of its words of 1 in this or more.
SHARE = 20
# Benchmark words per automaton, which then takes about 200 MB; larger benchmarks are
# scanned for block by block.
BLOCK_WORDS = 250_000

RETURNS = ("n_words long, n_hit long, items array<string>, spans array<struct<begin: long, end: long>>, "
           "contaminated boolean")

# Words are runs of digits, ASCII letters and all other characters beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in LOWER_ASCII)


def words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_FOLD).split()


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> list[list[tuple[str | None, list[bytes]]]]:
    """The benchmark's items as words, in blocks of about ``BLOCK_WORDS``."""
    blocks, size = [[]], 0
    for key, text in benchmark.select(F.col(id_col).cast("string"), utf8(text_col)).toLocalIterator():
        own = words(bytes(text))
        if size and size + len(own) > BLOCK_WORDS:
            blocks, size = [*blocks, []], 0
        blocks[-1].append((key, own))
        size += len(own)
    return blocks


class Matcher:
    """The automaton of one block of items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for key, own in items:
            ids = tuple(self.number.setdefault(w, len(self.number) + 1) for w in own)
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[ids[at:at + window]].add(key)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for ids, keys in owners.items():
            self.automaton.add_word(ids, (len(ids), keys))
        if owners:
            self.automaton.make_automaton()

    def scan(self, own: list[bytes]) -> list[tuple[int, int, set[str]]]:
        """Each occurrence of a window: first word, word after the last, and its items."""
        number = self.number
        ids = tuple([number.get(w, 0) for w in own])
        if not len(self.automaton) or not any(ids):
            return []
        return [(end + 1 - n, end + 1, keys) for end, (n, keys) in self.automaton.iter(ids)]


@lru_cache(maxsize=1)
def _matcher(block: Broadcast, window: int) -> Matcher:
    return Matcher(block.value, window)


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ranges, as disjoint ranges in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def compare(texts: list[bytes], blocks: list[Broadcast], window: int) -> list[dict]:
    """The comparison of each text with all blocks, block by block, so that each automaton is built once."""
    own = [words(t) for t in texts]
    found: list[list[tuple[int, int, set[str]]]] = [[] for _ in texts]
    for block in blocks:
        matcher = _matcher(block, window)
        for hits, w in zip(found, own):
            hits += matcher.scan(w)
    out = []
    for text, w, hits in zip(texts, own, found):
        ranges = merged([(a, b) for a, b, _ in hits])
        spans = []
        if ranges:
            places = [m.span() for m in _WORD.finditer(text.decode())]
            spans = [{"begin": places[a][0], "end": places[b - 1][1]} for a, b in ranges]
        n_hit = sum(b - a for a, b in ranges)
        out.append({"n_words": len(w), "n_hit": n_hit, "items": sorted(set().union(*(k for *_, k in hits)) - {None}),
                    "spans": spans, "contaminated": n_hit > 0 and SHARE * n_hit >= len(w)})
    return out


def overlap(benchmark: DataFrame, text: str | Column, window: int = WINDOW_WORDS, id_col: str = "item_id",
            text_col: str = "text") -> Column:
    """A column that compares a text with the benchmark.

    It holds n_words, n_hit (words inside any occurrence of a window), items (ids of the
    items with occurring windows, sorted as strings), spans (character ranges of the
    hits) and contaminated.  Items of fewer words than a window count as one window,
    items without words as none.  A null text has no words.  The words of an item without
    an id count as hit, but ``items`` cannot name it.

    The benchmark passes through the driver and is held by every executor, so it must fit
    in the memory of each.  Beyond ``BLOCK_WORDS`` words, every batch of texts builds the
    automaton of each block once.
    """
    ship_package(benchmark.sparkSession)
    context = benchmark.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in item_blocks(benchmark, id_col, text_col)]

    target = to_arrow_type(_parse_datatype_string(RETURNS))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # With one block, few texts at a time are held as words; with more, the whole batch is.
            step = 64 if len(blocks) < 2 else max(1, len(batch))
            texts = batch.to_pylist()
            yield pa.array([r for i in range(0, len(texts), step) for r in compare(texts[i:i + step], blocks, window)], type=target)

    return F.arrow_udf(run, RETURNS)(utf8(text))
