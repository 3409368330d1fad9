"""License scans: named licenses and license notices in the wording of a text.

Two searches share one pass over the words.  Phrases such as "mit license" are found
wherever their words stand one after the other.  Notices are found also when words were
added, left out or wrapped over lines, by an exact set-similarity join: every block of
words that holds at least ``SHARE`` of a notice's different words.  The join looks at few blocks:

* Words are ordered by the number of texts that have them, rarest first.  A block that
  holds enough of a notice must have one of the notice's first (rare) words.
* A block with fewer of the notices' words than any notice needs is left out.
* A shared word late in both orders leaves too few words to reach the share.

Everything here is built from Spark's own functions and runs inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize

# Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences by which license notices are known, in lower-case words, and the license each stands for.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc", "licensed under cc by 4 0"),
    ("cc", "licensed under a creative commons attribution license"),
)
# Share of a notice's different words that a block must hold.
SHARE = 0.9

_UPPER = "".join(map(chr, range(65, 91)))
_GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: str | Column) -> Column:
    """The words of a text with A-Z lower-cased: runs of digits, ASCII letters and characters beyond ASCII."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER + _GAPS, _UPPER.lower() + " " * len(_GAPS))
    return F.array_remove(F.split(plain, " "), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def phrase_places(own: Column, phrase: str) -> Column:
    """How often a phrase's words stand one after the other, and the first and last word it begins at."""
    line = F.concat(F.lit(" "), F.array_join(own, " "), F.lit(" "))
    # The spaces around a phrase stay in the pieces between its places, and count their words.
    parts = F.split(line, f"(?<= ){phrase}(?= )", -1)
    gaps = lambda s: F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))
    n, size = F.size(parts) - 1, len(phrase.split())
    found = F.when(n > 0, F.struct(
        n.cast("long").alias("n"), (gaps(parts[0]) - 1).cast("long").alias("first"),
        (F.size(own) - size + 1 - gaps(F.element_at(parts, -1))).cast("long").alias("last")))
    return F.when(F.array_contains(own, phrase.split()[0]), found)


def rare_first(docs: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """The vocabulary ordered by the number of rows of ``docs`` whose ``words`` have each word, rarest first.

    One row per word of the vocabulary reaches the driver.
    """
    held = docs.select(F.explode(F.array_intersect(_strings(vocabulary), "words")).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


class NoticeIndex:
    """The notices with their different words in one order, and the first words of each that a match needs."""

    def __init__(self, notices: Sequence[tuple[str, str]], order: Sequence[str], share: float):
        place = {w: i for i, w in enumerate(order)}
        self.order = list(order)
        self.rows = []
        for label, text in notices:
            own = sorted(set(text.split()), key=place.__getitem__)
            # A share like 0.9 of 10 words is 9, also where floating point puts it a little above.
            self.rows.append((label, own, math.ceil(share * len(own) - 1e-9)))
        self.first_words = sorted({w for _, own, need in self.rows for w in own[:len(own) - need + 1]})
        self.least = min(need for *_, need in self.rows)
        self.block = 2 * max(len(text.split()) for _, text in notices)

    def table(self, docs: DataFrame) -> DataFrame:
        """One row for each notice and first word: ``word, at, label, own, need``."""
        rows = [(w, i, label, own, need) for label, own, need in self.rows
                for i, w in enumerate(own[:len(own) - need + 1])]
        return docs.sparkSession.createDataFrame(rows, "word string, at int, label string, own array<string>, need int")


def notice_blocks(docs: DataFrame, index: NoticeIndex, key: str) -> DataFrame:
    """Every block of words that holds enough of a notice: ``key, label, first_word, share``.

    ``docs`` has a unique ``key`` and an array ``words``.  Blocks are twice as long as the
    longest notice and begin at every half of that, so each stretch as long as a notice
    lies whole in one.
    """
    half = index.block // 2
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - half - 1), F.lit(half))
    blocks = (docs.select(key, "words", F.explode(starts).alias("first_word"))
              .select(key, "first_word", F.slice("words", F.col("first_word") + 1, index.block).alias("block"))
              .filter(F.arrays_overlap("block", _strings(index.first_words)))
              .select(key, "first_word", F.array_intersect(_strings(index.order), "block").alias("held"))
              .filter(F.size("held") >= index.least))
    # The shared word that comes first lies within these words of the block.
    leading = F.slice("held", 1, F.size("held") - index.least + 1)
    # The notices are a handful of constant rows.
    pairs = (blocks.select("*", F.posexplode(leading).alias("place", "word"))
             .join(F.broadcast(index.table(docs)), "word")
             .filter(1 + F.least(F.size("own") - F.col("at"), F.size("held") - F.col("place")) - 1 >= F.col("need")))
    common = F.size(F.array_intersect("own", "held"))
    return (pairs.filter(common >= F.col("need"))
            .select(key, "label", F.col("first_word").cast("long"), (common / F.size("own")).alias("share")).distinct())


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, share: float = SHARE) -> DataFrame:
    """The licenses that each text names or carries a notice of.

    Returns for every row: the id, n_words, n_base (places of the phrases), first_word
    and last_word (the smallest and largest word such a place begins at, from 0, or
    null), base_labels (of the phrases), labels (of the notices too; both sorted and
    joined by commas) and score (the largest share of a notice in one block that
    reaches ``share``, or 0).  Null and empty texts have no words and no labels.  Rows are
    told apart by themselves, so repeated and null ids keep their own results.
    """
    texts = docs.select(F.col(id_col).alias("id"), words(text_col).alias("words"))
    vocabulary = sorted({w for _, text in notices for w in text.split()})
    index = NoticeIndex(notices, rare_first(texts, vocabulary), share)

    found = [phrase_places(F.col("words"), p).alias(f"p{i}") for i, p in enumerate(phrases)]
    # Stored, so that row numbers stay as they are; words are kept only where a notice can be.
    scanned = materialize(
        texts.select("id", "words", *found).select(
            F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("long").alias("n_words"),
            *[f"p{i}" for i in range(len(phrases))],
            F.when(F.arrays_overlap("words", _strings(index.first_words)), F.col("words")).alias("words")), "license_words")
    noticed = notice_blocks(scanned.filter("words IS NOT NULL"), index, "row").groupBy("row").agg(
        F.collect_set("label").alias("noticed"), F.max("share").alias("share"))

    places = [F.col(f"p{i}") for i in range(len(phrases))]
    total = reduce(add, [F.coalesce(p["n"], F.lit(0)) for p in places])
    base = F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(label)) for p, label in zip(places, phrases.values())]))
    both = F.array_union(base, F.coalesce("noticed", F.array().cast("array<string>")))
    ends = F.array(*[p["first"] for p in places], *[p["last"] for p in places])
    return scanned.drop("words").join(noticed, "row", "left").select(
        F.col("id").alias(id_col), "n_words", total.cast("long").alias("n_base"), F.array_min(ends).alias("first_word"),
        F.array_max(ends).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"), F.coalesce("share", F.lit(0.0)).alias("score"))
