"""Hard negatives, ranked search and license scans against plain restatements, on made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationstats.llm import lexical, licenses, negatives

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made up for the test: repeated and null rows, words with accents, joined by signs, or without any letter.
DOCS = [(1, "The cat sat. The CAT ran"), (2, "cat"), (2, "cat"), (3, None), (4, ""), (5, "... !?"), (None, "the cat"),
        (6, "école École the"), (7, "a-cat_sat 42"), (8, "dog " * 3000), (9, "scatter the cats")]
ITEMS = [(1, "the cat"), (1, "the cat"), (2, "cat cat sat"), (3, None), (4, "nowhere"), (None, "École 42"), (5, "the"), (5, "dog")]


def terms(text):
    return WORD.findall((text or "").translate(LOWER))


def ranked(top):
    """The search restated: every document scored for every item."""
    docs = [(i, Counter(terms(t))) for i, t in DOCS if terms(t)]
    n_docs, n_words = len(docs), sum(c.total() for _, c in docs)
    items = {}
    for key, text in set(ITEMS):
        items.setdefault(key, []).extend(terms(text))
    out = []
    for key, own in items.items():
        found = []
        for i, c in docs:
            m = 75 + 25 * c.total() * n_docs // n_words
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in docs) + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in own)
            if score:
                found.append((-score, i is None, i or 0, i))
        out += [(key, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(found)[:top], 1)]
    return Counter(out)


@pytest.mark.parametrize("block_terms,top", [(lexical.BLOCK_TERMS, 20), (4, 3)])
def test_search_ranks_as_a_full_comparison(spark, monkeypatch, block_terms, top):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block_terms)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("score", F.lit("x"))
    items = spark.createDataFrame(ITEMS, "item_id long, text string").withColumn("doc", F.lit("x"))
    assert Counter(map(tuple, lexical.search(docs, items, top).collect())) == ranked(top)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical.search(docs.limit(0), items).collect() == lexical.search(docs, items.limit(0)).collect() == []


def scanned(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("x"))
    return [tuple(r)[1:] for r in licenses.find_licenses(docs, **options).orderBy("doc_id").collect()]


def test_phrases_are_found_at_every_place(spark):
    # Invented texts.
    texts = ["MIT License, mit\nlicense", "summit license mit licenses", "the Apache-License; a general public license", None, "",
             "x " * 5000 + "mit license"]
    assert [r[:5] for r in scanned(spark, texts)] == [
        (4, 2, 0, 2, "mit"), (4, 0, None, None, ""), (7, 2, 1, 4, "apache,gpl"), (0, 0, None, None, ""), (0, 0, None, None, ""),
        (5002, 1, 5000, 5000, "mit")]


def test_notice_blocks_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    notices = [("one", "a b c d e f g h i j"), ("two", "a b k l m"), ("three", "j i h x y z")]
    texts = [" ".join(rng.choice(list("abcdefghijklmxyz") + ["the", "of"], n)) for n in rng.integers(0, 70, 150)]
    for share in (0.6, 0.9, 1.0):
        expected = []
        for text in texts:
            own, held = text.split(), {}
            # Blocks of twice the longest notice, every half of one.
            for at in range(0, max(1, len(own) - 10), 10):
                for label, notice in notices:
                    part = len(set(notice.split()) & set(own[at:at + 20])) / len(set(notice.split()))
                    if part >= share - 1e-9:
                        held[label] = max(part, held.get(label, 0))
            expected.append((",".join(sorted(held)), max(held.values(), default=0.0)))
        found = scanned(spark, texts, phrases={"no such": "none"}, notices=notices, share=share)
        assert [r[5:] for r in found] == expected


def test_notices_are_found_across_lines_and_additions(spark):
    # Invented texts around well-known notices.
    wrapped = "Permission is hereby\n# granted, free of charge, to any lucky person\n# obtaining a copy of this software"
    assert [(r[5], r[6]) for r in scanned(spark, [wrapped, "Licensed under CC BY-NC 4.0.", "licensed plumbers under 40"])] == [
        ("mit", 1.0), ("cc", 1.0), ("", 0.0)]


def mined(rows, step, positives=5, wanted=10):
    """Hard negatives restated: every anchor against every row."""
    out = set()
    for a, (la, va) in rows.items():
        if a % step:
            continue
        score = {i: sum(x * y for x, y in zip(va, v)) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == la][:positives]:
            near = [i for i in order if rows[i][0] != la and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:wanted]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block_rows,group_rows", [(negatives.BLOCK_ROWS, negatives.GROUP_ROWS), (60, 7)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, block_rows, group_rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(negatives, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    own = [(i, [float(np.float32(x)) for x in v], int(rng.integers(3))) for i, v in
           enumerate(centres[rng.integers(6, size=400)] + 0.3 * rng.normal(size=(400, 8)))]
    # Many equal vectors tie; the last rows are unusable.
    own += [(i, own[0][1], i % 3) for i in range(400, 460)]
    odd = [(500, None, 1), (510, [1.0] * 8, None), (520, [math.nan] * 8, 1), (530, [None] * 8, 1), (540, [math.inf] * 8, 2),
           (550, [], 1), (560, [1.0], 1), (None, [1.0] * 8, 1)]
    rows = spark.createDataFrame([*own, own[5], *odd], "vec_id long, embedding array<float>, label int").withColumn("block", F.lit("x"))
    expected = mined({i: (label, [math.floor(256 * x) for x in v]) for i, v, label in own}, 10)
    assert len(expected) > 1000
    found = negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_hard_negatives_of_nothing(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(rows, F.lit(True)).collect() == []
