"""The corpus pipeline and its stages on small made-up tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationstats.llm import tokens

# Made-up words and texts, invented for these tests.
WORDS = [a + b for a in ("lo", "mip", "dol", "sit", "con", "tet") for b in ("re", "su", "or", "am", "ix", "ule", "and")]
SCHEMA = "doc_id long, text string, lang string"


def prose(seed, n=200):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


def junk(seed):
    return " ".join(w.upper() + "!!" for w in prose(seed, 50).split())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """200 clean documents, 200 of bad quality, and copies, near copies and a leak of clean ones."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, prose(i), "aa") for i in range(200)] + [(i, junk(i), None) for i in range(200, 400)]
    docs += [(500, prose(1).upper().lower(), "aa"), (501, prose(2) + " end", "aa"), (502, prose(900), "aa")]
    tables = {
        "documents": spark.createDataFrame(docs, SCHEMA).withColumn("n", F.lit("other")),
        "labels": spark.createDataFrame([(i, int(i < 200)) for i in range(400)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([("q", prose(900, 60)), ("none", None)], "item_id string, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def test_pipeline_keeps_clean_documents_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    # 500 replaces its equal 1; 501 goes as a near copy of 2; 502 repeats the benchmark.
    assert {r.doc_id for r in packed} == set(range(200)) - {1} | {500}
    size = len(tokens.encoder(tokens.default_vocabulary())(prose(2))) // 4 + 1
    assert sum(r.length for r in packed if r.doc_id == 2) == size


def test_near_copies_are_judged_by_text_where_an_id_repeats(spark):
    rows = [(3, prose(3)), (5, prose(3) + " end"), (5, prose(5)), (None, prose(3) + " fin"), (None, prose(6)),
            (8, None), (9, ""), (7, prose(7)), (7, prose(8))]
    docs = spark.createDataFrame([(k, t, "aa") for k, t in rows], SCHEMA).withColumns(
        {c: F.lit("other") for c in ("fingerprint", "_id", "_n", "_print", "text_print", "n", "goes")})
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (3, prose(3)), (5, prose(5)), (None, prose(6)), (8, None), (7, prose(7)), (7, prose(8))}


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
