"""Landed-file parsing against a plain-Python restatement of the rules, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import json
import os
import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landed_python import check, parse_body, values
from stationstats.functions import json_bodies
from stationstats.plans import landed as jobs
from stationstats.sources import landed
from stationstats.sources.tables import LANDED_FILES_SCHEMA, read_table
from stationstats.streaming.current import CurrentPaths, read_current, update_current
from stationstats.streaming.ingest import IngestPaths, ingest_incremental, read_ingested, read_rejects


def _specs(spark, data_dir):
    rows = read_table(spark, data_dir, "field_specs").collect()
    out = {}
    for r in rows:
        d = out.setdefault((r["provider"], r["kind"]), {"fields": {}, "required": set()})
        d["fields"][r["field_id"].lower()] = r["position"]
        if r["required"]:
            d["required"].add(r["field_id"].lower())
    return out


def _expected(spark, data_dir):
    specs = _specs(spark, data_dir)
    accepted, rejects = [], []
    for f in read_table(spark, data_dir, "landed_files").collect():
        spec = specs.get((f["provider"], f["kind"]), {"fields": {}, "required": set()})
        recs = parse_body(f["body"])
        if recs is None:
            rejects.append((f["file_id"], f["path"], None, "unparseable"))
            continue
        for i, pairs in enumerate(recs):
            reason = check(pairs, set(spec["fields"]), spec["required"])
            if reason:
                rejects.append((f["file_id"], f["path"], i, reason))
            else:
                accepted.append((f, i, values(pairs)))
    return specs, accepted, rejects


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejects_match_python_rules(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    _, _, rejects = _expected(spark, data_dir)
    got = [tuple(r) for r in jobs.landed_rejects(spark, data_dir).collect()]
    assert Counter(got) == Counter(rejects)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_records_match_python_rules(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    specs, accepted, _ = _expected(spark, data_dir)
    fields = sorted(specs[("primary", "daily")]["fields"], key=specs[("primary", "daily")]["fields"].get)
    want = Counter((f["file_id"], i, *[v.get(k) for k in fields]) for f, i, v in accepted
                   if f["provider"] == "primary" and f["kind"] == "daily")
    df = jobs.ingest_landed_daily(spark, data_dir)
    assert df.columns == ["file_id", "record_index", *fields]
    assert Counter(tuple(r) for r in df.collect()) == want


def test_station_records_cover_both_providers(spark, small_dir):
    df = jobs.ingest_landed_stations(spark, small_dir)
    rows = df.collect()
    providers = {r["provider"] for r in rows}
    assert providers == {"primary", "secondary"}
    for r in rows:
        if r["provider"] == "secondary":
            assert r["indsinop"] == ""
            assert r["nombre"] == r["nombre"].upper()
            assert r["latitud"] is None or len(r["latitud"]) == 7


def test_edge_cases(spark):
    """Made-up landed bodies: lone object, empty array, mixed case, numbers, collisions, truncation."""
    specs_rows = [("primary", "daily", 1, "fecha", True), ("primary", "daily", 2, "indicativo", True),
                  ("primary", "daily", 3, "horatmin", False), ("primary", "daily", 4, "altitud", False)]
    specs = spark.createDataFrame(specs_rows, "provider string, kind string, position int, field_id string, "
                                              "required boolean")
    t = dt.datetime(2024, 1, 1)
    bodies = [
        '[{"fecha": "2024-01-01", "indicativo": "A", "horaTmin": "05:10", "altitud": 12}]',
        '{"fecha": "2024-01-02", "indicativo": "B"}',
        '[ ]',
        '[{"fecha": "2024-01-03", "indicativo": "C", "Fecha": "x"}]',
        '[{"fecha": "2024-01-04", "indicativo": "D", "extra": "1"}]',
        '[{"indicativo": "E"}, {"fecha": null, "indicativo": "F"}]',
        '[{"fecha": "2024-01-05", "indicativo": "G"',
        '[1, 2]',
    ]
    files = spark.createDataFrame([(i, "primary", "daily", f"p{i}", b, t) for i, b in enumerate(bodies)],
                                  LANDED_FILES_SCHEMA)
    fields = landed.ordered_fields(specs, "primary", "daily")
    required = landed.required_fields(specs, "primary", "daily")
    ok = {(r["file_id"], r["record_index"]): r.asDict()
          for r in landed.accepted(landed.checked_records(files, fields, required), fields).collect()}
    assert set(ok) == {(0, 0), (1, 0)}
    assert ok[(0, 0)]["horatmin"] == "05:10" and ok[(0, 0)]["altitud"] == "12"
    assert ok[(1, 0)]["indicativo"] == "B"
    rej = {(r["file_id"], r["record_index"]): r["reason"] for r in landed.landed_rejects(files, specs).collect()}
    assert rej == {(3, 0): "case_collision", (4, 0): "unknown_field", (5, 0): "missing_required",
                   (5, 1): "missing_required", (6, None): "unparseable", (7, None): "unparseable"}


@pytest.mark.parametrize("body, value", [
    ('{"a": 12.50}', "12.50"), ('\n\t{"a": 1E3}', "1E3"), ('[{"a": 123456789012345678.123}]', "123456789012345678.123"),
    ('[{"a": {"B": [1.0, "é", null, true]}}]', '{"B":[1.0,"é",null,true]}'), ('[{"a": false}]', "false"), ('[{"a": null}]', None)])
def test_values_keep_the_text_they_were_sent_as(body, value):
    assert json_bodies.parse_body(body) == [[{"key": "a", "value": value}]]


@pytest.mark.parametrize("body", [
    '[{"a": 1}] x', '[{"a": 1}][{"a": 2}]', "[{'a': 1}]", '[{"a": NaN}]', '[{"a": 1}, 2]', "3", "", None, '[{"a": 1}'])
def test_bodies_that_are_not_one_json_value_are_refused(body):
    assert json_bodies.parse_body(body) is None


@pytest.fixture
def handed(tmp_path, monkeypatch) -> Callable[[], list[int]]:
    """The bytes of each batch of bodies that Python has been handed since the test began."""
    notes, parse = tmp_path / "handed", json_bodies.parse_batches
    notes.mkdir()
    folder = str(notes)

    def noted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def each():
            for bodies in batches:
                with open(f"{folder}/{os.getpid()}", "a") as f:
                    f.write(f"{sum(len(b.as_py()) for b in bodies)}\n")
                yield bodies

        return parse(each())

    monkeypatch.setattr(json_bodies, "parse_batches", noted)
    return lambda: [int(n) for note in notes.iterdir() for n in note.read_text().split()]


def large_landing(spark, path: str) -> int:
    """Write 60 made-up day files of about 100 kB each into one landed file; returns their text's length."""
    day = '{"fecha": "2020-01-01", "indicativo": "A1", "nombre": "N", "provincia": "P", "altitud": "1"}'
    body = "[" + ",".join([day] * 1100) + "]"
    (spark.range(60).select(F.col("id").alias("file_id"), F.lit("primary").alias("provider"), F.lit("daily").alias("kind"),
                            F.lit("made-up.json").alias("path"), F.lit(body).alias("body"),
                            F.timestamp_seconds("id").alias("landed_at"))
     .coalesce(1).write.parquet(path))
    return 60 * len(body)


def test_stream_parses_few_bodies_at_once(spark, tmp_path, small_dir, handed):
    paths = IngestPaths(*(str(tmp_path / p) for p in ("landing", "records", "checkpoint")))
    size, specs = large_landing(spark, paths.landing), read_table(spark, small_dir, "field_specs")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    ingest_incremental(spark, paths, specs)
    assert read_ingested(spark, paths, specs).count() == 60 * 1100
    assert sum(handed()) == size and max(handed()) < 1_500_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_current_days_parse_few_bodies_at_once(spark, tmp_path, small_dir, handed):
    paths = CurrentPaths(*(str(tmp_path / p) for p in ("landing", "table", "checkpoint")))
    size = large_landing(spark, paths.landing)
    update_current(spark, paths, read_table(spark, small_dir, "field_specs"))
    assert [(r["file_id"], r["versions"]) for r in read_current(spark, paths).collect()] == [(59, 60 * 1100)]
    assert sum(handed()) == size and max(handed()) < 1_500_000


def test_stream_takes_late_files_once_across_restarts(spark, tmp_path, small_dir):
    specs = read_table(spark, small_dir, "field_specs")
    paths = IngestPaths(*(str(tmp_path / p) for p in ("landing", "records", "checkpoint")))
    late = dt.datetime(2024, 1, 1)

    def land(file_id, body, age_days):
        before = set((tmp_path / "landing").glob("*.parquet"))
        spark.createDataFrame([(file_id, "primary", "daily", f"f{file_id}", body, late)], LANDED_FILES_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(paths.landing)
        for new in set((tmp_path / "landing").glob("*.parquet")) - before:
            when = new.stat().st_mtime - age_days * 86400
            os.utime(new, (when, when))

    # Made-up day records; the third file is dated a month before the others.
    land(1, '[{"fecha": "2024-01-01", "indicativo": "A", "nombre": "N", "provincia": "P"}]', 0)
    land(2, "broken", 0)
    ingest_incremental(spark, paths, specs)
    land(3, '[{"fecha": "1990-01-01", "indicativo": "B", "nombre": "N", "provincia": "P"}]', 30)
    for _ in range(2):
        ingest_incremental(spark, paths, specs)
    refused = {(r.file_id, r.reason) for r in read_rejects(spark, paths).collect()}
    taken = sorted((r.file_id, r.indicativo) for r in read_ingested(spark, paths, specs).collect())
    assert taken == [(1, "A"), (3, "B")] and refused == {(2, "unparseable")}


def test_bodies_are_packed_one_by_one():
    """Many bodies take hardly more memory as Python objects than one of them."""
    body = json.dumps([{f"field{i}": f"value {i} of {r}" for i in range(20)} for r in range(50)])

    def peak(n):
        bodies = pa.array([body] * n)
        tracemalloc.start()
        parsed = json_bodies.parse_bodies(bodies)
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(parsed) == n and parsed[n - 1].as_py() == json_bodies.parse_body(body)
        return top

    peak(1)
    assert peak(60) < 3 * peak(1)
    assert len(json_bodies.parse_bodies(pa.array([], pa.string()))) == 0


def test_records_of_a_large_batch_are_handed_back_in_pieces():
    """A batch of forty times the text takes hardly more memory, and every body keeps its place."""
    body = json.dumps([{f"field{i}": f"value {i} of {r}" for i in range(20)} for r in range(600)])

    def peak(n):
        bodies = pa.array([None, body, "broken"] * n)
        expected = [json_bodies.parse_body(b) for b in (None, body, "broken")]
        before, top, found = pa.total_allocated_bytes(), 0, 0
        for piece in json_bodies.parse_batches(iter([bodies, bodies.slice(0, 0)])):
            top = max(top, pa.total_allocated_bytes() - before)
            assert piece.to_pylist() == [expected[(found + i) % 3] for i in range(len(piece))]
            found += len(piece)
        assert found == len(bodies)
        return top

    assert peak(40) < 8 * peak(1)
