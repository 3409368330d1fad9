"""Landed-file jobs: raw day and station records from landed JSON, and the reject list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path, output_root
from ..sources import landed
from ..sources.sinks import compact_to_parquet, materialize, publish, read_result, write_result
from ..sources.tables import RAW_STATION_FIELDS, read_table, spread

PRIMARY, SECONDARY = "primary", "secondary"
DAILY, STATIONS = "daily", "stations"


def _files(spark: SparkSession, data_dir: str, provider: str | None, kind: str | None) -> DataFrame:
    files = spread(read_table(spark, data_dir, "landed_files"), "file_id")
    if provider is not None:
        files = files.filter(F.col("provider") == provider)
    if kind is not None:
        files = files.filter(F.col("kind") == kind)
    return files


def ingest_landed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed primary day files, quarantine rejects with a reason, and write the accepted
    records as date-contiguous Parquet partitioned by year; returns the written records."""
    specs = read_table(spark, data_dir, "field_specs")
    fields = landed.ordered_fields(specs, PRIMARY, DAILY)
    # Stored once: the rejects, the sampling of date ranges and the write all read it.
    checked = landed.checked_records(_files(spark, data_dir, PRIMARY, DAILY), fields,
                                     landed.required_fields(specs, PRIMARY, DAILY))
    with landed.few_bodies_at_once(spark):
        checked = materialize(checked, "landed_daily_checked")
    root = output_root(spark)
    write_result(landed.rejected(checked), fresh_path(root, "landed_daily_rejects"))
    accepted = landed.accepted(checked, fields)
    path = compact_to_parquet(accepted, fresh_path(root, "raw_daily"), date_col="fecha",
                              tiebreak=("indicativo", "file_id", "record_index"))
    return read_result(accepted, path)


def landed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected landed record or file, checked against its own provider's and kind's metadata."""
    rejects = landed.landed_rejects(_files(spark, data_dir, None, None), read_table(spark, data_dir, "field_specs"))
    with landed.few_bodies_at_once(spark):
        return publish(rejects, "landed_rejects")


def landed_station_records(files: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Accepted station records of both providers in the primary raw station layout.

    Primary records keep their seven text fields; secondary records are harmonised
    (upper-cased names and province, trimmed coordinates, whole-metre altitude).
    """
    checked = landed.checked_with_specs(files, field_specs).filter(F.col("reason").isNull())
    entries = F.col("entries")
    secondary = landed.secondary_station_fields(entries)
    cols = []
    for f in RAW_STATION_FIELDS:
        cols.append(F.when(F.col("provider") == SECONDARY, secondary[f])
                    .otherwise(landed.entry_value(entries, f)).alias(f))
    return checked.select("file_id", F.col("record_index").cast("int").alias("record_index"), "provider", *cols)


def ingest_landed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station files of both providers as one all-text station list in the primary layout."""
    stations = landed_station_records(_files(spark, data_dir, None, STATIONS), read_table(spark, data_dir, "field_specs"))
    with landed.few_bodies_at_once(spark):
        return publish(stations, "landed_stations")


# Every rejected landed record or file: bodies parsed with DuckDB's JSON functions, keys
# compared in lower case against each provider's and kind's field metadata.
LANDED_REJECTS_SQL = """
WITH specs AS (
  SELECT provider, kind, list(DISTINCT lower(field_id)) AS allowed,
         coalesce(list(DISTINCT lower(field_id)) FILTER (WHERE required), []) AS req
  FROM field_specs GROUP BY provider, kind),
files AS (
  SELECT file_id, provider, kind, path, body,
         CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS t FROM landed_files),
arrays AS (
  SELECT *, CASE WHEN t = 'OBJECT' THEN 1 WHEN t = 'ARRAY' THEN json_array_length(body::JSON) END AS n FROM files),
elems AS (
  SELECT a.file_id, a.provider, a.kind, a.path, i AS record_index,
         CASE WHEN a.t = 'OBJECT' THEN a.body::JSON ELSE json_extract(a.body::JSON, '$[' || i || ']') END AS rec
  FROM arrays a, LATERAL (SELECT unnest(generate_series(0, CAST(a.n AS BIGINT) - 1)) AS i) g
  WHERE a.n IS NOT NULL AND a.n > 0),
bad_files AS (
  SELECT file_id, path FROM arrays WHERE t IS NULL OR t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL
  SELECT DISTINCT file_id, path FROM elems WHERE json_type(rec) <> 'OBJECT'),
checked AS (
  SELECT e.file_id, e.path, e.record_index, json_keys(e.rec) AS keys, e.rec,
         coalesce(s.allowed, []) AS allowed, coalesce(s.req, []) AS req
  FROM elems e LEFT JOIN specs s ON e.provider = s.provider AND e.kind = s.kind
  WHERE e.file_id NOT IN (SELECT file_id FROM bad_files)),
reasons AS (
  SELECT file_id, path, CAST(record_index AS INTEGER) AS record_index,
    CASE
      WHEN len(list_distinct(list_transform(keys, lambda k: lower(k)))) < len(keys) THEN 'case_collision'
      WHEN len(list_filter(keys, lambda k: NOT list_contains(allowed, lower(k)))) > 0 THEN 'unknown_field'
      WHEN len(list_filter(req, lambda f: NOT coalesce(list_bool_or(list_transform(keys,
             lambda k: lower(k) = f AND json_type(json_extract(rec, '$."' || k || '"')) <> 'NULL')), false))) > 0
        THEN 'missing_required'
    END AS reason
  FROM checked)
SELECT file_id, path, record_index, reason FROM reasons WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, path, CAST(NULL AS INTEGER) AS record_index, 'unparseable' AS reason FROM bad_files"""


# Accepted primary day records of landed files, one text column per field; JSON numbers
# and other non-string values keep their JSON text.
INGEST_LANDED_DAILY_SQL = """
WITH specs AS (
  SELECT provider, kind, list(DISTINCT lower(field_id)) AS allowed,
         coalesce(list(DISTINCT lower(field_id)) FILTER (WHERE required), []) AS req
  FROM field_specs GROUP BY provider, kind),
files AS (
  SELECT file_id, provider, kind, path, body,
         CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS t FROM landed_files),
arrays AS (
  SELECT *, CASE WHEN t = 'OBJECT' THEN 1 WHEN t = 'ARRAY' THEN json_array_length(body::JSON) END AS n FROM files),
elems AS (
  SELECT a.file_id, a.provider, a.kind, a.path, i AS record_index,
         CASE WHEN a.t = 'OBJECT' THEN a.body::JSON ELSE json_extract(a.body::JSON, '$[' || i || ']') END AS rec
  FROM arrays a, LATERAL (SELECT unnest(generate_series(0, CAST(a.n AS BIGINT) - 1)) AS i) g
  WHERE a.n IS NOT NULL AND a.n > 0),
bad_files AS (
  SELECT file_id, path FROM arrays WHERE t IS NULL OR t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL
  SELECT DISTINCT file_id, path FROM elems WHERE json_type(rec) <> 'OBJECT'),
checked AS (
  SELECT e.file_id, e.path, e.record_index, json_keys(e.rec) AS keys, e.rec, e.provider || '/' || e.kind AS provider_kind,
         coalesce(s.allowed, []) AS allowed, coalesce(s.req, []) AS req
  FROM elems e LEFT JOIN specs s ON e.provider = s.provider AND e.kind = s.kind
  WHERE e.file_id NOT IN (SELECT file_id FROM bad_files)),
reasons AS (
  SELECT file_id, path, CAST(record_index AS INTEGER) AS record_index, keys, rec, provider_kind,
    CASE
      WHEN len(list_distinct(list_transform(keys, lambda k: lower(k)))) < len(keys) THEN 'case_collision'
      WHEN len(list_filter(keys, lambda k: NOT list_contains(allowed, lower(k)))) > 0 THEN 'unknown_field'
      WHEN len(list_filter(req, lambda f: NOT coalesce(list_bool_or(list_transform(keys,
             lambda k: lower(k) = f AND json_type(json_extract(rec, '$."' || k || '"')) <> 'NULL')), false))) > 0
        THEN 'missing_required'
    END AS reason
  FROM checked)
SELECT CAST(file_id AS BIGINT) AS file_id, record_index,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'fecha')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'fecha')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'fecha')[1] || '"')) AS VARCHAR) END AS fecha,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'indicativo')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'indicativo')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'indicativo')[1] || '"')) AS VARCHAR) END AS indicativo,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'nombre')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'nombre')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'nombre')[1] || '"')) AS VARCHAR) END AS nombre,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'provincia')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'provincia')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'provincia')[1] || '"')) AS VARCHAR) END AS provincia,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"')) AS VARCHAR) END AS altitud,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'tmed')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'tmed')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'tmed')[1] || '"')) AS VARCHAR) END AS tmed,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'prec')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'prec')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'prec')[1] || '"')) AS VARCHAR) END AS prec,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'tmin')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'tmin')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'tmin')[1] || '"')) AS VARCHAR) END AS tmin,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horatmin')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horatmin')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horatmin')[1] || '"')) AS VARCHAR) END AS horatmin,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'tmax')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'tmax')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'tmax')[1] || '"')) AS VARCHAR) END AS tmax,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horatmax')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horatmax')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horatmax')[1] || '"')) AS VARCHAR) END AS horatmax,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'dir')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'dir')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'dir')[1] || '"')) AS VARCHAR) END AS dir,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'velmedia')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'velmedia')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'velmedia')[1] || '"')) AS VARCHAR) END AS velmedia,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'racha')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'racha')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'racha')[1] || '"')) AS VARCHAR) END AS racha,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horaracha')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horaracha')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horaracha')[1] || '"')) AS VARCHAR) END AS horaracha,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'sol')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'sol')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'sol')[1] || '"')) AS VARCHAR) END AS sol,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'presmax')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'presmax')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'presmax')[1] || '"')) AS VARCHAR) END AS presmax,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horapresmax')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horapresmax')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horapresmax')[1] || '"')) AS VARCHAR) END AS horapresmax,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'presmin')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'presmin')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'presmin')[1] || '"')) AS VARCHAR) END AS presmin,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horapresmin')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horapresmin')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horapresmin')[1] || '"')) AS VARCHAR) END AS horapresmin,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'hrmedia')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'hrmedia')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'hrmedia')[1] || '"')) AS VARCHAR) END AS hrmedia,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'hrmax')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'hrmax')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'hrmax')[1] || '"')) AS VARCHAR) END AS hrmax,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horahrmax')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horahrmax')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horahrmax')[1] || '"')) AS VARCHAR) END AS horahrmax,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'hrmin')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'hrmin')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'hrmin')[1] || '"')) AS VARCHAR) END AS hrmin,
       CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horahrmin')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horahrmin')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'horahrmin')[1] || '"')) AS VARCHAR) END AS horahrmin
FROM reasons WHERE reason IS NULL AND provider_kind = 'primary/daily'"""


# Accepted station records of both providers in the primary raw station layout.
INGEST_LANDED_STATIONS_SQL = """
WITH specs AS (
  SELECT provider, kind, list(DISTINCT lower(field_id)) AS allowed,
         coalesce(list(DISTINCT lower(field_id)) FILTER (WHERE required), []) AS req
  FROM field_specs GROUP BY provider, kind),
files AS (
  SELECT file_id, provider, kind, path, body,
         CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS t FROM landed_files),
arrays AS (
  SELECT *, CASE WHEN t = 'OBJECT' THEN 1 WHEN t = 'ARRAY' THEN json_array_length(body::JSON) END AS n FROM files),
elems AS (
  SELECT a.file_id, a.provider, a.kind, a.path, i AS record_index,
         CASE WHEN a.t = 'OBJECT' THEN a.body::JSON ELSE json_extract(a.body::JSON, '$[' || i || ']') END AS rec
  FROM arrays a, LATERAL (SELECT unnest(generate_series(0, CAST(a.n AS BIGINT) - 1)) AS i) g
  WHERE a.n IS NOT NULL AND a.n > 0),
bad_files AS (
  SELECT file_id, path FROM arrays WHERE t IS NULL OR t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL
  SELECT DISTINCT file_id, path FROM elems WHERE json_type(rec) <> 'OBJECT'),
checked AS (
  SELECT e.file_id, e.path, e.record_index, json_keys(e.rec) AS keys, e.rec, e.provider || '/' || e.kind AS provider_kind,
         coalesce(s.allowed, []) AS allowed, coalesce(s.req, []) AS req
  FROM elems e LEFT JOIN specs s ON e.provider = s.provider AND e.kind = s.kind
  WHERE e.file_id NOT IN (SELECT file_id FROM bad_files)),
reasons AS (
  SELECT file_id, path, CAST(record_index AS INTEGER) AS record_index, keys, rec, provider_kind,
    CASE
      WHEN len(list_distinct(list_transform(keys, lambda k: lower(k)))) < len(keys) THEN 'case_collision'
      WHEN len(list_filter(keys, lambda k: NOT list_contains(allowed, lower(k)))) > 0 THEN 'unknown_field'
      WHEN len(list_filter(req, lambda f: NOT coalesce(list_bool_or(list_transform(keys,
             lambda k: lower(k) = f AND json_type(json_extract(rec, '$."' || k || '"')) <> 'NULL')), false))) > 0
        THEN 'missing_required'
    END AS reason
  FROM checked)
SELECT CAST(file_id AS BIGINT) AS file_id, record_index, split_part(provider_kind, '/', 1) AS provider,
       CASE WHEN provider_kind = 'secondary/stations' THEN regexp_replace((CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'latitud')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'latitud')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'latitud')[1] || '"')) AS VARCHAR) END), '[0-9]{3}([NSEW])$', '\\1') ELSE (CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'latitud')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'latitud')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'latitud')[1] || '"')) AS VARCHAR) END) END AS latitud,
       CASE WHEN provider_kind = 'secondary/stations' THEN upper((SELECT CASE json_type(json_extract(pj, '$."' || nk || '"')) WHEN 'VARCHAR' THEN json_extract_string(pj, '$."' || nk || '"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(pj, '$."' || nk || '"') AS VARCHAR) END FROM (SELECT TRY_CAST((CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'provincia')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'provincia')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'provincia')[1] || '"')) AS VARCHAR) END) AS JSON) AS pj) q, LATERAL (SELECT list_filter(json_keys(q.pj), lambda k: lower(k) = 'nombre')[1] AS nk) r)) ELSE (CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'provincia')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'provincia')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'provincia')[1] || '"')) AS VARCHAR) END) END AS provincia,
       CASE WHEN provider_kind = 'secondary/stations' THEN (CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'codigoestacion')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'codigoestacion')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'codigoestacion')[1] || '"')) AS VARCHAR) END) ELSE (CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'indicativo')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'indicativo')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'indicativo')[1] || '"')) AS VARCHAR) END) END AS indicativo,
       CASE WHEN provider_kind = 'secondary/stations' THEN CAST(TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(replace((CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"')) AS VARCHAR) END), ',', '.') AS DOUBLE)) THEN NULL ELSE round(TRY_CAST(replace((CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"')) AS VARCHAR) END), ',', '.') AS DOUBLE), 1) END) AS INTEGER) AS VARCHAR) ELSE (CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'altitud')[1] || '"')) AS VARCHAR) END) END AS altitud,
       CASE WHEN provider_kind = 'secondary/stations' THEN upper((CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'nombre')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'nombre')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'nombre')[1] || '"')) AS VARCHAR) END)) ELSE (CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'nombre')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'nombre')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'nombre')[1] || '"')) AS VARCHAR) END) END AS nombre,
       CASE WHEN provider_kind = 'secondary/stations' THEN '' ELSE (CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'indsinop')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'indsinop')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'indsinop')[1] || '"')) AS VARCHAR) END) END AS indsinop,
       CASE WHEN provider_kind = 'secondary/stations' THEN regexp_replace((CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'longitud')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'longitud')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'longitud')[1] || '"')) AS VARCHAR) END), '[0-9]{3}([NSEW])$', '\\1') ELSE (CASE json_type(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'longitud')[1] || '"'))) WHEN 'VARCHAR' THEN json_extract_string(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'longitud')[1] || '"')) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(rec, ('$."' || list_filter(keys, lambda k: lower(k) = 'longitud')[1] || '"')) AS VARCHAR) END) END AS longitud
FROM reasons WHERE reason IS NULL AND split_part(provider_kind, '/', 2) = 'stations'"""
