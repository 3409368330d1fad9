"""Parsing landed provider JSON files into raw text records, with metadata checks.

A landed file is a row ``file_id, provider, kind, path, body, landed_at`` whose
body is a JSON array of objects, or a single object taken as one record.  Each
record keeps its values as text (a JSON number, boolean or nested object becomes
its JSON text) and its keys are compared in lower case.  A record is rejected with
a reason when two keys collide in lower case ('case_collision'), when a key is not
in the field metadata ('unknown_field') or when a required field is absent or null
('missing_required'); a body that is not such JSON rejects the whole file
('unparseable').  Nothing is dropped silently: every record is either accepted or
listed with its reason.

Everything here works row by row, so the same functions serve batch reads and
Structured Streaming, and whole files are never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_bodies import PIECE_BYTES, body_records
from ..session import with_settings

REASON_UNPARSEABLE = "unparseable"
REASON_CASE_COLLISION = "case_collision"
REASON_UNKNOWN_FIELD = "unknown_field"
REASON_MISSING_REQUIRED = "missing_required"

REJECT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("record_index", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def few_bodies_at_once(spark: SparkSession) -> AbstractContextManager[None]:
    """Parse the landed files of jobs and streams that start inside this block a few bodies at a time.

    Spark hands Python up to 64 MB of text at once, which each task of a large table then
    holds twice.  With this limit the memory of parsing doesn't depend on the table's size.
    """
    return with_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(PIECE_BYTES)})


def record_entries(record: Column) -> Column:
    """A nested object's ``(key, value)`` entries with keys in lower case; values stay text."""
    entries = F.map_entries(F.from_json(record, T.MapType(T.StringType(), T.StringType())))
    return F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))


def entry_value(entries: Column, field_id: Column | str) -> Column:
    """The value of a lower-case field among the entries, or null when absent."""
    fid = F.lit(field_id) if isinstance(field_id, str) else field_id
    hit = F.filter(entries, lambda e: e["key"] == fid)
    return F.try_element_at(hit, F.lit(1))["value"]


def nested_value(text: Column, field_id: str) -> Column:
    """A field of a nested JSON object held as text, matched in lower case."""
    return entry_value(record_entries(text), field_id)


def reject_reason(entries: Column, allowed: Column, required: Column) -> Column:
    """Why a record is rejected, or null when it is accepted.

    ``allowed`` and ``required`` are arrays of lower-case field ids (literals, or
    columns joined from the field metadata).
    """
    keys = F.transform(entries, lambda e: e["key"])
    missing = F.exists(required, lambda f: entry_value(entries, f).isNull())
    return (F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.lit(REASON_CASE_COLLISION))
            .when(F.size(F.array_except(keys, allowed)) > 0, F.lit(REASON_UNKNOWN_FIELD))
            .when(missing, F.lit(REASON_MISSING_REQUIRED)))


def spec_arrays(field_specs: DataFrame) -> DataFrame:
    """Per provider and kind: the allowed and the required field ids as arrays (a few rows)."""
    specs = field_specs.select("provider", "kind", F.lower("field_id").alias("field_id"), "required").dropDuplicates()
    return specs.groupBy("provider", "kind").agg(
        F.collect_set("field_id").alias("allowed"),
        F.collect_set(F.when(F.col("required"), F.col("field_id"))).alias("required_ids"))


def ordered_fields(field_specs: DataFrame, provider: str, kind: str) -> list[str]:
    """Field ids of one provider and kind in metadata order.

    This reads the metadata on the driver because it defines the output columns;
    it holds one row per field.
    """
    rows = (field_specs.filter((F.col("provider") == provider) & (F.col("kind") == kind))
            .select("position", F.lower("field_id").alias("field_id")).dropDuplicates()
            .orderBy("position").collect())
    return [r["field_id"] for r in rows]


def required_fields(field_specs: DataFrame, provider: str, kind: str) -> list[str]:
    """Required field ids of one provider and kind (metadata, one row per field)."""
    rows = (field_specs.filter((F.col("provider") == provider) & (F.col("kind") == kind) & F.col("required"))
            .select(F.lower("field_id").alias("field_id")).dropDuplicates().collect())
    return sorted(r["field_id"] for r in rows)


def explode_records(files: DataFrame) -> DataFrame:
    """One row per record of each parseable file, plus one row per unparseable file.

    Returns the file columns with ``record_index`` (0-based; null for an unparseable
    file) and ``entries`` (the record's keys in lower case and its values as text; null
    for an unparseable file).  Each body is parsed once, also on a stream.
    """
    keep = [c for c in files.columns if c != "body"]
    parsed = files.select(*keep, body_records(F.col("body")).alias("_records"))
    items = F.coalesce(F.col("_records"), F.array(F.lit(None).cast("array<struct<key: string, value: string>>")))
    return (parsed.select(*keep, F.posexplode(items).alias("_i", "entries"))
            .select(*keep, F.when(F.col("entries").isNotNull(), F.col("_i")).alias("record_index"), "entries"))


def check_records(records: DataFrame, allowed: Column, required: Column) -> DataFrame:
    """Add ``reason``, null when a record is accepted."""
    return records.withColumn("reason", F.when(F.col("entries").isNull(), F.lit(REASON_UNPARSEABLE)).otherwise(
        reject_reason(F.col("entries"), allowed, required)))


def checked_with_specs(files: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Records of any provider and kind checked against their own metadata.

    The per-(provider, kind) metadata arrays are a handful of rows, so they are
    broadcast to the join.
    """
    specs = spec_arrays(field_specs)
    recs = explode_records(files).join(F.broadcast(specs), ["provider", "kind"], "left")
    allowed = F.coalesce(F.col("allowed"), F.array().cast("array<string>"))
    required = F.coalesce(F.col("required_ids"), F.array().cast("array<string>"))
    return check_records(recs, allowed, required).drop("allowed", "required_ids")


def landed_rejects(files: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Every rejected record or file with its reason: ``file_id, path, record_index, reason``."""
    return (checked_with_specs(files, field_specs)
            .filter(F.col("reason").isNotNull())
            .select("file_id", "path", F.col("record_index").cast("int").alias("record_index"), "reason"))


def checked_records(files: DataFrame, fields: Sequence[str], required: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """All records of files sharing one metadata, accepted and rejected.

    Returns ``file_id, path, record_index, reason``, the file columns in ``keep`` and one text column per field;
    :func:`accepted` and :func:`rejected` split them.
    """
    allowed = F.array(*[F.lit(f) for f in fields]) if fields else F.array().cast("array<string>")
    req = F.array(*[F.lit(f) for f in required]) if required else F.array().cast("array<string>")
    return check_records(explode_records(files), allowed, req).select(
        "file_id", "path", F.col("record_index").cast("int").alias("record_index"), "reason", *keep,
        *[entry_value(F.col("entries"), f).alias(f) for f in fields])


def accepted(checked: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The accepted records: ``file_id, record_index`` and the fields."""
    return checked.filter(F.col("reason").isNull()).select("file_id", "record_index", *fields)


def rejected(checked: DataFrame) -> DataFrame:
    """The rejected records and files, in the reject layout."""
    return checked.filter(F.col("reason").isNotNull()).select("file_id", "path", "record_index", "reason")


def secondary_station_fields(entries: Column) -> dict[str, Column]:
    """Primary raw station fields from an accepted secondary station record's entries."""
    from ..operators.clean import harmonize_station_columns

    prov_text = entry_value(entries, "provincia")
    altitud = F.regexp_replace(entry_value(entries, "altitud"), ",", ".").try_cast("double")
    altitud = F.when(~F.isnan(altitud), altitud)
    return harmonize_station_columns(
        entry_value(entries, "codigoestacion"), entry_value(entries, "nombre"),
        nested_value(prov_text, "nombre"), entry_value(entries, "latitud"), entry_value(entries, "longitud"),
        altitud)
