"""Scans, landed-file parsing and result sinks."""

from .sinks import compact_to_parquet, publish, read_result, write_result, write_station_cards
from .tables import (
    FIELD_SPECS_SCHEMA,
    LANDED_FILES_SCHEMA,
    RAW_DAILY_FIELDS,
    RAW_STATION_FIELDS,
    read_table,
    table_path,
)

__all__ = [
    "compact_to_parquet", "publish", "read_result", "write_result", "write_station_cards",
    "FIELD_SPECS_SCHEMA", "LANDED_FILES_SCHEMA", "RAW_DAILY_FIELDS", "RAW_STATION_FIELDS",
    "read_table", "table_path",
]
