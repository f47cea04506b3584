"""Sources and sinks: raw table reading, CSV folders and SQL tables."""

from emporium.sources.tables import (
    RAW_TABLES, RAW_SCHEMAS, EXPORT_INDEX, read_raw_table, read_sources,
    conform_schema, nan_to_null, simple_type_name,
)
from emporium.sources.csv import read_csv, write_csv, CSV_NULL_TOKENS
from emporium.sources.sql_tables import write_table, read_table, count_table

__all__ = [
    "RAW_TABLES", "RAW_SCHEMAS", "EXPORT_INDEX", "read_raw_table", "read_sources",
    "conform_schema", "nan_to_null", "simple_type_name", "read_csv", "write_csv",
    "CSV_NULL_TOKENS", "write_table", "read_table", "count_table",
]
