"""Readers and writers: Parquet tables, catalog CSV files, message topics and store dumps."""
from catalog_analytics.sources.schemas import (
    CSV_COLUMNS,
    CSV_SCHEMA,
    LISTINGS_SCHEMA,
    MESSAGE_SCHEMA,
    STORE_COLUMNS,
    STORE_SCHEMA,
)
from catalog_analytics.sources.tables import read_table, table_path

__all__ = [
    "CSV_COLUMNS",
    "CSV_SCHEMA",
    "LISTINGS_SCHEMA",
    "MESSAGE_SCHEMA",
    "STORE_COLUMNS",
    "STORE_SCHEMA",
    "read_table",
    "table_path",
]
