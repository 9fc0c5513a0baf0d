"""Table schemas, readers, validated CSV loads and sinks."""

from placerank.sources.tables import LISTING_COLUMNS, SCHEMAS, Tables, read_table, table_path

__all__ = ["LISTING_COLUMNS", "SCHEMAS", "Tables", "read_table", "table_path"]
