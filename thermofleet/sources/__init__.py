"""Typed readers: stored tables, ingest requests and application log files."""

from thermofleet.sources.tables import read_table, table_path, schema_mismatches
from thermofleet.sources.logs import read_log_files

__all__ = ["read_table", "table_path", "schema_mismatches", "read_log_files"]
