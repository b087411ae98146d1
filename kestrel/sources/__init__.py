"""Readers for the stored logs and streams, and writers for the logs."""

from kestrel.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
