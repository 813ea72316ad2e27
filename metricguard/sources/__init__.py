"""Readers and writers for the topic dumps, archive files and control tables."""

from metricguard.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
