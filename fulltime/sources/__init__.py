"""Readers for the raw tables and the fetched feed files."""

from fulltime.sources.tables import read_table, TABLE_NAMES

__all__ = ["read_table", "TABLE_NAMES"]
