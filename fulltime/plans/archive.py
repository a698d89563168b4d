"""Replacing the stored match archive."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from fulltime.operators.archive import archive_records, match_archive
from fulltime.plans.tables import replace_table
from fulltime.sources.feed_csv import pack_payload


def replace_match_archive(raw: DataFrame, sources: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Build the archive from all raw loads and fetched files, store it at ``root`` and return it. The parsed
    fields are kept while it is built: each file's date order is found before its dates are read."""
    records = archive_records(raw, pack_payload(sources, lines), sources).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return replace_table(match_archive(records), root)
    finally:
        records.unpersist()
