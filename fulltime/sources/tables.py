"""Typed access to the stored tables.

Every table lives as ``<tables_dir>/<name>.parquet``. Reads go through ``spark.read.parquet`` so
column pruning and predicate pushdown reach the scan; timestamps are normalised to
``TIMESTAMP_NTZ`` because all times in the feed are UTC wall-clock values without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("raw_matches", "feed_sources", "feed_lines", "feed_bodies", "raw_weather", "team_logos", "fixtures",
               "team_stations")

_NTZ_COLUMNS = {
    "raw_matches": ("ingested_at",),
    "raw_weather": ("ingested_at",),
    "feed_sources": ("fetched_at",),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, with zone-less timestamps."""
    df = spark.read.parquet(table_path(tables_dir, name))
    for column in _NTZ_COLUMNS.get(name, ()):
        if dict(df.dtypes).get(column) != "timestamp_ntz":
            df = df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    return df
