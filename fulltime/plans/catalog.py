"""Catalog layout: one database per layer (raw, staged, mart) and the raw envelope tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "stg", "mart")
RAW_TABLES = ("csv_matches", "noaa_daily")
RAW_ENVELOPE = "source STRING, ingested_at TIMESTAMP_NTZ, payload VARIANT"


def _ident(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def init_layers(spark: SparkSession, prefix: str, location: str) -> DataFrame:
    """Create ``<prefix>_raw``, ``<prefix>_stg`` and ``<prefix>_mart`` if absent; list them."""
    for layer in LAYERS:
        db = f"{prefix}_{layer}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(db)} LOCATION '{location.rstrip('/')}/{layer}'")
    names = [f"{prefix}_{layer}" for layer in LAYERS]
    return spark.createDataFrame([(n,) for n in names if spark.catalog.databaseExists(n)], "database STRING")


def create_raw_tables(spark: SparkSession, prefix: str, replace: bool = False) -> DataFrame:
    """Create the empty raw envelope tables (matches and daily weather) in the raw layer.

    An existing table is kept unless ``replace`` is set, since replacing wipes the raw history.
    """
    db = _ident(f"{prefix}_raw")
    for table in RAW_TABLES:
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {db}.{_ident(table)}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{_ident(table)} ({RAW_ENVELOPE}) USING parquet")
    return spark.sql(f"SHOW TABLES IN {db}").select("tableName")
