"""Raw JSON text -> a semi-structured raw table, with a quarantine for payloads that are not
JSON objects."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fulltime.functions.columns import is_json_object
from fulltime.operators.staging import NUMBER_AS_TEXT

# ``exact_text`` keeps the payload's text where a semi-structured value could round one of its numbers, or
# spell one differently that stands in a text field.
SEMISTRUCTURED_SCHEMA = "source STRING, ingested_at TIMESTAMP_NTZ, payload VARIANT, exact_text STRING"
ROUNDED_NUMBER = r"[0-9](?:[eE][-+]?[0-9]|[0-9.]{38})"  # begins with a digit, as every JSON number's digits do
QUARANTINE_SCHEMA = "source STRING, ingested_at TIMESTAMP_NTZ, payload STRING"


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Within this context a JSON object may repeat a key; its last value counts, as in most parsers."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checked_payloads(raw: DataFrame) -> DataFrame:
    """Raw rows with the payload's value ``v`` and whether it is ``_ok``, one JSON object and nothing else."""
    value = F.try_parse_json("payload")
    return raw.select("source", "ingested_at", "payload", value.alias("v")).withColumn(
        "_ok", F.col("v").isNotNull() & is_json_object("payload"))


def write_semistructured(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write both tables (at new paths) and return one row per raw row: the stored value as JSON
    text (NULL for quarantined rows) and whether it was valid.

    Invalid payloads are counted while the valid ones are written. Only if there are any, the payloads are
    looked through again for the quarantine.
    """
    spark = raw.sparkSession
    found = Observation()
    with repeated_keys_allowed(spark):
        # Observed before the filter, which therefore can't be moved ahead of the parse and repeat it.
        flagged = checked_payloads(raw).observe(found, F.count_if(~F.col("_ok")).alias("invalid"))
        exact = F.col("payload").rlike(ROUNDED_NUMBER) | F.col("payload").rlike(NUMBER_AS_TEXT)
        flagged.where("_ok").select(
            "source", "ingested_at", F.col("v").alias("payload"), F.when(exact, F.col("payload")).alias("exact_text"),
        ).write.mode("errorifexists").parquet(table_path)
        invalid = checked_payloads(raw).where(F.lit(found.get["invalid"] > 0) & ~F.col("_ok")).select(
            "source", "ingested_at", "payload")
        invalid.write.mode("errorifexists").parquet(quarantine_path)
    stored = spark.read.schema(SEMISTRUCTURED_SCHEMA).parquet(table_path).select(
        "source", "ingested_at", F.coalesce("exact_text", F.to_json("payload")).alias("payload_json"), F.lit(True).alias("valid"))
    held = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(
        "source", "ingested_at", F.lit(None).cast("string").alias("payload_json"), F.lit(False).alias("valid"))
    return stored.unionByName(held)
