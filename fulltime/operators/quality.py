"""Audits of the raw layer: key profiles, load summaries and repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import DAY_FIRST_DATE, MONTH_FIRST_DATE, SLASH_SHAPE, is_json_object
from fulltime.operators.staging import typed_match_fields

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Per top-level payload key: rows having it and how many hold null, '', a number or text.

    Payloads are read as a map of semi-structured values, so each value keeps its JSON kind.
    Text that is not one JSON object contributes nothing. A key repeated in a payload counts once, with
    its last value.
    """
    members = F.map_entries(F.from_json("payload", "map<string,variant>"))
    names = F.transform(members, lambda m: m["key"])
    last = F.filter(members, lambda m, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), m["key"]))
    repeated = F.size(F.array_distinct(names)) < F.size(names)
    entries = raw.where(is_json_object("payload")).select(
        F.inline(F.when(repeated, last).otherwise(members)).alias("payload_key", "v"))
    kind = F.schema_of_variant("v")
    is_null = F.is_variant_null("v")
    is_string = kind == "STRING"
    text = F.try_variant_get("v", "$", "string")
    is_number = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
    return entries.groupBy("payload_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_null).alias("null_rows"),
        F.count_if(is_string & (text == "")).alias("blank_rows"),
        F.count_if(is_number).alias("number_rows"),
        F.count_if(is_string & (text != "")).alias("text_rows"),
    )


def payload_digest(column: str = "payload"):
    """32-byte SHA-256 digest of a payload text: distinct texts are counted by their digest, so the
    distinct aggregation shuffles 32 bytes per text instead of the text itself."""
    return F.unhex(F.sha2(F.col(column), 256))


def raw_load_summary(raw: DataFrame) -> DataFrame:
    """Per load (source, ingested_at): rows, distinct payloads, repeats, staged rows, date span."""
    typed = typed_match_fields(raw)
    staged = F.col("match_date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    staged_date = F.when(staged, F.col("match_date"))
    return typed.groupBy("source", "ingested_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(payload_digest()).alias("distinct_payloads"),
        F.count_if(staged).alias("staged_rows"),
        F.min(staged_date).alias("first_match_date"),
        F.max(staged_date).alias("last_match_date"),
    ).select(
        "source", "ingested_at", "row_count", "distinct_payloads",
        (F.col("row_count") - F.col("distinct_payloads")).alias("repeated_rows"),
        "staged_rows", "first_match_date", "last_match_date",
    )


def duplicate_loads(raw: DataFrame, task_rows: int = 200_000) -> DataFrame:
    """Payload texts present in two or more distinct loads, with their spread.

    Most texts occur once, so combining them before the shuffle would only hold a whole split's texts in
    memory. They are spread first, over as many tasks as keep each near ``task_rows`` rows.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // task_rows))
    return raw.repartition(tasks, "payload").groupBy("payload").agg(
        F.count_distinct("source", "ingested_at").alias("loads"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).where(F.col("loads") >= 2)


def load_date_order(raw: DataFrame) -> DataFrame:
    """Per load with slash dates: how many can only be read day-first, only month-first, or both ways,
    and the order that follows. Staging a load in the wrong order swaps or drops its dates."""
    date = F.col("date")
    slash = raw.select("source", "ingested_at", F.json_tuple("payload", "Date").alias("date")).where(
        date.rlike(SLASH_SHAPE))
    day, month = (F.try_to_date(date, shape).isNotNull() for shape in (DAY_FIRST_DATE, MONTH_FIRST_DATE))
    day_only, month_only = F.col("day_first_rows") > 0, F.col("month_first_rows") > 0
    return slash.where(day | month).groupBy("source", "ingested_at").agg(
        F.count_if(day & ~month).alias("day_first_rows"),
        F.count_if(month & ~day).alias("month_first_rows"),
        F.count_if(day & month).alias("either_rows"),
    ).withColumn("date_order", F.when(day_only & month_only, "mixed").when(day_only, "day-first")
                 .when(month_only, "month-first").otherwise("unclear"))
