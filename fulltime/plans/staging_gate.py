"""Stages only loads that lose few of their records, so a broken file can't distort the tables unnoticed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.operators.staging import STAGED_COLUMNS, failed_rule, typed_match_fields
from fulltime.plans.tables import write_staged_matches
from fulltime.session import fresh_dir

REASONS = ("no_date", "no_home_team", "no_away_team")


def stage_accepted_loads(raw: DataFrame, root: str, max_rejected_percent: float | Decimal = 5) -> DataFrame:
    """Replace the staged matches table at ``root`` by the rows of the accepted loads; returns the report.

    A load, all rows of one source and ingested_at, is accepted if at most ``max_rejected_percent`` of its rows
    are dropped by staging; it is staged whole or not at all. The report has one row per load: row_count,
    staged_rows, the dropped rows by reason, and accepted. Without an accepted load the old table stays.

    Payloads are parsed once: the typed rows are stored, and both the report and the table are made from them.
    """
    spark, path = raw.sparkSession, fresh_dir(raw.sparkSession, "typed_matches")
    typed_match_fields(raw).select(*STAGED_COLUMNS, failed_rule().alias("reason")).write.parquet(path)
    typed = spark.read.parquet(path)
    reason, rows = F.col("reason"), F.count(F.lit(1))
    dropped = F.count("reason") * 100 <= F.lit(Decimal(str(max_rejected_percent))) * rows
    report_path = fresh_dir(spark, "load_report")
    typed.groupBy("source", "ingested_at").agg(
        rows.alias("row_count"), F.count_if(reason.isNull()).alias("staged_rows"),
        *[F.count_if(reason == r).alias(r) for r in REASONS], dropped.alias("accepted")).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    if not report.where("accepted").isEmpty():
        good = report.where("accepted").select(F.col("source").alias("_source"), F.col("ingested_at").alias("_at"))
        same_load = F.col("source").eqNullSafe(F.col("_source")) & F.col("ingested_at").eqNullSafe(F.col("_at"))
        write_staged_matches(typed.where(reason.isNull()).join(good, same_load, "left_semi").select(*STAGED_COLUMNS), root)
    return report
