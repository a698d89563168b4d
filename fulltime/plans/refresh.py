"""The end-to-end refresh: ingest, restage, rebuild KPIs, export marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fulltime.operators.league import team_kpis
from fulltime.operators.staging import stage_matches
from fulltime.operators.team_rows import team_matches
from fulltime.plans.export import export_marts
from fulltime.plans.ingest import RawTable, ingest_feed_files
from fulltime.plans.tables import read_staged_matches, replace_table, write_staged_matches


def refresh_all(spark: SparkSession, raw: RawTable, sources: DataFrame, lines: DataFrame, work_dir: str,
                start, end, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Run ingest -> stage -> KPIs -> marts in order and return the stored KPI table.

    Steps run one after the other; an exception in one stops the run before the next starts. The
    staged table is stored by match year, so the marts of a date range read only its years.
    Running it twice appends the fetched files twice, so their totals count twice.
    """
    ingest_feed_files(raw, sources, lines, ingested_at)
    staged_path = f"{work_dir}/stg/matches"
    staged = write_staged_matches(stage_matches(raw.read()), staged_path)
    kpis = replace_table(team_kpis(team_matches(staged)), f"{work_dir}/mart/kpis")
    export_marts(spark, read_staged_matches(spark, staged_path, start, end), f"{work_dir}/mart/exports", start, end)
    return kpis
