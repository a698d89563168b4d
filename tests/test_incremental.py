"""Incremental jobs: partial runs, stops (uncommitted folders) and restarts end where one full
batch run ends."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from fulltime.operators import league, staging
from fulltime.operators.team_rows import team_matches
from fulltime.plans import folders
from fulltime.plans.merge import merge_match_store, merge_team_kpis, newest_per_match
from fulltime.plans.staging_runs import StagedTable, stage_new_loads
from fulltime.plans.tables import VersionedTable
from fulltime.sources.tables import read_table
from tests.builders import match, raw_from_records
from tests.compare import spark_rows


def _tmp(label):
    return tempfile.mkdtemp(prefix=f"fulltime-{label}-")


def _half_of_loads(raw):
    loads = raw.select("source", "ingested_at").distinct().orderBy("ingested_at")
    first = loads.limit(max(1, loads.count() // 2))
    return raw.join(first, ["source", "ingested_at"], "left_semi")


def _leave_a_stopped_batch(spark, root, rows):
    """Write a batch folder the way a run does but stop before its commit marker."""
    rows.write.mode("errorifexists").parquet(f"{root}/{folders.new_batch_name()}/rows")


def test_incremental_staging_equals_full_staging(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_matches")
    table = StagedTable(spark, _tmp("stg") + "/stg")
    stage_new_loads(_half_of_loads(raw), table)
    _leave_a_stopped_batch(spark, table.root, staging.stage_matches(raw).limit(5))
    stage_new_loads(raw, table)
    stage_new_loads(raw, table)
    assert Counter(spark_rows(table.read())) == Counter(spark_rows(staging.stage_matches(raw)))


def test_merged_kpis_equal_rebuilt_kpis(spark, small_dir):
    staged = staging.stage_matches(read_table(spark, small_dir, "raw_matches"))
    table = VersionedTable(spark, _tmp("kpis") + "/kpis")
    merge_team_kpis(_half_of_loads(staged), table)
    merge_team_kpis(staged, table)
    again = merge_team_kpis(staged, table)
    assert Counter(spark_rows(again)) == Counter(spark_rows(league.team_kpis(team_matches(staged))))


def test_match_store_is_idempotent_and_newest_wins(spark, small_dir):
    staged = staging.stage_matches(read_table(spark, small_dir, "raw_matches"))
    table = VersionedTable(spark, _tmp("store") + "/store")
    merge_match_store(_half_of_loads(staged), table)
    after = merge_match_store(staged, table)
    want = Counter(spark_rows(newest_per_match(staged)))
    assert Counter(spark_rows(after)) == want
    # Offering every row again, ledger or not, changes nothing.
    assert Counter(spark_rows(newest_per_match(after.unionByName(staged)))) == want
    keys = after.groupBy("division", "match_date", "home_team", "away_team").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_later_parts_of_a_load_are_staged_and_merged(spark):
    rows = [match("Alba", "Brio", 2, 0), match("Cova", "Duna", 1, 1), match("Cova", "Duna", 1, 1), match("Brio", "Cova", None, None)]
    whole, first = raw_from_records(spark, rows), raw_from_records(spark, rows[:2])
    table = StagedTable(spark, _tmp("parts") + "/stg")
    kpis, store = (VersionedTable(spark, _tmp("parts") + "/t") for _ in range(2))
    for raw in (first, whole, whole):
        stage_new_loads(raw, table)
        merge_team_kpis(staging.stage_matches(raw), kpis)
        merge_match_store(staging.stage_matches(raw), store)
    bag = lambda df: sorted(map(str, df.collect()))
    assert bag(table.read()) == bag(staging.stage_matches(whole))
    assert bag(kpis.read_part("kpis")) == bag(league.team_kpis(team_matches(staging.stage_matches(whole))).select(*kpis.read_part("kpis").columns))
    assert store.read_part("rows").count() == 3
