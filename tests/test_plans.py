"""Plan shapes that matter at scale: one parse per payload, pruned scans, no pair-wise joins."""

from __future__ import annotations

import pytest

from fulltime import jobs
from fulltime.operators import league, quality, staging
from fulltime.operators.team_rows import team_matches
from fulltime.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "raw_matches")


def test_staging_parses_each_payload_once(spark, small_dir):
    plan = _plan(staging.stage_matches(_raw(spark, small_dir)))
    assert plan.count("json_tuple(") == 1
    assert "from_json" not in plan


def test_scan_reads_only_the_needed_columns(spark, small_dir):
    plan = _plan(league.team_kpis(team_matches(staging.stage_matches(_raw(spark, small_dir)))))
    assert "ReadSchema: struct<payload:string>" in plan


@pytest.mark.parametrize("name", [
    "standings_by_division_season", "head_to_head", "season_summary", "biggest_wins", "team_name_variants",
    "teams_without_logo", "fetch_overlap_check", "raw_load_summary", "duplicate_loads", "ppg_timeseries",
    "monthly_goals_all", "match_weather_impact", "team_daily_form", "standings_report", "team_streaks",
    "standings_history",
])
def test_no_cartesian_or_nested_loop_joins(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_streaks_parse_payloads_once_for_all_kinds_of_runs(spark, small_dir):
    plan = _plan(jobs.team_streaks(spark, small_dir))
    assert plan.count("json_tuple(") == 1 and "Join" not in plan


def test_league_positions_do_not_use_a_global_row_number(spark, small_dir):
    plan = _plan(jobs.standings(spark, small_dir))
    assert "row_number" not in plan


def test_loads_are_spread_by_payload_before_any_are_combined(spark, small_dir):
    raw = _raw(spark, small_dir)
    below = _plan(quality.duplicate_loads(raw, task_rows=50)).rsplit("Exchange", 1)[1]
    assert f", {-(-raw.count() // 50)}), REPARTITION_BY_NUM" in below and "Aggregate" not in below
