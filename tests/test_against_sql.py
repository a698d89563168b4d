"""Each job against its independent DuckDB statement, on the stored test tables."""

from __future__ import annotations

import pytest

from fulltime import jobs
from fulltime.operators import feeds_sql, league_sql, quality_sql, staging_sql, trends_sql, weather_sql
from tests.compare import assert_same_bag

CASES = {
    "stage_matches": (jobs.stage_matches, staging_sql.STAGED_MATCHES_SQL),
    "stage_matches_day_first": (jobs.stage_matches_day_first, staging_sql.STAGED_MATCHES_DAY_FIRST_SQL),
    "stage_semistructured": (jobs.stage_semistructured, staging_sql.STAGED_MATCHES_SQL),
    "rejected_raw_matches": (jobs.rejected_raw_matches, staging_sql.REJECTED_RAW_MATCHES_SQL),
    "distinct_matches": (jobs.distinct_matches, staging_sql.DISTINCT_MATCHES_SQL),
    "team_matches": (jobs.team_matches, staging_sql.TEAM_MATCHES_SQL),
    "team_kpis": (jobs.team_kpis, league_sql.TEAM_KPIS_SQL),
    "standings": (jobs.standings, league_sql.SEASON_STANDINGS_SQL),
    "standings_zones": (jobs.standings_zones, league_sql.SEASON_STANDINGS_ZONES_SQL),
    "standings_by_division_season": (jobs.standings_by_division_season,
                                     league_sql.STANDINGS_BY_DIVISION_SEASON_SQL),
    "home_away_split": (jobs.home_away_split, league_sql.HOME_AWAY_SPLIT_SQL),
    "head_to_head": (jobs.head_to_head, league_sql.HEAD_TO_HEAD_SQL),
    "team_fixtures": (jobs.team_fixtures, league_sql.FEATURED_TEAM_FIXTURES_SQL),
    "season_summary": (jobs.season_summary, league_sql.SEASON_SUMMARY_SQL),
    "referee_summary": (jobs.referee_summary, league_sql.REFEREE_SUMMARY_SQL),
    "biggest_wins": (jobs.biggest_wins, league_sql.BIGGEST_WINS_SQL),
    "team_name_variants": (jobs.team_name_variants, league_sql.TEAM_NAME_VARIANTS_SQL),
    "teams_without_logo": (jobs.teams_without_logo, league_sql.TEAMS_WITHOUT_LOGO_SQL),
    "ppg_timeseries": (jobs.ppg_timeseries, trends_sql.SEASON_PPG_TIMESERIES_SQL),
    "monthly_goals_all": (jobs.monthly_goals_all, trends_sql.SEASON_MONTHLY_GOALS_SQL),
    "team_monthly_goals": (jobs.team_monthly_goals, trends_sql.FEATURED_TEAM_MONTHLY_GOALS_SQL),
    "rerank_standings": (jobs.rerank_standings, league_sql.SEASON_STANDINGS_SQL),
    "standings_history": (jobs.standings_history, league_sql.SEASON_STANDINGS_HISTORY_SQL),
    "stage_weather": (jobs.stage_weather, weather_sql.STAGED_WEATHER_SQL),
    "match_weather_impact": (jobs.match_weather_impact, weather_sql.MATCH_WEATHER_IMPACT_SQL),
    "team_daily_form": (jobs.team_daily_form, trends_sql.TEAM_DAILY_FORM_SQL),
    "clean_matches": (jobs.clean_matches, league_sql.CLEAN_MATCHES_SQL),
    "referee_bias_by_venue": (jobs.referee_bias_by_venue, league_sql.REFEREE_HOME_BIAS_SQL),
    "season_calendar": (jobs.season_calendar, league_sql.SEASON_CALENDAR_SQL),
    "load_date_order": (jobs.load_date_order, quality_sql.LOAD_DATE_ORDER_SQL),
    "match_weather": (jobs.match_weather, weather_sql.MATCH_WEATHER_SQL),
    "team_overview": (jobs.team_overview, trends_sql.SEASON_TEAM_OVERVIEW_SQL),
    "team_streaks": (jobs.team_streaks, trends_sql.TEAM_STREAKS_SQL),
    "standings_report": (jobs.standings_report, league_sql.SEASON_STANDINGS_REPORT_SQL),
    "fetch_status_by_url": (jobs.fetch_status_by_url, feeds_sql.FETCH_STATUS_BY_URL_SQL),
    "failed_fetches": (jobs.failed_fetches, feeds_sql.FAILED_FETCHES_SQL),
    "payload_key_profile": (jobs.payload_key_profile, quality_sql.PAYLOAD_KEY_PROFILE_SQL),
    "weather_key_profile": (jobs.weather_key_profile, quality_sql.WEATHER_KEY_PROFILE_SQL),
    "raw_load_summary": (jobs.raw_load_summary, quality_sql.RAW_LOAD_SUMMARY_SQL),
    "duplicate_loads": (jobs.duplicate_loads, quality_sql.DUPLICATE_LOADS_SQL),
    "match_versions": (jobs.match_versions, quality_sql.MATCH_VERSIONS_SQL),
    "odds_accuracy": (jobs.odds_accuracy, quality_sql.ODDS_ACCURACY_SQL),
    "merge_match_store": (jobs.merge_match_store, quality_sql.MATCH_STORE_SQL),
    "merge_team_kpis": (jobs.merge_team_kpis, league_sql.TEAM_KPIS_SQL),
    "stage_matches_incremental": (jobs.stage_matches_incremental, staging_sql.STAGED_MATCHES_SQL),
    "export_csv_roundtrip": (jobs.export_csv_roundtrip, quality_sql.STAGED_CSV_TEXT_SQL),
    "export_marts": (jobs.export_marts, trends_sql.SEASON_MART_COUNTS_SQL),
    "stream_stage_matches": (jobs.stream_stage_matches, staging_sql.STAGED_MATCHES_SQL),
    "stream_failed_fetches": (jobs.stream_failed_fetches, feeds_sql.FAILED_FETCHES_SQL),
    "stream_team_kpis": (jobs.stream_team_kpis, league_sql.TEAM_KPIS_SQL),
    "stream_standings": (jobs.stream_standings, league_sql.STANDINGS_BY_DIVISION_SEASON_SQL),
    "stream_monthly_goals": (jobs.stream_monthly_goals, trends_sql.SEASON_MONTHLY_GOALS_SQL),
    "stream_raw_load_monitor": (jobs.stream_raw_load_monitor, quality_sql.RAW_LOAD_SUMMARY_SQL),
    "stream_ppg_timeseries": (jobs.stream_ppg_timeseries, trends_sql.SEASON_PPG_TIMESERIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_bag(job(spark, tables_dir), tables_dir, sql)
