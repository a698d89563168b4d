"""Named jobs over a folder of stored tables.

Each function takes ``(spark, tables_dir)`` and returns the job's result as a DataFrame; keyword
arguments carry the job's parameters, by default the 2022/23 season (2022-08-05 to 2023-05-27), the
featured team and a relegation zone from position 16. Jobs that write tables
write them under the session's shared work folder (``spark.checkpoint.dir``) and return what they
stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.operators import (
    cleaning, crests, feeds, forecast, history, league, odds, quality, ratings, referees, report, schedule, staging, trends,
    versions, weather,
)
from fulltime.operators.team_rows import in_range, staged_for_team
from fulltime.operators.team_rows import team_matches as split_sides
from fulltime.plans import export, ingest, marts, merge, refresh, semistructured, sql_tables
from fulltime.plans import staging_gate as gate
from fulltime.plans.archive import replace_match_archive
from fulltime.plans.ingest import RawTable
from fulltime.plans.staging_runs import StagedTable, stage_new_loads
from fulltime.plans.tables import VersionedTable, replace_table, write_staged_matches
from fulltime.session import fresh_dir, work_root
from fulltime.sources import feed_csv
from fulltime.sources.tables import read_table, table_path
from fulltime.streaming import queries as stream_queries
from fulltime.streaming import runner

SEASON_START = "2022-08-05"
SEASON_END = "2023-05-27"
FEATURED_TEAM = "Atlético Zanverol"
RELEGATION_FROM = 16

FEED_SOURCES_SCHEMA = "file_id BIGINT, url STRING, http_status INT, fetched_at TIMESTAMP_NTZ"
FEED_LINES_SCHEMA = "file_id BIGINT, line_no INT, text STRING"


def _staged(spark: SparkSession, tables_dir: str, day_first: bool = False) -> DataFrame:
    return staging.stage_matches(read_table(spark, tables_dir, "raw_matches"), day_first)


def _rows_in_range(spark, tables_dir, start, end) -> DataFrame:
    return split_sides(in_range(_staged(spark, tables_dir), start, end))


# -- staging -----------------------------------------------------------------------------------

def tables_root(spark: SparkSession) -> str:
    """Where the jobs keep the tables they replace: under the session's shared work folder."""
    return f"{work_root(spark)}/fulltime-tables"


def stage_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the staged matches table (month-first slash dates) and return it."""
    return write_staged_matches(_staged(spark, tables_dir), f"{tables_root(spark)}/stg_matches")


def staging_gate(spark: SparkSession, tables_dir: str, max_rejected_percent: float = 5) -> DataFrame:
    """Replace the staged matches table with the loads that lose few records; returns a report on every load."""
    return gate.stage_accepted_loads(read_table(spark, tables_dir, "raw_matches"), f"{tables_root(spark)}/stg_matches",
                                     max_rejected_percent)


def stage_matches_day_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the staged matches table of a day-first feed and return it."""
    return write_staged_matches(_staged(spark, tables_dir, day_first=True),
                                f"{tables_root(spark)}/stg_matches_day_first")


def team_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away team rows of every staged match."""
    return split_sides(_staged(spark, tables_dir))


def distinct_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged matches with exact repeats collapsed and counted."""
    return staging.distinct_matches(_staged(spark, tables_dir))


def clean_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the clean matches table (one spelling per team, one row per match) and return it."""
    return replace_table(cleaning.clean_matches(distinct_matches(spark, tables_dir)),
                         f"{tables_root(spark)}/clean_matches")


def rejected_raw_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw rows that staging drops, with the first failed rule, to the quarantine table."""
    rejected = staging.rejected_matches(read_table(spark, tables_dir, "raw_matches"))
    return replace_table(rejected, f"{tables_root(spark)}/quarantine_raw_matches")


# -- league tables -----------------------------------------------------------------------------

def team_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the raw rows, then replace the KPI table with per-team totals over all of them."""
    staged = stage_matches(spark, tables_dir)
    return replace_table(league.team_kpis(split_sides(staged)), f"{tables_root(spark)}/mart_kpis")


def standings(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END) -> DataFrame:
    """League table with official positions for a date range."""
    return league.standings(_rows_in_range(spark, tables_dir, start, end))


def rerank_standings(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END,
                     sort_by: str = "position", descending: bool = False) -> DataFrame:
    """League table re-sorted by a chosen metric, positions renumbered."""
    return league.rerank(standings(spark, tables_dir, start, end), sort_by, descending)


def standings_zones(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END,
                    relegation_from: int = RELEGATION_FROM) -> DataFrame:
    """League table with champion and relegation labels."""
    return league.zones(standings(spark, tables_dir, start, end), relegation_from)


def standings_by_division_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A league table for every division and season."""
    return league.standings_by_group(split_sides(_staged(spark, tables_dir)), "division", "season")


def home_away_split(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END) -> DataFrame:
    """Home and away performance per team within a date range."""
    return league.home_away_split(_rows_in_range(spark, tables_dir, start, end))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of every team against every opponent."""
    return league.head_to_head(split_sides(_staged(spark, tables_dir)))


def team_fixtures(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END,
                  team: str = FEATURED_TEAM) -> DataFrame:
    """One team's matches within a date range."""
    staged = staged_for_team(in_range(_staged(spark, tables_dir), start, end), team)
    return split_sides(staged).where(F.col("team") == team)


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division and season totals and date span."""
    return league.season_summary(split_sides(_staged(spark, tables_dir)))


def referee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-referee matches, results and goals."""
    return league.referee_summary(_staged(spark, tables_dir))


def referee_bias_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each referee's share of home wins against the division's own."""
    return referees.referee_home_bias(distinct_matches(spark, tables_dir))


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per division and season that account for the strength of opponents."""
    return ratings.team_ratings(distinct_matches(spark, tables_dir))


def season_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match days of every division and season with their fixtures and those still unplayed."""
    return schedule.season_calendar(read_table(spark, tables_dir, "fixtures"), _staged(spark, tables_dir))


def biggest_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three winning margins per division and season, ties kept."""
    return league.biggest_wins(staging.distinct_matches(_staged(spark, tables_dir)))


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names equal up to surrounding white space and case."""
    return league.team_name_variants(split_sides(_staged(spark, tables_dir)))


def teams_without_logo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged teams without a crest row."""
    return league.teams_without_logo(split_sides(_staged(spark, tables_dir)),
                                     read_table(spark, tables_dir, "team_logos"))


def suggest_crests(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """For every team without a crest, the crest row with the most similar team name, to be confirmed."""
    return crests.suggest_crests(teams_without_logo(spark, tables_dir), read_table(spark, tables_dir, "team_logos"), max_distance)


def compare_periods(spark: SparkSession, tables_dir: str, start_1: str = SEASON_START, end_1: str = "2022-12-31",
                    start_2: str = "2023-01-01", end_2: str = SEASON_END) -> DataFrame:
    """The league tables of two date ranges side by side, through SQL over the stored matches."""
    sql_tables.publish_standings_function(_staged(spark, tables_dir))
    return sql_tables.compare_periods(spark, start_1, end_1, start_2, end_2)


def approx_distinct_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct team names per division and season."""
    return league.approx_distinct_teams(split_sides(_staged(spark, tables_dir)))


def approx_goal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of goals per match per division."""
    return league.approx_goal_quantiles(_staged(spark, tables_dir))


# -- series ------------------------------------------------------------------------------------

def ppg_timeseries(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END) -> DataFrame:
    """Running points per game after each team row in a date range."""
    return trends.running_ppg(_rows_in_range(spark, tables_dir, start, end))


def monthly_goals_all(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END) -> DataFrame:
    """Goals per team and calendar month within a date range."""
    return trends.monthly_goals(_rows_in_range(spark, tables_dir, start, end))


def team_monthly_goals(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END,
                       team: str = FEATURED_TEAM) -> DataFrame:
    """Goals per calendar month of one team within a date range."""
    staged = staged_for_team(in_range(_staged(spark, tables_dir), start, end), team)
    return trends.team_monthly_goals(split_sides(staged), team)


# -- feeds and raw-layer audits ----------------------------------------------------------------

def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_sources"), read_table(spark, tables_dir, "feed_lines")


def parse_feed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched CSV bodies split into (record, field, value) by each file's header."""
    return feed_csv.parse_feed_csv(*_feed(spark, tables_dir))


def blank_missing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed feed cells with missing values blanked to ''."""
    return feed_csv.blank_missing_cells(*_feed(spark, tables_dir))


def pack_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed record packed as one JSON object keyed by its header."""
    return feed_csv.pack_payload(*_feed(spark, tables_dir))


def feed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header validation of every successful fetch."""
    return feed_csv.header_check(*_feed(spark, tables_dir))


def fetch_status_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch counts and latest status per feed address."""
    return feeds.fetch_status_by_url(read_table(spark, tables_dir, "feed_sources"))


def failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches that did not return 200, with the loader's message."""
    return feeds.failed_fetches(read_table(spark, tables_dir, "feed_sources"))


def fetch_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful fetch, how many of its matches the raw layer already holds."""
    sources, lines = _feed(spark, tables_dir)
    return feeds.fetch_overlap(sources, feed_csv.pack_payload(sources, lines), _staged(spark, tables_dir))


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of the raw match payloads and the kinds of their values."""
    return quality.payload_key_profile(read_table(spark, tables_dir, "raw_matches"))


def weather_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of the raw weather payloads and the kinds of their values."""
    return quality.payload_key_profile(read_table(spark, tables_dir, "raw_weather"))


def raw_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw load: rows, distinct and repeated records, staged rows, date span."""
    return quality.raw_load_summary(read_table(spark, tables_dir, "raw_matches"))


def load_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw load writes its slash dates day-first or month-first."""
    return quality.load_date_order(read_table(spark, tables_dir, "raw_matches"))


def duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records present in more than one load."""
    return quality.duplicate_loads(read_table(spark, tables_dir, "raw_matches"))


# -- jobs that write tables --------------------------------------------------------------------

INGESTED_AT = dt.datetime(2024, 1, 1)


def ingest_feed_files(spark: SparkSession, tables_dir: str, ingested_at: dt.datetime = INGESTED_AT) -> DataFrame:
    """Append every successful fetch to a raw table; returns the appended rows."""
    sources, lines = _feed(spark, tables_dir)
    raw = RawTable(spark, fresh_dir(spark, "raw_matches"))
    return ingest.ingest_feed_files(raw, sources, lines, ingested_at).appended


def ingest_feed_bodies(spark: SparkSession, tables_dir: str, ingested_at: dt.datetime = INGESTED_AT) -> DataFrame:
    """Append every record of whole CSV files, line breaks in quotes included, to a raw table."""
    raw = RawTable(spark, fresh_dir(spark, "raw_matches"))
    return ingest.ingest_feed_bodies(raw, read_table(spark, tables_dir, "feed_bodies"), ingested_at)


def ingest_feed_incremental(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Restartable ingestion: ``runs`` runs into one raw table; returns every row they appended.

    The second and later runs find every fetch in the ledger and append nothing.
    """
    sources, lines = _feed(spark, tables_dir)
    raw = RawTable(spark, fresh_dir(spark, "raw_matches"))
    for _ in range(runs):
        ingest.ingest_feed_incremental(raw, sources, lines)
    return raw.read()


def stage_matches_incremental(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Incremental staging of the raw loads over ``runs`` runs; returns the staged table."""
    table = StagedTable(spark, fresh_dir(spark, "stg_matches"))
    raw = read_table(spark, tables_dir, "raw_matches")
    for _ in range(runs):
        stage_new_loads(raw, table)
    return table.read()


def merge_team_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs kept current by merging per-load totals; returns the table after all loads."""
    table = VersionedTable(spark, fresh_dir(spark, "mart_kpis"))
    return merge.merge_team_kpis(_staged(spark, tables_dir), table)


def merge_match_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per match, newest load winning; returns the store after all loads."""
    table = VersionedTable(spark, fresh_dir(spark, "match_store"))
    return merge.merge_match_store(_staged(spark, tables_dir), table)


def raw_to_semistructured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payloads stored as semi-structured values, invalid ones quarantined."""
    out = fresh_dir(spark, "raw_semistructured")
    return semistructured.write_semistructured(read_table(spark, tables_dir, "raw_matches"),
                                               f"{out}/matches", f"{out}/quarantine")


def stage_semistructured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged matches read from the stored semi-structured table, without parsing its payloads again."""
    out = fresh_dir(spark, "raw_semistructured")
    semistructured.write_semistructured(read_table(spark, tables_dir, "raw_matches"), f"{out}/matches", f"{out}/quarantine")
    return staging.stage_semistructured(spark.read.schema(semistructured.SEMISTRUCTURED_SCHEMA).parquet(f"{out}/matches"))


def team_overview(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END) -> DataFrame:
    """Publish the marts as named tables and return one overview row per team, read from them."""
    marts.publish_marts(_staged(spark, tables_dir), start, end)
    return marts.team_overview(spark)


def export_marts(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END,
                 out_dir: str | None = None) -> DataFrame:
    """Standings, running PPG and monthly goals marts stored and exported as CSV."""
    return export.export_marts(spark, _staged(spark, tables_dir), out_dir or fresh_dir(spark, "marts"), start, end)


def export_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged matches exported as CSV and read back as text."""
    return export.csv_roundtrip(spark, _staged(spark, tables_dir), fresh_dir(spark, "staged_csv"))


def refresh_all(spark: SparkSession, tables_dir: str, ingested_at: dt.datetime = INGESTED_AT) -> DataFrame:
    """Ingest, restage, rebuild KPIs and export marts; returns the KPI table."""
    sources, lines = _feed(spark, tables_dir)
    work = fresh_dir(spark, "refresh")
    raw = RawTable(spark, f"{work}/raw", seed_paths=(table_path(tables_dir, "raw_matches"),))
    return refresh.refresh_all(spark, raw, sources, lines, work, SEASON_START, SEASON_END, ingested_at)


def standings_report(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END,
                     relegation_from: int = RELEGATION_FROM) -> DataFrame:
    """Display rows of the league table with zones, escaped names, crests and PPG text."""
    return report.standings_report(standings(spark, tables_dir, start, end),
                                   read_table(spark, tables_dir, "team_logos"), relegation_from)


def ppg_chart(spark: SparkSession, tables_dir: str, start: str = SEASON_START, end: str = SEASON_END,
              division: str | None = None, season: str | None = None) -> DataFrame:
    """Running PPG laid out for charts: one row per division, season and date, with a map from each team
    that played to its value.

    With a division or season (None for NULL) only that league is returned, as one column per team.
    """
    staged = in_range(_staged(spark, tables_dir), start, end)
    if division is None and season is None:
        return trends.ppg_by_league(split_sides(staged))
    league_rows = staged.where(F.col("division").eqNullSafe(division) & F.col("season").eqNullSafe(season))
    rows = split_sides(league_rows)
    teams = [r["team"] for r in rows.select("team").distinct().orderBy("team").collect()]
    return trends.ppg_wide(trends.running_ppg(rows), teams)


# -- streaming ---------------------------------------------------------------------------------
# Each job streams the stored table from ``tables_dir`` through its query until everything
# available is processed, then returns the query's maintained output table.

def _stream_of(spark, tables_dir, name, schema, max_files_per_trigger=None):
    return runner.table_stream(spark, tables_dir, f"{name}.parquet", schema, max_files_per_trigger)


def stream_stage_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows staged continuously into an append-only staged table."""
    out = fresh_dir(spark, "stream_stage_matches")
    raw = _stream_of(spark, tables_dir, "raw_matches", ingest.RAW_SCHEMA)
    runner.run_until_done(stream_queries.stage_stream(raw, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema(staging.STAGED_SCHEMA).parquet(f"{out}/table")


def stream_failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches reported once each as fetch records stream in."""
    out = fresh_dir(spark, "stream_failed_fetches")
    sources = _stream_of(spark, tables_dir, "feed_sources", FEED_SOURCES_SCHEMA)
    runner.run_until_done(stream_queries.failed_fetch_stream(sources, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema("file_id BIGINT, url STRING, http_status INT, message STRING").parquet(f"{out}/table")


def stream_team_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-team KPIs kept current from the raw stream."""
    out = fresh_dir(spark, "stream_team_kpis")
    raw = _stream_of(spark, tables_dir, "raw_matches", ingest.RAW_SCHEMA)
    runner.run_until_done(stream_queries.team_kpis_stream(raw, f"{out}/table", f"{out}/checkpoint"))
    return stream_queries.read_team_kpis(spark, f"{out}/table")


def stream_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League tables per division and season kept current from the raw stream."""
    out = fresh_dir(spark, "stream_standings")
    raw = _stream_of(spark, tables_dir, "raw_matches", ingest.RAW_SCHEMA)
    runner.run_until_done(stream_queries.standings_stream(raw, f"{out}/table", f"{out}/checkpoint"))
    return stream_queries.read_standings(spark, f"{out}/table")


def stream_monthly_goals(spark: SparkSession, tables_dir: str, start: str = SEASON_START,
                         end: str = SEASON_END) -> DataFrame:
    """Goals per team and month of match date, kept current from the raw stream."""
    out = fresh_dir(spark, "stream_monthly_goals")
    raw = _stream_of(spark, tables_dir, "raw_matches", ingest.RAW_SCHEMA)
    runner.run_until_done(stream_queries.monthly_goals_stream(raw, start, end, f"{out}/table", f"{out}/checkpoint"))
    return stream_queries.read_monthly_goals(spark, f"{out}/table")


def stream_raw_load_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-load audit figures kept current as raw rows arrive."""
    out = fresh_dir(spark, "stream_raw_load_monitor")
    raw = _stream_of(spark, tables_dir, "raw_matches", ingest.RAW_SCHEMA)
    for q in stream_queries.load_monitor_streams(raw, f"{out}/stats", f"{out}/distinct", f"{out}/checkpoint"):
        runner.run_until_done(q)
    return stream_queries.read_load_monitor(spark, f"{out}/stats", f"{out}/distinct")


def stream_ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines loaded into a raw table as they arrive."""
    out = fresh_dir(spark, "stream_ingest_feed")
    lines = _stream_of(spark, tables_dir, "feed_lines", FEED_LINES_SCHEMA)
    sources = read_table(spark, tables_dir, "feed_sources")
    runner.run_until_done(stream_queries.ingest_feed_stream(lines, sources, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema(ingest.RAW_SCHEMA).parquet(f"{out}/table")


def stream_ppg_timeseries(spark: SparkSession, tables_dir: str, start: str = SEASON_START,
                          end: str = SEASON_END) -> DataFrame:
    """Running points per game kept current from the raw stream, late rows included."""
    out = fresh_dir(spark, "stream_ppg_timeseries")
    raw = _stream_of(spark, tables_dir, "raw_matches", ingest.RAW_SCHEMA)
    runner.run_until_done(stream_queries.ppg_stream(raw, start, end, f"{out}/table", f"{out}/checkpoint"))
    return stream_queries.read_ppg_series(spark, f"{out}/table")


def standings_history(spark: SparkSession, tables_dir: str, start: str = SEASON_START,
                      end: str = SEASON_END) -> DataFrame:
    """Each team's position, points and matches after every day it played within a range."""
    return history.standings_history(_rows_in_range(spark, tables_dir, start, end), start, end)


def stage_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily weather observations, newest load per observation."""
    return weather.stage_weather(read_table(spark, tables_dir, "raw_weather"))


def match_weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results, goals and result split of matches by the weather of match day."""
    return weather.match_weather_impact(staging.distinct_matches(_staged(spark, tables_dir)),
                                        weather.stage_weather(read_table(spark, tables_dir, "raw_weather")))


def team_daily_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and match day: the day's results and the form over the last five match days."""
    return trends.team_daily_form(split_sides(_staged(spark, tables_dir)))


def team_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and season: longest runs of wins, unbeaten matches and clean sheets."""
    return trends.team_streaks(split_sides(_staged(spark, tables_dir)))


def match_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match with the weather at the home ground on match day."""
    return weather.match_weather(distinct_matches(spark, tables_dir), read_table(spark, tables_dir, "team_stations"),
                                 read_table(spark, tables_dir, "raw_weather"))


def match_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the archive of all matches, built from every raw load and fetched file whatever its layout."""
    raw = read_table(spark, tables_dir, "raw_matches")
    return replace_match_archive(raw, *_feed(spark, tables_dir), f"{tables_root(spark)}/match_archive")


def reconcile_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixtures played as planned, on another date or not at all, and results that no list holds."""
    return schedule.reconcile_fixtures(read_table(spark, tables_dir, "fixtures"), match_archive(spark, tables_dir))


def match_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each match over the raw loads, with the time it was current."""
    return versions.match_versions(_staged(spark, tables_dir))


def odds_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the odds in the raw payloads foretold the results, per division, season and outcome."""
    return odds.odds_accuracy(read_table(spark, tables_dir, "raw_matches"))


def season_forecast(spark: SparkSession, tables_dir: str, relegation_from: int = RELEGATION_FROM) -> DataFrame:
    """Expected final points and the chances of title and relegation, from the results and the fixtures still open."""
    reconciled = replace_table(reconcile_fixtures(spark, tables_dir), f"{tables_root(spark)}/reconciled_fixtures")
    return forecast.season_forecast(reconciled, relegation_from)
