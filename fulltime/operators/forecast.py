"""Forecasts of final league tables: the results so far, and open fixtures played out at random many times."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASONS_PLAYED = 10_000  # random seasons: a chance is off by at most 0.005 (one standard deviation)
BLOCKS = 4  # tasks that share the random seasons of one league
CELLS = 4_000_000  # teams x random seasons held in memory at a time

LEAGUE = ("division", "season")
SCORES = ("home_goals", "away_goals", "n")
FORECAST_SCHEMA = "division STRING, season STRING, team STRING, points_to_come DOUBLE, champion DOUBLE, relegated DOUBLE"


def _score_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Per key, how often each score occurred: few entries, however many matches there were."""
    counts = df.groupBy(*keys, "home_goals", "away_goals").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*SCORES))).alias("scores"))


def open_fixtures(reconciled: DataFrame) -> DataFrame:
    """Fixtures without a result, each with the scores its goals are drawn from: those of the division's fixtures
    that the home team played at home or the away team away, else the division's, else everybody's, else 0-0."""
    played = reconciled.where("status IN ('as_planned', 'other_date')")
    at_home = _score_counts(played, "division", "home_team").withColumnRenamed("scores", "at_home")
    away = _score_counts(played, "division", "away_team").withColumnRenamed("scores", "away")
    division = _score_counts(played, "division").withColumnRenamed("scores", "in_division")
    everywhere = _score_counts(played.withColumn("all", F.lit(1)), "all").select("scores")
    none = F.array().cast("array<struct<home_goals: bigint, away_goals: bigint, n: bigint>>")
    own = F.concat(F.coalesce("at_home", none), F.coalesce("away", none))
    scores = F.coalesce(F.when(F.size(own) > 0, own), "in_division", everywhere.scalar(),
                        F.array(F.struct(*[F.lit(n).cast("bigint").alias(name) for name, n in zip(SCORES, (0, 0, 1))])))
    return (reconciled.where("status = 'no_result'").join(at_home, ["division", "home_team"], "left")
            .join(away, ["division", "away_team"], "left").join(division, "division", "left")
            .select(*LEAGUE, "fixture_id", "home_team", "away_team", scores.alias("scores"))
            .select(*LEAGUE, "fixture_id", "home_team", "away_team", *[F.col(f"scores.{c}").alias(c) for c in SCORES]))


def current_table(reconciled: DataFrame) -> DataFrame:
    """Per division, season and team of the fixture lists: the matches played, their totals and the open fixtures."""
    def side(team: str, scored: str, conceded: str):
        return F.struct(F.col(team).alias("team"), F.col(scored).alias("scored"), F.col(conceded).alias("conceded"))

    rows = reconciled.where("fixture_id IS NOT NULL").select(*LEAGUE, (F.col("status") != "no_result").alias("done"), F.inline(
        F.array(side("home_team", "home_goals", "away_goals"), side("away_team", "away_goals", "home_goals"))))
    won, drawn = F.count_if(F.col("scored") > F.col("conceded")), F.count_if(F.col("scored") == F.col("conceded"))
    return rows.groupBy(*LEAGUE, "team").agg(
        F.count_if("done").alias("played"), (won * 3 + drawn).alias("points"), F.count_if(~F.col("done")).alias("open"),
        F.coalesce(F.sum("scored"), F.lit(0)).alias("scored"), F.coalesce(F.sum("conceded"), F.lit(0)).alias("conceded"))


def play_out(key: tuple, fixtures: pd.DataFrame, teams: pd.DataFrame, relegation_from: int, seasons: int) -> pd.DataFrame:
    """One league's random seasons: the shares in which each team ended first, and in the relegation zone. The points
    to come are the exact mean. The same league and block always draw the same numbers."""
    teams = teams.sort_values("team", ignore_index=True)
    fixtures = fixtures.sort_values("fixture_id", ignore_index=True)
    place = {team: i for i, team in enumerate(teams["team"])}
    random = np.random.default_rng(zlib.crc32(repr(key).encode()))
    to_come = np.zeros(len(teams))
    champion, relegated = np.zeros(len(teams), np.int64), np.zeros(len(teams), np.int64)
    drawn = []
    for f in fixtures.itertuples(index=False):
        home, away = place[f.home_team], place[f.away_team]
        values, share = [], []
        for goals in (f.home_goals, f.away_goals):
            value, index = np.unique(goals, return_inverse=True)
            count = np.bincount(index, weights=f.n)
            values.append(value)
            share.append(count / count.sum())
        chance = np.outer(*share)
        lead = np.subtract.outer(*values)
        win, draw, loss = chance[lead > 0].sum(), chance[lead == 0].sum(), chance[lead < 0].sum()
        to_come[home] += 3 * win + draw
        to_come[away] += 3 * loss + draw
        drawn.append((home, away, values, [np.cumsum(s)[:-1] for s in share]))
    if not drawn:
        seasons = min(seasons, 1)
    step = max(1, CELLS // max(1, len(teams)))
    for start in range(0, seasons, step):
        n = min(step, seasons - start)
        points, scored, conceded = (np.repeat(teams[c].to_numpy(np.int64)[:, None], n, 1) for c in ("points", "scored", "conceded"))
        for home, away, values, limits in drawn:
            ours, theirs = (v[np.searchsorted(limit, random.random(n), side="right")] for v, limit in zip(values, limits))
            for team, got, gave in ((home, ours, theirs), (away, theirs, ours)):
                points[team] += 3 * (got > gave) + (got == gave)
                scored[team] += got
                conceded[team] += gave
        # Teams are in order of name, which a stable sort keeps among equals.
        order = np.lexsort((-scored, conceded - scored, -points), axis=0)
        champion += np.bincount(order[0], minlength=len(teams))
        relegated += np.bincount(order[relegation_from - 1:].ravel(), minlength=len(teams))
    return pd.DataFrame({"division": key[0], "season": key[1], "team": teams["team"], "points_to_come": to_come,
                         "champion": champion / seasons, "relegated": relegated / seasons})


def season_forecast(reconciled: DataFrame, relegation_from: int = 16, seasons: int = SEASONS_PLAYED) -> DataFrame:
    """Per team of every division and season: what it has, the points it can expect in the end, and its chances of
    the title and of a place from ``relegation_from`` down.

    ``reconciled`` is the result of ``schedule.reconcile_fixtures``. Each league's random seasons are played in
    blocks by different tasks; a league whose fixtures are all played is ranked once.
    """
    table, fixtures = current_table(reconciled), open_fixtures(reconciled)
    busy = fixtures.select(*LEAGUE).distinct().withColumn("busy", F.lit(True))
    blocks = F.explode(F.sequence(F.lit(0), F.when(F.col("busy"), BLOCKS - 1).otherwise(0))).alias("block")
    teams = table.join(busy, [*LEAGUE], "left").select(*LEAGUE, "team", "points", "scored", "conceded", blocks)
    spread = fixtures.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))

    def play(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return play_out(key, left, right, relegation_from, seasons // BLOCKS)

    keys = [*LEAGUE, "block"]
    spread = spread.toDF(*spread.columns)  # columns of its own, so that grouping can tell the two tables apart
    played = spread.groupBy(*keys).cogroup(teams.groupBy(*keys)).applyInPandas(play, FORECAST_SCHEMA)
    chances = played.groupBy(*LEAGUE, "team").agg(
        F.max("points_to_come").alias("to_come"), F.avg("champion").alias("champion_chance"),
        F.avg("relegated").alias("relegation_chance"))
    return table.join(chances, [*LEAGUE, "team"]).select(
        *LEAGUE, "team", "played", "points", "open", (F.col("points") + F.col("to_come")).alias("expected_points"),
        "champion_chance", "relegation_chance")
