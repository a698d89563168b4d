"""Team ratings that account for the strength of opponents (Colley's method)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.operators.team_rows import team_matches

RATING_SCHEMA = ("division STRING, season STRING, team STRING, matches BIGINT, wins BIGINT, draws BIGINT, "
                 "losses BIGINT, rating DOUBLE")


def solve_ratings(matches: np.ndarray, balance: np.ndarray, team: np.ndarray, opponent: np.ndarray,
                  met: np.ndarray) -> np.ndarray:
    """The ratings r with (2 + matches) r = 1 + balance / 2 + the sum of ``met`` times the opponents' r.

    Conjugate gradients over the pairs that met: the system is symmetric and positive definite, and
    memory grows with the pairs, not with the square of the teams.
    """
    def apply(r: np.ndarray) -> np.ndarray:
        return (2 + matches) * r - np.bincount(team, met * r[opponent], len(r))

    rating = np.full(len(matches), 0.5)
    residual = 1 + balance / 2 - apply(rating)
    step, size = residual.copy(), float(residual @ residual)
    for _ in range(10 * len(matches) + 100):
        if size < 1e-26:
            break
        moved = apply(step)
        length = size / float(step @ moved)
        rating, residual = rating + length * step, residual - length * moved
        size, before = float(residual @ residual), size
        step = residual + size / before * step
    return rating


def rate_league(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one division and season from its (team, opponent) totals."""
    totals = pairs.groupby("team", as_index=False)[["matches", "wins", "draws", "losses"]].sum()
    at = pd.Index(totals["team"])
    totals["rating"] = solve_ratings(
        totals["matches"].to_numpy(float), (totals["wins"] - totals["losses"]).to_numpy(float),
        at.get_indexer(pairs["team"]), at.get_indexer(pairs["opponent"]), pairs["matches"].to_numpy(float))
    return totals.assign(division=pairs["division"].iloc[0], season=pairs["season"].iloc[0])[
        ["division", "season", "team", "matches", "wins", "draws", "losses", "rating"]]


def team_ratings(distinct: DataFrame) -> DataFrame:
    """One rating per team of each division and season, 0.5 on average.

    Matches are summed per pair of teams in Spark; a task then solves one league at a time from its
    pairs, whose number depends on the league's teams and not on the matches or loads.
    """
    scored = distinct.where("home_goals IS NOT NULL AND away_goals IS NOT NULL AND home_team <> away_team")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    pairs = team_matches(scored).groupBy("division", "season", "team", "opponent").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(gf > ga).alias("wins"),
        F.count_if(gf == ga).alias("draws"), F.count_if(gf < ga).alias("losses"))
    return pairs.groupBy("division", "season").applyInPandas(rate_league, RATING_SCHEMA)
