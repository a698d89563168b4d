"""One match -> two team rows (home side and away side)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import match_points

TEAM_MATCH_COLUMNS = (
    "match_date", "team", "opponent", "is_home", "goals_for", "goals_against", "points",
    "division", "season",
)


def _side(team: str, opponent: str, is_home: bool, gf: str, ga: str):
    return F.struct(
        F.col(team).alias("team"),
        F.col(opponent).alias("opponent"),
        F.lit(is_home).alias("is_home"),
        F.col(gf).alias("goals_for"),
        F.col(ga).alias("goals_against"),
    )


def team_matches(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split every staged match into a home row and an away row, repeats kept; ``keep`` names further
    staged columns to carry along.

    Uses one ``inline`` over a two-element array, so the staged input is scanned once (a
    union of two selects would plan two scans).
    """
    sides = F.array(
        _side("home_team", "away_team", True, "home_goals", "away_goals"),
        _side("away_team", "home_team", False, "away_goals", "home_goals"),
    )
    rows = staged.select("match_date", "division", "season", *keep, F.inline(sides))
    return rows.select(
        "match_date", "team", "opponent", "is_home", "goals_for", "goals_against",
        match_points("goals_for", "goals_against").alias("points"),
        "division", "season", *keep,
    )


def in_range(df: DataFrame, start, end, column: str = "match_date") -> DataFrame:
    """Keep rows with start <= column <= end (both ends included)."""
    return df.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def staged_in_range(staged: DataFrame, start, end) -> DataFrame:
    """Range filter applied to staged matches, before the split, so it reaches the scan."""
    return in_range(staged, start, end)


def staged_for_team(staged: DataFrame, team: str) -> DataFrame:
    """Matches where ``team`` plays either side; a pre-filter before the split (it cannot pass
    through the generator on its own)."""
    return staged.where((F.col("home_team") == team) | (F.col("away_team") == team))
