"""The history of each match over the raw loads: what was known about it, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCH = ("division", "match_date", "home_team", "away_team")


def match_versions(staged: DataFrame) -> DataFrame:
    """One row per match and unbroken run of loads that say the same about it.

    ``valid_from`` is the time of the run's first load, ``valid_to`` the start of the next version (NULL for the
    current one). When a load holds a match several times, the highest scores count, then the greatest referee and
    season. Rows are reduced to one per match and load before the window, which so holds at most one row per load.
    """
    states = staged.groupBy(*MATCH, "ingested_at").agg(
        F.max(F.struct("home_goals", "away_goals", "referee", "season")).alias("state"))
    in_time = Window.partitionBy(*MATCH).orderBy("ingested_at")
    changes = states.withColumn("_before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return changes.select(
        *MATCH, F.row_number().over(in_time).alias("version"), "state.season", "state.home_goals", "state.away_goals",
        "state.referee", F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_time).alias("valid_to"))


def matches_as_of(versions: DataFrame, time) -> DataFrame:
    """The matches as they were known at a time."""
    at = F.lit(time).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
