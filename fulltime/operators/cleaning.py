"""A clean match table: one spelling per team, one row per match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import name_key
from fulltime.operators.staging import MATCH_COLUMNS


def respelled_names(copies: DataFrame) -> DataFrame:
    """(team, spelling) for every team name that isn't its team's usual spelling.

    Names equal up to surrounding white space and letter case are one team. Its spelling is the name
    with the most team rows, the least by code point among equals.
    """
    sides = copies.select("copies", F.explode(F.array("home_team", "away_team")).alias("team"))
    names = sides.groupBy("team").agg(F.sum("copies").alias("rows"))
    usual = names.groupBy(name_key("team").alias("key")).agg(
        F.min(F.struct((-F.col("rows")).alias("rows"), "team"))["team"].alias("spelling"))
    return names.select("team", name_key("team").alias("key")).join(usual, "key").where(
        "team <> spelling").select("team", "spelling")


def clean_matches(distinct: DataFrame) -> DataFrame:
    """Distinct matches (see ``staging.distinct_matches``) with usual spellings; ``copies`` counts the
    staged rows of each match. Repeats are collapsed before the names are joined, and only names that
    change are looked up."""
    rows, names = distinct.select(*MATCH_COLUMNS, "copies"), respelled_names(distinct)
    for side in ("home_team", "away_team"):
        renamed = names.select(F.col("team").alias(side), F.col("spelling").alias("_usual"))
        rows = rows.join(renamed, side, "left").withColumn(side, F.coalesce("_usual", side)).drop("_usual")
    return rows.groupBy(*MATCH_COLUMNS).agg(F.sum("copies").alias("copies"))
