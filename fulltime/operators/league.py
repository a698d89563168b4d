"""League tables and per-team aggregates over team-match rows.

All aggregates here are plain grouping aggregates: Spark combines partial sums on the map side,
so a team that plays a large share of all matches does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulltime.functions.columns import half_up_ratio, name_key, safe_ratio
from fulltime.operators.ranking import assign_group_positions, assign_positions

STANDINGS_COLUMNS = (
    "position", "team", "matches", "points", "goals_for", "goals_against", "goal_diff",
    "points_per_game",
)
KPI_COLUMNS = ("team", "matches", "points", "goals_for", "goals_against", "points_per_match")

def official_order() -> list[Column]:
    """Official order: points, goal difference, goals for (descending, NULL first), then name."""
    return [
        F.desc_nulls_first("points"),
        F.desc_nulls_first("goal_diff"),
        F.desc_nulls_first("goals_for"),
        F.asc("team"),
    ]

# Metrics a table can be re-sorted by, besides the official position and the team name.
SORT_METRICS = ("points", "points_per_game", "matches", "goals_for", "goals_against", "goal_diff")


def _totals(*extra: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("matches"),
        F.sum("points").cast("bigint").alias("points"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        *extra,
    ]


def team_totals(rows: DataFrame, *group_cols: str) -> DataFrame:
    """matches, points, goals_for, goals_against (NULL when every value is NULL) and goal_diff."""
    return rows.groupBy(*group_cols, "team").agg(*_totals()).withColumn(
        "goal_diff", F.col("goals_for") - F.col("goals_against")
    ).withColumn("points_per_game", safe_ratio("points", "matches"))


def team_kpis(rows: DataFrame) -> DataFrame:
    """Per-team totals over every row given, with points per match rounded half up to 3 places."""
    return rows.groupBy("team").agg(*_totals()).withColumn(
        "points_per_match", half_up_ratio("points", "matches", 3)
    ).select(*KPI_COLUMNS)


def standings(rows: DataFrame) -> DataFrame:
    """League table of the given team-match rows with official positions 1..n."""
    totals = team_totals(rows)
    return assign_positions(totals, official_order()).select(*STANDINGS_COLUMNS)


def standings_by_group(rows: DataFrame, *group_cols: str) -> DataFrame:
    """One league table per group (such as division and season), positions within each.

    Positions come from one distributed numbering over (group, official order), so a group with a
    very large number of teams is not ranked by a single task.
    """
    return rank_groups(team_totals(rows, *group_cols), *group_cols)


def rank_groups(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Official positions within each group of a table of team totals."""
    ranked = assign_group_positions(totals, group_cols, official_order())
    return ranked.select(*group_cols, "position", *STANDINGS_COLUMNS[1:])


def rerank(table: DataFrame, sort_by: str = "position", descending: bool = False) -> DataFrame:
    """Re-sort a league table and overwrite ``position`` with 1..n in the new order.

    ``position`` keeps the official order whatever ``descending`` says; ``team`` sorts by name
    in the chosen direction; any metric sorts in the chosen direction with NULL last and ties
    by name ascending.
    """
    if sort_by == "position":
        order = [F.asc("position")]
    elif sort_by == "team":
        order = [F.desc("team") if descending else F.asc("team")]
    elif sort_by in SORT_METRICS:
        order = [F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by), F.asc("team")]
    else:
        raise ValueError(f"unknown sort_by {sort_by!r}; expected position, team or one of {SORT_METRICS}")
    ranked = assign_positions(table, order, name="_new_position")
    return ranked.select(
        *[F.col("_new_position").alias("position") if c == "position" else F.col(c) for c in table.columns]
    )


def zones(table: DataFrame, relegation_from: int = 16) -> DataFrame:
    """Label position 1 'champion' and positions >= relegation_from 'relegation'."""
    pos = F.col("position")
    return table.withColumn(
        "zone",
        F.when(pos == 1, F.lit("champion")).when(pos >= relegation_from, F.lit("relegation")),
    )


def home_away_split(rows: DataFrame) -> DataFrame:
    """Per team and venue ('home' or 'away'): totals and points per game."""
    venue = F.when(F.col("is_home"), F.lit("home")).otherwise(F.lit("away"))
    return rows.withColumn("venue", venue).groupBy("team", "venue").agg(*_totals()).select(
        "team", "venue", "matches", "points", "goals_for", "goals_against",
        safe_ratio("points", "matches").alias("points_per_game"),
    )


def head_to_head(rows: DataFrame) -> DataFrame:
    """Record of each team against each opponent: results and goals (a NULL score is no result)."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return rows.groupBy("team", "opponent").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(gf > ga).alias("wins"),
        F.count_if(gf == ga).alias("draws"),
        F.count_if(gf < ga).alias("losses"),
        F.sum(gf).alias("goals_for"),
        F.sum(ga).alias("goals_against"),
    )


def season_summary(rows: DataFrame) -> DataFrame:
    """Per division and season: matches, distinct teams, result split, unscored, goals, dates.

    Computed from team-match rows in one aggregate: match-level counts use the home rows only,
    the team count uses both sides.
    """
    home = F.col("is_home")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return rows.groupBy("division", "season").agg(
        F.count_if(home).alias("matches"),
        F.count_distinct("team").alias("teams"),
        F.count_if(home & (gf > ga)).alias("home_wins"),
        F.count_if(home & (gf == ga)).alias("draws"),
        F.count_if(home & (gf < ga)).alias("away_wins"),
        F.count_if(home & (gf.isNull() | ga.isNull())).alias("unscored"),
        F.coalesce(F.sum(F.when(home, gf + ga)), F.lit(0)).cast("bigint").alias("goals"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def referee_summary(staged: DataFrame) -> DataFrame:
    """Per referee value (NULL and '' apart): matches, result split and goals."""
    hg, ag = F.col("home_goals"), F.col("away_goals")
    return staged.groupBy("referee").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(hg > ag).alias("home_wins"),
        F.count_if(hg == ag).alias("draws"),
        F.count_if(hg < ag).alias("away_wins"),
        F.coalesce(F.sum(hg + ag), F.lit(0)).cast("bigint").alias("goals"),
    )


def biggest_wins(distinct: DataFrame, top: int = 3) -> DataFrame:
    """Matches whose winning margin ranks in the top ``top`` of their division and season.

    margin_rank = 1 + rows of the group with a larger margin (ties share a rank and all are
    kept). The rank is computed on the small table of (group, margin, count), so the full
    group never has to be sorted in one task; kept margins are then joined back.
    """
    scored = distinct.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()).withColumn(
        "margin", F.abs(F.col("home_goals") - F.col("away_goals"))
    )
    counts = scored.groupBy("division", "season", "margin").agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.partitionBy("division", "season").orderBy(F.desc("margin")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.withColumn(
        "margin_rank", (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("int")
    ).where(F.col("margin_rank") <= top).select(
        F.col("division").alias("_d"), F.col("season").alias("_s"), F.col("margin").alias("_m"), "margin_rank"
    )
    cond = (
        scored["division"].eqNullSafe(ranks["_d"])
        & scored["season"].eqNullSafe(ranks["_s"])
        & (scored["margin"] == ranks["_m"])
    )
    return scored.join(ranks, cond).select(
        "division", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals",
        "margin", "margin_rank",
    )


def team_name_variants(rows: DataFrame) -> DataFrame:
    """Names that differ only by surrounding white space or letter case.

    Counted per exact name first, so the second aggregate only sees distinct names.
    """
    per_name = rows.groupBy("team").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_name.withColumn("name_key", name_key("team"))
        .groupBy("name_key")
        .agg(F.array_sort(F.collect_list("team")).alias("variants"), F.sum("_rows").alias("row_count"))
        .where(F.size("variants") >= 2)
    )


def teams_without_logo(rows: DataFrame, logos: DataFrame) -> DataFrame:
    """Teams with no crest row of exactly their name, with their team-match row count."""
    per_team = rows.groupBy("team").agg(F.count(F.lit(1)).alias("matches"))
    return per_team.join(logos.select("team"), "team", "left_anti")


def approx_distinct_teams(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct team names per division and season."""
    return rows.groupBy("division", "season").agg(
        F.approx_count_distinct("team", rsd).alias("teams_approx")
    )


def approx_goal_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of goals per scored match for each division (approximate)."""
    goals = F.col("home_goals") + F.col("away_goals")
    q = F.percentile_approx(goals, [0.5, 0.9], accuracy)
    return (
        staged.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("matches"), q.alias("_q"))
        .select("division", "matches", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def team_list(table: DataFrame) -> DataFrame:
    """The teams of a league table in its position order (for pickers and filters)."""
    return table.select("position", "team").orderBy("position")


def sort_kpis(kpis: DataFrame) -> DataFrame:
    """KPIs by points, highest first; ties by name so the order is stable."""
    return kpis.orderBy(F.desc("points"), F.asc("team"))
