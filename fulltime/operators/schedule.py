"""Match days of the leagues' fixture lists and what is still to be played on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def season_calendar(fixtures: DataFrame, staged: DataFrame) -> DataFrame:
    """Per division, season and date: the number of the match day, its fixtures and those without a result.

    A fixture has a result when a staged match of the same league, date and teams has both scores.
    Fixtures without a date form a row without a number.
    """
    results = staged.where("home_goals IS NOT NULL AND away_goals IS NOT NULL").select(
        "division", "season", "match_date", "home_team", "away_team").distinct().withColumn("played", F.lit(True))
    f, r = fixtures.alias("f"), results.alias("r")
    same = (F.col("f.division").eqNullSafe(F.col("r.division")) & F.col("f.season").eqNullSafe(F.col("r.season"))
            & (F.col("f.match_date") == F.col("r.match_date")) & (F.col("f.home_team") == F.col("r.home_team"))
            & (F.col("f.away_team") == F.col("r.away_team")))
    days = f.join(r, same, "left").groupBy("f.division", "f.season", "f.match_date").agg(
        F.count(F.lit(1)).alias("fixtures"), F.count_if(F.col("played").isNull()).alias("unplayed"))
    # One row per calendar day: the window stays small however many fixtures there are.
    in_season = Window.partitionBy("division", "season").orderBy(F.asc_nulls_last("match_date"))
    number = F.when(F.col("match_date").isNotNull(), F.row_number().over(in_season))
    return days.select("division", "season", "match_date", number.alias("match_day"), "fixtures", "unplayed")


def reconcile_fixtures(fixtures: DataFrame, archive: DataFrame) -> DataFrame:
    """Match the fixture lists with the results (archived matches with both scores), one to one.

    A fixture first takes the result of its own date, whatever the season's spelling. The fixtures of a pairing
    that are left take its remaining results in order of date, as matches that were moved. What then remains are
    fixtures without a result, and results of listed leagues that aren't on any list.
    """
    day = ["division", "home_team", "away_team", "result_date"]
    pairing = ["division", "season", "home_team", "away_team"]
    result = ["result_date", "home_goals", "away_goals"]
    planned = fixtures.withColumnRenamed("match_date", "result_date").where("result_date IS NOT NULL").groupBy(*day).agg(
        F.min("fixture_id").alias("fixture_id"))
    results = archive.where("home_goals IS NOT NULL AND away_goals IS NOT NULL").withColumnRenamed(
        "match_date", "result_date").select(*pairing, *result).join(planned, day, "left")
    listed = fixtures.select("fixture_id", *pairing, F.col("match_date").alias("planned_date")).join(
        results.where("fixture_id IS NOT NULL").select("fixture_id", *result), "fixture_id", "left")

    # Two teams meet a few times a season: these windows stay small however many matches there are.
    meetings = Window.partitionBy(*pairing)
    waiting = listed.where("result_date IS NULL").drop(*result).withColumn(
        "turn", F.row_number().over(meetings.orderBy(F.asc_nulls_last("planned_date"), "fixture_id")))
    spare = results.where("fixture_id IS NULL").drop("fixture_id").join(
        fixtures.select("division", "season").distinct(), ["division", "season"], "left_semi").withColumn(
        "turn", F.row_number().over(meetings.orderBy("result_date")))
    status = (F.when(F.col("fixture_id").isNull(), "not_listed").when(F.col("result_date").isNull(), "no_result")
              .otherwise("other_date"))
    columns = ["fixture_id", *pairing, "planned_date", *result, "status"]
    return listed.where("result_date IS NOT NULL").withColumn("status", F.lit("as_planned")).select(*columns).unionByName(
        waiting.join(spare, [*pairing, "turn"], "full").withColumn("status", status).select(*columns))
