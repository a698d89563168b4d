"""One archive of all matches, from raw loads and fetched files of any layout and date order.

Staging reads one layout and one order of slash dates; the archive also takes the other spellings of the team
fields, dates with a time or a two-digit year, and decides for each file which way round its slash dates are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import (
    DAY_FIRST_DATE, MONTH_FIRST_DATE, SLASH_SHAPE, parse_goals, parse_match_date, trimmed,
)
from fulltime.operators.staging import literal_numbers, number_as_text

HOME_FIELDS = ("HomeTeam", "hometeam", "Home")
AWAY_FIELDS = ("AwayTeam", "awayteam", "Away")
TEXT_FIELDS = ("Date", *HOME_FIELDS, *AWAY_FIELDS, "Div", "Season", "Referee")

_TIME_AFTER_DATE = r"(?<=^\d{4}-\d{1,2}-\d{1,2}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
_TWO_DIGIT_YEAR = r"(?<=^\d{1,2}/\d{1,2}/)(?=\d\d$)"


def plain_date(text: Column) -> Column:
    """A date text without its time of day and with a four-digit year."""
    return F.regexp_replace(F.regexp_replace(text, _TIME_AFTER_DATE, ""), _TWO_DIGIT_YEAR, "20")


def archive_records(raw: DataFrame, packed: DataFrame, sources: DataFrame) -> DataFrame:
    """The match fields of every raw row and every packed feed record (see ``feed_csv.pack_payload``), trimmed,
    blank ones NULL, with the ``file`` they came in and the time it was seen."""
    loads = raw.select(
        F.struct("source", "ingested_at", F.lit(None).cast("bigint").alias("file_id")).alias("file"),
        F.col("ingested_at").alias("seen_at"), "payload")
    fetches = packed.join(sources.select("file_id", "fetched_at"), "file_id").select(
        F.struct(F.lit(None).cast("string").alias("source"), F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
                 "file_id").alias("file"),
        F.col("fetched_at").alias("seen_at"), "payload")
    names = (*TEXT_FIELDS, "FTHG", "FTAG")
    fields = loads.unionByName(fetches).select(
        "file", "seen_at",
        F.json_tuple(literal_numbers("payload", number_as_text(*TEXT_FIELDS)), *names).alias(*[f"_f{i}" for i in range(len(names))]))
    value = {name: F.nullif(trimmed(f"_f{i}"), F.lit("")) for i, name in enumerate(names)}
    return fields.select(
        "file", "seen_at", plain_date(value["Date"]).alias("date"),
        F.coalesce(*[value[name] for name in HOME_FIELDS]).alias("home_team"),
        F.coalesce(*[value[name] for name in AWAY_FIELDS]).alias("away_team"),
        parse_goals(value["FTHG"]).alias("home_goals"), parse_goals(value["FTAG"]).alias("away_goals"),
        value["Div"].alias("division"), value["Season"].alias("season"), value["Referee"].alias("referee"))


def month_first_files(records: DataFrame) -> DataFrame:
    """The files whose slash dates are month-first: some make sense only that way, none only day-first."""
    date = F.col("date")
    day, month = (F.try_to_date(date, shape).isNotNull() for shape in (DAY_FIRST_DATE, MONTH_FIRST_DATE))
    return records.where(date.rlike(SLASH_SHAPE)).groupBy("file").agg(
        F.bool_or(month & ~day).alias("month_only"), F.bool_or(day & ~month).alias("day_only"),
    ).where("month_only AND NOT day_only").select("file", F.lit(True).alias("month_first"))


def match_archive(records: DataFrame) -> DataFrame:
    """One row per division, date and teams, with the number of records behind it.

    Scores, season and referee come from one record: with both scores if any has them, then the newest, then the
    greatest values. That is a ``max`` over a struct, so copies are combined before the shuffle.
    """
    date = F.when(F.col("month_first"), parse_match_date("date")).otherwise(parse_match_date("date", day_first=True))
    dated = records.join(month_first_files(records), "file", "left").withColumn("match_date", date).where(
        "match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL")
    scored = (F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()).alias("scored")
    best = F.max(F.struct(scored, "seen_at", "home_goals", "away_goals", "referee", "season")).alias("best")
    return dated.groupBy("division", "match_date", "home_team", "away_team").agg(
        best, F.count(F.lit(1)).alias("records")).select(
        "match_date", "home_team", "away_team", "best.home_goals", "best.away_goals", "division", "best.season",
        "best.referee", "records")
