"""Raw match records -> typed staged matches.

A raw row is ``(source, ingested_at, payload)`` where payload is the JSON text of one CSV record.
Staging reads eight fields by exact key, types them tolerantly and keeps the rows that have a
parsable date and both team fields present. Repeats stay: loading is append-only, so a file
loaded twice is staged twice (see ``distinct_matches`` for the collapsed view).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import parse_goals, parse_match_date

# Feed header names read by staging, and the staged column each becomes.
MATCH_FIELDS = ("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "Div", "Season", "Referee")

STAGED_COLUMNS = (
    "match_date", "home_team", "away_team", "home_goals", "away_goals",
    "division", "season", "referee", "source", "ingested_at",
)
MATCH_COLUMNS = STAGED_COLUMNS[:8]

STAGED_SCHEMA = (
    "match_date DATE, home_team STRING, away_team STRING, home_goals BIGINT, away_goals BIGINT, "
    "division STRING, season STRING, referee STRING, source STRING, ingested_at TIMESTAMP_NTZ"
)


def number_as_text(*names: str) -> str:
    """The pattern of a payload that gives one of these fields as a JSON number."""
    return rf'"(?:{"|".join(names)})"\s*+:\s*+-?[0-9]'


NUMBER_AS_TEXT = number_as_text("Date", "HomeTeam", "AwayTeam", "Div", "Season", "Referee")
# The text before the next number outside quotes, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def literal_numbers(payload: str, where: str = NUMBER_AS_TEXT) -> Column:
    """The payload with its numbers in quotes where a text field holds one: parsing would rewrite the
    literal (20222023.0 as 2.0222023E7)."""
    return F.when(F.col(payload).rlike(where), F.regexp_replace(payload, _NEXT_NUMBER, '$1"$2"')).otherwise(
        F.col(payload))


def typed_columns(field: Mapping[str, Column], day_first: bool) -> list[Column]:
    """The eight typed match columns from the texts of the payload's fields."""
    return [
        parse_match_date(field["Date"], day_first).alias("match_date"),
        field["HomeTeam"].alias("home_team"),
        field["AwayTeam"].alias("away_team"),
        parse_goals(field["FTHG"]).alias("home_goals"),
        parse_goals(field["FTAG"]).alias("away_goals"),
        field["Div"].alias("division"),
        field["Season"].alias("season"),
        field["Referee"].alias("referee"),
    ]


def typed_match_fields(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Every raw row with its eight typed match fields, before the validity filter.

    The payload is parsed once per row by ``json_tuple`` (exact, case-sensitive keys; an absent key
    or JSON null gives NULL, a number its literal). Being a generator, it also keeps the optimizer
    from copying the parse into the staging filter, so filter and projection share one parse.
    """
    names = [f"_f{i}" for i in range(len(MATCH_FIELDS))]
    fields = raw.select("source", "ingested_at", "payload",
                        F.json_tuple(literal_numbers("payload"), *MATCH_FIELDS).alias(*names))
    f = dict(zip(MATCH_FIELDS, (F.col(n) for n in names)))
    return fields.select(*typed_columns(f, day_first), "source", "ingested_at", "payload")


def stage_matches(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Typed staged matches: rows with a match_date and non-NULL home and away teams."""
    return valid_matches(typed_match_fields(raw, day_first))


def valid_matches(typed: DataFrame) -> DataFrame:
    return typed.where(
        F.col("match_date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    ).select(*STAGED_COLUMNS)


def stage_semistructured(table: DataFrame, day_first: bool = False) -> DataFrame:
    """Staged matches from a stored semi-structured table (see :mod:`fulltime.plans.semistructured`).

    The table keeps frequent payload fields in columns of their own, so only the eight fields are read and
    nothing is parsed. Payloads whose exact text was kept, because a value would lose its spelling, are parsed
    from it. The result equals staging the raw rows, but for those held in quarantine.
    """
    values = table.where(F.col("exact_text").isNull()).select(
        *typed_columns({name: F.try_variant_get("payload", f"$.{name}", "string") for name in MATCH_FIELDS}, day_first),
        "source", "ingested_at")
    texts = table.where(F.col("exact_text").isNotNull()).select("source", "ingested_at", F.col("exact_text").alias("payload"))
    return valid_matches(values).unionByName(stage_matches(texts, day_first))


def failed_rule() -> Column:
    """The first rule that typed fields fail, or NULL for rows that staging keeps."""
    return (
        F.when(F.col("match_date").isNull(), F.lit("no_date"))
        .when(F.col("home_team").isNull(), F.lit("no_home_team"))
        .when(F.col("away_team").isNull(), F.lit("no_away_team"))
    )


def rejected_matches(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Raw rows that staging drops, each with the first rule it fails.

    Together with :func:`stage_matches` every raw row is accounted for exactly once.
    """
    typed = typed_match_fields(raw, day_first)
    return typed.select("source", "ingested_at", "payload", failed_rule().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def distinct_matches(staged: DataFrame) -> DataFrame:
    """Collapse exact repeats (all eight match columns, NULL equal to NULL) into one row.

    A grouping aggregate: the partial aggregation combines copies map-side, so even a group of
    copies holding a large share of all rows never lands whole on one task.
    """
    return staged.groupBy(*MATCH_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
