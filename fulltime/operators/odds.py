"""How well the bookmakers' odds in the raw payloads foretold the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import parse_goals
from fulltime.operators.staging import literal_numbers

OUTCOMES = ("H", "D", "A")


def odds_accuracy(raw: DataFrame) -> DataFrame:
    """Per division, season and outcome (home win, draw, away win): the chance that the odds gave it on average, how
    often it happened, and what a stake of 1 on it in every match would have paid back per match.

    Chances are the reciprocal odds, scaled to add up to 1. Records with both scores and three odds above 1 count,
    equal payloads once: copies meet by digest, so no payload is shuffled.
    """
    fields = raw.select(
        F.sha2("payload", 256).alias("digest"),
        F.json_tuple(literal_numbers("payload"), "Div", "Season", "FTHG", "FTAG", *[f"Odds{o}" for o in OUTCOMES]).alias(
            "division", "season", "_home", "_away", *[f"_{o}" for o in OUTCOMES]))
    odds = [F.col(f"_{o}").try_cast("decimal(38,18)").alias(o) for o in OUTCOMES]
    priced = fields.select("digest", "division", "season", parse_goals("_home").alias("home_goals"),
                           parse_goals("_away").alias("away_goals"), *odds).where(
        "home_goals IS NOT NULL AND away_goals IS NOT NULL AND H > 1 AND D > 1 AND A > 1").distinct()
    price = {o: F.col(o).cast("double") for o in OUTCOMES}
    happened = dict(zip(OUTCOMES, (F.col("home_goals") > F.col("away_goals"), F.col("home_goals") == F.col("away_goals"),
                                   F.col("home_goals") < F.col("away_goals"))))
    margin = sum(1 / price[o] for o in OUTCOMES)
    rows = F.inline(F.array(*[F.struct(
        F.lit(o).alias("outcome"), (1 / price[o] / margin).alias("chance"), happened[o].cast("int").alias("happened"),
        F.when(happened[o], price[o]).otherwise(0.0).alias("paid")) for o in OUTCOMES]))
    return priced.select("division", "season", rows).groupBy("division", "season", "outcome").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("chance").alias("expected_share"),
        F.avg("happened").alias("actual_share"), F.avg("paid").alias("payout"))
