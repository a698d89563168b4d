"""How far each referee's share of home wins departs from the division's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def referee_home_bias(distinct: DataFrame) -> DataFrame:
    """Per referee and division: shares of home wins, their gap and its z score.

    Reads distinct matches with both scores, so repeated loads count once. The z score is NULL where
    the division has only home wins or none. Division totals are summed from the referees' counts.
    """
    home_win = F.col("home_goals") > F.col("away_goals")
    per_referee = distinct.where("home_goals IS NOT NULL AND away_goals IS NOT NULL").groupBy("referee", "division").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(home_win).alias("home_wins"))
    totals = per_referee.groupBy(F.col("division").alias("_division")).agg(
        F.sum("matches").alias("division_matches"), F.sum("home_wins").alias("_home_wins"))
    p, gap = F.col("division_home_win_share"), F.col("share_gap")
    return (
        per_referee.join(totals, F.col("division").eqNullSafe(F.col("_division")))
        .withColumn("home_win_share", F.col("home_wins") / F.col("matches"))
        .withColumn("division_home_win_share", F.col("_home_wins") / F.col("division_matches"))
        .withColumn("share_gap", F.col("home_win_share") - p)
        .withColumn("z_score", F.when((p > 0) & (p < 1), gap / F.sqrt(p * (1 - p) / F.col("matches"))))
        .select("referee", "division", "matches", "home_wins", "home_win_share", "division_matches",
                "division_home_win_share", "share_gap", "z_score")
    )
