"""SQL over the stored matches: the staged matches as a named table, league tables as a table function.

After :func:`publish_standings_function` any SQL of the session can read the league table of a date range, with
the dates as values or bound parameters::

    SELECT team, position FROM standings(DATE'2022-08-05', DATE'2022-12-31')
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulltime.plans.marts import publish_table

# Positions need no window over all teams: score lines are counted, and teams ranked by name within theirs.
STANDINGS_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION standings(first_date DATE, last_date DATE)
RETURNS TABLE (position INT, team STRING, matches BIGINT, points BIGINT, goals_for BIGINT, goals_against BIGINT,
               goal_diff BIGINT, points_per_game DOUBLE)
RETURN
WITH sides AS (
  SELECT s.team, s.goals_for, s.goals_against
  FROM {table} LATERAL VIEW inline(array(
      named_struct('team', home_team, 'goals_for', home_goals, 'goals_against', away_goals),
      named_struct('team', away_team, 'goals_for', away_goals, 'goals_against', home_goals))) s
  WHERE match_date BETWEEN standings.first_date AND standings.last_date
), totals AS (
  SELECT team, count(*) AS matches,
         CAST(sum(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END) AS BIGINT) AS points,
         sum(goals_for) AS goals_for, sum(goals_against) AS goals_against, sum(goals_for) - sum(goals_against) AS goal_diff
  FROM sides GROUP BY team
), score_lines AS (
  SELECT points, goal_diff, goals_for,
         coalesce(sum(count(*)) OVER (ORDER BY points DESC, goal_diff DESC NULLS FIRST, goals_for DESC NULLS FIRST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM totals GROUP BY points, goal_diff, goals_for
)
SELECT CAST(above + row_number() OVER (PARTITION BY t.points, t.goal_diff, t.goals_for ORDER BY t.team) AS INT),
       t.team, t.matches, t.points, t.goals_for, t.goals_against, t.goal_diff, CAST(t.points AS DOUBLE) / t.matches
FROM totals t JOIN score_lines l
  ON t.points = l.points AND t.goal_diff <=> l.goal_diff AND t.goals_for <=> l.goals_for
"""

COMPARE_PERIODS_SPARK_SQL = """
SELECT team,
       a.position AS position_1, a.matches AS matches_1, a.points AS points_1, a.points_per_game AS points_per_game_1,
       b.position AS position_2, b.matches AS matches_2, b.points AS points_2, b.points_per_game AS points_per_game_2,
       a.position - b.position AS places_gained, b.points_per_game - a.points_per_game AS points_per_game_change
FROM standings(CAST(:start_1 AS DATE), CAST(:end_1 AS DATE)) a
FULL JOIN standings(CAST(:start_2 AS DATE), CAST(:end_2 AS DATE)) b USING (team)
"""


def publish_standings_function(staged: DataFrame, table: str = "staged_matches") -> None:
    """Store the staged matches as the named table and define ``standings(first_date, last_date)`` over it."""
    publish_table(staged, table)
    staged.sparkSession.sql(STANDINGS_FUNCTION_SQL.format(table=table))


def compare_periods(spark: SparkSession, start_1, end_1, start_2, end_2) -> DataFrame:
    """The league tables of two date ranges side by side, one row per team of either."""
    return spark.sql(COMPARE_PERIODS_SPARK_SQL, args={"start_1": start_1, "end_1": end_1, "start_2": start_2, "end_2": end_2})
