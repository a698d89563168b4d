"""Reference statements (DuckDB dialect) for the per-team series."""

from fulltime.operators.league_sql import FEATURED_TEAM, SEASON_STANDINGS_SQL, TEAM_KPIS_SQL, TEAM_ROWS_IN_SEASON_SQL
from fulltime.operators.staging_sql import TEAM_MATCHES_SQL

SEASON_PPG_TIMESERIES_SQL = f"""SELECT match_date, team, opponent, is_home, cum_matches, cum_points,
       CAST(cum_points AS DOUBLE) / cum_matches AS points_per_game
FROM (SELECT match_date, team, opponent, is_home,
             count(*) OVER w AS cum_matches, CAST(sum(points) OVER w AS BIGINT) AS cum_points
      FROM ({TEAM_ROWS_IN_SEASON_SQL})
      WINDOW w AS (PARTITION BY team ORDER BY match_date, opponent NULLS LAST, is_home NULLS LAST,
                   goals_for NULLS LAST, goals_against NULLS LAST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

SEASON_MONTHLY_GOALS_SQL = f"""SELECT team, CAST(date_trunc('month', match_date) AS DATE) AS month,
       CAST(sum(goals_for) AS BIGINT) AS goals_scored, CAST(sum(goals_against) AS BIGINT) AS goals_conceded
FROM ({TEAM_ROWS_IN_SEASON_SQL}) GROUP BY ALL"""

FEATURED_TEAM_MONTHLY_GOALS_SQL = f"""SELECT month, goals_scored, goals_conceded FROM ({SEASON_MONTHLY_GOALS_SQL})
WHERE team = '{FEATURED_TEAM}'"""

SEASON_MART_COUNTS_SQL = f"""SELECT 'team_standings' AS mart, count(*) AS row_count FROM ({SEASON_STANDINGS_SQL})
UNION ALL SELECT 'team_ppg_timeseries', count(*) FROM ({SEASON_PPG_TIMESERIES_SQL})
UNION ALL SELECT 'team_monthly_goals', count(*) FROM ({SEASON_MONTHLY_GOALS_SQL})"""

TEAM_DAILY_FORM_SQL = f"""SELECT team, match_date, matches, wins, draws, losses, points, goals_for, goals_against,
       CAST(points AS DOUBLE) / matches AS points_per_game,
       CAST(sum(points) OVER w AS BIGINT) AS form_points, CAST(sum(matches) OVER w AS BIGINT) AS form_matches,
       CAST(sum(points) OVER w AS DOUBLE) / sum(matches) OVER w AS form_ppg
FROM (SELECT team, match_date, count(*) AS matches,
             count(*) FILTER (WHERE goals_for > goals_against) AS wins,
             count(*) FILTER (WHERE goals_for = goals_against) AS draws,
             count(*) FILTER (WHERE goals_for < goals_against) AS losses,
             CAST(sum(points) AS BIGINT) AS points, CAST(sum(goals_for) AS BIGINT) AS goals_for,
             CAST(sum(goals_against) AS BIGINT) AS goals_against
      FROM ({TEAM_MATCHES_SQL}) GROUP BY team, match_date)
WINDOW w AS (PARTITION BY team ORDER BY match_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

_RUN_ORDER = "match_date, opponent NULLS LAST, is_home NULLS LAST, goals_for NULLS LAST, goals_against NULLS LAST"


def _longest_run_sql(condition: str, name: str) -> str:
    # Islands by the running count of rows that break the run: copies of one row share it.
    return f"""SELECT team, season, CAST(coalesce(max(n), 0) AS BIGINT) AS longest_{name}_run
FROM (SELECT team, season, grp, count(*) FILTER (WHERE f) AS n
      FROM (SELECT team, season, f,
                   sum(CASE WHEN f THEN 0 ELSE 1 END) OVER (PARTITION BY team, season ORDER BY {_RUN_ORDER}
                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
            FROM (SELECT *, coalesce({condition}, false) AS f FROM ({TEAM_MATCHES_SQL})))
      GROUP BY team, season, grp)
GROUP BY team, season"""


TEAM_STREAKS_SQL = f"""SELECT m.team, m.season, m.matches, w.longest_win_run, u.longest_unbeaten_run,
       c.longest_clean_sheet_run
FROM (SELECT team, season, count(*) AS matches FROM ({TEAM_MATCHES_SQL}) GROUP BY team, season) m
JOIN ({_longest_run_sql('goals_for > goals_against', 'win')}) w
  ON w.team = m.team AND w.season IS NOT DISTINCT FROM m.season
JOIN ({_longest_run_sql('goals_for >= goals_against', 'unbeaten')}) u
  ON u.team = m.team AND u.season IS NOT DISTINCT FROM m.season
JOIN ({_longest_run_sql('goals_against = 0', 'clean_sheet')}) c
  ON c.team = m.team AND c.season IS NOT DISTINCT FROM m.season"""

SEASON_TEAM_OVERVIEW_SQL = f"""SELECT s.team, s.position, s.points, s.points_per_game,
       (SELECT max(cum.points_per_game) FROM ({SEASON_PPG_TIMESERIES_SQL}) cum WHERE cum.team = s.team) AS best_points_per_game,
       (SELECT max(g.goals_scored) FROM ({SEASON_MONTHLY_GOALS_SQL}) g WHERE g.team = s.team) AS best_month_goals,
       k.matches AS all_matches, k.points AS all_points
FROM ({SEASON_STANDINGS_SQL}) s JOIN ({TEAM_KPIS_SQL}) k ON k.team = s.team"""
