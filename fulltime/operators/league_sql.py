"""Reference statements (DuckDB dialect) for league tables and summaries."""

from fulltime.operators.staging_sql import DISTINCT_MATCHES_SQL, STAGED_MATCHES_SQL, TEAM_MATCHES_SQL

SEASON_START = "2022-08-05"
SEASON_END = "2023-05-27"
FEATURED_TEAM = "Atlético Zanverol"

TEAM_ROWS_IN_SEASON_SQL = (
    f"SELECT * FROM ({TEAM_MATCHES_SQL}) WHERE match_date BETWEEN DATE '{SEASON_START}' AND DATE '{SEASON_END}'"
)

_TOTALS = """count(*) AS matches, CAST(sum(points) AS BIGINT) AS points,
       CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against"""

SEASON_STANDINGS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY points DESC NULLS FIRST, goal_diff DESC NULLS FIRST,
                                        goals_for DESC NULLS FIRST, team) AS INTEGER) AS position,
       team, matches, points, goals_for, goals_against, goal_diff,
       CAST(points AS DOUBLE) / matches AS points_per_game
FROM (SELECT team, {_TOTALS}, CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_diff
      FROM ({TEAM_ROWS_IN_SEASON_SQL}) GROUP BY team)"""

SEASON_STANDINGS_ZONES_SQL = f"""SELECT *, CASE WHEN position = 1 THEN 'champion'
                       WHEN position >= 16 THEN 'relegation' END AS zone
FROM ({SEASON_STANDINGS_SQL})"""

TEAM_KPIS_SQL = f"""SELECT team, {_TOTALS},
       CAST(((2000 * sum(points) + count(*)) // (2 * count(*))) AS DOUBLE) / 1000 AS points_per_match
FROM ({TEAM_MATCHES_SQL}) GROUP BY team"""

STANDINGS_BY_DIVISION_SEASON_SQL = f"""SELECT division, season,
       CAST(row_number() OVER (PARTITION BY division, season ORDER BY points DESC NULLS FIRST,
            goal_diff DESC NULLS FIRST, goals_for DESC NULLS FIRST, team) AS INTEGER) AS position,
       team, matches, points, goals_for, goals_against, goal_diff,
       CAST(points AS DOUBLE) / matches AS points_per_game
FROM (SELECT division, season, team, {_TOTALS}, CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_diff
      FROM ({TEAM_MATCHES_SQL}) GROUP BY division, season, team)"""

HOME_AWAY_SPLIT_SQL = f"""SELECT team, CASE WHEN is_home THEN 'home' ELSE 'away' END AS venue, {_TOTALS},
       CAST(sum(points) AS DOUBLE) / count(*) AS points_per_game
FROM ({TEAM_ROWS_IN_SEASON_SQL}) GROUP BY ALL"""

HEAD_TO_HEAD_SQL = f"""SELECT team, opponent, count(*) AS matches,
       count(*) FILTER (WHERE goals_for > goals_against) AS wins,
       count(*) FILTER (WHERE goals_for = goals_against) AS draws,
       count(*) FILTER (WHERE goals_for < goals_against) AS losses,
       CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
FROM ({TEAM_MATCHES_SQL}) GROUP BY ALL"""

FEATURED_TEAM_FIXTURES_SQL = f"SELECT * FROM ({TEAM_ROWS_IN_SEASON_SQL}) WHERE team = '{FEATURED_TEAM}'"

SEASON_SUMMARY_SQL = f"""SELECT division, season, count(*) AS matches,
       (SELECT count(DISTINCT t) FROM (SELECT home_team AS t, division AS dv, season AS sn FROM ({STAGED_MATCHES_SQL})
                                       UNION ALL SELECT away_team, division, season FROM ({STAGED_MATCHES_SQL})) n
        WHERE n.dv IS NOT DISTINCT FROM s.division AND n.sn IS NOT DISTINCT FROM s.season) AS teams,
       count(*) FILTER (WHERE home_goals > away_goals) AS home_wins,
       count(*) FILTER (WHERE home_goals = away_goals) AS draws,
       count(*) FILTER (WHERE home_goals < away_goals) AS away_wins,
       count(*) FILTER (WHERE home_goals IS NULL OR away_goals IS NULL) AS unscored,
       CAST(coalesce(sum(home_goals + away_goals), 0) AS BIGINT) AS goals,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM ({STAGED_MATCHES_SQL}) s GROUP BY division, season"""

REFEREE_SUMMARY_SQL = f"""SELECT referee, count(*) AS matches,
       count(*) FILTER (WHERE home_goals > away_goals) AS home_wins,
       count(*) FILTER (WHERE home_goals = away_goals) AS draws,
       count(*) FILTER (WHERE home_goals < away_goals) AS away_wins,
       CAST(coalesce(sum(home_goals + away_goals), 0) AS BIGINT) AS goals
FROM ({STAGED_MATCHES_SQL}) GROUP BY referee"""

BIGGEST_WINS_SQL = f"""SELECT division, season, match_date, home_team, away_team, home_goals, away_goals, margin,
       margin_rank
FROM (SELECT *, CAST(rank() OVER (PARTITION BY division, season ORDER BY margin DESC) AS INTEGER) AS margin_rank
      FROM (SELECT *, abs(home_goals - away_goals) AS margin FROM ({DISTINCT_MATCHES_SQL})
            WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL))
WHERE margin_rank <= 3"""

TEAM_NAME_VARIANTS_SQL = f"""SELECT name_key, list_sort(list(team)) AS variants, CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT team, lower(regexp_replace(team, '^\\s+|\\s+$', '', 'g')) AS name_key, count(*) AS n
      FROM ({TEAM_MATCHES_SQL}) GROUP BY team)
GROUP BY name_key HAVING count(*) >= 2"""

TEAMS_WITHOUT_LOGO_SQL = f"""SELECT team, count(*) AS matches FROM ({TEAM_MATCHES_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM team_logos l WHERE l.team = t.team) GROUP BY team"""

SEASON_STANDINGS_REPORT_SQL = f"""SELECT position, zone,
       replace(replace(replace(replace(replace(s.team, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'),
               '''', '&#x27;') AS team_html,
       replace(replace(replace(replace(replace(l.logo_url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'),
               '''', '&#x27;') AS logo_html,
       points, matches, goals_for, goals_against, goal_diff, printf('%.2f', points_per_game) AS ppg_text
FROM ({SEASON_STANDINGS_ZONES_SQL}) s LEFT JOIN team_logos l ON l.team = s.team"""

# Brute force: the full table as of every match day, then each team's row on its own match days.
SEASON_STANDINGS_HISTORY_SQL = f"""WITH r AS ({TEAM_ROWS_IN_SEASON_SQL}),
days AS (SELECT DISTINCT match_date AS d FROM r),
as_of AS (SELECT days.d, r.team, count(*) AS matches, CAST(sum(r.points) AS BIGINT) AS points,
                sum(r.goals_for) AS gf, sum(r.goals_against) AS ga
         FROM days JOIN r ON r.match_date <= days.d GROUP BY days.d, r.team),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY d ORDER BY points DESC NULLS FIRST,
                                             gf - ga DESC NULLS FIRST, gf DESC NULLS FIRST, team) AS INTEGER) AS position
           FROM as_of)
SELECT ranked.team, ranked.d AS match_date, position, matches, points, CAST(gf - ga AS BIGINT) AS goal_diff
FROM ranked JOIN (SELECT DISTINCT team, match_date FROM r) played
  ON played.team = ranked.team AND played.match_date = ranked.d"""

REFEREE_HOME_BIAS_SQL = f"""WITH m AS (SELECT * FROM ({DISTINCT_MATCHES_SQL}) WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL),
r AS (SELECT referee, division, count(*) AS matches, count(*) FILTER (home_goals > away_goals) AS home_wins
      FROM m GROUP BY ALL),
d AS (SELECT division, count(*) AS n, count(*) FILTER (home_goals > away_goals) / count(*) AS p FROM m GROUP BY ALL)
SELECT referee, r.division, matches, home_wins, home_wins / matches AS home_win_share, n AS division_matches,
       p AS division_home_win_share, home_wins / matches - p AS share_gap,
       CASE WHEN p > 0 AND p < 1 THEN (home_wins / matches - p) / sqrt(p * (1 - p) / matches) END AS z_score
FROM r JOIN d ON r.division IS NOT DISTINCT FROM d.division"""

SEASON_CALENDAR_SQL = f"""WITH f AS (
  SELECT *, EXISTS (SELECT 1 FROM ({STAGED_MATCHES_SQL}) s
                    WHERE s.division IS NOT DISTINCT FROM x.division AND s.season IS NOT DISTINCT FROM x.season
                      AND s.match_date = x.match_date AND s.home_team = x.home_team AND s.away_team = x.away_team
                      AND s.home_goals IS NOT NULL AND s.away_goals IS NOT NULL) AS played
  FROM fixtures x)
SELECT division, season, match_date,
       CASE WHEN match_date IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY division, season ORDER BY match_date NULLS LAST) AS INT) END AS match_day,
       count(*) AS fixtures, count(*) FILTER (NOT played) AS unplayed
FROM f GROUP BY division, season, match_date"""

CLEAN_MATCHES_SQL = f"""WITH n AS (
  SELECT team, lower(regexp_replace(team, '^\\s+|\\s+$', '', 'g')) AS name_key, count(*) AS n
  FROM ({TEAM_MATCHES_SQL}) GROUP BY team),
u AS (SELECT team, first_value(team) OVER (PARTITION BY name_key ORDER BY n DESC, team) AS spelling FROM n)
SELECT match_date, h.spelling AS home_team, a.spelling AS away_team, home_goals, away_goals, division, season, referee,
       count(*) AS copies
FROM ({STAGED_MATCHES_SQL}) s JOIN u h ON h.team = s.home_team JOIN u a ON a.team = s.away_team GROUP BY ALL"""
