"""Reference statements (DuckDB dialect) for the staging jobs, used as independent checks.

They read the stored tables registered as views under their own names.
"""

# Date text -> DATE under the staging rules; {slash} is the slash-date pattern.
_DATE_CASE = """CASE
      WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(d, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(d, '{slash}') AS DATE)
      WHEN regexp_full_match(d, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN CAST(try_strptime(d, '%d-%b-%Y') AS DATE)
    END"""

_FIELDS = """SELECT {carry}source, ingested_at, payload,
         json_extract_string(j, '$.Date') AS d,
         json_extract_string(j, '$.HomeTeam') AS home_team,
         json_extract_string(j, '$.AwayTeam') AS away_team,
         json_extract_string(j, '$.FTHG') AS hg,
         json_extract_string(j, '$.FTAG') AS ag,
         json_extract_string(j, '$.Div') AS division,
         json_extract_string(j, '$.Season') AS season,
         json_extract_string(j, '$.Referee') AS referee
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM {table})"""

_GOALS = "TRY_CAST(round(TRY_CAST({c} AS DECIMAL(38,9))) AS BIGINT)"


def _typed(slash: str, table: str = "raw_matches", carry: tuple[str, ...] = ()) -> str:
    extra = "".join(f"{c}, " for c in carry)
    return f"""SELECT {extra}{_DATE_CASE.format(slash=slash)} AS match_date,
         home_team, away_team, {_GOALS.format(c='hg')} AS home_goals, {_GOALS.format(c='ag')} AS away_goals,
         division, season, referee, source, ingested_at, payload
  FROM ({_FIELDS.format(carry=extra, table=table)})"""


def staged_matches_sql(table: str = "raw_matches", carry: tuple[str, ...] = ()) -> str:
    """Staging of any relation with (source, ingested_at, payload), keeping ``carry`` columns."""
    extra = "".join(f"{c}, " for c in carry)
    return f"""SELECT {extra}match_date, home_team, away_team, home_goals, away_goals, division, season, referee,
       source, ingested_at
FROM ({_typed('%m/%d/%Y', table, carry)})
WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL"""


TYPED_MATCH_FIELDS_SQL = _typed("%m/%d/%Y")

STAGED_MATCHES_SQL = staged_matches_sql()

STAGED_MATCHES_DAY_FIRST_SQL = f"""SELECT match_date, home_team, away_team, home_goals, away_goals, division, season,
       referee, source, ingested_at
FROM ({_typed('%d/%m/%Y')})
WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL"""

REJECTED_RAW_MATCHES_SQL = f"""SELECT source, ingested_at, payload,
       CASE WHEN match_date IS NULL THEN 'no_date'
            WHEN home_team IS NULL THEN 'no_home_team'
            ELSE 'no_away_team' END AS reason
FROM ({TYPED_MATCH_FIELDS_SQL})
WHERE match_date IS NULL OR home_team IS NULL OR away_team IS NULL"""

DISTINCT_MATCHES_SQL = f"""SELECT match_date, home_team, away_team, home_goals, away_goals, division, season, referee,
       count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ({STAGED_MATCHES_SQL})
GROUP BY ALL"""

# Two team rows per staged match, with league points.
TEAM_MATCHES_SQL = f"""SELECT match_date, team, opponent, is_home, goals_for, goals_against,
       CAST(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS INTEGER)
         AS points,
       division, season
FROM (
  SELECT match_date, home_team AS team, away_team AS opponent, true AS is_home,
         home_goals AS goals_for, away_goals AS goals_against, division, season FROM ({STAGED_MATCHES_SQL})
  UNION ALL
  SELECT match_date, away_team, home_team, false, away_goals, home_goals, division, season
  FROM ({STAGED_MATCHES_SQL})
)"""
