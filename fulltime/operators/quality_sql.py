"""Reference statements (DuckDB dialect) for the raw-layer audits and the match store."""

from fulltime.operators.staging_sql import STAGED_MATCHES_SQL, TYPED_MATCH_FIELDS_SQL


def _key_profile(table: str) -> str:
    return f"""SELECT k AS payload_key, count(*) AS row_count,
       count(*) FILTER (WHERE t = 'NULL') AS null_rows,
       count(*) FILTER (WHERE t = 'VARCHAR' AND s = '') AS blank_rows,
       count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS number_rows,
       count(*) FILTER (WHERE t = 'VARCHAR' AND s <> '') AS text_rows
FROM (SELECT k, json_type(j, '$."' || replace(k, '"', '\\"') || '"') AS t,
             json_extract_string(j, '$."' || replace(k, '"', '\\"') || '"') AS s
      FROM (SELECT j, unnest(json_keys(j)) AS k
            FROM (SELECT CAST(payload AS JSON) AS j FROM {table}
                  WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT')))
GROUP BY k"""


PAYLOAD_KEY_PROFILE_SQL = _key_profile("raw_matches")
WEATHER_KEY_PROFILE_SQL = _key_profile("raw_weather")

RAW_LOAD_SUMMARY_SQL = f"""SELECT source, ingested_at, count(*) AS row_count, count(DISTINCT payload) AS distinct_payloads,
       count(*) - count(DISTINCT payload) AS repeated_rows,
       count(*) FILTER (WHERE ok) AS staged_rows,
       min(match_date) FILTER (WHERE ok) AS first_match_date,
       max(match_date) FILTER (WHERE ok) AS last_match_date
FROM (SELECT *, match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AS ok
      FROM ({TYPED_MATCH_FIELDS_SQL}))
GROUP BY source, ingested_at"""

DUPLICATE_LOADS_SQL = """SELECT payload, count(DISTINCT (source, ingested_at)) AS loads, count(*) AS row_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_matches GROUP BY payload HAVING count(DISTINCT (source, ingested_at)) >= 2"""

MATCH_STORE_SQL = f"""SELECT match_date, home_team, away_team, home_goals, away_goals, division, season, referee,
       source, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY division, match_date, home_team, away_team
                                   ORDER BY ingested_at DESC, home_goals DESC NULLS LAST,
                                            away_goals DESC NULLS LAST, referee DESC NULLS LAST,
                                            season DESC NULLS LAST, source DESC NULLS LAST) AS rn
      FROM ({STAGED_MATCHES_SQL}))
WHERE rn = 1"""

STAGED_CSV_TEXT_SQL = f"""SELECT strftime(match_date, '%Y-%m-%d') AS match_date, home_team, away_team,
       CAST(home_goals AS VARCHAR) AS home_goals, CAST(away_goals AS VARCHAR) AS away_goals,
       division, season, referee, source,
       strftime(ingested_at, '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(ingested_at) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond(ingested_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         AS ingested_at
FROM ({STAGED_MATCHES_SQL})"""

LOAD_DATE_ORDER_SQL = """WITH d AS (
  SELECT source, ingested_at, json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.Date') AS d
  FROM raw_matches),
r AS (SELECT source, ingested_at, try_strptime(d, '%d/%m/%Y') IS NOT NULL AS day, try_strptime(d, '%m/%d/%Y') IS NOT NULL AS month
      FROM d WHERE regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
c AS (SELECT source, ingested_at, count(*) FILTER (day AND NOT month) AS day_first_rows,
             count(*) FILTER (month AND NOT day) AS month_first_rows, count(*) FILTER (day AND month) AS either_rows
      FROM r WHERE day OR month GROUP BY ALL)
SELECT *, CASE WHEN day_first_rows > 0 AND month_first_rows > 0 THEN 'mixed' WHEN day_first_rows > 0 THEN 'day-first'
               WHEN month_first_rows > 0 THEN 'month-first' ELSE 'unclear' END AS date_order FROM c"""

MATCH_VERSIONS_SQL = f"""WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY division, match_date, home_team, away_team, ingested_at
                               ORDER BY home_goals DESC NULLS LAST, away_goals DESC NULLS LAST, referee DESC NULLS LAST,
                                        season DESC NULLS LAST) AS rn
  FROM ({STAGED_MATCHES_SQL})),
c AS (SELECT *, lag({{'h': home_goals, 'a': away_goals, 'r': referee, 's': season}}) OVER w AS before
      FROM s WHERE rn = 1 WINDOW w AS (PARTITION BY division, match_date, home_team, away_team ORDER BY ingested_at))
SELECT division, match_date, home_team, away_team, CAST(row_number() OVER w AS INTEGER) AS version, season, home_goals,
       away_goals, referee, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM c WHERE before IS NULL OR before IS DISTINCT FROM {{'h': home_goals, 'a': away_goals, 'r': referee, 's': season}}
WINDOW w AS (PARTITION BY division, match_date, home_team, away_team ORDER BY ingested_at)"""

_ODDS = ", ".join(f"TRY_CAST(json_extract_string(j, '$.Odds{o}') AS DECIMAL(38,18))::DOUBLE AS {o}" for o in "HDA")
ODDS_ACCURACY_SQL = f"""WITH p AS (
  SELECT division, season, home_goals, away_goals, {_ODDS}
  FROM (SELECT DISTINCT payload, division, season, home_goals, away_goals, CASE WHEN json_valid(payload) THEN payload END AS j
        FROM ({TYPED_MATCH_FIELDS_SQL}))
  WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL),
o AS (SELECT division, season, CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END AS result,
             unnest([{{'outcome': 'H', 'odds': H}}, {{'outcome': 'D', 'odds': D}}, {{'outcome': 'A', 'odds': A}}], recursive := true),
             1 / H + 1 / D + 1 / A AS total
      FROM p WHERE H > 1 AND D > 1 AND A > 1)
SELECT division, season, outcome, count(*) AS matches, avg(1 / odds / total) AS expected_share,
       avg(CAST(result = outcome AS INTEGER)) AS actual_share, avg(CASE WHEN result = outcome THEN odds ELSE 0 END) AS payout
FROM o GROUP BY division, season, outcome"""
