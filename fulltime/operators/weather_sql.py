"""Reference statements (DuckDB dialect) for weather staging and its relation to results."""

from fulltime.operators.staging_sql import DISTINCT_MATCHES_SQL

_WEATHER_TYPED = """SELECT station,
       CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END AS obs_date,
       element,
       CASE WHEN raw_value IS NOT NULL AND raw_value <> -9999 AND coalesce(mflag, '') <> 'M'
                 AND coalesce(qflag, '') = '' THEN raw_value / 10.0 END AS value,
       raw_value, mflag, qflag, sflag, obs_time, source, ingested_at
FROM (SELECT source, ingested_at,
             json_extract_string(j, '$.station') AS station, json_extract_string(j, '$.date') AS d,
             json_extract_string(j, '$.element') AS element,
             TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.value') AS DECIMAL(38,9))) AS BIGINT) AS raw_value,
             json_extract_string(j, '$.mflag') AS mflag, json_extract_string(j, '$.qflag') AS qflag,
             json_extract_string(j, '$.sflag') AS sflag, json_extract_string(j, '$.obs_time') AS obs_time
      FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM raw_weather))"""

STAGED_WEATHER_SQL = f"""SELECT station, obs_date, element, value,
       CASE element WHEN 'TMAX' THEN 'degC' WHEN 'TMIN' THEN 'degC' WHEN 'PRCP' THEN 'mm' WHEN 'SNWD' THEN 'mm'
                    WHEN 'AWND' THEN 'm/s' END AS unit,
       raw_value, mflag, qflag, sflag, obs_time, source, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY station, obs_date, element
                                   ORDER BY ingested_at DESC, raw_value DESC NULLS LAST, value DESC NULLS LAST,
                                            mflag DESC NULLS LAST, qflag DESC NULLS LAST, sflag DESC NULLS LAST,
                                            obs_time DESC NULLS LAST, source DESC NULLS LAST) AS rn
      FROM ({_WEATHER_TYPED})
      WHERE station IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL)
WHERE rn = 1"""

_DAILY = f"""SELECT obs_date AS match_date,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax,
       avg(value) FILTER (WHERE element = 'PRCP') AS mean_prcp
FROM ({STAGED_WEATHER_SQL}) GROUP BY obs_date"""

MATCH_WEATHER_IMPACT_SQL = f"""SELECT precipitation_band, temperature_band, count(*) AS matches,
       CAST(sum(home_goals + away_goals) AS DOUBLE) / count(*) AS goals_per_match,
       CAST(count(*) FILTER (WHERE home_goals > away_goals) AS DOUBLE) / count(*) AS home_win_share,
       CAST(count(*) FILTER (WHERE home_goals = away_goals) AS DOUBLE) / count(*) AS draw_share,
       CAST(count(*) FILTER (WHERE home_goals < away_goals) AS DOUBLE) / count(*) AS away_win_share,
       avg(mean_tmax) AS mean_tmax, avg(mean_prcp) AS mean_prcp
FROM (SELECT m.*, w.mean_tmax, w.mean_prcp,
             CASE WHEN w.mean_prcp IS NULL THEN 'unknown' WHEN w.mean_prcp < 1.0 THEN 'dry'
                  WHEN w.mean_prcp < 10.0 THEN 'wet' ELSE 'heavy' END AS precipitation_band,
             CASE WHEN w.mean_tmax IS NULL THEN 'unknown' WHEN w.mean_tmax < 10.0 THEN 'cold'
                  WHEN w.mean_tmax < 25.0 THEN 'mild' ELSE 'hot' END AS temperature_band
      FROM ({DISTINCT_MATCHES_SQL}) m LEFT JOIN ({_DAILY}) w ON w.match_date = m.match_date
      WHERE m.home_goals IS NOT NULL AND m.away_goals IS NOT NULL)
GROUP BY precipitation_band, temperature_band"""

MATCH_WEATHER_SQL = f"""WITH w AS (
  SELECT json_extract_string(payload, '$.station') AS station,
         CAST(try_strptime(json_extract_string(payload, '$.date'), '%Y%m%d') AS DATE) AS obs_date,
         json_extract_string(payload, '$.element') AS element,
         TRY_CAST(json_extract_string(payload, '$.value') AS DECIMAL(38,9)) AS v
  FROM raw_weather WHERE json_valid(payload) AND coalesce(json_extract_string(payload, '$.qflag'), '') = ''),
d AS (SELECT station, obs_date, CAST(max(v) FILTER (element = 'TMAX') AS DOUBLE) / 10 AS temp_max,
             CAST(min(v) FILTER (element = 'TMIN') AS DOUBLE) / 10 AS temp_min,
             CAST(max(v) FILTER (element = 'PRCP') AS DOUBLE) / 10 AS precipitation
      FROM w WHERE v <> -9999 GROUP BY ALL)
SELECT match_date, home_team, away_team, home_goals, away_goals, division, season, referee, t.station, temp_max, temp_min,
       precipitation
FROM ({DISTINCT_MATCHES_SQL}) m LEFT JOIN team_stations t ON t.team = m.home_team
LEFT JOIN d ON d.station = t.station AND d.obs_date = m.match_date"""
