"""Running sums, crest suggestions and the standings table function against plain loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fulltime.operators import league
from fulltime.operators.team_rows import in_range, team_matches
from fulltime.plans import semistructured, sql_tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_the_table_function_equals_the_standings_job(spark):
    draw = random.Random(9)
    rows = [(f"2022-{draw.randint(1, 12):02}-05", f"T{draw.randint(0, 9)}", f"T{draw.randint(10, 19)}",
             draw.choice([None, 0, 1, 2]), draw.choice([0, 1, 1, 3])) for _ in range(60)]
    staged = spark.createDataFrame(rows, "d string, home_team string, away_team string, home_goals bigint, away_goals bigint").select(
        F.col("d").cast("date").alias("match_date"), "home_team", "away_team", "home_goals", "away_goals",
        F.lit("D").alias("division"), F.lit("S").alias("season"))
    sql_tables.publish_standings_function(staged, "matches_for_periods")
    for start, end in (("2022-01-01", "2022-06-30"), ("2022-03-05", "2022-03-05"), ("2022-12-31", "2022-01-01")):
        found = spark.sql("SELECT * FROM standings(:start, :end)", args={"start": start, "end": end}).collect()
        expected = league.standings(team_matches(in_range(staged, start, end))).collect()
        assert sorted(found) == sorted(expected)
    same = sql_tables.compare_periods(spark, "2022-01-01", "2022-12-31", "2022-01-01", "2022-12-31").collect()
    assert len(same) == 20 and all(r["places_gained"] == 0 and r["points_per_game_change"] == 0 for r in same)


def test_objects_that_repeat_a_key_are_kept(spark, tmp_path):
    raw = spark.createDataFrame([('{"a":1,"a":2}',), ('[{"a":1}]',), ('{"a":',)], "payload string").selectExpr(
        "'CSV' AS source", "TIMESTAMP_NTZ'2024-01-01' AS ingested_at", "payload")
    stored = semistructured.write_semistructured(raw, str(tmp_path / "matches"), str(tmp_path / "quarantine"))
    assert sorted((r["valid"], r["payload_json"]) for r in stored.collect() if r["valid"]) == [(True, '{"a":2}')]
    assert stored.count() == 3
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
