"""Payloads at the edges of JSON, whole CSV files, ratings and published tables. All data is made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
import re

import numpy as np
import pytest
from fulltime.operators import quality, ratings, staging
from fulltime.plans.semistructured import SEMISTRUCTURED_SCHEMA, write_semistructured
from fulltime.session import fresh_dir
from tests.builders import match, raw_from_records

LOADED = dt.datetime(2024, 1, 1)
RAW = "source STRING, ingested_at TIMESTAMP_NTZ, payload STRING"


def raw_texts(spark, *payloads):
    return spark.createDataFrame([("CSV", LOADED, p) for p in payloads], RAW)


def test_only_single_objects_are_valid_payloads(spark):
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},"b":2', "[1]", "", "x",
           '{"a":1}] }']
    good = [' {"a":1} ', "{}", '{"a":{"b":[1,"}"]}}', '{"n":123456789012345678901234567890123456789012345}']
    out = fresh_dir(spark, "semistructured")
    got = write_semistructured(raw_texts(spark, *bad, *good), f"{out}/ok", f"{out}/held").collect()
    kept = [json.loads(r["payload_json"]) for r in got if r["valid"]]
    assert len(got) == len(bad) + len(good)
    assert sorted(map(str, kept)) == sorted(str(json.loads(g)) for g in good)


@pytest.mark.parametrize(("payloads", "passes"), [(['{"a":1}', '{"b":[2]}'], 1), (['{"a":1}', '{"b":[2]}]'], 2)])
def test_payloads_are_parsed_again_only_for_a_quarantine(spark, payloads, passes):
    read = spark.sparkContext.accumulator(0)

    def row(payload):
        read.add(1)
        return "CSV", LOADED, payload

    out = fresh_dir(spark, "semistructured")
    raw = spark.createDataFrame(spark.sparkContext.parallelize(payloads, 2).map(row), RAW)
    got = write_semistructured(raw, f"{out}/ok", f"{out}/held")
    assert read.value == passes * len(payloads)
    assert got.where("NOT valid").count() == spark.read.parquet(f"{out}/held").count() == passes - 1


def test_key_profile_counts_a_repeated_key_once_and_no_broken_payload(spark):
    raw = raw_texts(spark, '{"a":1,"a":"x","b":null}', '{"a":1} junk', '{"a":""}')
    got = {r["payload_key"]: tuple(r)[1:] for r in quality.payload_key_profile(raw).collect()}
    assert got == {"a": (2, 0, 1, 0, 1), "b": (1, 1, 0, 0, 0)}


def test_numbers_in_text_fields_keep_their_literal(spark):
    record = '{"Date":"2022-09-01","HomeTeam":"Alba \\": 7","AwayTeam":1.10,"FTHG":2.0,"FTAG":1,"Season":20222023.0,"Div":-3}'
    row = staging.stage_matches(raw_texts(spark, record)).first()
    assert (row["home_team"], row["away_team"], row["season"], row["division"]) == ('Alba ": 7', "1.10", "20222023.0", "-3")
    assert (row["home_goals"], row["away_goals"]) == (2, 1)


def test_staging_from_stored_values_equals_staging_the_texts(spark):
    odd = ['{"Date":"2022-09-01","HomeTeam":"Alba","AwayTeam":1.10,"FTHG":2.0,"FTAG":"1","Season":20222023.0,"Div":-3}',
           '{"Date":"01/09/2022","HomeTeam":"","AwayTeam":"B \\"q\\"","FTHG":"x","FTAG":null,"Referee":true}',
           '{"Date":"2022-09-01","hometeam":"Alba","AwayTeam":"B"}', '{"Date":20220901,"HomeTeam":"A","AwayTeam":"B"}',
           '{"Date":"2022-09-01","HomeTeam":"A","AwayTeam":"B","FTHG":2.5,"FTAG":1e2,"HomeTeam":"C"}']
    raw = raw_texts(spark, *odd)
    out = fresh_dir(spark, "semistructured")
    write_semistructured(raw, f"{out}/ok", f"{out}/held")
    stored = spark.read.schema(SEMISTRUCTURED_SCHEMA).parquet(f"{out}/ok")
    staged = staging.stage_semistructured(stored)
    assert sorted(map(str, staged.collect())) == sorted(map(str, staging.stage_matches(raw).collect()))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "payload:struct<0:string," in plan and "payload:variant" not in plan


def test_ratings_solve_the_league_equations(spark):
    rng = np.random.default_rng(5)
    teams = [f"T{i}" for i in range(9)]
    records = [match(*rng.choice(teams, 2, replace=False).tolist(), int(rng.integers(4)), int(rng.integers(4)),
                     date=f"2022-09-{1 + i % 28:02d}") for i in range(60)]
    distinct = staging.distinct_matches(staging.stage_matches(raw_from_records(spark, records + records[:20])))
    rows = {r["team"]: r for r in ratings.team_ratings(distinct).collect()}
    system, right = np.diag([2.0 + rows[t]["matches"] for t in sorted(rows)]), []
    for m in distinct.collect():
        a, b = sorted(rows).index(m["home_team"]), sorted(rows).index(m["away_team"])
        system[a, b] -= 1
        system[b, a] -= 1
    right = [1 + (rows[t]["wins"] - rows[t]["losses"]) / 2 for t in sorted(rows)]
    assert np.allclose([rows[t]["rating"] for t in sorted(rows)], np.linalg.solve(system, right), atol=1e-11)
    assert abs(np.mean([r["rating"] for r in rows.values()]) - 0.5) < 1e-11
