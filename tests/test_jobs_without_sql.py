"""Jobs whose output no single SQL statement states: approximate counts within their bounds,
semi-structured round trips, the full refresh, the chart layout."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from fulltime import jobs
from fulltime.operators import staging
from fulltime.operators.team_rows import team_matches
from fulltime.sources.tables import read_table


@pytest.fixture(params=["small_dir", "odd_dir", "medium_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_teams_within_bounds(spark, tables_dir):
    exact = defaultdict(set)
    for r in jobs.stage_matches(spark, tables_dir).collect():
        exact[(r.division, r.season)].update([r.home_team, r.away_team])
    got = {(r.division, r.season): r.teams_approx for r in jobs.approx_distinct_teams(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for key, names in exact.items():
        n = len(names)
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n), (key, got[key], n)


def test_approx_goal_quantiles_within_rank_bounds(spark, tables_dir):
    goals = defaultdict(list)
    for r in jobs.stage_matches(spark, tables_dir).collect():
        if r.home_goals is not None and r.away_goals is not None:
            goals[r.division].append(r.home_goals + r.away_goals)
    got = {r.division: r for r in jobs.approx_goal_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(goals)
    for division, values in goals.items():
        values.sort()
        n = len(values)
        assert got[division].matches == n
        for q, value in ((0.5, got[division].p50), (0.9, got[division].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def _number(text):
    return Decimal(text).normalize()


def _as_decimal_object(text):
    """Parsed JSON with every number as a normalised decimal, so 2, 2.0 and 2.00 compare equal."""
    return json.loads(text, parse_float=_number, parse_int=_number)


def test_semistructured_round_trip(spark, tables_dir):
    got = jobs.raw_to_semistructured(spark, tables_dir).collect()
    raw = read_table(spark, tables_dir, "raw_matches").collect()
    assert len(got) == len(raw)
    want = Counter()
    for r in raw:
        try:
            obj = json.loads(r.payload)
            valid = isinstance(obj, dict)
        except ValueError:
            valid = False
        key = json.dumps(_as_decimal_object(r.payload), sort_keys=True, default=str) if valid else None
        want[(r.source, r.ingested_at, key, valid)] += 1
    have = Counter(
        (r.source, r.ingested_at,
         json.dumps(_as_decimal_object(r.payload_json), sort_keys=True, default=str) if r.valid else None, r.valid)
        for r in got)
    assert have == want
