"""Forecasts against every possible end of small seasons, counted out one by one."""

from __future__ import annotations

import itertools

import pytest

from fulltime import jobs
from fulltime.operators.forecast import season_forecast

SCHEMA = ("fixture_id BIGINT, division STRING, season STRING, home_team STRING, away_team STRING, home_goals BIGINT, "
          "away_goals BIGINT, status STRING")


def all_ends(rows, division, season, relegation_from):
    """{team: (expected points, chance of the title, chance of relegation)}"""
    played = [r for r in rows if r[7] in ("as_planned", "other_date")]
    league = [r for r in rows if r[0] is not None and r[1:3] == (division, season)]
    choices = []
    for r in (r for r in league if r[7] == "no_result"):
        own = ([p for p in played if p[1] == division and p[3] == r[3]] + [p for p in played if p[1] == division and p[4] == r[4]]
               or [p for p in played if p[1] == division] or played or [(0,) * 7])
        choices.append([(r[3], r[4], h[5], a[6]) for h in own for a in own])
    done = [(r[3], r[4], r[5], r[6]) for r in league if r[7] != "no_result"]
    teams = {t for r in league for t in r[3:5]}
    sums, ends = {t: [0, 0, 0] for t in teams}, 0
    for end in itertools.product(*choices):
        total = {t: [0, 0, 0] for t in teams}
        for home, away, h, a in [*done, *end]:
            for team, got, gave in ((home, h, a), (away, a, h)):
                for i, value in enumerate((3 * (got > gave) + (got == gave), got - gave, got)):
                    total[team][i] += value
        ends += 1
        for i, team in enumerate(sorted(teams, key=lambda t: (*[-v for v in total[t]], t)), 1):
            for j, value in enumerate((total[team][0], i == 1, i >= relegation_from)):
                sums[team][j] += value
    return {t: tuple(v / ends for v in s) for t, s in sums.items()}


def test_chances_are_those_of_all_possible_ends(spark):
    rows = [  # made-up fixtures: L/1 half played, L/2 not begun by new teams, M without any result, N complete
        (1, "L", "1", "A", "B", 2, 1, "as_planned"), (2, "L", "1", "B", "C", 0, 0, "other_date"),
        (3, "L", "1", "C", "A", 3, 1, "as_planned"), (4, "L", "1", "A", "C", None, None, "no_result"),
        (5, "L", "1", "B", "A", None, None, "no_result"), (6, "L", "2", "X", "Y", None, None, "no_result"),
        (7, "M", "1", "P", "Q", None, None, "no_result"), (8, "N", "1", "R", "S", 1, 1, "as_planned"),
        (None, "L", "1", "A", "Z", 9, 0, "not_listed")]
    got = {}
    for r in season_forecast(spark.createDataFrame(rows, SCHEMA), relegation_from=2).collect():
        got.setdefault((r["division"], r["season"]), {})[r["team"]] = (
            r["expected_points"], r["champion_chance"], r["relegation_chance"])
    assert set(got) == {("L", "1"), ("L", "2"), ("M", "1"), ("N", "1")}
    for league, teams in got.items():
        want = all_ends(rows, *league, 2)
        assert set(teams) == set(want)
        for team, (points, title, down) in teams.items():
            assert points == pytest.approx(want[team][0])
            assert (title, down) == pytest.approx(want[team][1:], abs=0.03)
    assert got["N", "1"] == {"R": (1, 1, 0), "S": (1, 0, 1)}


def test_without_any_result_every_match_ends_without_goals(spark):
    rows = spark.createDataFrame([(1, "L", "1", "B", "A", None, None, "no_result")], SCHEMA)
    assert {tuple(r)[2:] for r in season_forecast(rows, 2).collect()} == {("A", 0, 0, 1, 1.0, 1.0, 0.0), ("B", 0, 0, 1, 1.0, 0.0, 1.0)}


def test_chances_of_stored_leagues_add_up(spark, small_dir):
    rows = jobs.season_forecast(spark, small_dir).toPandas()
    leagues = rows.groupby(["division", "season"])
    assert leagues["champion_chance"].sum().tolist() == pytest.approx([1.0] * len(leagues))
    assert leagues["relegation_chance"].sum().tolist() == pytest.approx([max(0, len(r) - 15) for _, r in leagues])
    assert (rows["expected_points"] >= rows["points"]).all() and (rows["expected_points"] <= rows["points"] + 3 * rows["open"]).all()
