"""Edge cases of staging, tables, series, report and CSV export. Names are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from fulltime.operators import league, report, staging
from fulltime.operators.team_rows import team_matches
from tests.builders import match, raw_from_records


def _table(spark, records, **kw):
    return league.standings(team_matches(staging.stage_matches(raw_from_records(spark, records, **kw))))


def _order(table):
    return [r.team for r in table.orderBy("position").collect()]


def test_tie_break_chain(spark):
    records = [match("A", "W", 2, 0), match("B", "X", 3, 2), match("C", "Y", 1, 0), match("D", "Z", 1, 0)]
    assert _order(_table(spark, records)) == ["A", "B", "C", "D", "X", "Y", "Z", "W"]


def test_null_totals_rank_first_among_equal_points(spark):
    records = [match("A", "B", 1, 0), match("C", "D", "", "")]
    assert _order(_table(spark, records)) == ["A", "C", "D", "B"]


def test_rerank_rejects_unknown_metric(spark):
    table = _table(spark, [match("A", "B", 1, 0)])
    with pytest.raises(ValueError):
        league.rerank(table, "shots")


def test_rerank_by_team_descending_and_position_ignores_direction(spark):
    table = _table(spark, [match("A", "B", 1, 0), match("C", "D", 2, 2)])
    assert _order(league.rerank(table, "team", descending=True)) == ["D", "C", "B", "A"]
    assert _order(league.rerank(table, "position", descending=True)) == _order(table)


def test_zones_of_an_eighteen_team_table(spark):
    records = [match(f"T{i:02d}", f"T{i + 1:02d}", 18 - i, 0, date=f"2022-09-{i + 1:02d}") for i in range(0, 18, 2)]
    table = league.zones(_table(spark, records), relegation_from=16)
    zones = {r.position: r.zone for r in table.collect()}
    assert zones[1] == "champion"
    assert [p for p, z in zones.items() if z == "relegation"] == [16, 17, 18]
    assert all(zones[p] is None for p in range(2, 16))


def test_blank_team_is_kept_and_absent_team_dropped(spark):
    blank = match("", "B", 1, 0)
    absent = match("A", "B", 1, 0)
    del absent["HomeTeam"]
    staged = staging.stage_matches(raw_from_records(spark, [blank, absent])).collect()
    assert [(r.home_team, r.away_team) for r in staged] == [("", "B")]
    rejected = staging.rejected_matches(raw_from_records(spark, [blank, absent])).collect()
    assert [r.reason for r in rejected] == ["no_home_team"]


@pytest.mark.parametrize("text, goals", [(2, 2), (2.0, 2), (2.5, 3), ("2.5", 3), ("", None), ("x", None),
                                         ("-", None), (None, None)])
def test_scores(spark, text, goals):
    staged = staging.stage_matches(raw_from_records(spark, [match("A", "B", text, 0)])).collect()
    assert staged[0].home_goals == goals


def test_slash_dates_month_first_and_day_first(spark):
    raw = raw_from_records(spark, [match("A", "B", 1, 0, date="05/08/2022"), match("A", "B", 1, 0, date="13/08/2022")])
    default = sorted(r.match_date for r in staging.stage_matches(raw).collect())
    day_first = sorted(r.match_date for r in staging.stage_matches(raw, day_first=True).collect())
    assert default == [dt.date(2022, 5, 8)]
    assert day_first == [dt.date(2022, 8, 5), dt.date(2022, 8, 13)]


@pytest.mark.parametrize("text, expected", [
    ("2019-08-17", dt.date(2019, 8, 17)), ("2019-8-7", dt.date(2019, 8, 7)), ("17-Aug-2019", dt.date(2019, 8, 17)),
    ("08/17/2019", dt.date(2019, 8, 17)), ("17/08/19", None), ("2019-08-17 00:00:00", None), ("2022", None),
    ("2019-02-30", None), ("", None),
])
def test_date_shapes(spark, text, expected):
    staged = staging.stage_matches(raw_from_records(spark, [match("A", "B", 1, 0, date=text)])).collect()
    assert [r.match_date for r in staged] == ([expected] if expected else [])


def test_rounding_of_ratios(spark):
    from fulltime.functions.columns import half_up_ratio, ppg_text

    df = spark.createDataFrame([(201, 400, 17 / 8), (5, 3, 2 / 3)], "p BIGINT, n BIGINT, x DOUBLE")
    got = df.select(half_up_ratio("p", "n", 3).alias("r"), ppg_text("x").alias("t")).collect()
    assert [(r.r, r.t) for r in got] == [(0.503, "2.12"), (1.667, "0.67")]


def test_escaping_and_missing_crest(spark):
    table = _table(spark, [match("A&B <x>", "Q'\"", 1, 0)])
    logos = spark.createDataFrame([("Q'\"", "https://crests.invalid/q.png?size=64&fmt=png")], "team STRING, logo_url STRING")
    rows = {r.position: r for r in report.standings_report(table, logos).collect()}
    assert rows[1].team_html == "A&amp;B &lt;x&gt;" and rows[1].logo_html is None
    assert rows[2].team_html == "Q&#x27;&quot;"
    assert rows[2].logo_html == "https://crests.invalid/q.png?size=64&amp;fmt=png"
    assert rows[1].ppg_text == "3.00" and rows[2].ppg_text == "0.00"


def test_half_up_ratio_is_exact_for_large_counts(spark):
    from fulltime.functions.columns import half_up_ratio

    rows = [(3 * 10**9 - 1, 2 * 10**9), (1, 3), (2, 3), (5, 8), (10**12 + 500, 10**12), (0, 7)]
    got = [r[0] for r in spark.createDataFrame(rows, "p BIGINT, n BIGINT").select(half_up_ratio("p", "n")).collect()]
    from decimal import ROUND_HALF_UP, Decimal

    want = [float((Decimal(p) / Decimal(n)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)) for p, n in rows]
    assert got == want
