"""Loads are staged whole or held back, by the share of records they lose."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from fulltime.operators import staging
from fulltime.plans.staging_gate import stage_accepted_loads
from fulltime.plans.tables import read_staged_matches
from fulltime.session import fresh_dir
from fulltime.sources.tables import read_table
from tests.builders import match, raw_from_records


def load(spark, good: int, bad: int, day: int):
    # Made-up records; those without a date are dropped by staging.
    records = [match(f"H{i}", f"A{i}", 1, 0) for i in range(good)] + [match("H", "A", 1, 0, date="soon")] * bad
    return raw_from_records(spark, records, dt.datetime(2024, 1, day))


def test_loads_at_the_limit_pass_and_a_run_without_any_keeps_the_table(spark):
    root = fresh_dir(spark, "gate")
    raw = load(spark, 19, 1, 1).union(load(spark, 18, 1, 2)).union(load(spark, 3, 0, 3))
    report = {r["ingested_at"].day: r for r in stage_accepted_loads(raw, root).collect()}
    assert {day: (r["row_count"], r["staged_rows"], r["no_date"], r["accepted"]) for day, r in report.items()} == {
        1: (20, 19, 1, True), 2: (19, 18, 1, False), 3: (3, 3, 0, True)}
    staged = Counter(r["ingested_at"].day for r in read_staged_matches(spark, root).collect())
    assert staged == {1: 19, 3: 3}
    assert not any(r["accepted"] for r in stage_accepted_loads(load(spark, 1, 1, 4), root).collect())
    assert stage_accepted_loads(raw.limit(0), root).count() == 0
    assert read_staged_matches(spark, root).count() == 22


@pytest.mark.parametrize("percent", [0, 0.5, 100])
def test_stored_loads_agree_with_staging_and_its_rejects(spark, small_dir, percent):
    raw, root = read_table(spark, small_dir, "raw_matches"), fresh_dir(spark, "gate")
    report = stage_accepted_loads(raw, root, percent).collect()
    rejected = Counter((r["source"], r["ingested_at"], r["reason"]) for r in staging.rejected_matches(raw).collect())
    rows = Counter((r["source"], r["ingested_at"]) for r in raw.select("source", "ingested_at").collect())
    assert len(report) == len(rows)
    accepted = set()
    for r in report:
        key = (r["source"], r["ingested_at"])
        lost = [rejected[(*key, reason)] for reason in ("no_date", "no_home_team", "no_away_team")]
        assert [r["no_date"], r["no_home_team"], r["no_away_team"]] == lost
        assert r["row_count"] == rows[key] == r["staged_rows"] + sum(lost)
        assert r["accepted"] == (sum(lost) * 100 <= percent * rows[key])
        accepted |= {key} if r["accepted"] else set()
    want = Counter(r for r in map(tuple, staging.stage_matches(raw).collect()) if r[-2:] in accepted)
    assert Counter(map(tuple, read_staged_matches(spark, root).collect())) == want
