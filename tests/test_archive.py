"""The match archive, fixture reconciliation and match versions against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from fulltime import jobs
from fulltime.operators.archive import archive_records, match_archive
from fulltime.operators.schedule import reconcile_fixtures
from fulltime.operators.versions import match_versions, matches_as_of
from fulltime.plans.merge import newest_per_match
from fulltime.sources.tables import read_table
from tests.builders import match, raw_from_records

RESULT_SCHEMA = ("match_date DATE, home_team STRING, away_team STRING, home_goals BIGINT, away_goals BIGINT, "
                 "division STRING, season STRING")
FIXTURE_SCHEMA = "fixture_id BIGINT, division STRING, season STRING, match_date DATE, home_team STRING, away_team STRING"


def day_of(text, order):
    for shape, form in ((r"\d{4}-\d\d?-\d\d?( \d\d:\d\d:\d\d)?", "%Y-%m-%d"), (r"\d\d?/\d\d?/(\d\d|\d{4})", order),
                        (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y")):
        if re.fullmatch(shape, text or ""):
            text = re.sub(r"/(\d\d)$", r"/20\1", text.split(" ")[0])
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                return None
    return None


def whole(text):
    try:
        return int(Decimal(text).quantize(Decimal(1), ROUND_HALF_UP))
    except (InvalidOperation, TypeError):
        return None


def low(value):
    return (value is not None, value if value is not None else 0) if not isinstance(value, str) else (True, value.encode())


def looped_archive(records):
    """``records``: (file, time, payload text)."""
    parsed, dates = [], defaultdict(list)
    for file, time, payload in records:
        fields = {k: None if v is None else str(v).strip() or None for k, v in json.loads(payload, parse_float=str).items()}
        parsed.append((file, time, fields))
        if re.fullmatch(r"\d\d?/\d\d?/(\d\d|\d{4})", fields.get("Date") or ""):
            dates[file].append(tuple(day_of(fields["Date"], f) is not None for f in ("%d/%m/%Y", "%m/%d/%Y")))
    found = defaultdict(list)
    for file, time, f in parsed:
        month_first = (False, True) in dates[file] and (True, False) not in dates[file]
        day = day_of(f.get("Date"), "%m/%d/%Y" if month_first else "%d/%m/%Y")
        home = f.get("HomeTeam") or f.get("hometeam") or f.get("Home")
        away = f.get("AwayTeam") or f.get("awayteam") or f.get("Away")
        if day and home and away:
            goals = (whole(f.get("FTHG")), whole(f.get("FTAG")))
            found[day, home, away, f.get("Div")].append((None not in goals, time, *goals, f.get("Referee"), f.get("Season")))
    out = Counter()
    for (day, home, away, division), rows in found.items():
        best = max(rows, key=lambda r: (r[0], r[1], *map(low, r[2:])))
        out[day, home, away, best[2], best[3], division, best[5], best[4], len(rows)] += 1
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_loads_and_fetches_give_the_archive_of_a_plain_loop(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    fetched = {r["file_id"]: r["fetched_at"] for r in read_table(spark, tables_dir, "feed_sources").collect()}
    records = [((r["source"], r["ingested_at"]), r["ingested_at"], r["payload"])
               for r in read_table(spark, tables_dir, "raw_matches").collect()]
    records += [(r["file_id"], fetched[r["file_id"]], r["payload"]) for r in jobs.pack_payload(spark, tables_dir).collect()]
    assert Counter(map(tuple, jobs.match_archive(spark, tables_dir).collect())) == looped_archive(records)


def test_each_file_decides_its_date_order_and_scored_records_win(spark):
    # Made-up records. The first load can only be read month-first, the second leaves it open.
    first = raw_from_records(spark, [match("A", "B", 1, 0, "03/04/22"), match("A", "C", 1, 0, "4/13/2022")],
                             dt.datetime(2024, 1, 1))
    second = raw_from_records(spark, [match(" A ", "B", "", "", "4/3/2022"), match("A", "B", "x", 1, "2022-03-04 15:00:00"),
                                      match("A", " ", 1, 1, "4/3/2022"), {"Date": "2022-3-5", "Home": 1899.0, "awayteam": "B"}],
                              dt.datetime(2024, 1, 2))
    none = spark.createDataFrame([], "file_id BIGINT, record_no INT, payload STRING")
    sources = spark.createDataFrame([], jobs.FEED_SOURCES_SCHEMA)
    rows = match_archive(archive_records(first.union(second), none, sources)).collect()
    assert {(str(r["match_date"]), r["home_team"], r["away_team"], r["home_goals"], r["records"]) for r in rows} == {
        ("2022-03-04", "A", "B", 1, 3), ("2022-04-13", "A", "C", 1, 1), ("2022-03-05", "1899.0", "B", None, 1)}


def looped_reconciliation(fixtures, results):
    taken, out = {}, []
    for f in sorted(fixtures, key=lambda f: f["fixture_id"]):
        for i, r in enumerate(results):
            if i not in taken.values() and all(f[c] == r[c] for c in ("division", "home_team", "away_team", "match_date")):
                taken[f["fixture_id"]] = i
                out.append((f, r, "as_planned"))
    spare = sorted((i for i in range(len(results)) if i not in taken.values()), key=lambda i: results[i]["match_date"])
    for f in sorted(fixtures, key=lambda f: (f["match_date"] is None, f["match_date"] or dt.date.min, f["fixture_id"])):
        if f["fixture_id"] not in taken:
            i = next((i for i in spare if all(f[c] == results[i][c] for c in ("division", "season", "home_team", "away_team"))), None)
            if i is not None:
                spare.remove(i)
            out.append((f, None if i is None else results[i], "no_result" if i is None else "other_date"))
    leagues = {(f["division"], f["season"]) for f in fixtures}
    out += [(None, results[i], "not_listed") for i in spare if (results[i]["division"], results[i]["season"]) in leagues]
    return Counter((f and f["fixture_id"], *[(f or r)[c] for c in ("division", "season", "home_team", "away_team")],
                    f and f["match_date"], *[r and r[c] for c in ("match_date", "home_goals", "away_goals")], status)
                   for f, r, status in out)


def test_fixtures_take_results_of_their_day_first_and_moved_ones_in_order(spark):
    d = lambda day: dt.date(2024, 8, day)
    fixtures = spark.createDataFrame([  # made-up lists: two rows for one match, an open date, a season spelt differently
        (1, "L", "S", d(1), "A", "B"), (2, "L", "S", d(1), "A", "B"), (3, "L", "S", None, "A", "B"), (4, "L", "S", d(9), "A", "B"),
        (5, "L", "S", d(2), "C", "D"), (6, "L", "T", d(3), "C", "D"), (7, "L", "S", d(4), "D", "C")], FIXTURE_SCHEMA)
    results = spark.createDataFrame([
        (d(1), "A", "B", 1, 0, "L", "S"), (d(5), "A", "B", 2, 0, "L", "S"), (d(6), "A", "B", 3, 0, "L", "S"),
        (d(3), "C", "D", 1, 1, "L", "S"), (d(4), "D", "C", None, 1, "L", "S"), (d(7), "B", "A", 0, 0, "L", "S"),
        (d(7), "B", "A", 0, 0, "L", None), (d(7), "B", "A", 0, 0, "M", "S")], RESULT_SCHEMA)
    got = Counter(map(tuple, reconcile_fixtures(fixtures, results).collect()))
    assert got == looped_reconciliation(fixtures.collect(), [r for r in results.collect() if r["home_goals"] is not None])
    assert Counter(row[-1] for row in got) == {"as_planned": 2, "other_date": 2, "no_result": 3, "not_listed": 1}


def test_stored_fixtures_reconcile_like_a_plain_loop(spark, small_dir):
    archive = [r for r in jobs.match_archive(spark, small_dir).collect() if None not in (r["home_goals"], r["away_goals"])]
    fixtures = read_table(spark, small_dir, "fixtures").collect()
    got = Counter(map(tuple, jobs.reconcile_fixtures(spark, small_dir).collect()))
    assert got == looped_reconciliation(fixtures, archive)


def test_versions_rebuild_the_store_as_it_stood_at_each_load(spark, small_dir):
    staged = jobs._staged(spark, small_dir).cache()
    versions = match_versions(staged).cache()
    times = sorted(r[0] for r in staged.select("ingested_at").distinct().collect())
    columns = ["division", "match_date", "home_team", "away_team", "season", "home_goals", "away_goals", "referee"]
    for time in (times[0], times[len(times) // 2], times[-1]):
        store = newest_per_match(staged.where(staged["ingested_at"] <= time)).select(*columns)
        assert Counter(map(tuple, matches_as_of(versions, time).select(*columns).collect())) == Counter(map(tuple, store.collect()))
    versions.unpersist()
    staged.unpersist()  # later plans over the same table would read it


def test_equal_loads_in_a_row_are_one_version(spark):
    loads = [raw_from_records(spark, [match("A", "B", goals, 0)], dt.datetime(2024, 1, day))
             for day, goals in ((4, 1), (1, 1), (2, 1), (3, ""))]
    raw = loads[0].union(loads[1]).union(loads[2]).union(loads[3])
    rows = match_versions(jobs.staging.stage_matches(raw)).orderBy("version").collect()
    assert [(r["version"], r["home_goals"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in rows] == [
        (1, 1, 1, 3), (2, None, 3, 4), (3, 1, 4, None)]
