"""Feed parsing against Python's csv module, and the ingestion steps built on it."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest

from fulltime import jobs
from fulltime.functions.columns import MISSING_TOKENS
from tests.compare import spark_rows


def _brute_records(tables_dir):
    sources = pd.read_parquet(os.path.join(tables_dir, "feed_sources.parquet"))
    lines = pd.read_parquet(os.path.join(tables_dir, "feed_lines.parquet")).drop_duplicates()
    ok = set(sources.loc[sources.http_status == 200, "file_id"])
    for file_id, body in lines[lines.file_id.isin(ok)].groupby("file_id"):
        body = body.sort_values("line_no")
        texts = dict(zip(body.line_no, body.text))
        if 1 not in texts:
            continue
        header = next(csv.reader([texts[1].removeprefix("\ufeff")])) if texts[1] else [""]
        for line_no, text in texts.items():
            if line_no == 1:
                continue
            values = next(csv.reader([text])) if text else [""]
            yield file_id, line_no - 1, header, values


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_parse_matches_python_csv(spark, tables_dir):
    want = Counter()
    for file_id, record_no, header, values in _brute_records(tables_dir):
        for i, name in enumerate(header):
            want[(file_id, record_no, i + 1, name, values[i] if i < len(values) else None)] += 1
    got = Counter(spark_rows(jobs.parse_feed_csv(spark, tables_dir)))
    assert got == want


def test_blanking(spark, tables_dir):
    blanked = {(r.file_id, r.record_no, r.field_no): r.value for r in jobs.blank_missing_cells(spark, tables_dir).collect()}
    for file_id, record_no, header, values in _brute_records(tables_dir):
        for i in range(len(header)):
            v = values[i] if i < len(values) else None
            expect = "" if v is None or v in MISSING_TOKENS else v
            assert blanked[(file_id, record_no, i + 1)] == expect


def test_pack_payload_is_the_blanked_record(spark, tables_dir):
    packed = {(r.file_id, r.record_no): json.loads(r.payload) for r in jobs.pack_payload(spark, tables_dir).collect()}
    count = 0
    for file_id, record_no, header, values in _brute_records(tables_dir):
        expect = {}
        for i, name in enumerate(header):
            v = values[i] if i < len(values) else None
            expect[name] = "" if v is None or v in MISSING_TOKENS else v
        assert packed[(file_id, record_no)] == expect
        count += 1
    assert count == len(packed)


def test_header_check(spark, tables_dir):
    got = {r.file_id: (r.n_fields, r.header_ok) for r in jobs.feed_header_check(spark, tables_dir).collect()}
    headers = {}
    for file_id, _, header, _ in _brute_records(tables_dir):
        headers[file_id] = (len(header), all(f in header for f in ("Date", "HomeTeam", "AwayTeam")))
    for file_id, value in headers.items():
        assert got[file_id] == value


def failing_fetch(url):
    """A made-up server that answers 404 to everything."""
    return 404, b"<html>not found</html>"
