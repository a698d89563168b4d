"""The command-line runner and the catalog layout."""

from __future__ import annotations

import os
import tempfile

import pytest

from fulltime.__main__ import job_names, main, typed
from fulltime.plans.catalog import create_raw_tables, init_layers


def test_cli_lists_and_runs_a_job(spark, small_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "standings" in listed and "stage_matches" in listed and listed == job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="fulltime-cli-"), "standings")
    assert main(["standings", small_dir, out, "--param", "start=2022-08-05", "--param", "end=2023-05-27"]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns[:2] == ["position", "team"] and stored.count() > 0
    with pytest.raises(Exception):
        main(["standings", small_dir, out])


def test_layers_and_raw_tables(spark):
    location = tempfile.mkdtemp(prefix="fulltime-catalog-")
    listed = [r.database for r in init_layers(spark, "fttest", location).collect()]
    assert listed == ["fttest_raw", "fttest_stg", "fttest_mart"]
    tables = sorted(r.tableName for r in create_raw_tables(spark, "fttest").collect())
    assert tables == ["csv_matches", "noaa_daily"]
    schema = spark.table("fttest_raw.csv_matches").schema.simpleString()
    assert schema == "struct<source:string,ingested_at:timestamp_ntz,payload:variant>"
    assert sorted(r.tableName for r in create_raw_tables(spark, "fttest").collect()) == tables


def test_command_line_values_take_the_type_of_the_default():
    assert typed("false", True) is False and typed("2", 1) == 2 and typed("2", None) == "2"
