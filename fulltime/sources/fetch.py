"""Fetching feed files from their addresses on the executors.

A Python data source with one input partition per address: each task downloads its file (30 s
timeout) and emits one row per text line, in the same shape as the stored ``feed_lines``, plus the
response status. A failed download yields a single row with its status and no line, so failures
are reported next to the data instead of stopping the whole load. The fetch function can be
replaced (for example by a test) through the ``fetcher`` option, naming ``module:function``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = "url STRING, http_status INT, fetched_at TIMESTAMP_NTZ, line_no INT, text STRING"
TIMEOUT_SECONDS = 30


# Status recorded when no HTTP response arrived at all (connection refused, timeout, bad host).
NO_RESPONSE = 0


def http_fetch(url: str) -> tuple[int, bytes]:
    """(status, body) of one GET; a missing ``file:`` path answers 404."""
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return getattr(response, "status", None) or 200, response.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read() or b""
    except urllib.error.URLError as err:
        return (404 if isinstance(err.reason, FileNotFoundError) else NO_RESPONSE), b""
    except (TimeoutError, OSError):
        return NO_RESPONSE, b""


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class _FeedFetchReader(DataSourceReader):
    def __init__(self, options):
        self.urls = json.loads(options.get("urls", "[]"))
        self.fetcher = options.get("fetcher", "")

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition):
        fetch = http_fetch
        if self.fetcher:
            module, _, name = self.fetcher.partition(":")
            fetch = getattr(importlib.import_module(module), name)
        status, body = fetch(partition.url)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if status != 200:
            yield (partition.url, status, now, None, None)
            return
        text = body.decode("utf-8")
        lines = text.split("\n")
        if lines and lines[-1] == "":
            lines.pop()
        for number, line in enumerate(lines, start=1):
            yield (partition.url, status, now, number, line.removesuffix("\r"))


class FeedFetchDataSource(DataSource):
    """``spark.read.format("feedfetch").option("urls", json_list).load()``"""

    @classmethod
    def name(cls):
        return "feedfetch"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return _FeedFetchReader(self.options)


def fetch_feeds(spark: SparkSession, urls: list[str], landing_dir: str, fetcher: str | None = None) -> DataFrame:
    """Download every address on the executors into ``landing_dir``; return the landed rows.

    Fetching is not repeatable (the files change, the time moves), so the result is written once
    and everything downstream reads the landed copy.
    """
    spark.dataSource.register(FeedFetchDataSource)
    reader = spark.read.format("feedfetch").option("urls", json.dumps(list(urls)))
    if fetcher:
        reader = reader.option("fetcher", fetcher)
    reader.load().write.mode("errorifexists").parquet(landing_dir)
    return spark.read.schema(FETCH_SCHEMA).parquet(landing_dir)


def as_feed_tables(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetched rows into (feed_sources, feed_lines) with a file id per (url, fetch time)."""
    file_id = F.xxhash64("url", "fetched_at")
    tagged = fetched.withColumn("file_id", file_id)
    sources = tagged.select("file_id", "url", "http_status", "fetched_at").distinct()
    lines = tagged.where(F.col("line_no").isNotNull()).select("file_id", "line_no", "text")
    return sources, lines


def read_feed_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """CSV feed files already on storage -> (feed_sources, feed_lines).

    Each file is read whole by one task (its header must reach its records), then split into
    numbered lines; parsing then follows each file's own header, whatever its column order.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("url"), F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"))
    body = F.regexp_replace("body", r"\r?\n$", "")
    lines = files.select("url", "fetched_at", F.posexplode(F.split(body, r"\r?\n")).alias("_pos", "text"))
    file_id = F.xxhash64("url", "fetched_at")
    feed_lines = lines.select(file_id.alias("file_id"), (F.col("_pos") + 1).cast("int").alias("line_no"), "text")
    feed_sources = files.select(file_id.alias("file_id"), "url", F.lit(200).alias("http_status"), "fetched_at")
    return feed_sources, feed_lines
