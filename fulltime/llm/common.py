"""Helpers shared by the corpus operators: table access, written intermediates, words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.session import fresh_dir
from fulltime.sources.tables import table_path


def stored_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Store ``df`` as Parquet in the shared work folder and read it back.

    Later steps read the stored rows instead of repeating the work, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, label)
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spans_of_kind(spans: str, kind: int) -> Column:
    """How many of a list of spans are of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint")


def ascii_words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text: A-Z lower-cased, split at space, tab, line feed, vertical tab, form
    feed and carriage return (exactly what ``bytes`` methods do). A null text has no words."""
    return text.encode().lower().split() if text else []


def over_batches(fn: Callable[[pa.RecordBatch], pa.RecordBatch | None]):
    """A ``mapInArrow`` function that applies ``fn`` to every batch and skips empty results."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None and out.num_rows:
                yield out
    return run
