"""Incremental staging: stage only the raw loads that no earlier run staged."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.operators.staging import STAGED_SCHEMA, stage_matches
from fulltime.plans import folders
from fulltime.plans.ingest import RAW_SCHEMA, RawTable

LOAD = ["source", "ingested_at"]
STAGED_RAW_SCHEMA = "source STRING, ingested_at TIMESTAMP_NTZ, digest STRING, n BIGINT"


class StagedTable:
    """Append-only staged matches: committed batch folders, each with its rows and the raw rows it
    covers (by digest, with their number)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def batch_paths(self) -> list[str]:
        return folders.committed_batches(self.spark, self.root)

    def read(self) -> DataFrame:
        return folders.read_parquet_or_empty(self.spark, [f"{b}/rows" for b in self.batch_paths()], STAGED_SCHEMA)

    def staged_raw(self) -> DataFrame:
        paths = [f"{b}/raw" for b in self.batch_paths() if folders.exists(self.spark, f"{b}/raw")]
        return folders.read_parquet_or_empty(self.spark, paths, STAGED_RAW_SCHEMA)


def stage_new_loads(raw: DataFrame, table: StagedTable, day_first: bool = False) -> DataFrame:
    """Stage the rows of ``raw`` not staged before and append them as one committed batch.

    A load is one (source, ingested_at) and may arrive in several parts. Loads with as many raw rows as
    were staged are left alone, which takes no look at their payloads. In the others each distinct
    record is staged as often as it occurs more than before. The rows and the record of what they cover
    are committed together, so a run that stops before its commit is simply redone by the next run.
    Returns the rows appended by this run.
    """
    staged = table.staged_raw()
    before = staged.groupBy(*LOAD).agg(F.sum("n").alias("before"))
    grown = (raw.groupBy(*LOAD).count().join(before, LOAD, "left")
             .where(F.col("count") > F.coalesce("before", F.lit(0))).select(*LOAD))
    records = (raw.join(grown, LOAD, "left_semi").groupBy(*LOAD, "payload").count()
               .withColumn("digest", F.sha2("payload", 256)))
    earlier = staged.groupBy(*LOAD, "digest").agg(F.sum("n").alias("before"))
    new = (records.join(earlier, [*LOAD, "digest"], "left")
           .withColumn("n", F.col("count") - F.coalesce("before", F.lit(0))).where("n > 0")
           .select(*LOAD, "payload", "digest", "n").persist(StorageLevel.MEMORY_AND_DISK))
    batch = f"{table.root}/{folders.new_batch_name()}"
    try:
        rows = new.select(*LOAD, "payload", F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))).drop("col")
        stage_matches(rows, day_first).write.mode("errorifexists").parquet(f"{batch}/rows")
        new.select(*LOAD, "digest", "n").write.mode("errorifexists").parquet(f"{batch}/raw")
    finally:
        new.unpersist()
    folders.mark_committed(table.spark, batch)
    return table.spark.read.schema(STAGED_SCHEMA).parquet(f"{batch}/rows")


BATCH_LEDGER_SCHEMA = "raw_batch STRING"


def stage_new_raw_batches(raw: RawTable, table: StagedTable, day_first: bool = False) -> DataFrame:
    """Stage the committed raw batch folders no earlier run staged; append them as one batch.

    Keyed on the raw table's own append unit rather than on loads, so a load that arrives in
    several parts (its later rows in later batches) is staged part by part, each row once.
    Returns the rows appended by this run.
    """
    spark = table.spark
    done_paths = [f"{b}/raw_batches" for b in table.batch_paths() if folders.exists(spark, f"{b}/raw_batches")]
    done = {r["raw_batch"] for r in
            folders.read_parquet_or_empty(spark, done_paths, BATCH_LEDGER_SCHEMA).collect()}
    todo = [b for b in raw.batch_paths() if b.rsplit("/", 1)[1] not in done]
    new_raw = folders.read_parquet_or_empty(spark, [f"{b}/rows" for b in todo], RAW_SCHEMA)
    batch = f"{table.root}/{folders.new_batch_name()}"
    stage_matches(new_raw, day_first).write.mode("errorifexists").parquet(f"{batch}/rows")
    spark.createDataFrame([(b.rsplit("/", 1)[1],) for b in todo], BATCH_LEDGER_SCHEMA) \
        .write.mode("errorifexists").parquet(f"{batch}/raw_batches")
    folders.mark_committed(spark, batch)
    return spark.read.schema(STAGED_SCHEMA).parquet(f"{batch}/rows")
