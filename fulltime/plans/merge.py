"""Keeping marts current by merging new loads instead of rebuilding them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import half_up_ratio
from fulltime.operators.staging import STAGED_COLUMNS, STAGED_SCHEMA
from fulltime.operators.team_rows import team_matches
from fulltime.plans.tables import VersionedTable

KPI_SCHEMA = ("team STRING, matches BIGINT, points BIGINT, goals_for BIGINT, goals_against BIGINT, "
              "points_per_match DOUBLE")
MATCH_KEY = ("division", "match_date", "home_team", "away_team")
MERGED_LOADS_SCHEMA = "source STRING, ingested_at TIMESTAMP_NTZ, n BIGINT"
SUMS_SCHEMA = ("team STRING, matches BIGINT, points BIGINT, goals_for BIGINT, goals_against BIGINT, "
               "scored_rows BIGINT, conceded_rows BIGINT")
ADDED_SCHEMA = "source STRING, ingested_at TIMESTAMP_NTZ, " + SUMS_SCHEMA


def grown_loads(staged: DataFrame, table: VersionedTable) -> DataFrame:
    """(source, ingested_at, n) of the loads with more staged rows than merged before; n: how many more."""
    before = table.read_all("loads", MERGED_LOADS_SCHEMA).groupBy("source", "ingested_at").agg(F.sum("n").alias("before"))
    return (staged.groupBy("source", "ingested_at").count().join(before, ["source", "ingested_at"], "left")
            .withColumn("n", F.col("count") - F.coalesce("before", F.lit(0))).where("n > 0")
            .select("source", "ingested_at", "n"))


def merge_team_kpis(staged: DataFrame, table: VersionedTable) -> DataFrame:
    """Bring the kpis table up to date with new loads and later parts of known ones; return the new table.

    Each version records what it added per load and team. The totals of a load that has grown are computed
    anew, and what earlier versions added for it is taken off, so no row counts twice. Totals are sums, so
    the order of merging does not change the result.
    """
    sums = ["matches", "points", "goals_for", "goals_against", "scored_rows", "conceded_rows"]
    grown = grown_loads(staged, table).persist(StorageLevel.MEMORY_AND_DISK)
    load = ["source", "ingested_at"]
    totals = team_matches(staged.join(grown, load, "left_semi"), tuple(load)).groupBy(*load, "team").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("points").cast("bigint").alias("points"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).alias("goals_against"),
        F.count("goals_for").alias("scored_rows"), F.count("goals_against").alias("conceded_rows"))
    added = table.read_all("added", ADDED_SCHEMA)
    taken_off = added.join(grown, load, "left_semi").select(*load, "team", *[(-F.col(c)).alias(c) for c in sums])
    delta = (totals.unionByName(taken_off).groupBy(*load, "team").agg(*[F.sum(c).alias(c) for c in sums])
             .persist(StorageLevel.MEMORY_AND_DISK))
    now = table.read_part("sums", SUMS_SCHEMA).unionByName(delta.select("team", *sums)).groupBy("team").agg(
        *[F.sum(c).alias(c) for c in sums])
    kpis = now.select(
        "team", "matches", "points", F.when(F.col("scored_rows") > 0, F.col("goals_for")).alias("goals_for"),
        F.when(F.col("conceded_rows") > 0, F.col("goals_against")).alias("goals_against"),
    ).withColumn("points_per_match", half_up_ratio("points", "matches", 3))
    try:
        path = table.commit({"kpis": kpis, "sums": now, "added": delta, "loads": grown})
    finally:
        delta.unpersist()
        grown.unpersist()
    return table.spark.read.schema(KPI_SCHEMA).parquet(f"{path}/kpis")


def newest_per_match(rows: DataFrame) -> DataFrame:
    """One row per match key (NULL equal to NULL): the row of the latest load, ties broken by the
    highest home_goals, then away_goals, then referee (NULL lowest).

    A grouping ``max`` over a struct whose fields follow that priority, so it aggregates partially
    on the map side and a key with many copies is combined before the shuffle.
    """
    pick = F.max(F.struct("ingested_at", "home_goals", "away_goals", "referee", "season", "source")).alias("w")
    return rows.groupBy(*MATCH_KEY).agg(pick).select(
        "match_date", "home_team", "away_team", F.col("w.home_goals"), F.col("w.away_goals"),
        "division", F.col("w.season"), F.col("w.referee"), F.col("w.source"), F.col("w.ingested_at"),
    )


def merge_match_store(staged: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert the staged rows of new and grown loads into the match store; return the store.

    A load that has grown is offered again as a whole: rows merged before cannot beat themselves in
    :func:`newest_per_match`.
    """
    grown = grown_loads(staged, table).persist(StorageLevel.MEMORY_AND_DISK)
    new_rows = staged.join(grown, ["source", "ingested_at"], "left_semi")
    current = table.read_part("rows", STAGED_SCHEMA)
    store = newest_per_match(current.unionByName(new_rows.select(*STAGED_COLUMNS)))
    try:
        path = table.commit({"rows": store, "loads": grown})
    finally:
        grown.unpersist()
    return table.spark.read.schema(STAGED_SCHEMA).parquet(f"{path}/rows")
