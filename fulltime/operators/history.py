"""League position of every team after every day it played, within a date range.

The position of team T on day d is 1 + the number of other teams whose standing as of d (their
totals over the range up to d) ranks ahead of T's. Rebuilding the whole table for every day would
cost teams x days rows; instead the standings changes are treated as events:

* each (team, day) snapshot of cumulative totals opens a state (+1 at its day, with its ranking
  key) and closes the previous state of that team (-1 at the day the next snapshot starts);
* each (team, day) snapshot is also a query: count the open states with a smaller ranking key
  (ranking ahead) whose events are dated on or before that day.

That is a two-dimensional dominance count. Events and queries are range-partitioned on the full
ranking key, so no partition is larger than its share however the teams are distributed. Counts
from lower partitions come from a small (partition x calendar day) table; counts inside a partition
come from one ordered sweep with a Fenwick tree over the days of the range.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulltime.session import work_root

HISTORY_COLUMNS = ("team", "match_date", "position", "matches", "points", "goal_diff")

_SWEEP_SCHEMA = ("team STRING, match_date DATE, matches BIGINT, points BIGINT, goal_diff BIGINT, "
                 "_part INT, _day INT, _ahead BIGINT")


def _ranking_order():
    # Ahead-of order of the league table; at an equal key a query sorts before the events, so a
    # team's own open state (same key) is never counted against it.
    return [
        F.desc_nulls_first("points"), F.desc_nulls_first("goal_diff"), F.desc_nulls_first("goals_for"),
        F.asc("team"), F.asc("_kind"),
    ]


def _sweep(days: int):
    """Per partition, in ranking order: events add their weight at their day, queries read the
    sum of weights on days up to theirs."""

    def run(batches):
        tree = [0] * (days + 1)
        for pdf in batches:
            kinds = pdf["_kind"].to_numpy()
            day = pdf["_day"].to_numpy()
            weight = pdf["_w"].to_numpy()
            ahead = np.zeros(len(pdf), dtype=np.int64)
            for i in range(len(pdf)):
                j = int(day[i]) + 1
                if kinds[i] == 1:
                    w = int(weight[i])
                    while j <= days:
                        tree[j] += w
                        j += j & -j
                else:
                    total = 0
                    while j > 0:
                        total += tree[j]
                        j -= j & -j
                    ahead[i] = total
            queries = kinds == 0
            if queries.any():
                out = pdf.loc[queries, ["team", "match_date", "matches", "points", "goal_diff", "_part", "_day"]]
                yield out.assign(_ahead=ahead[queries]).astype({"_part": "int32", "_day": "int32"})

    return run


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def standings_history(rows: DataFrame, start, end, partitions: int | None = None) -> DataFrame:
    """(team, match_date, position, matches, points, goal_diff) for every day each team played.

    ``rows`` are team-match rows already limited to [start, end].
    """
    spark = rows.sparkSession
    work_root(spark)
    start_lit, end_lit = F.lit(start).cast("date"), F.lit(end).cast("date")
    n_days = (_as_date(end) - _as_date(start)).days + 1
    if n_days <= 0:
        return spark.createDataFrame([], "team STRING, match_date DATE, position INT, matches BIGINT, "
                                         "points BIGINT, goal_diff BIGINT")

    per_day = rows.groupBy("team", "match_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("points").alias("_p"),
        F.sum("goals_for").alias("_gf"), F.sum("goals_against").alias("_ga"),
    )
    by_day = Window.partitionBy("team").orderBy("match_date")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    snaps = per_day.select(
        "team", "match_date",
        F.sum("_n").over(upto).alias("matches"),
        F.sum("_p").over(upto).cast("bigint").alias("points"),
        F.sum("_gf").over(upto).alias("goals_for"),
        F.sum("_ga").over(upto).alias("goals_against"),
        F.lead("match_date").over(by_day).alias("_next"),
    ).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))

    def day_index(c):
        return F.datediff(c, start_lit).cast("int")

    base = ["team", "match_date", "matches", "points", "goal_diff", "goals_for"]
    queries = snaps.select(*base, F.lit(0).alias("_kind"), day_index(F.col("match_date")).alias("_day"),
                           F.lit(0).alias("_w"))
    opens = snaps.select(*base, F.lit(1).alias("_kind"), day_index(F.col("match_date")).alias("_day"),
                         F.lit(1).alias("_w"))
    closes = snaps.where(F.col("_next").isNotNull()).select(
        *base, F.lit(1).alias("_kind"), day_index(F.col("_next")).alias("_day"), F.lit(-1).alias("_w"))
    order = _ranking_order()
    items = queries.unionByName(opens).unionByName(closes)
    parted = (
        (items.repartitionByRange(partitions, *order) if partitions else items.repartitionByRange(*order))
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    # Open-state weight per (partition, day), then for every day the total of lower partitions.
    weights = parted.where(F.col("_kind") == 1).groupBy("_part", "_day").agg(F.sum("_w").alias("_dw"))
    calendar = spark.range(parted.rdd.getNumPartitions()).select(
        F.col("id").cast("int").alias("_part"), F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("_day"))
    per_part = calendar.join(weights, ["_part", "_day"], "left").withColumn(
        "_upto", F.sum(F.coalesce("_dw", F.lit(0))).over(
            Window.partitionBy("_part").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)))
    lower = per_part.select(
        "_part", "_day",
        F.coalesce(F.sum("_upto").over(
            Window.partitionBy("_day").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_lower"),
    )

    inside = parted.select("team", "match_date", "matches", "points", "goal_diff", "_part", "_day", "_kind",
                           "_w").mapInPandas(_sweep(int(n_days)), _SWEEP_SCHEMA)
    return inside.join(lower, ["_part", "_day"]).select(
        "team", "match_date", (F.col("_ahead") + F.col("_lower") + 1).cast("int").alias("position"),
        "matches", "points", "goal_diff",
    )
