"""Positions 1..n over a total order, without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition. Here the
rows are range-partitioned on the full sort key (so even a huge tie group on the leading key is
split across tasks), numbered inside each partition, and shifted by the row counts of the
partitions before them. The offsets table has one row per partition, so it is broadcast with a
size bound equal to the partition count.

The numbered rows are checkpointed to the shared checkpoint folder before the offsets are taken:
range boundaries come from sampling, and a recomputation could draw other boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulltime.session import work_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def assign_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (a list of sort-order columns); no shared ranks.

    ``order`` must be a total order over the rows (end it with a unique key) for the positions
    to be deterministic.
    """
    spark = df.sparkSession
    work_root(spark)
    # Without an explicit count, adaptive execution merges neighbouring ranges by measured size,
    # so a small table is not spread over hundreds of near-empty partitions.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    numbered = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_row_id", _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    with_part = numbered.withColumn("_part", part).withColumn("_local", local)
    offsets = (
        with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        with_part.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(kind))
        .drop("_row_id", "_part", "_local", "_offset")
    )


def assign_group_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                           name: str = "position") -> DataFrame:
    """Positions 1..n restarting in every group (NULL is a group of its own).

    Rows are numbered once over (group, order) with :func:`assign_positions`, and each group's
    first number is subtracted. A group holding a large share of all rows is therefore still
    ranked by many tasks, where a window partitioned by the group would sort it in one.
    """
    groups = list(group_cols)
    numbered = assign_positions(df, [F.asc_nulls_first(g) for g in groups] + list(order), name="_global",
                               kind="bigint")
    firsts = numbered.groupBy(*groups).agg(F.min("_global").alias("_first"))
    firsts = firsts.select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_first")
    cond = None
    for g in groups:
        term = numbered[g].eqNullSafe(firsts[f"_g_{g}"])
        cond = term if cond is None else cond & term
    joined = numbered.join(firsts, cond)
    return joined.withColumn(name, (F.col("_global") - F.col("_first") + 1).cast("int")).drop(
        "_global", "_first", *[f"_g_{g}" for g in groups])
