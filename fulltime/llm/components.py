"""Connected components of an undirected graph whose links are rows of a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.llm.common import written


def component_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and the links left[i]-right[i], the smallest node of each node's component.

    Larger roots hook onto smaller linked ones and paths are halved until no link joins two roots,
    so long chains need few passes. Meant for the bounded groups one task compares.
    """
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a bigint, b bigint) to one row (node, component) per linked node, ``component``
    being the smallest node reachable.

    Alternates two contractions until nothing changes: every node's larger neighbours move to its
    smallest neighbour, then its smaller ones do. The number of rounds grows with the logarithm of
    the longest chain. Links stay distributed; every round is written to the shared work folder.
    """
    def neighbours_min(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        return pairs.join(least.withColumn("m", F.least("u", "m")), "u")

    def state(df: DataFrame):
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    # Every link points from its larger node u to its smaller node v.
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = neighbours_min(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = neighbours_min(large)
        edges = written(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct(),
            "components")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
