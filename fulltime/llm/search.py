"""Exact search for the vectors with the highest inner products, by ball trees.

Vectors are dealt into shards, and each shard gets a ball tree: every node knows the centre and radius of
its points, so no point in it can score more than query x centre + |query| x radius. Nodes are visited in
the order of that bound; a node is skipped by all queries whose current k-th score it can't reach.

The k-th score is shared across shards: each block of queries first searches one shard, and what it finds
there is the least score that counts in all others. Shards and query blocks have bounded sizes, so the
work spreads over tasks of equal size however many rows there are.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.llm.common import stored_table, written

TOP_K = 20
SHARD_ROWS = 16_384
QUERY_ROWS = 4096
LEAF_ROWS = 256
LEAST = np.iinfo(np.int64).min
PACKABLE = 2.0**47  # scores up to this fit into one 64-bit number with a row's place in its shard
LONGEST = np.iinfo(np.int64).max


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def exact_scores(wanted: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers of any size, cut off where a long ends."""
    one, other = (np.vectorize(int, otypes=[object])(m) for m in (wanted, points))
    return np.clip(one @ other.T, -LONGEST, LONGEST)


class BallTree:
    """Nodes as (centre, radius, first point, end, left child); the right child follows the left one's."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.nodes: list[tuple[np.ndarray, float, int, int, tuple[int, int] | None]] = []
        self.points = points
        self._grow(0, len(points))

    def _grow(self, first: int, end: int) -> int:
        rows = self.points[self.order[first:end]]
        centre = rows.mean(0)
        apart = np.linalg.norm(rows - centre, axis=1)
        number = len(self.nodes)
        self.nodes.append((centre, float(apart.max()), first, end, None))
        if end - first > LEAF_ROWS and apart.max() > 0:
            one = rows[apart.argmax()]
            other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
            middle = (end - first) // 2
            self.order[first:end] = self.order[first:end][np.argpartition(rows @ (other - one), middle)]
            children = self._grow(first, first + middle), self._grow(first + middle, end)
            self.nodes[number] = (*self.nodes[number][:4], children)
        return number


def search_shard(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The up to k best rows of a shard for each query, as far as they reach the query's ``least`` score.

    Scores and ids are packed into one number, higher for higher scores and then for smaller ids, so that
    ties are exact. Where scores may be too large for that, Python's whole numbers take the place of 64 bits.
    """
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    rows = rows.sort_values("vec_id")
    width = max(max(map(len, rows["vector"])), max(map(len, queries["wanted"])))
    points, wanted = matrix(rows["vector"], width), matrix(queries["wanted"], width)
    ids, query_ids, scale = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy(), len(rows) + 1
    tree, length = BallTree(points), np.linalg.norm(wanted, axis=1)
    floor = queries["least"].to_numpy(float, na_value=-np.inf)
    large = length.max() * np.linalg.norm(points, axis=1).max() >= PACKABLE
    none = -LONGEST * scale * 2 if large else LEAST
    best = np.full((len(wanted), k), none, object if large else np.int64)
    if large:  # as a double, a floor may have been rounded up
        floor = np.nextafter(floor, -np.inf)

    def bounds(node: int, of: np.ndarray) -> np.ndarray:
        centre, radius = tree.nodes[node][:2]
        top = wanted[of] @ centre + length[of] * radius
        return top + 1e-9 * np.abs(top) + 1e-6

    everyone = np.arange(len(wanted))
    top = bounds(0, everyone)
    waiting = [(-top.max(), 0, everyone, top)]
    while waiting:
        _, number, of, top = heapq.heappop(waiting)
        reached = np.maximum(np.where(best[of, 0] == none, -np.inf, best[of, 0] // scale).astype(float), floor[of])
        of = of[top >= reached]
        if not len(of):
            continue
        _, _, first, end, children = tree.nodes[number]
        if children:
            for child in children:
                top = bounds(child, of)
                heapq.heappush(waiting, (-top.max(), child, of, top))
            continue
        at = tree.order[first:end]
        score = exact_scores(wanted[of], points[at]) if large else np.rint(wanted[of] @ points[at].T).astype(np.int64)
        packed = np.where((score >= floor[of][:, None]) & (ids[at] != query_ids[of][:, None]), score * scale + (len(rows) - at), none)
        better = np.flatnonzero(packed.max(1) > best[of, 0])
        merged = np.concatenate([best[of[better]], packed[better]], 1)
        best[of[better]] = np.sort(np.partition(merged, -k, axis=1)[:, -k:], axis=1)
    query, place = np.nonzero(best != none)
    found = best[query, place]
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[len(rows) - (found % scale).astype(np.int64)],
                         "score": (found // scale).astype(np.int64)})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = TOP_K, shard_rows: int = SHARD_ROWS,
                       query_rows: int = QUERY_ROWS) -> DataFrame:
    """For each query of ``vectors`` (vec_id, vector of whole numbers) its k best other rows: query_id,
    rank from 1, vec_id, score; ties go to the smaller vec_id, and fewer rows are returned if there are fewer.

    Null vectors and those with null components take no part. Shorter vectors compare as if filled up
    with zeros. Scores are exact; those beyond a long count as the largest one. An empty table gives no rows.
    """
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    rows = written(vectors.where(usable).select("vec_id", F.col("vector").cast("array<double>").alias("vector"),
                                                F.coalesce(is_query, F.lit(False)).alias("is_query")), "search-vectors")
    asked = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"))
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-asked.count() // query_rows))
    shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    asked = asked.withColumn("block", block)
    dealt = rows.select("vec_id", "vector", shard.alias("shard"))

    def search(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        return queries.groupBy("shard", "block").cogroup(candidates.groupBy("shard", "block")).applyInPandas(
            lambda q, r: search_shard(q, r, k), "query_id bigint, vec_id bigint, score bigint")

    # First every block in one shard: its k-th score there is a floor for all shards.
    own = asked.withColumn("shard", F.col("block") % shards).withColumn("least", F.lit(None).cast("double"))
    def numbers(first: Column, last: int, step: int = 1) -> Column:
        return F.explode(F.sequence(first.cast("bigint"), F.lit(last).cast("bigint"), F.lit(step).cast("bigint")))

    once = dealt.where(F.col("shard") < blocks).select("*", numbers(F.col("shard"), blocks - 1, shards).alias("block"))
    floors = search(own, once).groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    known = asked.join(floors.select("query_id", F.col("least").cast("double").alias("least")), "query_id", "left")
    everywhere = known.select("*", numbers(F.lit(0), shards - 1).alias("shard"))
    repeated = dealt.select("*", numbers(F.lit(0), blocks - 1).alias("block"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (search(everywhere, repeated).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best other embeddings, in whole 64ths per component, for every twentieth vec_id."""
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stored_table(spark, tables_dir, "embeddings").where(finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(number, lambda x: F.floor(x * 64)).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)
