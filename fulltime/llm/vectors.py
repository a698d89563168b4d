"""Near-duplicate vectors: all pairs with a cosine of at least a threshold, by cover trees.

On the unit sphere a cosine threshold is a distance. Vectors are dealt into blocks, and each block gets a
cover tree: levels of centres with halving radii, every centre's points within its radius. Two blocks are
compared by walking both trees at once: a pair of nodes whose centres lie further apart than the threshold
distance plus both covering radii holds no link and is dropped with everything below it. What remains at
the bottom is compared exactly, in double precision, so the links are complete and exact.

**Scale.** Equal vectors are collapsed first. The top of the tree, fitted on at most ``SAMPLE_ROWS``
vectors, routes the rest: a block meets only the blocks of nodes within reach. Large nodes are split into
blocks of ``BLOCK_ROWS``, so no task holds more than two blocks. Tasks return link counts and a spanning
forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.common import stored_table, written
from fulltime.llm.components import component_roots, connected_components

THRESHOLD = 0.9
SAMPLE_ROWS = 4096
TOP_NODES = 256
BLOCK_ROWS = 8192
RADII = (1.0, 0.5, 0.25, 0.125)
MARGIN = 1e-5  # for bounds in single precision


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors are filled up with zeros."""
    sizes = set(map(len, vectors))
    if not sizes:
        return np.zeros((0, 0))
    if len(sizes) == 1:
        out = np.stack(vectors.to_list()).astype(float)
    else:
        out = np.zeros((len(vectors), max(sizes)))
        for i, v in enumerate(vectors):
            out[i, :len(v)] = v
    out /= np.abs(out).max(1, keepdims=True)  # keeps squares of tiny and huge components in range
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]


def net(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedy cover: for each point the centre (a point's number) within ``radius`` that takes it."""
    least = np.float32(1 - radius**2 / 2)
    owner, centres = np.full(len(points), -1), np.zeros(0, np.int64)
    for first in range(0, len(points), 512):
        part = points[first:first + 512]
        if len(centres):
            near = part @ points[centres].T
            best = near.argmax(1)
            taken = near[np.arange(len(part)), best] >= least
            owner[first:first + 512][taken] = centres[best[taken]]
        left = np.flatnonzero(owner[first:first + 512] < 0)
        among = part[left] @ part[left].T >= least
        new = []
        for i in range(len(left)):
            if owner[first + left[i]] < 0:
                free = among[i] & (owner[first + left] < 0)
                owner[first + left[free]] = first + left[i]
                owner[first + left[i]] = first + left[i]
                new.append(first + left[i])
        centres = np.append(centres, np.array(new, np.int64))
    return owner


def cover_levels(points: np.ndarray) -> np.ndarray:
    """For each point its centre on every level; the cover of a node is cut by the next, smaller radius."""
    single = points.astype(np.float32)
    levels = [np.zeros(len(points), np.int64)]
    for radius in RADII:
        level = np.arange(len(points))
        order = np.argsort(levels[-1], kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(levels[-1][order])) + 1):
            if len(members) > 1:
                level[members] = members[net(single[members], radius)]
        levels.append(level)
    return np.stack(levels[1:], 1)


class Tree:
    """A block's points in tree order, with the nodes of each level as runs of points."""

    def __init__(self, points: np.ndarray, levels: np.ndarray):
        self.order = np.lexsort(levels.T[::-1])
        self.points, levels = points[self.order], levels[self.order]
        self.single = self.points.astype(np.float32)
        changed = np.cumsum(np.diff(levels, axis=0, prepend=levels[:1]) != 0, axis=1) > 0
        self.starts, self.reach, self.centres = [], [], []
        for level in range(levels.shape[1] + 1):
            new = changed[:, level] if level < levels.shape[1] else np.ones(len(points), bool)
            new[:1] = True
            starts = np.flatnonzero(new)
            centre = self.single[starts]
            apart = 2 - 2 * np.einsum("ij,ij->i", self.single, np.repeat(centre, np.diff(np.append(starts, len(points))), 0))
            self.starts.append(np.append(starts, len(points)))
            self.reach.append(np.sqrt(np.maximum(np.maximum.reduceat(apart, starts), 0) + MARGIN)
                              if level < levels.shape[1] else np.zeros(len(starts)))
            self.centres.append(centre)


def least_cosine(distance: np.ndarray) -> np.ndarray:
    """Cosine of unit vectors that far apart, less the margin; -2 where any two are nearer."""
    return np.where(distance >= 2, -2.0, 1 - distance**2 / 2 - MARGIN)


def linked_points(a: Tree, b: Tree, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers (in tree order) of all linked points of two trees, in parts of bounded size."""
    distance = np.sqrt(2 - 2 * threshold)
    last = len(a.starts) - 1

    def node_pairs(level: int, p: slice, q: slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = a.points if level == last else a.centres[level]
        right = b.points if level == last else b.centres[level]
        reach_a, reach_b = a.reach[level], b.reach[level]
        # Columns in the order of their reach, so that one bound per row nearly fits a whole part of them.
        order = q.start + np.argsort(reach_b[q], kind="stable")
        for columns in np.split(order, range(2048, len(order), 2048)):
            others = right[columns].T
            for first in range(p.start, p.stop, 2048):
                rows = slice(first, min(first + 2048, p.stop))
                cosine = left[rows] @ others
                if level == last:
                    i, j = np.nonzero(cosine >= threshold)
                else:
                    furthest = distance + reach_a[rows] + reach_b[columns[-1]]
                    i, j = np.nonzero(cosine >= least_cosine(furthest)[:, None].astype(np.float32))
                    fits = cosine[i, j] >= least_cosine(distance + reach_a[rows][i] + reach_b[columns[j]])
                    i, j = i[fits], j[fits]
                yield i + rows.start, columns[j]

    def below(level: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if level == last:
            yield i, j
            return
        size_a, size_b = np.diff(a.starts[level])[i], np.diff(b.starts[level])[j]
        large = size_a * size_b > 4096
        for x, y in zip(i[large], j[large], strict=True):
            inner = [slice(*np.searchsorted(t.starts[level + 1], t.starts[level][[n, n + 1]])) for t, n in ((a, x), (b, y))]
            for pairs in node_pairs(level + 1, *inner):
                yield from below(level + 1, *pairs)
        # Small node pairs go straight to their points, many at a time.
        i, j, size_a, size_b = i[~large], j[~large], size_a[~large], size_b[~large]
        work = size_a * size_b
        for part in np.split(np.arange(len(i)), np.flatnonzero(np.diff(np.cumsum(work) // 100_000)) + 1):
            if len(part):
                within = np.arange(work[part].sum()) - np.repeat(np.cumsum(work[part]) - work[part], work[part])
                width = np.repeat(size_b[part], work[part])
                left = np.repeat(a.starts[level][i[part]], work[part]) + within // width
                right = np.repeat(b.starts[level][j[part]], work[part]) + within % width
                near = np.einsum("ij,ij->i", a.points[left], b.points[right]) >= threshold
                yield left[near], right[near]

    for pairs in node_pairs(0, slice(0, len(a.starts[0]) - 1), slice(0, len(b.starts[0]) - 1)):
        yield from below(0, *pairs)


def compare_blocks(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """(id, links, root) for the vectors of one pair of blocks that have links there."""
    points = unit(rows["vector"])
    levels, ids, copies = np.array(rows["levels"].tolist()), rows["id"].to_numpy(), rows["copies"].to_numpy()
    sides = [np.flatnonzero(rows["block"].to_numpy() == b) for b in sorted(set(rows["block"]))]
    if rows["low"].iloc[0] != rows["high"].iloc[0] and len(sides) < 2:
        return pd.DataFrame({"id": [], "links": [], "root": []})
    trees = [Tree(points[side], levels[side]) for side in sides]
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for left, right in linked_points(trees[0], trees[-1], threshold):
        i, j = sides[0][trees[0].order[left]], sides[-1][trees[-1].order[right]]
        apart = i != j
        i, j = i[apart], j[apart]
        np.add.at(links, i, copies[j])
        if len(trees) == 2:  # within one block every link is found from both ends
            np.add.at(links, j, copies[i])
        root = component_roots(len(rows), np.append(np.arange(len(rows)), i), np.append(root, j))
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})


def usable(vector: str) -> Column:
    """Neither null nor empty nor all zero, and every component a finite number."""
    number = F.col(vector)
    return F.coalesce(
        F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0),
        F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vectors`` (vec_id, embedding) to one row per vector: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable), kept (whether it is that vector).

    Null, empty and zero vectors and those with null or non-finite components link with nothing. Vectors
    of different lengths compare as if filled up with zeros. An empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    valid = rows.where(usable("vector"))
    classes = written(valid.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    spark = vectors.sparkSession

    # The top of the tree: the finest level of the sample with few enough nodes, else a single root.
    sample = unit(classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].to_pandas())
    levels = cover_levels(sample) if len(sample) else np.zeros((0, 1), np.int64)
    centres = sample[:1]
    for level in levels.T:
        if len(set(level)) <= TOP_NODES:
            centres = sample[np.unique(level)]
    top = spark.sparkContext.broadcast(centres)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, nodes = unit(batch["vector"]), top.value
            width = max(points.shape[1], nodes.shape[1])
            near = (np.pad(points, ((0, 0), (0, width - points.shape[1])))
                    @ np.pad(nodes, ((0, 0), (0, width - nodes.shape[1]))).T)
            yield batch.assign(node=near.argmax(1), apart=np.sqrt(np.maximum(0, 2 - 2 * near.max(1))))

    routed = written(classes.mapInPandas(route, "vector array<double>, id bigint, copies bigint, node int, apart double"), "routed")
    nodes = routed.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("reach")).orderBy("node").toArrow().to_pandas()
    parts = np.ceil(nodes["n"].to_numpy() / block_rows).astype(int)
    first = np.cumsum(parts) - parts
    node, reach = nodes["node"].to_numpy(np.int64), nodes["reach"].to_numpy(float)
    between = np.sqrt(np.maximum(0, 2 - 2 * centres[node] @ centres[node].T)) if len(nodes) else np.zeros((0, 0))
    meet = between <= np.sqrt(2 - 2 * threshold) + reach[:, None] + reach + MARGIN
    # Per node: its first block, its number of blocks, and the ranges of blocks that it meets.
    plan = spark.createDataFrame(
        [(int(n), int(first[i]), int(parts[i]), [(int(first[j]), int(first[j] + parts[j] - 1)) for j in np.flatnonzero(meet[i])])
         for i, n in enumerate(node)], "node int, first int, parts int, partners array<struct<from:int,to:int>>")
    blocks = routed.join(F.broadcast(plan), "node").withColumn(
        "block", F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))

    def grow(block: pd.DataFrame) -> pd.DataFrame:
        return block.assign(levels=list(cover_levels(unit(block["vector"]))))

    planted = written(blocks.select("vector", "id", "copies", "block", "partners").groupBy("block").applyInPandas(
        grow, "vector array<double>, id bigint, copies bigint, block int, partners array<struct<from:int,to:int>>, levels array<bigint>"),
        "cover-trees")
    meetings = planted.select("vector", "id", "copies", "block", "levels", F.explode(F.flatten(F.transform(
        "partners", lambda x: F.sequence(x["from"], x["to"])))).alias("other")).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = written(meetings.drop("other").groupBy("low", "high").applyInPandas(
        lambda pair: compare_blocks(pair, threshold), "id bigint, links bigint, root bigint"), "vector-links")

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (classes.select("vector", "id", "copies")
             .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable("vector")).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding."""
    return near_duplicate_vectors(stored_table(spark, tables_dir, "embeddings"))
