"""SimHash fingerprints of texts and near-duplicate groups found with covering-code anchors.

A text's fingerprint holds, per bit, the majority over the hashes of its word shingles. Two texts are
linked when their fingerprints differ in at most ``max_distance`` bits.

**Search.** The 64 bits are cut into blocks, so that linked fingerprints differ in at most
``max_distance // blocks`` bits of some block. In every block the anchors are the words of a covering
code: a Hamming code on the first 15 bits, every value on the rest, so each block value lies within
one bit of exactly one anchor, its home. A fingerprint is replicated to every anchor within the
covering radius (1) plus the block's threshold, and each anchor compares the fingerprints at home
there with all its visitors. No linked pair escapes, and no pair is compared without a shared anchor.

**Skew.** Equal fingerprints are collapsed first, so copies cost nothing here. An anchor with more
fingerprints than ``cell_rows`` is split into a grid of cells, each comparing one part of its homes
with one part of all its fingerprints. Cells return a spanning forest of the links they find, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.common import ascii_words, over_batches, stored_table, written
from fulltime.llm.components import component_roots, connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CODE_BITS = 15  # length of the Hamming code inside each block
CELL_ROWS = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 for a text without words."""
    words = ascii_words(text)
    if not words:
        return 0
    total, hashes = 0, max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    while total < hashes:  # in runs, so a very long text needs little memory
        stop = min(hashes, total + 65536)
        run = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(total, stop)), np.uint64, stop - total)
        ones += np.unpackbits(run.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total = stop
    return int(np.packbits(2 * ones > hashes, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) per document, ``fp`` being the fingerprint as a signed 64-bit integer."""
    def batch_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")),
                            np.uint64, batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(over_batches(batch_fingerprints), "doc_id bigint, fp bigint")


def syndromes() -> np.ndarray:
    """Hamming syndrome of every 15-bit value: the XOR of the positions (1..15) of its set bits."""
    values = np.arange(1 << CODE_BITS)
    found = np.zeros(len(values), np.int64)
    for position in range(1, CODE_BITS + 1):
        found ^= np.where(values >> (position - 1) & 1, position, 0)
    return found


def anchor_flips(bits: int, reach: int) -> list[np.ndarray]:
    """For each syndrome, the bit flips of at most ``reach`` bits that lead to an anchor; home first."""
    flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(reach + 1):
        for chosen in combinations(range(bits), weight):
            syndrome = 0
            for bit in chosen:
                syndrome ^= bit + 1 if bit < CODE_BITS else 0
            flips[syndrome].append(sum(1 << bit for bit in chosen))
    return [np.array(f, np.uint64) for f in flips]


def block_bounds(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, bits) of each block; with up to 4 differing bits three blocks leave one of them
    with at most one. More blocks keep that bound for larger distances, down to 16 bits each."""
    blocks = min(4, max(3, max_distance // 2 + 1))
    edges = np.linspace(0, 64, blocks + 1).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:], strict=False)]


def anchor_rows(classes: DataFrame, max_distance: int) -> DataFrame:
    """(anchor, fp, home): every fingerprint at every anchor within covering radius plus threshold."""
    blocks = block_bounds(max_distance)
    threshold = max_distance // len(blocks)

    def replicate(batch: pa.RecordBatch) -> pa.RecordBatch:
        fps = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
        code, out = syndromes(), []
        for number, (first, bits) in enumerate(blocks):
            value = fps >> np.uint64(first) & np.uint64((1 << bits) - 1)
            kind = code[(value & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)]
            for syndrome, flips in enumerate(anchor_flips(bits, 1 + threshold)):
                at = np.flatnonzero(kind == syndrome)
                anchors = (value[at, None] ^ flips) | np.uint64(number << 60)
                home = np.zeros(anchors.shape, bool)
                home[:, 0] = True
                out.append((anchors.ravel(), np.repeat(fps[at], len(flips)), home.ravel()))
        anchor, fp, home = (np.concatenate(column) for column in zip(*out, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(fp.view(np.int64)), pa.array(home)], ["anchor", "fp", "home"])

    return classes.select("fp").mapInArrow(over_batches(replicate), "anchor bigint, fp bigint, home boolean")


def into_cells(rows: DataFrame, cell_rows: int) -> DataFrame:
    """Split the anchors with more than ``cell_rows`` fingerprints into a grid of cells.

    Cell (i, j) compares the homes of part i with all fingerprints of part j. Comparisons are
    symmetric, so homes of two parts meet in one of their two cells only.
    """
    large = (rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_rows)
             .select("anchor", F.ceil(F.col("n") / cell_rows).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    split = rows.join(large, "anchor", "left").select(
        "anchor", "fp", "home", F.pmod(F.xxhash64("fp"), parts).cast("int").alias("own"),
        F.sequence(F.lit(0), parts - 1).alias("all"))

    def cell(i: Column, j: Column, home: bool) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), F.lit(home).alias("home"))

    as_home = F.transform("all", lambda j: cell(F.col("own"), j, True))
    as_visitor = F.transform(F.filter("all", lambda i: ~F.col("home") | (i < F.col("own"))),
                             lambda i: cell(i, F.col("own"), False))
    at = F.explode(F.when(F.col("home"), F.concat(as_home, as_visitor)).otherwise(as_visitor)).alias("at")
    return split.select("anchor", "fp", at).select(F.xxhash64("anchor", "at.i", "at.j").alias("cell"), "fp", "at.home")


def compare_cells(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) inside each cell, from rows sorted by cell: a spanning forest per few cells."""
    def links(cell: np.ndarray, fp: np.ndarray, home: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        sizes = np.diff(np.append(starts, len(cell)))
        at_home = np.flatnonzero(home)
        run = np.searchsorted(starts, at_home, "right") - 1
        work, first = np.cumsum(sizes[run]), 0
        while first < len(at_home):  # about four million comparisons at a time
            done = work[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(work, done + (1 << 22), "right")))
            here, runs = at_home[first:last], run[first:last]
            count = sizes[runs]
            left = np.repeat(here, count)
            right = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[runs], count)
            near = (np.bitwise_count(fp[left] ^ fp[right]) <= max_distance) & (fp[left] != fp[right])
            first = last
            if near.any():
                nodes, ends = np.unique(np.stack([fp[left[near]], fp[right[near]]]), return_inverse=True)
                ends = ends.reshape(2, -1)
                root = component_roots(len(nodes), ends[0], ends[1])
                tied = np.flatnonzero(root != np.arange(len(nodes)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[tied].view(np.int64)),
                                                  pa.array(nodes[root[tied]].view(np.int64))], ["a", "b"])

    kept: list[np.ndarray] | None = None
    for batch in batches:
        rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64),
                batch.column(2).to_numpy(zero_copy_only=False)]
        kept = rows if kept is None else [np.concatenate(x) for x in zip(kept, rows, strict=True)]
        cut = int(np.searchsorted(kept[0], kept[0][-1])) if len(kept[0]) else 0  # the last cell may go on
        if cut >= 100_000:
            yield from links(*(x[:cut] for x in kept))
            kept = [x[cut:] for x in kept]
    if kept is not None and len(kept[0]):
        yield from links(*kept)


def near_links(classes: DataFrame, max_distance: int = MAX_DISTANCE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_distance`` of each other."""
    cells = into_cells(written(anchor_rows(classes, max_distance), "anchors"), cell_rows)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: compare_cells(batches, max_distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per document: doc_id, fp (signed 64-bit fingerprint), component_id (the smallest doc_id
    reachable over links, its own if it has none).

    Null and empty texts and texts of white space have fingerprint 0 and are linked like any other.
    Repeated document rows stay repeated. An empty table gives no rows. Other columns are ignored.
    """
    if max_distance > 7:
        raise ValueError("anchors cover at most 7 differing bits")
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    classes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(classes, max_distance, cell_rows))
    # Component roots are fingerprints; a group's id is the smallest document id in it.
    named = classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(least, "root").select("fp", "component_id")
    return rows.join(labels, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    found = near_duplicates(stored_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
