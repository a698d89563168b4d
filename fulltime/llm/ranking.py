"""Ranks documents for search texts by the words they share, exactly, from an index of word sketches.

The index holds each document's distinct terms with their occurrences and, beside them, a sketch: every term
is hashed to two slots of a short row, and a slot keeps the most occurrences of any term that falls on it. A
term's impact grows with its occurrences, so the lesser of its two slots bounds its impact in the document
from above, whatever other terms did to them.

A search looks up the slots of all its terms for many documents at once and adds up their weighted bounds. The
documents are then scored from their real terms, highest bound first, until the bounds fall below the lowest
score still needed. A sixteenth of the documents goes first; the scores it reaches are where the others start,
so the tasks hand on few rows, however many there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fulltime.llm.common import over_batches, stored_table, written

# Terms are runs of ASCII letters and digits and of anything beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SLOTS_PER_TERM = 8
FEWEST_SLOTS, MOST_SLOTS = 64, 1 << 20
MANY = 255  # a slot's highest number stands for any more
HIGHEST_IMPACT = 1_000_000
FIRST_SHARE = 16
BLOCK_TERMS = 100_000  # terms of the items searched for together
CELLS = 1 << 22  # numbers in the largest matrix of a task
STEP = 64  # documents scored between two looks at the bounds
NO_ID = -(1 << 63)


def terms_of(text: str | None) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split() if text else []


def slots(hashes: np.ndarray, width: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each hashed term in a sketch of ``width`` slots, a power of two."""
    mask = np.asarray(width, np.uint64) - np.uint64(1)
    return (hashes & mask).astype(np.int64), (hashes >> np.uint64(32) & mask).astype(np.int64)


def sketch(terms: Counter[bytes]) -> bytes:
    width = min(MOST_SLOTS, max(FEWEST_SLOTS, 1 << (SLOTS_PER_TERM * len(terms) - 1).bit_length()))
    times = np.minimum(np.fromiter(terms.values(), np.int64, len(terms)), MANY).astype(np.uint8)
    out = np.zeros(width, np.uint8)
    for at in slots(np.fromiter(map(xxh64_intdigest, terms), np.uint64, len(terms)), width):
        np.maximum.at(out, at, times)
    return out.tobytes()


def index_terms(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Stored (doc_id, n, terms, times, sketch, first) of every document with a term."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, out = batch.slice(start, 1000), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    if terms := Counter(terms_of(text.as_py())):
                        times = np.fromiter(terms.values(), np.uint32, len(terms))
                        out.append((doc_id, int(times.sum()), b" ".join(terms), times.tobytes(), sketch(terms)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*out, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                        ["doc_id", "n", "terms", "times", "sketch"])

    texts = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(rows, "doc_id bigint, n bigint, terms binary, times binary, sketch binary")
    return written(found.withColumn("first", (F.pmod(F.xxhash64("terms"), F.lit(FIRST_SHARE)) == 0).cast("int")), "term-index", "first")


def impacts(times: np.ndarray, norm: np.ndarray | int) -> np.ndarray:
    return 10**9 * times // (1000 * times + 20 * norm)


class Block:
    """Items searched for together: their terms one after another, with weights once these are known."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.ids = [item for item, _ in items]
        self.starts = np.cumsum([0] + [len(terms) for _, terms in items])
        self.numbers: dict[bytes, int] = {}
        self.term = np.array([self.numbers.setdefault(t, len(self.numbers)) for _, terms in items for t in terms])
        self.hashes = np.fromiter(map(xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))[self.term]
        self.weight = np.zeros(len(self.term), np.int64)

    def weigh(self, index: DataFrame, documents: int) -> None:
        """Set the terms' weights, rarer ones higher, from the number of documents that hold each."""
        numbers = index.sparkSession.sparkContext.broadcast(self.numbers)

        def held(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts: Counter[int] = Counter()
            for terms in batch.column(0):
                counts.update(numbers.value[t] for t in numbers.value.keys() & terms.as_py().split())
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["term", "n"])

        counts = index.select("terms").mapInArrow(over_batches(held), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
        holding = {r["term"]: r["n"] for r in counts.collect()}  # one row per term of the block
        self.weight = np.array([int(1000 * log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in self.term.tolist()])


class Contenders:
    """The ``k`` best documents of every item so far, and the score the next one needs."""

    def __init__(self, items: int, k: int, floors: np.ndarray):
        self.k, self.needed = k, floors.copy()
        self.scores = [np.zeros(0, np.int64)] * items
        self.docs = [np.zeros(0, np.int64)] * items

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.needed[item]
        if good.any():
            scores, docs = np.append(self.scores[item], scores[good]), np.append(self.docs[item], docs[good])
            best = np.lexsort((docs, -scores))[:self.k]
            self.scores[item], self.docs[item] = scores[best], docs[best]
            if len(best) == self.k:
                self.needed[item] = max(self.needed[item], scores[best[-1]])


def search_part(index: DataFrame, block: Block, floors: np.ndarray, k: int, documents: int, terms: int) -> DataFrame:
    """(item, doc_id, score): every task's ``k`` best documents per item that reach the item's floor."""
    shared = index.sparkSession.sparkContext.broadcast((block, floors))

    def bounds(part: pa.RecordBatch, block: Block, norm: np.ndarray) -> np.ndarray:
        """What no score of a document (row) for an item (column) exceeds."""
        out = np.zeros((part.num_rows, len(block.ids)), np.int64)
        rows = part.column("sketch").to_pylist()
        widths = np.array([len(row) for row in rows])
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            one, two = slots(block.hashes, width)
            for some in np.array_split(at, -(-len(at) * int(width) // CELLS)):
                held = np.frombuffer(b"".join(rows[i] for i in some), np.uint8).reshape(-1, width)
                times = np.minimum(held[:, one], held[:, two])
                highest = np.where(times == MANY, HIGHEST_IMPACT, impacts(times.astype(np.int64), norm[some, None]))
                out[some] = np.add.reduceat(highest * block.weight, block.starts[:-1], 1)
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, floors = shared.value
        best = Contenders(len(block.ids), k, floors)
        size = max(1, CELLS // (len(block.term) + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                docs = part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                norm = 50 + 50 * part.column("n").to_numpy() * documents // terms
                bound = bounds(part, block, norm)
                real, ready = np.zeros((part.num_rows, len(block.numbers)), np.int64), np.zeros(part.num_rows, bool)

                def score(rows: np.ndarray, item: int, part=part, norm=norm, real=real, ready=ready) -> np.ndarray:
                    for row in rows[~ready[rows]].tolist():
                        held = part.column("terms")[row].as_py().split()
                        number = np.fromiter(map(block.numbers.get, held, repeat(-1)), np.int64, len(held))
                        times = np.frombuffer(part.column("times")[row].as_py(), np.uint32).astype(np.int64)
                        real[row, number[number >= 0]] = impacts(times[number >= 0], norm[row])
                    ready[rows] = True
                    own = slice(block.starts[item], block.starts[item + 1])
                    return real[rows[:, None], block.term[own]] @ block.weight[own]

                for item in np.flatnonzero((bound >= best.needed).any(0)).tolist():
                    rows = np.flatnonzero(bound[:, item] >= best.needed[item])
                    rows = rows[np.argsort(-bound[rows, item], kind="stable")]
                    for first in range(0, len(rows), STEP):
                        if bound[rows[first], item] < best.needed[item]:
                            break
                        some = rows[first:first + STEP]
                        best.add(item, score(some, item), docs[some])
        item = np.repeat(np.array(block.ids, object), [len(s) for s in best.scores])
        docs = np.concatenate(best.docs)
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(docs, mask=docs == NO_ID),
                                          pa.array(np.concatenate(best.scores))], ["item_id", "doc_id", "score"])

    return index.select("doc_id", "n", "terms", "times", "sketch").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def blocks(items: DataFrame, item_key: str) -> Iterator[Block]:
    """The items in blocks of bounded size. Rows with equal ids are one item."""
    texts = items.groupBy(F.col(item_key).cast("bigint").alias("item")).agg(F.concat_ws(" ", F.collect_list(F.col("text").cast("string"))).alias("text"))
    held, size = [], 0
    for row in texts.toLocalIterator():
        if terms := sorted(set(terms_of(row["text"]))):
            held.append((row["item"], terms))
            size += len(terms)
        if size >= BLOCK_TERMS:
            yield Block(held)
            held, size = [], 0
    if held:
        yield Block(held)


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank (from 1), doc_id, score.

    Equal scores rank by document id, null ids first. Documents that share no term with an item aren't listed,
    so null and empty texts never are, and items without terms have no rows. Repeated documents rank one after
    another. Ids are whole numbers. Empty tables give no rows.
    """
    spark = docs.sparkSession
    index = index_terms(docs, key)
    documents, terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    out = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in blocks(items, item_key) if documents else ():
        block.weigh(index, documents)
        ones = np.ones(len(block.ids), np.int64)
        first = written(ranked(search_part(index.where("first = 1"), block, ones, k, documents, terms), k).drop("rank"), "first-ranks")
        reached = {r["item_id"]: r["score"] for r in first.groupBy("item_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("score").alias("score")).where(F.col("n") == k).collect()}
        floors = np.array([reached.get(item, 1) for item in block.ids], np.int64)
        rest = search_part(index.where("first = 0"), block, floors, k, documents, terms)
        out = out.unionByName(ranked(rest.unionByName(first), k).select("item_id", "rank", "doc_id", "score"))
    return out


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 stored documents that match each stored benchmark item best."""
    return rank_documents(stored_table(spark, tables_dir, "documents"), stored_table(spark, tables_dir, "benchmark"))
