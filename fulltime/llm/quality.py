"""Text quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

Every word is seen in two ways: its letters (lower-cased, without surrounding punctuation) and its
shape (letter case and trailing punctuation, with a mark for a word that repeats the one before it).
Single words and pairs of neighbours of both views are hashed into one weight table; a text's score
is the logistic function of the bias plus the mean weight of each of the four n-gram families, i.e. a
sparse dot product. Neither ids nor other columns enter the score.

Follow-the-regularised-leader updates are sequential, so they run over a bounded sample of labelled
rows (``TRAINING_ROWS``, the rows with the smallest id hashes). Scoring covers every row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.common import stored_table

TRAINING_ROWS = 10_000
EPOCHS = 3
KEEP_SCORE = 0.7
TABLE_BITS = 20
FAMILIES = 4
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordViews(dict):
    """Word to (letters hash, shape hash), remembered for up to ``limit`` words."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        start, end = 0, len(word)
        while start < end and not word[start].isalnum():
            start += 1
        while end > start and not word[end - 1].isalnum():
            end -= 1
        core, tail = word[start:end], word[end:]
        case = "" if not core else "9" if core.isdigit() else "A" if len(core) > 1 and core.isupper() else "a"
        views = (xxhash.xxh32_intdigest(core.lower()) << 32) | xxhash.xxh32_intdigest(case + tail[:8])
        if len(self) < self.limit:
            self[word] = views
        return views


VIEWS = WordViews()  # one per Python worker; it only saves time


def word_views(text: str | None) -> np.ndarray:
    """Both hashes of every word of a text, in order."""
    words = text.split() if text else []
    return np.fromiter(map(VIEWS.__getitem__, words), np.uint64, len(words))


def table_positions(views: np.ndarray) -> np.ndarray:
    """Table positions of the n-grams of a text's words: one row per family, one column per word."""
    letters, shape = views >> np.uint64(32), views & np.uint64(0xFFFFFFFF)
    before = np.append(np.zeros(min(1, len(views)), np.uint64), letters[:-1])
    shape = np.where(letters == before, shape + np.uint64(1 << 33), shape)
    shape_before = np.append(np.zeros(min(1, len(views)), np.uint64), shape[:-1])
    keys = np.stack([letters, before * MIX + letters, shape, shape_before * MIX + shape])
    keys = (keys + np.arange(1, FAMILIES + 1, dtype=np.uint64)[:, None]) * MIX
    return (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def text_features(text: str | None) -> np.ndarray:
    return table_positions(word_views(text))


class Examples:
    """(features, label) pairs kept as packed word hashes; the n-grams, several times as large, are made
    when a pair is read."""

    def __init__(self, packed: Iterable[bytes], labels: Iterable[int]):
        self.pairs = list(zip(packed, labels, strict=True))

    def __len__(self) -> int:
        return len(self.pairs)

    def __iter__(self):
        for packed, label in self.pairs:
            yield table_positions(np.frombuffer(zlib.decompress(packed), np.uint64)), label


@dataclass
class FtrlModel:
    """Weights of the n-gram table and the bias. Untrained, it scores every text as good (0.88)."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << TABLE_BITS, np.float32))
    bias: float = 2.0

    def score(self, features: np.ndarray) -> float:
        margin = self.bias + (float(self.weights[features].mean(1).sum()) if features.size else 0.0)
        return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def train(examples: list | Examples, epochs: int = EPOCHS, alpha: float = 2.0, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.001) -> FtrlModel:
    """FTRL-Proximal over (features, label) pairs, in the given order, read once per epoch."""
    if not examples:
        return FtrlModel()
    size = (1 << TABLE_BITS) + 1  # the last position is the bias
    z, n = np.zeros(size), np.zeros(size)
    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == size - 1, 0.0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for features, label in examples:  # counted anew each time, as the counts take more room than the n-grams
            at, count = np.unique(features, return_counts=True)
            at, value = np.append(at, size - 1), np.append(count / max(1, features.shape[1]), 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label
            gradient = error * value
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    final = weights(np.arange(size))
    return FtrlModel(final[:-1].astype(np.float32), float(final[-1]))


def fold(doc_id: Column, folds: int = 4) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FtrlModel:
    """Train on labelled documents outside the held-out fold (id checksum remainder 2 of 4)."""
    known = (labels.where(F.col("quality").isNotNull() & (fold(F.col("doc_id")) != 2))
             .select("doc_id", F.col("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))
    packed = F.pandas_udf(lambda texts: pd.Series([zlib.compress(word_views(t).tobytes(), 1) for t in texts]), "binary")
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(known, "doc_id")
            .select(F.xxhash64("doc_id").alias("order"), "quality", packed("text").alias("words")).toArrow())
    order = pc.sort_indices(rows.select(["order", "quality"]), [("order", "ascending"), ("quality", "ascending")])
    words, labels = rows["words"], rows["quality"]
    return train(Examples((words[i].as_py() for i in order.to_pylist()), (labels[i].as_py() for i in order.to_pylist())))


def quality_score(spark: SparkSession, model: FtrlModel, text: Column) -> Column:
    """Score column (0 to 1, higher is better) of a text column; null and empty texts get the bias."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text_features(t)) for t in texts], dtype="float64")

    return score(text.cast("string"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted for every row of ``docs``, repeated rows included."""
    model = fit(docs, labels)
    scored = docs.select("doc_id", quality_score(docs.sparkSession, model, F.col("text")).alias("score"))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``KEEP_SCORE``, with unchanged columns."""
    return docs.where(quality_score(docs.sparkSession, fit(docs, labels), F.col("text")) >= KEEP_SCORE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every stored document, learned from the stored labels."""
    return score_documents(stored_table(spark, tables_dir, "documents"), stored_table(spark, tables_dir, "labels"))
