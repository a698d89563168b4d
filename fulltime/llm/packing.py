"""Packs tokenised documents into training windows that follow a target mixture of sources.

Every source is a queue of tokens in storage order. Deficit round-robin decides what each window takes:
a queue earns its share of every window, the queue with the largest credit is served first, with at
least ``MIN_PIECE`` tokens so that documents aren't cut to shreds, and what it got too much or too little
is carried into the next windows. Every window is full; only the very last one may need padding.

The schedule repeats after ``ROUND_WINDOWS`` windows, in which every queue gets exactly its share, so it
is a small table however many windows there are. With the number of tokens queued before a document it
tells at once which windows hold the document: any partition continues where the one before it stopped,
without seeing its rows. Texts are tokenised once; the ids are stored in the work folder in between.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.llm.common import stored_table, written

WINDOW_TOKENS = 4096
ROUND_WINDOWS = 256
MIN_PIECE = 512
END_ID = 2
QUEUES = 1000  # the largest sources, and all with a weight, have queues of their own; all others share one
BROADCAST_ROWS = 1_000_000
PUNCTUATION = punctuation.encode()
TEXTS_AT_ONCE = 2000  # each distinct word among them is looked up once
WORDS_AT_ONCE = 1 << 15  # of these distinct words, so many are Python objects at a time


class WordTokenizer:
    """Token ids of texts, remembering words, for tokenizers that drop white space.

    Such a tokenizer gives a text's ids as those of its words one after another; others get whole texts.
    Where it also lower-cases and marks word ends, plain words skip its slow splitting rules: they are
    coded many at a time, once for all spellings, and cut apart at the marks.
    """

    def __init__(self, definition: str, remembered: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.limit = remembered
        self.known: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {}  # lower-case words without the punctuation after them
        self.by_word = self.ids("Ab,  7c\n(é") == [*self.ids("Ab,"), *self.ids("7c"), *self.ids("(é")]
        rules = json.loads(definition)
        mark = rules["model"].get("end_of_word_suffix")
        self.plain = None
        if mark and self.by_word and self.ids("Ab.,") == [*self.ids("ab"), *self.ids(".,")]:
            spread = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
            self.plain = Tokenizer.from_str(json.dumps(rules | {
                "normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": spread}}))
            self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.last[[i for token, i in self.plain.get_vocab().items() if token.endswith(mark)]] = True

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def packed(self, text: str) -> bytes:
        return np.array(self.ids(text), self.dtype).tobytes()

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Packed ids of words."""
        found, stems, tails = {}, {}, {b"": b""}

        def after_stem(tail: bytes) -> bytes:
            if tail not in tails:
                tails[tail] = self.packed(tail.decode())
            return tails[tail]

        for word in words:
            stem = word.rstrip(PUNCTUATION)  # a run of these is one unit
            ids = self.stems.get(stem.lower())
            if ids is not None:
                found[word] = ids + after_stem(word[len(stem):])
                continue
            text = stem.decode()
            lower = text.lower()
            if self.plain and lower.isalpha() and (lower.isascii() or max(text) < "\u0250"):  # Latin letters only
                stems[word] = lower, word[len(stem):]
            else:
                found[word] = self.packed(word.decode())
        distinct = list({stem for stem, _ in stems.values()})
        groups = [" ".join(distinct[i:i + 100]) for i in range(0, len(distinct), 100)]
        coded: list[bytes] = []
        for group in self.plain.encode_batch_fast(groups, add_special_tokens=False) if groups else []:
            ids = np.array(group.ids, self.dtype)
            raw, ends = ids.tobytes(), ((np.flatnonzero(self.last[ids]) + 1) * self.dtype.itemsize).tolist()
            coded += [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        by_stem = dict(zip(distinct, coded, strict=True))
        found.update((word, by_stem[stem] + after_stem(tail)) for word, (stem, tail) in stems.items())
        if len(self.stems) < self.limit:
            self.stems.update((stem.encode(), ids) for stem, ids in by_stem.items() if len(stem) <= 12)
        return found

    def word_ids(self, distinct: pa.Array) -> pa.Array:
        """Packed ids of distinct words, remembered or learned."""
        words = distinct.to_pylist()
        ids = list(map(self.known.get, words))
        new = self.learn({word for word, found in zip(words, ids, strict=True) if found is None})
        if len(self.known) < self.limit:  # short words are those that come back
            self.known.update((word, found) for word, found in new.items() if len(word) <= 12)
        return pa.array([new[word] if found is None else found for word, found in zip(words, ids, strict=True)], pa.large_binary())

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Packed ids of each text."""
        if not self.by_word:
            yield from (self.packed(text or "") for text in texts)
            return
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            split = pc.ascii_split_whitespace(pa.array(texts[first:first + TEXTS_AT_ONCE], pa.large_string()).fill_null(""))
            coded = split.values.dictionary_encode()
            words = coded.dictionary.cast(pa.large_binary())
            ids = pa.chunked_array([self.word_ids(words.slice(i, WORDS_AT_ONCE)) for i in range(0, len(words), WORDS_AT_ONCE)],
                                   pa.large_binary()).combine_chunks()
            by_text = pa.ListArray.from_arrays(split.offsets, ids.take(coded.indices))
            yield from pc.binary_join(by_text, pa.scalar(b"", pa.large_binary())).to_pylist()


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process; the words it remembers serve all its tasks."""
    return WordTokenizer(definition)


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Stored (part, source, before, doc_id, ids): a document's packed ids with the end id, and the
    tokens of its source that come before it in its part of the table."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, queued, part = word_tokenizer(definition.value), defaultdict(int), TaskContext.get().partitionId()
        end = np.array([end_id], coder.dtype).tobytes()
        for batch in (b.slice(first, TEXTS_AT_ONCE) for b in batches for first in range(0, b.num_rows, TEXTS_AT_ONCE)):
            sources, before, ids = batch.column("source").to_pylist(), [], []
            for source, raw in zip(sources, coder.encode(batch.column("text").to_pylist()), strict=True):
                ids.append(raw + end)
                before.append(queued[source])
                queued[source] += len(ids[-1]) // coder.dtype.itemsize
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.int32()), batch.column("source"), pa.array(before, pa.int64()),
                 batch.column("doc_id"), pa.array(ids, pa.binary()),
                 pa.array([len(x) // coder.dtype.itemsize for x in ids], pa.int64())],
                ["part", "source", "before", "doc_id", "ids", "tokens"])

    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(source, F.lit("")).alias("source"))
    return written(rows.mapInArrow(
        encode, "part int, source string, before bigint, doc_id bigint, ids binary, tokens bigint"), "token-ids")


@dataclass
class Phase:
    """``rounds`` equal rounds; per queue: tokens taken before the phase, and within a round."""

    first_window: int
    rounds: int
    start: np.ndarray  # [queue]
    taken: np.ndarray  # [window of the round + 1, queue] cumulative tokens of the queue
    offset: np.ndarray  # [window of the round, queue] where the queue's block begins in the window


def shares(weights: np.ndarray, total: int, limit: np.ndarray) -> np.ndarray:
    """Whole numbers that add up to ``total``, as near to the weights as ``limit`` allows."""
    out = np.minimum(np.floor(weights / weights.sum() * total).astype(np.int64), limit)
    while missing := total - int(out.sum()):
        open_queues = np.flatnonzero(out < limit)
        order = open_queues[np.argsort(-(weights[open_queues] / weights.sum() * total - out[open_queues]), kind="stable")]
        add = np.maximum(1, missing // len(order))
        for queue in order[:missing]:
            out[queue] += min(add, limit[queue] - out[queue], total - int(out.sum()))
    return out


def round_robin(quota: np.ndarray, windows: int, size: int, min_piece: int) -> np.ndarray:
    """Tokens each of ``windows`` windows takes from each queue; every queue ends with its quota."""
    takes, got = np.zeros((windows, len(quota)), np.int64), np.zeros(len(quota), np.int64)
    for window in range(windows):
        room = min(size, int(quota.sum() - got.sum()))
        while room:
            credit = np.where(got < quota, quota * ((window + 1) / windows) - got, -np.inf)
            queue = int(np.argmax(credit))
            take = min(room, int(quota[queue] - got[queue]), max(min_piece, int(np.ceil(credit[queue]))))
            takes[window, queue] += take
            got[queue] += take
            room -= take
    return takes


def schedule(totals: np.ndarray, weights: np.ndarray | None = None, size: int = WINDOW_TOKENS,
             round_windows: int = ROUND_WINDOWS, min_piece: int = MIN_PIECE) -> list[Phase]:
    """Phases that use up all queues. Without ``weights`` a queue's share is its share of the tokens
    left, so all queues last to the end; with them, the others share what an empty queue leaves."""
    left, window, phases = totals.astype(np.int64).copy(), 0, []
    while left.sum():
        share = np.where(left > 0, left if weights is None else weights, 0).astype(float)
        share = share if share.sum() > 0 else left.astype(float)
        # Windows for which every queue keeps up with its share.
        lasting = int(min(left[share > 0] * (share.sum() / share[share > 0])) // size)
        windows = max(1, min(round_windows, lasting))
        quota = shares(share, min(windows * size, int(left.sum())), left)
        rounds = max(1, int(min(left[quota > 0] // quota[quota > 0])))
        takes = round_robin(quota, windows, size, min_piece)
        phases.append(Phase(window, rounds, totals - left, np.vstack([0 * quota, np.cumsum(takes, 0)]),
                            np.cumsum(takes, 1) - takes))
        left, window = left - rounds * quota, window + rounds * windows
    return phases


def pieces(phases: list[Phase], queue: int, at: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(start in the document, length, window, offset) of the pieces of a document that begins after
    ``at`` tokens of its queue."""
    done = 0
    number = int(np.searchsorted([p.start[queue] for p in phases], at, "right")) - 1
    while done < length:
        phase = phases[number]
        taken = phase.taken[:, queue]
        turn, rest = divmod(at + done - int(phase.start[queue]), int(taken[-1])) if taken[-1] else (phase.rounds, 0)
        if turn >= phase.rounds:
            number += 1
            continue
        row = int(np.searchsorted(taken, rest, "right")) - 1
        take = min(length - done, int(taken[row + 1]) - rest)
        yield (done, take, phase.first_window + turn * (len(taken) - 1) + row,
               int(phase.offset[row, queue]) + rest - int(taken[row]))
        done += take


def pack_documents(docs: DataFrame, tokenizer_path: str, weights: Mapping[str, float] | None = None,
                   window_tokens: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, source, ids (packed little-endian, two bytes each up to 65,536 ids in the vocabulary).

    ``weights`` gives sources their target shares; by default every window mixes them as the table does.
    Null and empty texts are a single end id. A null or absent source is a source of its own. Repeated
    rows are packed as often as they occur. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = tokenised(docs, tokenizer_path, end_id)
    parts = written(rows.groupBy("part", "source").agg(F.sum("tokens").alias("tokens")), "queue-parts")
    weighted = spark.createDataFrame([(s, True) for s in weights or ()], "source string, weighted boolean")
    own = [(r["source"], int(r["total"])) for r in parts.groupBy("source").agg(F.sum("tokens").alias("total"))
           .join(F.broadcast(weighted), "source", "left").orderBy(F.desc_nulls_last("weighted"), F.desc("total"), "source")
           .limit(max(QUEUES, len(weights or ()))).collect()]
    all_tokens = int(parts.agg(F.sum("tokens")).first()[0] or 0)
    totals = np.array([n for _, n in own] + [all_tokens - sum(n for _, n in own)], np.int64)
    target = None if weights is None else np.array([weights.get(s, 0.0) for s, _ in own] + [0.0])
    plan = spark.sparkContext.broadcast(schedule(totals, target, window_tokens))

    numbers = spark.createDataFrame([(s, i) for i, (s, _) in enumerate(own)], "source string, queue int")
    queued = parts.join(F.broadcast(numbers), "source", "left").withColumn("queue", F.coalesce("queue", F.lit(len(own))))

    def before(*keys: str, order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("tokens").over(earlier), F.lit(0))

    # Whole parts first, then the sources within a part: no window holds all small sources of all parts.
    earlier_parts = queued.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens")).select(
        "queue", "part", before("queue", order="part").alias("parts_before"))
    offsets = queued.withColumn("in_part", before("queue", "part", order="source")).join(earlier_parts, ["queue", "part"]).select(
        "part", "source", "queue", (F.col("parts_before") + F.col("in_part")).alias("earlier"))
    offsets = F.broadcast(offsets) if parts.count() <= BROADCAST_ROWS else offsets
    size = rows.select(F.max(F.octet_length("ids") / F.col("tokens"))).first()[0] or 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = np.dtype(f"<u{int(size)}")
        for batch in batches:
            out = []
            for doc, source, queue, at, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(raw, dtype)
                for start, length, window, offset in pieces(plan.value, queue, at, len(ids)):
                    piece = ids[start:start + length]
                    out.append((doc, start, length, zlib.crc32(piece.astype("<u4").tobytes()), len(ids), window,
                                offset, source, piece.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 7 + [pa.string(), pa.binary()], strict=True)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "ids"])

    placed = rows.join(offsets, ["part", "source"]).select(
        "doc_id", "source", "queue", (F.col("earlier") + F.col("before")).alias("at"), "ids")
    return placed.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint, source string, ids binary")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 4,096 tokens."""
    return pack_documents(stored_table(spark, tables_dir, "documents"), default_tokenizer()).drop("ids")
