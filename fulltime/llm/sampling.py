"""Sampled segmentations of texts into the pieces of a SentencePiece model, and their exact decoding.

Every way of cutting a word into pieces is a path through its lattice. Forward filtering sums the weights
of all paths up to each character; backward sampling then walks from the end, choosing each piece with
its share of that sum, so a segmentation is drawn with exactly the product of its piece weights. The
draws depend on the seed, the row's key and the place in the text alone: any run gives the same pieces.

The model file gives pieces ranks, not chances, so a piece's weight is (rank + 3) ** -``sharpness``. Words
keep the space before them; a line feed or a further space is a word of its own. Characters without a
piece become their bytes, as does a literal U+2581, which the model uses for spaces; so decoding restores
every text exactly.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.common import stored_table

SHARPNESS = 1.0
WORD = re.compile(r" ?[^ \n]+|[ \n]")
SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
CELLS = 1 << 18  # lattice cells handled at once
CHARACTERS = 6_000_000  # of the texts sampled together, which share the lattices of their words


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceSampler:
    """Samples and decodes piece ids with the model whose serialised form is ``model``."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.zeros(256, np.int32)
        self.text = [b""] * len(ids)
        pieces = []
        for i in ids:
            if processor.is_byte(i):
                value = int(processor.id_to_piece(i)[3:5], 16)
                self.byte_ids[value], self.text[i] = i, bytes([value])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                piece = processor.id_to_piece(i).replace(SPACE, " ")
                self.text[i] = piece.encode()
                pieces.append((piece, i, processor.get_score(i)))
        rank = {i: r for r, (_, i, _) in enumerate(sorted(pieces, key=lambda p: (-p[2], p[1])))}
        self.longest = max(len(p) for p, _, _ in pieces)
        by_length = defaultdict(list)
        for i, (piece, _, _) in enumerate(pieces):
            by_length[len(piece)].append(i)
        keys = np.zeros(len(pieces), np.uint64)
        for at in by_length.values():
            keys[at] = self.hashes(np.array([[ord(c) for c in pieces[i][0]] for i in at], np.uint64))[:, -1]
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([i for _, i, _ in pieces], np.int32)[order]
        self.weights = -sharpness * np.log(np.array([rank[i] + 3.0 for i in self.ids]))

    @staticmethod
    def hashes(codes: np.ndarray) -> np.ndarray:
        """Hash of every prefix of each row of character codes; the first column is the empty prefix."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + mixed(codes[:, i] + np.uint64(1))
        return out

    def lattice(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length: per word, end position and piece length, the running share of the
        pieces that end there, and their ids (a character without a piece: minus its code, less one)."""
        count, length = codes.shape
        reach = min(self.longest, length)
        prefix = self.hashes(codes)
        total = np.full((count, length + 1), -np.inf)
        total[:, 0] = 0
        share = np.ones((count, length, reach), np.float64)
        ids = np.zeros((count, length, reach), np.int32)
        power = np.append(np.uint64(1), np.cumprod(np.full(reach, BASE)))
        for end in range(1, length + 1):
            size = np.arange(1, min(reach, end) + 1)
            key = prefix[:, end, None] - prefix[:, end - size] * power[size]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            ids[:, end - 1, :len(size)] = self.ids[at]
            ids[:, end - 1, 0] = np.where(known[:, 0], ids[:, end - 1, 0], -codes[:, end - 1].astype(np.int64) - 1)
            weight = np.where(known, self.weights[at], -np.inf)
            weight[:, 0] = np.where(known[:, 0], weight[:, 0], -20.0)
            paths = total[:, end - size] + weight
            most = paths.max(1, keepdims=True)
            summed = np.cumsum(np.exp(paths - most), 1)
            total[:, end] = most[:, 0] + np.log(summed[:, -1])
            share[:, end - 1, :len(size)] = summed / summed[:, -1:]
        return share, ids

    def sample(self, texts: list[str | None], seeds: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text, drawn with its seed."""
        split = [WORD.findall(" " + t) if t else [] for t in texts]
        count = np.array([len(w) for w in split])
        places: dict[str, int] = {}
        word = np.fromiter((places.setdefault(w, len(places)) for ws in split for w in ws), np.int64, count.sum())
        text = np.repeat(np.arange(len(texts)), count)
        seed = mixed(seeds[text] + mixed((np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)).astype(np.uint64)))
        lengths = np.fromiter(map(len, places), np.int64, len(places))
        by_length = np.argsort(lengths, kind="stable")
        distinct, uses = list(places), np.argsort(word, kind="stable")
        first_use = np.searchsorted(word[uses], np.arange(len(places) + 1))
        found = []
        start = 0
        while start < len(by_length):
            length = int(lengths[by_length[start]])
            stop = min(int(np.searchsorted(lengths[by_length], length, "right")),
                       start + max(1, CELLS // (length * min(length, self.longest))))
            rows = by_length[start:stop]
            codes = np.frombuffer("".join(distinct[i] for i in rows).encode("utf-32-le"), np.uint32).reshape(-1, length)
            share, ids = self.lattice(codes.astype(np.uint64))
            # All uses of these words walk back from their ends together.
            use = np.concatenate([uses[first_use[i]:first_use[i + 1]] for i in rows])
            row = np.repeat(np.arange(len(rows)), first_use[rows + 1] - first_use[rows])
            end, step = np.full(len(use), length), 0
            while len(use):
                draw = (mixed(seed[use] + np.full(1, step + 1, np.uint64) * BASE) >> np.uint64(11)) * 2.0**-53
                size = (share[row, end - 1] <= draw[:, None]).sum(1)
                found.append((use, end.copy(), ids[row, end - 1, size]))
                end = end - size - 1
                on = end > 0
                use, row, end, step = use[on], row[on], end[on], step + 1
            start = stop
        if not found:
            return [np.zeros(0, np.int32) for _ in texts]
        use, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((end, use))
        use, piece = use[order], piece[order]
        bare = np.flatnonzero(piece < 0)
        size = np.ones(len(piece), np.int64)
        spelled = [chr(-int(p) - 1).encode() for p in piece[bare]]
        size[bare] = [len(s) for s in spelled]
        out = np.repeat(piece, size)
        out[np.repeat(piece < 0, size)] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return np.split(out, np.cumsum(np.bincount(text[use], size, len(texts)).astype(np.int64))[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces came from."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def piece_sampler(model: bytes, sharpness: float) -> PieceSampler:
    """The sampler of this worker process, which all its tasks use."""
    return PieceSampler(model, sharpness)


def groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and number of rows of slices that hold about ``CHARACTERS`` bytes, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, CHARACTERS + (ends[start - 1] if start else 0), "right")))
        yield start, stop - start
        start = stop


def sample_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", seed: int = 0,
                  sharpness: float = SHARPNESS) -> DataFrame:
    """One row per document: the key, n_pieces, piece_ids (array) and decoded, the text restored from them.

    Null and empty texts have no pieces and decode to an empty text. Rows with equal keys and texts get
    equal pieces; a null key is a key of its own. An empty table gives no rows.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model.value, sharpness)
        for batch in batches:
            for first, count in groups(batch.column(1)):
                part = batch.slice(first, count)
                keys = np.array([xxhash.xxh64_intdigest(str(k), seed) for k in part.column(0).to_pylist()], np.uint64)
                ids = sampler.sample(part.column(1).to_pylist(), keys)
                count = np.array([len(i) for i in ids], np.int64)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(count)).astype(np.int32), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(count), lists, pa.array([sampler.decode(i) for i in ids])],
                    [key, "n_pieces", "piece_ids", "decoded"])

    rows = docs.select(key, F.col("text").cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{key}` {kind}, n_pieces bigint, piece_ids array<int>, decoded string")


def sampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every stored document, with a digest of the text decoded from it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sample_pieces(stored_table(spark, tables_dir, "documents"), model)
    return found.select("doc_id", "n_pieces", "piece_ids", F.sha2("decoded", 256).alias("decoded_sha256"))
