"""Formats conversations for training, with turns that several of them share emitted once.

Conversations that begin alike form a prefix tree. They are sorted by their turns, so that the tree is
walked depth first, and each conversation adds only the turns that its predecessor doesn't have: one row
of new tokens, the position id of the first of them, and the intervals of the stream that they may attend
to besides the row itself, i.e. their ancestors. Attention within a row is causal.

The rows of one ``shard`` form one stream. Shards are cut where Spark cuts the sorted conversations, so one
first turn may fill any number of them; each shard repeats at most one path of shared turns and can be read
alone.

The template marks turns as ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line feed. Inside texts and
roles a backslash goes into every ``<|`` (``<\\|``, and one more into each that has some already), so no text
can end its turn; :func:`unescaped` reverses it. The loss covers the texts of assistant turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
FORMATTED = ("shard int, conv_id bigint, stream_start bigint, token_ids array<int>, position_start bigint, "
             "attends array<struct<start:bigint,end:bigint>>, turn_ends array<int>, loss array<struct<start:int,end:int>>")


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def in_one_line(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def as_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


def load_tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # control strings of the tokenizer are ordinary text here
    return tokenizer


def conversations_in_order(turns: DataFrame) -> DataFrame:
    """One row (conv_id, turns) per conversation, range-partitioned and sorted by the turns' digests."""
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Equal conversations differ in their ids, so even a very common one spreads over partitions.
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    return keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) to the rows described above, in stream order within a shard.

    Turns are sorted by number, then role and text, null numbers first; repeated rows are turns of their
    own. Null roles and texts are empty ones. A conversation equal to its predecessor adds no tokens. An
    empty table gives no rows. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = turns.sparkSession.sparkContext.broadcast(file.read())

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = load_tokenizer(definition.value), TaskContext.get().partitionId()
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        path: list[tuple[str, str, int, int]] = []  # role, text, start and end in the stream
        stream = 0
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                part, rows = batch.slice(first, 100), []
                for conv_id, said in zip(part.column("conv_id").to_pylist(), part.column("turns").to_pylist(), strict=True):
                    same = 0
                    while same < min(len(path), len(said)) and path[same][:2] == (said[same]["role"], said[same]["text"]):
                        same += 1
                    path, ids, ends, loss, attends = path[:same], [], [], [], []
                    for _, _, start, end in path:
                        if attends and attends[-1]["end"] == start:
                            attends[-1]["end"] = end
                        else:
                            attends.append({"start": start, "end": end})
                    for turn in said[same:]:
                        start = len(ids)
                        ids += encode(f"{START}{in_one_line(turn['role'])}\n")
                        text = encode(escaped(turn["text"]))
                        if turn["role"] == TRAINED_ROLE:
                            loss.append({"start": len(ids), "end": len(ids) + len(text)})
                        ids += text + encode(f"{STOP}\n")
                        ends.append(len(ids))
                        path.append((turn["role"], turn["text"], stream + start, stream + len(ids)))
                    shared = sum(a["end"] - a["start"] for a in attends)
                    rows.append({"shard": shard, "conv_id": conv_id, "stream_start": stream, "token_ids": ids,
                                 "position_start": shared, "attends": attends, "turn_ends": ends, "loss": loss})
                    stream += len(ids)
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    span = lambda kind: pa.list_(pa.struct([("start", kind), ("end", kind)]))
    schema = pa.schema([("shard", pa.int32()), ("conv_id", pa.int64()), ("stream_start", pa.int64()),
                        ("token_ids", pa.list_(pa.int32())), ("position_start", pa.int64()),
                        ("attends", span(pa.int64())), ("turn_ends", pa.list_(pa.int32())), ("loss", span(pa.int32()))])
    return conversations_in_order(turns).mapInArrow(emit, FORMATTED)


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What a trainer sees: per row of :func:`format_conversations`, in its order, the conversation that its
    tokens and the intervals they attend to spell. Columns: conv_id, n_turns, turns_sha256 (of role, line
    feed, text, line feed per turn), loss_chars and loss_sha256 (of all text under the loss), formatted_chars."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = formatted.sparkSession.sparkContext.broadcast(file.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        decode = lambda ids: tokenizer.decode(ids, skip_special_tokens=False) if ids else ""
        kept: list[tuple[int, int, str, str]] = []  # of each turn in view: stream interval, text, text under the loss
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                kept = [k for k in kept if any(a["start"] <= k[0] and k[1] <= a["end"] for a in row["attends"])]
                ids, start = row["token_ids"], 0
                for end in row["turn_ends"]:
                    under = "".join(decode(ids[x["start"]:x["end"]]) for x in row["loss"] if start <= x["start"] < end)
                    kept.append((row["stream_start"] + start, row["stream_start"] + end, decode(ids[start:end]), under))
                    start = end
                whole = "".join(k[2] for k in kept)
                turns = [(as_role(m[1]), unescaped(m[2])) for m in TURN.finditer(whole)]
                loss = "".join(unescaped(k[3]) for k in kept)
                out.append((row["conv_id"], len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            len(loss), sha256(loss.encode()).hexdigest(), len(whole)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    names = [x.split()[0] for x in schema.split(", ")]
    return formatted.mapInArrow(read, schema)
