"""Rearranges texts so that a language model learns to fill in a missing middle.

A text is a row of units: runs of the letters A-Z in either case, and every other character on its own.
One match of the whole text against a repeated group keeps where each repetition ended, which gives the
number of units and both places to cut without walking over the text. A digest of the row's key decides
whether a text is rearranged, where it is cut and which part comes first, so any run gives the same result.

The parts are marked with ``<P>``, ``<S>`` and ``<M>``. Texts that hold a mark themselves stay plain, so
the original text can always be read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.common import stored_table

UNITS = regex.compile("([^A-Za-z]|[A-Za-z]+)*")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
BATCH_ROWS = 500  # rows whose old and new texts are held together


def rearranged(text: str, draws: tuple[int, int, int, int], rearranged_percent: int = REARRANGED_PERCENT,
               suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the new text."""
    ends = UNITS.fullmatch(text).ends(1)
    count = len(ends)
    if not text or draws[2] % 100 >= rearranged_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return count, "plain", None, None, text
    first, second = (ends[cut - 1] if cut else 0 for cut in sorted(draw % (count + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_percent:
        return count, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return count, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def infilling_texts(docs: DataFrame, key: str = "doc_id", seed: int = 1, rearranged_percent: int = REARRANGED_PERCENT,
                    suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: the key, n (units), form (plain, psm or spm), prefix_chars, middle_chars, output.

    ``psm`` texts read prefix, suffix, middle; ``spm`` texts suffix, prefix, middle. ``seed`` chooses another
    set of cuts. Null and empty texts are empty plain ones. Rows with equal keys are cut at equal draws, and a
    null key is one more key. Other columns are left out. An empty table gives no rows.
    """
    def digits(row_key: object) -> tuple[int, int, int, int]:
        digest = sha256(f"{seed}:{'' if row_key is None else row_key}".encode()).digest()
        return tuple(int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                rows = [rearranged(text or "", digits(row_key), rearranged_percent, suffix_first_percent)
                        for row_key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)]
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns],
                                                 [key, "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(key, F.col("text").cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(
        arrange, f"`{key}` {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, read back from a rearranged one and its form."""
    def between(first: str, second: str | None) -> Column:
        start = F.locate(first, output) + len(first)
        return F.substring(output, start, F.locate(second, output) - start if second else F.char_length(output))

    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(output))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every stored document is rearranged, with digests of the new text and of the one restored from it."""
    found = infilling_texts(stored_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
