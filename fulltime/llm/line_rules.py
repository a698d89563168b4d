"""Rejects documents that repeat themselves or consist of lines that many documents of their host share.

A text fails at once if it has too few words or if too many of them lie in repeated five-word windows.
Beyond that, menus, notices and other boilerplate show in how often a line occurs across documents: every
line is normalised and hashed, the distinct documents of each host that hold it are counted, and lines above
the limit are removed. A document that loses too much of its text that way is rejected.

Everything is a Spark expression. Per text only its counts and the hashes of its lines are stored; a line's
count is summed before it is shuffled, so a line in every document is no larger than others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.common import stored_table, written

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
REPEATED_PERCENT = 20
LINE_DOCUMENTS = 10  # a line in more documents of one host is boilerplate
LEAST_KEPT = 0.5  # of a text's characters, without its boilerplate
PROFILE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once per row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows that occur twice or more."""
    def windows(hashes: Column) -> Column:
        return F.when(F.size(hashes) < window, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(hashes) - window),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)])))

    def covered(found: Column) -> Column:
        # Equal windows are neighbours once sorted.
        def repeats(ordered: Column) -> Column:
            return F.filter(F.transform(ordered, lambda x, i: F.when(
                (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"]), x["at"])), lambda at: at.isNotNull())

        starts = let(F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), repeats)
        return F.aggregate(
            F.sort_array(starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, at: F.struct((acc["n"] + at + window - F.greatest(at, acc["end"])).alias("n"), (at + window).alias("end")),
            lambda acc: acc["n"])

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))


def normalised_lines(text: Column) -> Column:
    """The lines of a text without case, punctuation and the values of numbers."""
    return F.split(F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), r"\p{N}+", "0"), "\n", -1)


def text_of(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def host_of(docs: DataFrame, host: str) -> Column:
    return F.coalesce(docs[host].cast("string"), F.lit("")) if host in docs.columns else F.lit("")


def profiled(docs: DataFrame, key: str | None, host: str) -> DataFrame:
    """Stored (row, key, host, digest, the counts of PROFILE, lines): per line its hash, null if it is blank, and size."""
    text = text_of(docs)

    def removed(characters: str) -> Column:
        return F.char_length(text) - F.char_length(F.translate(text, characters, ""))

    filled = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lines = F.transform(normalised_lines(text), lambda line: F.struct(
        F.when(F.btrim(line) != "", F.xxhash64(F.btrim(line))).alias("hash"), F.char_length(F.btrim(line)).alias("size")))
    counts = let(words_of(text), lambda words: F.struct(F.size(words).alias("n"), repeated_words(words).alias("repeated")))
    rows = docs.select(
        (docs[key] if key else F.lit(None)).alias("key"), host_of(docs, host).alias("host"), F.md5(text).alias("digest"), counts.alias("counts"),
        (F.char_length(text) - removed(SPACES)).cast("bigint").alias("word_chars"), removed(SYMBOLS).cast("bigint").alias("n_symbols"),
        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"), lines.alias("lines"))
    return written(rows.select(
        F.monotonically_increasing_id().alias("row"), "key", "host", "digest", F.col("counts.n").cast("bigint").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("counts.repeated").cast("bigint").alias("n_repeat_words"), "lines"), "line-profiles")


def boilerplate(profiles: DataFrame, line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Stored (host, hash) of the lines that more than ``line_documents`` documents of the host hold."""
    held = profiles.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash")).where("hash IS NOT NULL")
    counts = held.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("documents"))
    return written(counts.where(F.col("documents") > line_documents).select("host", "hash"), "boilerplate-lines")


def losses(profiles: DataFrame, common: DataFrame) -> DataFrame:
    """(row, lost, places): characters and places of each document's boilerplate lines."""
    lines = profiles.select("row", "host", F.posexplode("lines").alias("place", "line"))
    return (lines.select("row", "host", "place", F.col("line.hash").alias("hash"), F.col("line.size").alias("size"))
            .join(common, ["host", "hash"])
            .groupBy("row").agg(F.sum("size").alias("lost"), F.collect_list("place").alias("places")))


def verdicts(profiles: DataFrame, lost: DataFrame, least_kept: float = LEAST_KEPT) -> DataFrame:
    """``profiles`` with base_failed, common_share (of the text's characters) and kept."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    size = F.aggregate("lines.size", F.lit(0).cast("bigint"), lambda total, n: total + n)
    share = F.coalesce(F.col("lost") / F.nullif(size, F.lit(0)), F.lit(0.0))
    judged = profiles.join(lost, "row", "left")
    return judged.select(*[c for c in profiles.columns if c != "lines"], "places", failed.alias("base_failed"),
                         share.alias("common_share"), (~failed & (share <= 1 - least_kept)).alias("kept"))


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", line_documents: int = LINE_DOCUMENTS,
                    least_kept: float = LEAST_KEPT) -> DataFrame:
    """One row per document: the key, the counts of PROFILE, base_failed, common_share and kept.

    Null and empty texts have no words and fail. Repeated rows are documents of their own. Documents without
    a host, or a table without that column, count as one host. Other columns are left out. An empty table
    gives no rows.
    """
    profiles = profiled(docs, key, host)
    found = verdicts(profiles, losses(profiles, boilerplate(profiles, line_documents)), least_kept)
    return found.select(F.col("key").alias(key), *PROFILE, "base_failed", "common_share", "kept")


def without_boilerplate(docs: DataFrame, host: str = "source", line_documents: int = LINE_DOCUMENTS,
                        least_kept: float = LEAST_KEPT) -> DataFrame:
    """The kept documents, with their host's boilerplate lines taken out of the texts; all columns stay."""
    profiles = profiled(docs, None, host)
    found = verdicts(profiles, losses(profiles, boilerplate(profiles, line_documents)), least_kept)
    # Equal texts of one host lose the same lines, so one verdict serves all copies.
    kept = found.where("kept").dropDuplicates(["host", "digest"]).select("host", "digest", "places")
    rows = docs.select(F.struct("*").alias("document"), host_of(docs, host).alias("host"), F.md5(text_of(docs)).alias("digest"))
    rest = let(F.split("document.text", "\n", -1), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places"), lambda place: F.get(lines, place)), "\n"))
    cleaned = F.when(F.size("places") > 0, rest).otherwise(F.col("document.text"))
    return rows.join(kept, ["host", "digest"]).select(F.col("document").withField("text", cleaned).alias("document")).select("document.*")


def document_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    return judge_documents(stored_table(spark, tables_dir, "documents")).drop("common_share")
