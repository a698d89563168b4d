"""Secrets in texts, found with Spark expressions only.

Three patterns find assigned credentials, access keys and long hexadecimal strings. Beyond them, every
longer string of key-like characters is a candidate: a window slides over it, the counts of its
characters are kept up by one addition and one removal per step, and the candidate is a secret if some
window's Shannon entropy reaches the limit of its character class. Strings of several words, such as
paths, aren't secrets unless they hold digits and are long; short numbers aren't either. Candidates that match the allow
list (placeholders, examples) are suppressed; pattern matches never are. A candidate inside a pattern
match adds nothing and is left out; one that reaches beyond it is a span of its own.

All positions are code points, end exclusive. Null and empty texts hold no secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.common import spans_of_kind, stored_table

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"  # the same spans as maximal runs of at least 32
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
WINDOW, SHORT_WINDOW = 20, 16  # candidates shorter than the first are judged by the second
# Character classes by alphabet, with the entropy in bits that a window of a random string exceeds.
HEX_ALPHABET = "0123456789abcdef"
KEY_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
HEX_BITS, KEY_BITS = 2.8, 3.6
SHORT_HEX_BITS, SHORT_KEY_BITS, SHORT_LETTER_BITS = 2.6, 3.3, 3.6
# Paths and compound names reach the entropy of keys, but consist of words: few characters are left without them.
WORDS = "[A-Z]?[a-z]{3,}|[A-Z]{4,}|[+/_-]"
LOOSE = 6
ONE_CASE = "^([A-Z]?[a-z]+|[A-Z]+)$"  # a single run of letters; no word of this length has a key's entropy
ALLOWED = r"(?i)example|sample|dummy|placeholder|changeme|your|x{6,}|0{8,}|1234567|abcdef[g0]"
REPLACEMENT = "[SECRET]"
BLOCK = 256


SPANS = "array<struct<start:int,kind:int,end:int,match:string>>"


def placed(text: Column, matches: Column, pattern: str, kind: int) -> Column:
    """Spans (start, kind, end, match) of all ``matches`` of ``pattern``: the pieces of text between
    them, which splitting at the same pattern gives, tell where each begins.

    The matches are placed in blocks, since every span added to a list copies that list.
    """
    def add_span(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(x["match"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], F.array(F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["match"].alias("match"))))).alias("out"))

    def add_block(acc: Column, block: Column) -> Column:
        spans = F.aggregate(block, F.struct(acc["at"].alias("at"), F.array().cast(SPANS).alias("out")), add_span)
        return F.transform(F.array(spans), lambda x: F.struct(
            x["at"].alias("at"), F.concat(acc["out"], F.array(x["out"])).alias("out")))[0]

    gaps = F.split(text, pattern, -1)
    blocks = F.transform(F.array(F.arrays_zip(gaps.alias("gap"), matches.alias("match"))), lambda pairs: F.transform(
        F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda first: F.slice(pairs, first, BLOCK)))[0]
    spans = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("out")), add_block,
                        lambda acc: F.flatten(acc["out"]))
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPANS))


def highest_entropy(candidate: str, alphabet: str, window: int = WINDOW) -> str:
    """SQL for the highest Shannon entropy of any window of ``candidate`` (an SQL column or variable).

    With counts c over a full window of w characters, entropy is log2(w) - sum(c log2 c) / w. Each
    step adds the entering character, drops the leaving one and corrects the sum for those two. The
    characters' places in the alphabet are looked up once, so the time grows with the length alone.
    """
    def term(count: str) -> str:
        return f"IF({count} > 1, {count} * log2({count}), 0D)"

    places = f"transform(split({candidate}, ''), character -> instr('{alphabet}', character))"
    return f"""transform(array({places}), places -> aggregate(
        sequence(1, char_length({candidate})),
        named_struct('n', array_repeat(0D, {len(alphabet)}), 's', 0D, 'best', 0D),
        (acc, i) -> aggregate(
            array(named_struct('c', places[i - 1], 'd', 1D), named_struct('c', IF(i > {window}, get(places, i - 1 - {window}), 0), 'd', -1D)),
            acc,
            (a, e) -> IF(e.c = 0, a, named_struct(
                'n', transform(a.n, (c, k) -> IF(k = e.c - 1, c + e.d, c)),
                's', a.s - {term("a.n[e.c - 1]")} + {term("(a.n[e.c - 1] + e.d)")},
                'best', a.best)),
            a -> named_struct('n', a.n, 's', a.s,
                'best', IF(i < {window}, a.best, greatest(a.best, log2({window}D) - a.s / {window})))),
        acc -> acc.best))[0]"""


def looks_random(candidate: str) -> str:
    """SQL for whether ``candidate`` has the entropy of a key of its length and character class."""
    loose = f"char_length(regexp_replace({candidate}, '{WORDS}', '')) >= {LOOSE}"
    return f"""CASE
        WHEN char_length({candidate}) >= {WINDOW} THEN IF({candidate} rlike '^[0-9a-f]+$',
            {highest_entropy(candidate, HEX_ALPHABET)} >= {HEX_BITS},
            ({candidate} rlike '[0-9]|{ONE_CASE}' OR {loose}) AND {highest_entropy(candidate, KEY_ALPHABET)} >= {KEY_BITS})
        WHEN {candidate} rlike '^[0-9]+$' THEN false
        WHEN {candidate} rlike '^[0-9a-f]+$' THEN {highest_entropy(candidate, HEX_ALPHABET, SHORT_WINDOW)} >= {SHORT_HEX_BITS}
        ELSE ({candidate} rlike '{ONE_CASE}' OR {loose}) AND {highest_entropy(candidate, KEY_ALPHABET, SHORT_WINDOW)}
            >= IF({candidate} rlike '{ONE_CASE}', {SHORT_LETTER_BITS}, {SHORT_KEY_BITS}) END"""


def spans_of(docs: DataFrame, allowed: str) -> DataFrame:
    """(document, base, spans): every row as a struct, its pattern spans and all its spans."""
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    patterns = (ASSIGN, ACCESS, HEX, CANDIDATE)
    hits = docs.select(F.struct("*").alias("document")).withColumn("hits", F.struct(*[
        F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for p, k in zip(patterns, KINDS, strict=True)]))
    found = hits.withColumn("found", F.struct(*[
        placed(text, F.col("hits")[k], p, i).alias(k) for i, (p, k) in enumerate(zip(patterns, KINDS, strict=True))]))
    base = F.concat(
        F.filter("found.assign", lambda x: F.char_length(F.regexp_extract(x["match"], ASSIGN, 2)) >= 8),
        F.filter("found.access", lambda x: F.char_length(x["match"]) >= 16),
        F.col("found.hex"))
    found = found.withColumn("base", F.array_sort(F.transform(base, lambda x: x.dropFields("match"))))
    random_enough = F.expr(f"filter(found.entropy, x -> {looks_random('x.match')})")
    extra = F.filter(random_enough, lambda x: ~x["match"].rlike(allowed) & ~F.exists(
        "base", lambda b: (b["start"] <= x["start"]) & (x["end"] <= b["end"])))
    spans = F.array_sort(F.concat("base", F.transform(extra, lambda x: x.dropFields("match"))))
    return found.select("document", "base", spans.alias("spans"))


def find_secrets(docs: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """``docs`` with two more columns: ``secret_spans``, all spans (start, kind, end) sorted by start and
    kind, where kind counts from 0 in the order of ``KINDS``, and ``secret_base``, those of the three patterns.

    Existing columns of these names are replaced. Repeated rows and other columns stay as they are.
    """
    others = [F.col("document")[c].alias(c) for c in docs.columns if c not in ("secret_base", "secret_spans")]
    return spans_of(docs, allowed).select(*others, F.col("base").alias("secret_base"), F.col("spans").alias("secret_spans"))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", names[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by ``[SECRET]`` and ``n_chars``, if present, brought up to date.

    Overlapping secrets become one replacement. Texts without secrets, null ones included, stay as they are.
    """
    text = F.col("document.text")
    # Kept pieces: from the furthest end so far to the next start.
    pieces = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda acc, x: F.struct(
            F.greatest(acc["at"], x["end"]).alias("at"),
            F.when((x["start"] < acc["at"]), acc["out"]).otherwise(F.concat(acc["out"], F.array(
                F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit(REPLACEMENT)))).alias("out")),
        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.char_length(text))))
    redacted = spans_of(docs, ALLOWED).select(
        "document", F.when(F.size("spans") > 0, pieces).otherwise(text).alias("text"), (F.size("spans") > 0).alias("changed"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("changed"), F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(
            F.col("document.n_chars"))
    return redacted.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every stored document: counts per pattern, a digest of the pattern spans, all spans."""
    found = find_secrets(stored_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = [spans_of_kind("secret_base", i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])]
    return found.select("doc_id", *count, F.sha2(span_text("secret_base"), 256).alias("base_sha256"),
                        span_text("secret_spans").alias("spans"))
