"""Personal data in texts, and the terms around it that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Each distinct value is a protected
entity. Removing the value isn't enough if a term in its documents occurs hardly anywhere else: that term
still points to the entity. How much it reveals is measured over the whole corpus, in documents,

    disclosure(entity, term) = PMI(entity; term) / information(entity),

pointwise mutual information as a share of the entity's own information content: 0 for an unrelated
term, 1 for one that never occurs without the entity. Terms from ``GENERALISE`` on are replaced by their
kind, from ``REMOVE`` on they are removed, wherever they stand in the entity's documents. Every rare word
seems to reveal what stands in the same text, so a pair also needs evidence: its log-likelihood ratio against
chance must exceed what the best of all terms of the corpus reaches by chance, but for a share ``CHANCE`` of
the entities. Texts without personal data stay as they are.

Positions are code points, end exclusive.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.common import spans_of_kind, stored_table, written

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
REPLACEMENTS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[TERM]", "")
GENERALISE, REMOVE = 0.7, 0.9
CHANCE = 0.01
COUNTER_ROWS = 500_000
COMMON = 0.01  # the share of texts from which a term counts as common

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]{2,}")  # short names and identifiers with digits included


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so long runs of letters without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Groups of four numbers within a dotted sequence, each at most 255."""
    for found in DOTTED.finditer(text):
        if found[0].count(".") >= 3:
            numbers = list(re.finditer("[0-9]+", found[0]))
            for i in range(0, len(numbers) - 3, 4):
                if all(len(x := n[0].lstrip("0")) <= 3 and int(x or 0) <= 255 for n in numbers[i:i + 4]):
                    yield found.start() + numbers[i].start(), found.start() + numbers[i + 3].end()


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data, sorted."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(a, 1, b) for a, b in addresses(text)]
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(found)


def mentions(docs: DataFrame) -> DataFrame:
    """Stored (row, doc_id, base, entities, terms): personal data per text, its distinct values, and, if there
    are any, the distinct terms of the text with their places outside personal data."""
    schema = ("row bigint, doc_id bigint, base array<struct<start:int,kind:int,end:int>>, entities array<string>, "
              "terms array<struct<term:string,at:array<struct<start:int,end:int>>>>")
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    term = pa.list_(pa.struct([("term", pa.string()), ("at", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    def places(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
        at: dict[str, list[dict]] = {}
        covered, following = 0, 0  # the furthest end of the spans that begin before the term's end
        for m in TERM.finditer(text):
            while following < len(spans) and spans[following][0] < m.end():
                covered = max(covered, spans[following][2])
                following += 1
            found = at.setdefault(m[0].lower(), [])
            if covered <= m.start():
                found.append({"start": m.start(), "end": m.end()})
        return [{"term": t, "at": x} for t, x in at.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            base, entities, terms = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = personal_data(text)
                base.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
                entities.append(list({f"{k}:{text[a:b].lower()}" for a, k, b in spans}))
                terms.append(places(text, spans) if spans else [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(base)), pa.int64()), batch.column("doc_id"), pa.array(base, span),
                 pa.array(entities, pa.list_(pa.string())), pa.array(terms, term)],
                ["row", "doc_id", "base", "entities", "terms"])
            row += len(base)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return written(rows.mapInArrow(scan, schema), "personal-data")


def term_documents(docs: DataFrame) -> DataFrame:
    """Stored (term, documents): in how many texts each term of the corpus occurs."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column("text"):
                counts.update({t.lower() for t in set(TERM.findall(value.as_py() or ""))})
                if len(counts) > COUNTER_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names)
                    counts.clear()
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names)

    names = ["term", "documents"]
    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(partial, "term string, documents bigint")
    return written(parts.groupBy("term").agg(F.sum("documents").alias("documents")), "term-documents")


def evidence(both: Column, own: Column, documents: Column, total: float) -> Column:
    """Half the log-likelihood ratio, in nats, of two things found in ``own`` and ``documents`` of ``total``
    texts, and together in ``both``, against their being independent."""
    def cell(n: Column, a: Column, b: Column) -> Column:
        return F.when(n > 0, n * F.ln(n / a * total / b)).otherwise(0.0)

    return (cell(both, own, documents) + cell(own - both, own, total - documents)
            + cell(documents - both, total - own, documents)
            + cell(total - own - documents + both, total - own, total - documents))


def harmless_terms(terms: DataFrame, total: float, most: int, generalise: float) -> DataFrame:
    """Common terms that reveal too little about any entity, even one found in ``most`` texts and never without the term.

    However large the corpus, there are at most 1 / ``COMMON`` times as many as a text has terms on average.
    """
    documents = F.col("documents")
    least = 0.999 * generalise * math.log2(max(total, most) / most)  # a little less, so rounding can't decide
    return terms.where((documents >= COMMON * total) & (F.log2(total / documents) < least)).select("term")


def find_disclosures(docs: DataFrame, chance: float = CHANCE, generalise: float = GENERALISE,
                     remove: float = REMOVE) -> DataFrame:
    """doc_id, base and spans per document: personal data, and it together with disclosing terms, each
    as (start, kind, end) sorted by start and kind, with kinds numbered as in ``KINDS``.

    Null and empty texts hold nothing. Repeated rows count as documents of their own and stay repeated.
    An empty table gives no rows. Other columns are ignored.
    """
    found, terms = mentions(docs), term_documents(docs)
    total, least = float(found.count()), math.log(max(1, terms.count()) / chance)
    own, both, documents = F.col("own"), F.col("both"), F.col("documents")
    held = found.select("row", F.explode("entities").alias("entity"))
    # No term gives more evidence than one found in exactly the entity's documents.
    judged = held.groupBy("entity").agg(F.count(F.lit(1)).alias("own")).where(evidence(own, own, own, total) >= least)
    harmless = harmless_terms(terms, total, judged.agg(F.max("own")).first()[0] or 1, generalise)
    # Hashing the few values of each text spares sorting its many terms; texts spread evenly over the tasks.
    values = held.join(judged, "entity").hint("shuffle_hash")
    together = (found.select("row", F.explode("terms").alias("x")).select("row", "x.*")
                .join(F.broadcast(harmless), "term", "left_anti").join(values, "row"))
    pairs = (together.groupBy("entity", "term").agg(F.first("own").alias("own"), F.count(F.lit(1)).alias("both"))
             .where(evidence(both, own, both, total) >= least))
    share = F.try_divide(F.log2(both * total / (own * documents)), F.log2(total / own))
    telling = terms.where(evidence(documents, documents, documents, total) >= least)  # the most that a term can give
    disclosing = (pairs.join(telling, "term").where((share >= generalise) & (evidence(both, own, documents, total) >= least))
                  .select("entity", "term", share.alias("share")))
    extra = (together.where(F.size("at") > 0).join(disclosing, ["entity", "term"])
             .select("row", "share", F.explode("at").alias("x")).groupBy("row", "x.start", "x.end").agg(F.max("share").alias("share"))
             .groupBy("row").agg(F.collect_list(F.struct(
                 "start", F.when(F.col("share") >= remove, 5).otherwise(4).alias("kind"), "end")).alias("extra")))
    return found.select("row", "doc_id", "base").join(extra, "row", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("extra", F.filter("base", lambda _: F.lit(False))))).alias("spans"))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with personal data and disclosing terms in ``text`` replaced or removed.

    Every row comes back once, whatever its id: ids may be null or repeated. All columns stay.
    """
    def rewrite(text: str | None, spans: list | None) -> str | None:
        if not text or not spans:
            return text
        out, at = [], 0
        for span in spans:
            if span["start"] >= at:
                out += [text[at:span["start"]], REPLACEMENTS[span["kind"]]]
            at = max(at, span["end"])
        return "".join([*out, text[at:]])

    rows = written(docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"),
                               F.monotonically_increasing_id().alias("doc_id")), "numbered-documents")
    spans = find_disclosures(rows, **thresholds).where(F.size("spans") > 0).select("doc_id", "spans")
    clean = F.udf(rewrite, "string", useArrow=True)("text", "spans")
    joined = rows.join(spans, "doc_id", "left").select("document", clean.alias("clean"))
    return joined.select(*[F.col("clean" if c == "text" else f"document.`{c}`").alias(c) for c in docs.columns])


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", names[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_disclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every stored document: counts, a digest of the pattern spans, all spans."""
    found = find_disclosures(stored_table(spark, tables_dir, "documents"))
    count = [spans_of_kind("base", i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *count, F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
