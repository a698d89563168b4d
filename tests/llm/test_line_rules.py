"""Repetition counts and shared lines against plain Python, on texts made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

from fulltime.llm.line_rules import judge_documents, without_boilerplate
from tests.llm.builders import ODD_TEXTS, SCHEMA, documents, sentence

NOTICE = "All rights reserved, contact the editors."
PHRASE = "one two three four five six "


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_walk_over_the_words(spark):
    texts = [*ODD_TEXTS, PHRASE * 3, PHRASE + "and then " + PHRASE, "a a a a a a", "a b c d e", "x\n \nx\ny\r\ny\r\nx",
             "50% of $3 <b> & | # *", " " + sentence(1), sentence(2, 3000) + " " + sentence(2, 40), "w " * 30_000,
             "a b c d e a b c d e a b c d", "\x0bq\x0cw\x85e r\x1ft"]
    found = {r["doc_id"]: r for r in judge_documents(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i]
        n, *_, repeated = expected = counts(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (n < 10 or 100 * repeated > 20 * n)


def rows_with_notices(spark):
    short = "So it goes on here with many more words than ten in all."
    rows = [(i, f"{sentence(i)}\n{NOTICE} {2000 + i}\n{sentence(i + 500)}", "news", "mine", 7, 1) for i in range(12)]
    rows += [(20 + i, f"{NOTICE.upper()}  {i}\n\n{NOTICE} 1\n{short}", "news", "mine", 7, 1) for i in range(2)]
    rows += [(30 + i, f"{NOTICE.upper()} 1\n{NOTICE} 2\n{short}", host, "mine", 7, 1) for i, host in enumerate(["blog", None])]
    return spark.createDataFrame(rows, SCHEMA)


def test_lines_are_counted_per_host_and_depleted_documents_rejected(spark):
    found = {r["doc_id"]: r for r in judge_documents(rows_with_notices(spark)).collect()}
    assert all(found[i]["kept"] and 0 < found[i]["common_share"] < 0.2 for i in range(12))
    assert not any(found[i]["kept"] or found[i]["base_failed"] for i in (20, 21))
    assert all(found[i]["kept"] and found[i]["common_share"] == 0 for i in (30, 31))
    assert all(r["kept"] for r in judge_documents(rows_with_notices(spark), line_documents=14).collect())


def test_boilerplate_leaves_the_texts(spark):
    docs = rows_with_notices(spark)
    cleaned = without_boilerplate(docs.union(docs.where("doc_id = 3")), line_documents=13)
    assert cleaned.columns == docs.columns
    found = sorted((r["doc_id"], r["text"], r["source"]) for r in cleaned.collect())
    assert [i for i, *_ in found] == sorted([*range(12), 3, 30, 31])
    assert all(text == f"{sentence(i)}\n{sentence(i + 500)}" for i, text, _ in found if i < 12)
    assert all(NOTICE in text for i, text, _ in found if i >= 30)


def test_tables_without_rows_or_host(spark):
    docs = documents(spark, [sentence(1)] * 11)
    assert judge_documents(docs.limit(0)).count() == 0
    assert without_boilerplate(docs.limit(0)).count() == 0
    assert [r["kept"] for r in judge_documents(docs.drop("source")).collect()] == [False] * 11
    assert [r["kept"] for r in judge_documents(docs).collect()] == [True] * 11
