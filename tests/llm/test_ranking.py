"""Ranked search against scoring every document by the formula itself."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fulltime.llm import ranking
from tests.llm.builders import ODD_TEXTS, documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    held = Counter(t for _, c in counts for t in c)
    total, every = len(counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            norm = 100 - 50 + 50 * c.total() * total // every
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in set(terms(text)) & c.keys())
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block_terms", [20, ranking.BLOCK_TERMS])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block_terms)
    draw = random.Random(7)
    rare = [f"rare{i}" for i in range(400)]
    texts = [*ODD_TEXTS, "É é Éa_B", "amber " * 700, "x1-y2_z3\x00q"]
    texts += [sentence(i % 500, 5 + i % 60) + " " + " ".join(draw.choices(rare, k=i % 9)) for i in range(900)]
    items = [(i, sentence(i, 3) + " " + " ".join(draw.choices(rare, k=i % 6))) for i in range(12)]
    items += [(20, None), (21, "?!"), (22, "É ÉA b"), (23, "Amber AMBER unheard"), (24, "x1 Z3")]
    found = ranking.rank_documents(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), k=8)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == every_score(list(enumerate(texts)), items, 8)


def test_repeated_items_and_documents_and_empty_tables(spark):
    docs = documents(spark, [sentence(1), sentence(2), sentence(3)])
    docs = docs.unionByName(docs.where("doc_id = 1"))
    items = spark.createDataFrame([(1, "amber"), (1, "birch"), (2, "amber birch")], "item_id bigint, text string")
    found = sorted(map(tuple, ranking.rank_documents(docs, items).collect()))
    assert [r[1:] for r in found if r[0] == 1] == [r[1:] for r in found if r[0] == 2]
    assert [r[1] for r in found if r[0] == 1] == list(range(1, len(found) // 2 + 1))
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
