"""Rearranged texts against a walk over their units, and their exact restoration."""

from __future__ import annotations

import re
from hashlib import sha256

import pyspark.sql.functions as F

from fulltime.llm.infilling import infilling_texts, restored
from tests.llm.builders import ODD_TEXTS, documents, sentence


def expected(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_text_is_cut_as_by_a_walk_and_restored(spark):
    odd = [*ODD_TEXTS, "<P>taken", "a<S>b", "<M>", "<<S", "S><P", "<P", "M>" * 9, "line\nbreak\r\n", "a1b22é"]
    texts = odd + [sentence(i, i % 7) + "< P>" * (i % 3) for i in range(300)] + ["ab, " * 250_000]
    found = infilling_texts(documents(spark, texts)).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:6] == expected(row["doc_id"], texts[row["doc_id"]])
        assert row["restored"] == (texts[row["doc_id"]] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_keys_may_be_null_or_repeated_and_tables_empty(spark):
    docs = spark.createDataFrame([(None, "two words"), (5, "two words"), (5, "two words")], "id bigint, text string")
    found = infilling_texts(docs, key="id").collect()
    assert len(found) == 3 and found[1] == found[2]
    assert infilling_texts(docs.limit(0), key="id").count() == 0
