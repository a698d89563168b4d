"""Small document tables for the corpus operators. All texts, addresses and credentials are made up."""

from __future__ import annotations

import os
import random

WORDS = "amber birch cedar dune ember fjord grove haven inlet jetty knoll ledge marsh north ocean pines".split()
SCHEMA = "doc_id bigint, text string, source string, spans string, `start` int, n_chars bigint"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(seed: int, count: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def documents(spark, texts: list[str | None], first_id: int = 0):
    """Documents with two more columns, whose names the operators use themselves."""
    rows = [(first_id + i, t, None if i % 5 == 4 else f"s{i % 3}", "mine", 7, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# A null, an empty text, white space, a very long word, text beyond the basic plane, a literal U+2581.
ODD_TEXTS = [None, "", " \n\t ", "x" * 50_000, "naïve 😀😀  két szó\n\n▁ok ", "a"]
