"""The corpus pipeline: from raw documents to packed training sequences.

    run(spark, tables_dir)

takes ``documents`` through four stages: texts of low quality go, one document of each near-duplicate group
stays, secrets are replaced, and what is left is packed into sequences. Every stage but the last returns the
columns of ``documents`` and is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm.common import stored_table, written
from fulltime.llm.packing import default_tokenizer, pack_documents
from fulltime.llm.quality import good_documents
from fulltime.llm.secrets import redact_secrets
from fulltime.llm.simhash import near_duplicates


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text scores as good; the classifier learns from the stored labels."""
    return good_documents(docs, stored_table(spark, tables_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once if its row is repeated.
    Documents without an id can't be told apart and all stay."""
    named = docs.where(F.col("doc_id").isNotNull())
    first = near_duplicates(named).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return named.dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi").select(*docs.columns).unionByName(
        docs.where(F.col("doc_id").isNull()))


def replace_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row per piece of a document in a training sequence, with its token ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scans", replace_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result but the last is stored and read again."""
    docs = stored_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
