"""Folder-level bookkeeping for tables stored as Parquet folders.

Appends and new versions are written into a fresh sub-folder and made visible by a marker file
written last, so a job that stops half-way leaves nothing a reader would pick up. Paths go through
Hadoop's FileSystem API, so the same code works on local disks, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folder names of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def mark_committed(spark: SparkSession, folder: str) -> None:
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMMIT_MARKER}"), True).close()


def committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def new_batch_name(prefix: str = "batch") -> str:
    return f"{prefix}={uuid.uuid4().hex}"


def committed_batches(spark: SparkSession, root: str, prefix: str = "batch") -> list[str]:
    """Paths of the committed batch folders under ``root``."""
    return [f"{root}/{name}" for name in child_dirs(spark, root)
            if name.startswith(prefix + "=") and committed(spark, f"{root}/{name}")]


def version_folder_name(number: int) -> str:
    """``v=<number>-<unique id>``: every attempt writes its own folder, so a retried or restarted
    writer never has to remove what an earlier attempt left behind."""
    return f"v={number:09d}-{uuid.uuid4().hex[:12]}"


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, path) of committed version folders, oldest first; of two committed attempts at the
    same version the later-named one counts."""
    out = {}
    for name in child_dirs(spark, root):
        if not name.startswith("v="):
            continue
        number = name[2:].split("-", 1)[0]
        if number.isdigit() and committed(spark, f"{root}/{name}"):
            path = f"{root}/{name}"
            out[int(number)] = max(out.get(int(number), path), path)
    return sorted(out.items())


def read_parquet_or_empty(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Union of Parquet folders with a fixed schema (DDL text or StructType); an empty frame when
    there are none."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
