"""Batch-numbered output folders on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

from emporium.sources.files import file_system

BATCH_PREFIX = "batch="
COMMIT_MARK = "_SUCCESS"


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def committed_batches(spark: SparkSession, base: str) -> list[int]:
    """Ids of the batch folders under ``base`` whose write completed."""
    fs, p = file_system(spark, base)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BATCH_PREFIX):
            if fs.exists(status.getPath().suffix("/" + COMMIT_MARK)):
                ids.append(int(name[len(BATCH_PREFIX):]))
    return sorted(ids)


def latest_before(spark: SparkSession, base: str, batch_id: int) -> str | None:
    """Folder of the newest committed batch older than ``batch_id``."""
    older = [i for i in committed_batches(spark, base) if i < batch_id]
    return batch_path(base, older[-1]) if older else None
