"""Versioned table publishing: a batch becomes visible all at once.

Each publish writes a new folder ``<root>/version=<n>``. Spark's commit protocol moves the files
into place on job commit and writes ``_SUCCESS`` last, and readers only take the newest version that
has it, so a reader never mixes two versions and never sees half a write. The folder being read is
never overwritten. This assumes one writer per table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions under ``root``, ascending."""
    fs, jpath, jvm = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:08d}"


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None, version: int | None = None) -> int:
    """Writes ``df`` as the next version of the table at ``root`` and returns its number.

    Passing ``version`` makes a replay idempotent: an already committed version is left as it is.
    """
    spark = df.sparkSession
    existing = published_versions(spark, root)
    if version is None:
        version = (existing[-1] + 1) if existing else 1
    elif version in existing:
        return version
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, version))
    return version


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    versions = published_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, versions[-1]))
