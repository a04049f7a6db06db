"""Versioned Parquet tables.

A table is a folder of versions ``v=<n>``.  A version is complete once Spark
has written its ``_SUCCESS`` marker; readers take the highest complete
version.  Writing version n again replaces it, so a job that names its
version after a batch id can be replayed safely.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of a table, ascending."""
    fs, p, jvm = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` of the table, replacing a partial or earlier write of it."""
    path = version_path(root, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    versions = [v for v in list_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """The highest complete version (optionally below ``before``), or None."""
    v = latest_version(spark, root, before)
    if v is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, v))


def next_version(spark: SparkSession, root: str) -> int:
    v = latest_version(spark, root)
    return 0 if v is None else v + 1


def ensure_dir(path: str) -> None:
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local(path), exist_ok=True)
