"""Tables kept as a series of immutable versions under one folder.

A job that "replaces" a table writes a complete new version next to the old
ones and readers take the newest. Nothing is deleted or overwritten in place,
so a failed or concurrent write never damages the version readers are using.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_version(df: DataFrame, base: str, partition_by=None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``base`` and return its path."""
    path = f"{base.rstrip('/')}/{PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def versions(spark: SparkSession, base: str) -> list[str]:
    """Complete versions under ``base``, oldest first (a version counts once its _SUCCESS exists)."""
    root, fs = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(f"{base.rstrip('/')}/{name}")
    return sorted(out)


def latest_version(spark: SparkSession, base: str) -> str | None:
    found = versions(spark, base)
    return found[-1] if found else None


def read_latest(spark: SparkSession, base: str, schema=None, fmt: str = "parquet") -> DataFrame:
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete version under {base}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
