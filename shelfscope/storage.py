"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Written tables and streaming checkpoints go under ``spark.checkpoint.dir``,
which on a cluster names storage every executor can reach. Only in local mode
is a fresh local folder taken when the setting is absent.

What a run writes for its own use lies in one folder, which ``release_run`` deletes
when the run's results are no longer needed. Tables that outlive a run lie in ``tables``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Rows that a task groups, about, when they are mostly different. Sales lines of that number take some 100 MB.
TASK_ROWS = 100_000
#: The folder that this process made for each Spark application's own use.
_run_folders: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up in local mode when unset."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name shared storage on a cluster")
        path = tempfile.mkdtemp(prefix="shelfscope-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of a table that every run replaces or merges into."""
    return os.path.join(shared_dir(spark), "shelfscope", "tables", name)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet into the shared folder and read again.

    Its parts are computed once, a lost executor costs no more than a new read,
    nothing stays in memory, and the planner knows its size.
    """
    path = new_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into parts of about ``TASK_ROWS`` rows, of ``rows`` in all.

    Grouping by these keys then needs no other exchange, and the memory of a task
    doesn't grow with the table.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, rows // TASK_ROWS), *keys)


def new_location(spark: SparkSession, label: str) -> str:
    """A folder name for this run's own use that no earlier one had."""
    run = _run_folders.setdefault(spark.sparkContext.applicationId, os.path.join(shared_dir(spark), "shelfscope", f"run-{uuid.uuid4().hex}"))
    return os.path.join(run, f"{label}-{uuid.uuid4().hex}")


def release_run(spark: SparkSession) -> None:
    """Deletes everything that this run wrote for its own use; DataFrames that read it can't be used any more."""
    run = _run_folders.pop(spark.sparkContext.applicationId, None)
    if run is not None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
