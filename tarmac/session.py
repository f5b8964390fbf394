"""Session construction and the shared folder that jobs write into.

Jobs that write tables, reports or streaming checkpoints put them under the session's
``spark.checkpoint.dir``, which on a cluster names a folder every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SCRATCH_SUBDIR = "tarmac"


def build_session(app: str = "tarmac", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed join
    partitions at run time; the session time zone is UTC so that calendar dates
    derived from landing timestamps do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for job outputs and checkpoints: the session's ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a private folder is created
    and registered as the checkpoint folder, so single-machine runs work out of the box.
    On a cluster the setting must be given, because a machine-local folder is not
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tarmac-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{SCRATCH_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


@contextmanager
def unsorted_partition_writes(spark: SparkSession, files: int = 16) -> Iterator[None]:
    """Let partitioned writes in this block keep a file open for each of a task's partition values.

    Spark otherwise first sorts all rows of a task by these values, which takes memory for all of them or
    spills them. A task with more than ``files`` values still sorts the rows that are left."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query in this block as soon as the query has ended.

    Otherwise they stay on the executors' disks until the driver happens to collect its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
