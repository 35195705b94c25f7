"""Session settings and the shared work folder used for snapshots and state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rfmkit") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (session conf or SparkContext).
    Only a local-mode session without that setting gets a fresh folder under
    the system temporary directory, which is then registered on the session;
    on a cluster the setting is required, since a machine-local folder would
    not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every "
            "executor can reach before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="rfmkit-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Paths handed out by this process and not yet removed.
_work_paths: list[str] = []


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier run used, under the shared work folder."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _work_paths.append(path)
    return path


def remove_work_tables(spark: SparkSession) -> int:
    """Delete what this process's jobs have written to the shared work folder; returns how many tables and models.

    Jobs return frames that still read those tables, so call this once their results are written
    elsewhere. Paths chosen by the caller, and the tables of other processes, stay.
    """
    removed = 0
    while _work_paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(_work_paths.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed


def table_path(base_dir: str, table: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return os.path.join(base_dir, f"{table}.parquet")
