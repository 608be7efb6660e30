"""Spark session and shared-storage helpers.

Jobs that store tables (discrepancy lists, period snapshots, reports) write
below the folder named by ``spark.checkpoint.dir``.  On a cluster that folder
is shared storage visible to every executor, so stored tables survive the
loss of any executor and cut long lineages.  A machine-local temporary folder
is only used when Spark runs in local mode and no checkpoint folder is set.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions (one order reference can hold a
    large share of all rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when it is unset.

    On a cluster an unset folder is an error: a machine-local folder would not
    be visible to other executors.  In local mode a fresh temporary folder is
    used.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))  # the setting itself can't change any more
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it on shared storage (a reliable checkpoint).

    Used for intermediate results a job reads several times, such as the
    flagged orders: later branches scan the checkpoint instead of re-running
    the whole lineage, and a lost executor cannot force a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that a task of :func:`dealt_by` takes, more or less.
TASK_ROWS = 500_000


def dealt_by(df: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` partitioned by ``key``, in as many tasks as keep each at about ``task_rows`` rows.

    Adaptive execution merges partitions up to a size in compressed bytes.  Narrow
    rows then reach a task by the million, and sorting, joining and adding them up
    there takes memory that grows with the table.  So the number of partitions of a
    large table is fixed; that of a small one is left to adaptive execution.
    """
    spark = df.sparkSession
    tasks = df.count() // task_rows + 1
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/ledgerlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
