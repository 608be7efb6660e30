"""Sessions on a machine that presets no folder for checkpoints."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from ledgerlens.session import dealt_by

JOB = """
from ledgerlens.session import build_session, materialize, new_run_dir
spark = build_session(master="local[1]")
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert materialize(spark.range(3)).count() == 3
path = new_run_dir(spark, "job")
spark.range(2).write.parquet(path)
assert spark.read.parquet(path).count() == 2 and new_run_dir(spark, "job").rsplit("/", 1)[0] == path.rsplit("/", 1)[0]
"""


def test_a_fresh_local_session_stores_and_checkpoints(tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    done = subprocess.run([sys.executable, "-c", JOB], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_large_tables_are_dealt_out_in_tasks_of_few_rows(spark):
    rows = spark.range(40_000).withColumn("key", F.col("id") % 20_000)
    tasks = dealt_by(rows, "key", task_rows=1000).withColumn("task", F.spark_partition_id())
    assert tasks.groupBy("task").count().agg(F.max("count")).first()[0] < 2000
    assert tasks.groupBy("key").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()
