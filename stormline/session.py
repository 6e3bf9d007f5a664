"""Spark session settings and the shared work folder.

Jobs that write (landing tables, logs, stream stages and checkpoints) place
their output under the folder named by ``spark.checkpoint.dir``, which on a
cluster is a shared file system every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Streaming steps that keep state of their own run with this state store only.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings the jobs are planned for: adaptive execution (coalescing, skew
# splitting, runtime broadcast only under the size threshold), UTC session time
# and the Arrow path for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    **STATE_STORE,
}


def build_session(app_name: str = "stormline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_state_store(spark: SparkSession) -> None:
    """Let streams that start from here on keep their state in RocksDB, however the session was built.

    A stream that restarts goes on with the store its checkpoint names.
    """
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)


# What a shuffled task reads at most, before its rows are unpacked, and the tasks a scanned split may feed.
TASK_BYTES = 8 << 20
TASKS_PER_SPLIT = 16


def bound_shuffled_tasks(spark: SparkSession, splits: int) -> None:
    """Cut shuffles so that a task's rows, and the memory they take, do not grow with the input.

    Records shrink so much in a shuffle that tasks of Spark's default size hold millions of
    them. Adaptive execution joins small pieces again; finer settings of the session stay.
    """
    size, pieces = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(size, None) in (None, "64MB", f"{64 << 20}b"):
        spark.conf.set(size, f"{TASK_BYTES}b")
    wanted = splits * TASKS_PER_SPLIT
    if wanted > int(spark.conf.get(pieces, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(pieces, str(wanted))


def on_one_machine(spark: SparkSession) -> bool:
    """Whether tasks run in the session's own process, so that any local folder is shared."""
    return spark.sparkContext.master.split("[")[0] == "local"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session.

    In local mode (one machine) an unset folder is replaced by a new temporary
    one; on a cluster it must be set to shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and on_one_machine(spark):
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="stormline-"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before "
            "running jobs that write tables, logs or stream checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
