"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "marquee", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect.

    Adaptive execution with skew-join splitting; UTC; no web UI; streaming
    state in RocksDB with changelog checkpoints, so per-code and per-day
    stream state can outgrow memory and each batch uploads only its changes;
    checkpoint files of DataFrames that are no longer referenced are removed
    by Spark's cleaner, so repeated renders and loads do not pile them up.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
         .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
         .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and exports.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, which is then set as the
    session's checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="marquee-work-")
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir() or d
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
