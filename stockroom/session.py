"""Spark session settings and the shared work folder.

Operators never create sessions; jobs and tests do, through ``build_session``.
Settings favour large inputs: adaptive execution re-plans joins at runtime
(broadcasting a side only when its measured size is under the threshold),
splits skewed join partitions and coalesces small shuffle partitions toward
128 MB; streaming state lives in RocksDB, off the JVM heap, so de-duplication
and balance state can outgrow memory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stockroom") -> SparkSession:
    """A session with the engine's settings; the web UI stays off."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode
    session without a setting gets a fresh private folder, so that tests and
    single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if root:
        if registered is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if registered:
        return registered.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stockroom jobs")
    root = tempfile.mkdtemp(prefix="stockroom-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """The path of a new, unique folder under the shared checkpoint folder; Spark creates it with the first write."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
