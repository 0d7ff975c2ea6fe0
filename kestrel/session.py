"""Session settings and the shared work folder.

Jobs that write tables (curated layers, dimensions, flag tables, snapshots)
write under the folder the cluster names as its checkpoint directory, so that
every executor sees the same files and lineage can be cut with ``checkpoint``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic, adaptive
# execution with skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams remember the ids of all events: on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "kestrel", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting.  Raises when neither is set: a job must not invent a
    machine-local folder on a cluster.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a folder "
            "shared by all executors")
    return directory.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output table ``name``."""
    return f"{checkpoint_root(spark)}/kestrel-{uuid.uuid4().hex[:12]}/{name}"
