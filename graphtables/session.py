"""Spark session helpers: a local session for development and the durable state folder.

Iterative operators write the state of every completed round below the folder that the
cluster names in ``spark.checkpoint.dir``.  That folder must be on storage every executor
and the driver can reach (HDFS, S3, ...), so a lost executor or a restarted job can pick the
state up again.  Only a local session may fall back to a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the graph jobs on any cluster: adaptive execution re-plans joins from
# measured sizes, splits skewed partitions (celebrity accounts) and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Extra settings for a cluster.  Streaming state (per-pair follow decisions) grows with the
# graph; RocksDB keeps it on local disk instead of the executor heap.  Small local runs are
# faster with the default in-memory provider.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "graphtables") -> SparkSession:
    """A local session for development, tests and the timing script."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative graph jobs need a shared folder "
            "(for example an HDFS or object-store path) to keep their round state"
        )
    folder = tempfile.mkdtemp(prefix="graphtables-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of an iterative job, below the checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return _join(base, f"{job}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of every write made inside as soon as it is complete.

    Otherwise they stay until the driver happens to collect its garbage, so a job of many writes fills
    the local disks with files that nothing reads any more.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    The files outlive executors, so later steps neither recompute ``df`` nor lose it, and row ids
    drawn while writing stay fixed.
    """
    path = _join(new_state_dir(df.sparkSession, name), "table")
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
