"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "sensorflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    UTC is pinned because every date column (ingest_date, metric buckets) is a
    UTC calendar date. AQE is on so joins against the device registry switch
    to broadcast at run time when the registry is small, and split skewed
    partitions (one gateway can send a large share of the feed) when it is not.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC, as every layer's dates are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_in_small_parts(spark: SparkSession, parts_per_core: int = 16) -> None:
    """Read large tables in many tasks per core, unless the session already says in how many.

    Messages compress well: one part for each core would hold millions of them,
    and the slowest task would last as long as the whole job.
    """
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", parts_per_core * spark.sparkContext.defaultParallelism)


def write_small_tables_in_parallel(spark: SparkSession) -> None:
    """Let small shuffles feed a task for each core, unless the session already says how large a task's part is.

    A layer's rows go to a file for each partition of the table, and it takes
    much longer to create a small file than to fill it.
    """
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize", None) is None:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16KB")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    ``spark.checkpoint.dir`` (or the context's checkpoint directory) names it.
    Where neither is set, it is a folder in the session's warehouse, which all
    executors can reach too. It is never a temporary folder of one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoints at the shared root when only the setting names it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")
