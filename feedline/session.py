"""Session helpers: a tuned session for local runs, the shared work folder and run settings.

Jobs never pick machine-local folders. Everything a job writes goes below the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage on a cluster), in a fresh
sub-folder per run, unless the caller passes an explicit location.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

LOAD_TIME_CONF = "feedline.loadTime"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "feedline",
    advisory_partition_bytes: int = 128 * 1024 * 1024,
    max_partition_bytes: int = 256 * 1024 * 1024,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins from real sizes, coalesces small shuffle partitions
    towards ``advisory_partition_bytes`` and splits skewed join partitions. On a cluster,
    set ``shuffle_partitions`` to a few times the total cores: adaptive execution merges
    what turns out small, and each task's share of a big shuffle stays within memory.
    Scans take ``max_partition_bytes`` of Parquet per task. The session time zone is UTC,
    although every timestamp the jobs handle is zone-free (``TIMESTAMP_NTZ``).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(advisory_partition_bytes))
        .config("spark.sql.files.maxPartitionBytes", str(max_partition_bytes))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the session's warehouse folder, which is also shared storage on a
    cluster, when no checkpoint folder is configured.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedline/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back, for results that
    are used more than once."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def configured_load_time(spark: SparkSession) -> dt.datetime | None:
    """The load time set for this run in ``feedline.loadTime``, if any.

    Setting it pins the audit time written to every row, so that a rerun of a failed
    run writes exactly the same rows.
    """
    value = spark.conf.get(LOAD_TIME_CONF, None)
    if not value:
        return None
    return dt.datetime.fromisoformat(value)
