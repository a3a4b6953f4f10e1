"""Parquet datasets partitioned by ``batch_date``, replaced one day at a time.

Writing a day replaces that day only, so a rerun after a failure rewrites exactly what
the failed run may have half-written. Days are replaced through dynamic partition
overwrite; a day that must become empty is overwritten at its own folder, because a
dynamic overwrite with no rows for a day leaves that day untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def day_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/batch_date={day.isoformat()}"


def write_days(df: DataFrame, root: str, gathered: bool = False) -> None:
    """Replace every ``batch_date`` present in ``df`` in ``root``; other days stay.

    Rows are rebalanced by day before the write, so each day lands in a few files of
    about the advisory partition size instead of one file per task and day; adaptive
    execution splits a day that is much larger than the others across several tasks. Rows read
    from a dataset written this way are ``gathered`` by day already and need no shuffle.
    """
    (
        (df if gathered else df.hint("rebalance", "batch_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(root)
    )


def written_days(spark: SparkSession, root: str) -> set[str]:
    """The folder names of the days that ``root`` holds; only its listing is read."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in system.listStatus(folder)} if system.exists(folder) else set()


def empty_days(template: DataFrame, root: str, days: Iterable[dt.date]) -> None:
    """Make those of ``days`` that ``root`` holds empty, with the columns of ``template``."""
    empty, held = template.drop("batch_date").limit(0), written_days(template.sparkSession, root)
    for day in days:
        if f"batch_date={day}" in held:
            empty.write.mode("overwrite").parquet(day_path(root, day))


def read_days(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """A day-partitioned dataset with its declared schema (``batch_date`` included).

    An absent dataset reads as empty.
    """
    try:
        return spark.read.schema(ddl).parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], ddl)
        raise
