"""Staged Parquet tables: one dataset per table under a tables folder.

Reads are lazy; filters on ``batch_date`` and column selections reach the Parquet scan
(``PushedFilters`` / ``ReadSchema``), and a dataset partitioned by ``batch_date`` is pruned
to the days asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.specs import FEED_SPECS, FEEDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a tables folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def staged_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The staged rows of a feed (``users``, ``promotions`` or ``transactions``)."""
    return read_table(spark, tables_dir, FEED_SPECS[feed].staged_table)


def feed_day(df: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one ``batch_date``; the predicate is pushed to the scan."""
    return df.where(F.col("batch_date") == F.lit(day))


def latest_batch_date(df: DataFrame) -> dt.date | None:
    """The newest ``batch_date`` of a staged table (one value reaches the driver)."""
    return df.agg(F.max("batch_date")).first()[0]


def feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(feed, batch_date)`` over the three staged feeds."""
    parts = [
        staged_feed(spark, tables_dir, f).select(F.lit(f).alias("feed"), "batch_date").distinct()
        for f in FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_load_time(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """The load time of a run over a tables folder.

    ``feedline.loadTime`` when set; otherwise the logical end of the newest staged day,
    midnight after the greatest ``batch_date`` of the three feeds. The default is a pure
    function of the data, so reruns write identical audit times.
    """
    from feedline.session import configured_load_time

    pinned = configured_load_time(spark)
    if pinned is not None:
        return pinned
    maxima = [staged_feed(spark, tables_dir, f).agg(F.max("batch_date").alias("d")) for f in FEEDS]
    newest = maxima[0].unionByName(maxima[1]).unionByName(maxima[2]).agg(F.max("d")).first()[0]
    return dt.datetime.combine(newest + dt.timedelta(days=1), dt.time())


def read_dimension(spark: SparkSession, tables_dir: str, name: str, limit: int | None = None) -> tuple[DataFrame, int]:
    """A dimension table and its checked size: the row count, or ``limit + 1`` when larger.

    The size decides whether joins may broadcast it (see
    :func:`feedline.operators.broadcast.small_side`).
    """
    from feedline.operators.broadcast import BROADCAST_ROW_LIMIT

    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    df = read_table(spark, tables_dir, name)
    return df, df.limit(limit + 1).count()
