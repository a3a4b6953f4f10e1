"""Feed volume and reconciliation reports. Every report aggregates before it shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_per_day(df: DataFrame, feed: str) -> DataFrame:
    """``(feed, batch_date, rows)`` for every day present, repeats and NULL rows included."""
    return df.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("feed"), "batch_date", "rows"
    )


def approx_users_per_day(df: DataFrame, feed: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL users per day (HyperLogLog++, mergeable partial sketches)."""
    return df.groupBy("batch_date").agg(
        F.approx_count_distinct("userid", rsd).cast("double").alias("users")
    ).select(F.lit(feed).alias("feed"), "batch_date", "users")


def calendar_gaps(days: DataFrame, feeds: int) -> DataFrame:
    """Every day in each feed's range, whether the feed has a batch, and whether all feeds do.

    ``days`` holds distinct ``(feed, batch_date)``; it is tiny (one row per feed and day),
    so the calendar is expanded from per-feed ranges with ``sequence``.
    """
    ranges = days.groupBy("feed").agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    calendar = ranges.select("feed", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    shared = (
        days.groupBy("batch_date")
        .agg(F.count_distinct("feed").alias("_feeds"))
        .select(F.col("batch_date").alias("day"), (F.col("_feeds") == feeds).alias("in_all"))
    )
    present = days.select("feed", F.col("batch_date").alias("day"), F.lit(True).alias("has_batch"))
    return (
        calendar.join(present, ["feed", "day"], "left")
        .join(shared, "day", "left")
        .select(
            "feed",
            "day",
            F.coalesce("has_batch", F.lit(False)).alias("has_batch"),
            F.coalesce("in_all", F.lit(False)).alias("in_all"),
        )
    )


def redeliveries(df: DataFrame, key: str, status: str) -> DataFrame:
    """Keys delivered two or more times, their span of days and their statuses on the last day.

    Aggregated per ``(key, day)`` first, so a key's rows are combined map-side; the second
    aggregation sees one row per key and day.
    """
    per_day = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, "batch_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.collect_set(status).alias("_statuses"))
    )
    return (
        per_day.groupBy(key)
        .agg(
            F.sum("_n").alias("deliveries"),
            F.count(F.lit(1)).alias("days"),
            F.min("batch_date").alias("first_day"),
            F.max_by("_statuses", "batch_date").alias("_last"),
            F.max("batch_date").alias("last_day"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            key,
            F.col("deliveries").cast("bigint").alias("deliveries"),
            "days",
            "first_day",
            "last_day",
            F.array_sort("_last").alias("last_statuses"),
        )
    )


def late_rows(df: DataFrame, feed: str, event_time: str) -> DataFrame:
    """Per day, rows whose event time falls on an earlier day than their batch.

    ``late_rows`` counts them and ``max_lag_days`` is the largest gap in days. Days
    without late rows are not listed; rows without an event time are ignored.
    """
    lag = F.datediff(F.col("batch_date"), F.to_date(event_time))
    return (
        df.where(lag > 0)
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max(lag).alias("max_lag_days"))
        .select(F.lit(feed).alias("feed"), "batch_date", "late_rows", "max_lag_days")
    )


def merchant_volume(payments: DataFrame, merchants: DataFrame, merchant_rows: int) -> DataFrame:
    """Payments and money per day and merchant app, flagging apps of the merchant dimension.

    Money sums only amounts that parse and fit; ``unparsed`` counts the others. Counts are
    combined map-side per (day, app), so a hot merchant costs one row per task.
    """
    from feedline.functions.parsing import parse_amount
    from feedline.operators.broadcast import small_side

    known = small_side(merchants.select("appId").distinct(), known_rows=merchant_rows).withColumn("known", F.lit(True))
    per_app = payments.groupBy("batch_date", "appId").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(parse_amount(F.col("amount"))).cast("decimal(22,2)").alias("amount"),
        F.count(F.when(parse_amount(F.col("amount")).isNull(), 1)).alias("unparsed"),
    )
    return per_app.join(known, "appId", "left").select(
        "batch_date", "appId", "payments", "amount", "unparsed", F.coalesce("known", F.lit(False)).alias("known")
    )
