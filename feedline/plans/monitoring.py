"""Monitoring and reconciliation jobs over the three staged feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedline.operators import monitoring as M
from feedline.operators import reports as R
from feedline.sources.tables import feed_days, read_dimension, read_table, staged_feed
from feedline.specs import FEEDS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every staged batch per feed and day, as recorded after each load."""
    return _union([M.rows_per_day(staged_feed(spark, tables_dir, f), f) for f in FEEDS])


def distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per feed and day (within about 1%), for cheap monitoring."""
    return _union([M.approx_users_per_day(staged_feed(spark, tables_dir, f), f) for f in FEEDS])


def feed_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside each feed's staged range with no batch, and days all feeds share."""
    return M.calendar_gaps(feed_days(spark, tables_dir), len(FEEDS))


def payment_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments delivered more than once (for example pending, then settled), traced by id."""
    return M.redeliveries(read_table(spark, tables_dir, "payments"), "transId", "transStatus")


def voucher_user_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, redeemed vouchers naming a user unknown to the users feed."""
    return R.voucher_user_coverage(
        read_table(spark, tables_dir, "voucher_uses"), read_table(spark, tables_dir, "profile_updates")
    ).select("campaignID", "vouchers", "unknown_user")


def expired_campaign_redemptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher uses outside their campaign's start-to-expiry window (reported, not filtered)."""
    campaigns, rows = read_dimension(spark, tables_dir, "campaigns")
    return R.expired_redemptions(read_table(spark, tables_dir, "voucher_uses"), campaigns, rows).select(
        "campaignID", "uses", "after_expiry", "before_start"
    )


EVENT_TIME = {"users": "updatedTime", "promotions": "time", "transactions": "transactionTime"}


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed and day whose event time lies on an earlier day than their batch, with
    the largest lag: the late data each daily load has to place by time, not by arrival."""
    return _union([M.late_rows(staged_feed(spark, tables_dir, f), f, EVENT_TIME[f]) for f in FEEDS])


def merchant_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and money per day and merchant app, known merchants against unknown ones."""
    merchants, rows = read_dimension(spark, tables_dir, "merchant_apps")
    return M.merchant_volume(read_table(spark, tables_dir, "payments"), merchants, rows)
