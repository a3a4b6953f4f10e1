"""Reconciliation reports across feeds and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.broadcast import small_side
from feedline.operators.dimensions import campaign_start


def voucher_user_coverage(uses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per campaign: distinct vouchers, and those naming a user absent from the users feed.

    ``userid`` is not a foreign key, so the known users are the distinct user ids of the
    whole users feed; the left join against them is on one row per user.
    """
    pairs = (
        uses.where(F.col("voucherCode").isNotNull() & F.col("campaignID").isNotNull())
        .select("campaignID", "voucherCode", "userid")
        .distinct()
    )
    known = profiles.where(F.col("userid").isNotNull()).select("userid").distinct().withColumn("_known", F.lit(True))
    # NULL users are unknown by definition; they skip the join so they never pile up in
    # the one partition that NULL join keys hash to.
    with_user = pairs.where(F.col("userid").isNotNull()).join(known, "userid", "left")
    without_user = pairs.where(F.col("userid").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    flagged = with_user.unionByName(without_user).withColumn(
        "_unknown", F.when(F.col("_known").isNull(), F.col("voucherCode"))
    )
    return flagged.groupBy("campaignID").agg(
        F.count_distinct("voucherCode").alias("vouchers"),
        F.count_distinct("_unknown").alias("unknown_user"),
    )


def expired_redemptions(uses: DataFrame, campaigns: DataFrame, campaign_rows: int) -> DataFrame:
    """Per campaign: distinct vouchers used, used after expiry, and used before the start.

    Uses are reported, never filtered: the load accepts them. The campaign dimension is a
    size-checked broadcast, so the uses are not shuffled for the join.
    """
    windows = small_side(
        campaigns.select(
            "campaignID",
            "expireDate",
            campaign_start(F.col("expireDate"), F.col("expireTime")).alias("startDate"),
        ),
        known_rows=campaign_rows,
    )
    timed = uses.where(F.col("voucherCode").isNotNull() & F.col("campaignID").isNotNull() & F.col("time").isNotNull())
    joined = timed.select("voucherCode", "campaignID", "time").join(windows, "campaignID")
    vouchers = joined.groupBy("campaignID", "voucherCode").agg(
        F.max(F.col("time") > F.col("expireDate")).alias("late"), F.max(F.col("time") < F.col("startDate")).alias("early")
    )
    return vouchers.groupBy("campaignID").agg(
        F.count("*").alias("uses"), F.count_if("late").alias("after_expiry"), F.count_if("early").alias("before_start")
    )
