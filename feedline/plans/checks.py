"""Integrity jobs: the declared rules of the target tables checked over the staged feeds."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import integrity as I
from feedline.operators.lookup import code_lookup
from feedline.operators.quarantine import ParentCheck, with_reasons
from feedline.session import new_work_dir
from feedline.sources.tables import feed_day, latest_batch_date, read_dimension, read_table, staged_feed
from feedline.specs import FEED_SPECS, FEEDS, PROFILE_LEVEL, TRANS_TYPE, TRANSACTIONS_FEED


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def required_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows leaving a NOT NULL target column empty, per feed, day and column."""
    return _union(
        [I.null_counts(staged_feed(spark, tables_dir, f), f, FEED_SPECS[f].required) for f in FEEDS]
    )


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key clashes of transactions and promotions, within a day and against earlier days."""
    return _union(
        [
            I.key_clashes(staged_feed(spark, tables_dir, f), f, FEED_SPECS[f].key)
            for f in ("transactions", "promotions")
        ]
    )


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values without a parent under the declared foreign keys, per relation and value."""
    campaigns, campaign_rows = read_dimension(spark, tables_dir, "campaigns")
    labels = read_table(spark, tables_dir, "code_labels")
    levels, level_rows = code_lookup(labels, PROFILE_LEVEL)
    types, type_rows = code_lookup(labels, TRANS_TYPE)
    return _union(
        [
            I.orphans(read_table(spark, tables_dir, "voucher_uses"), "campaignID", campaigns.select("campaignID"), campaign_rows, "promotions.campaignID"),
            I.orphans(read_table(spark, tables_dir, "payments"), "transType", types.select("code"), type_rows, "transactions.transType"),
            I.orphans(read_table(spark, tables_dir, "profile_updates"), "profileLevel", levels.select("code"), level_rows, "users.profileLevel"),
        ]
    )


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-long text and amounts that are not numbers or too large, with their row counts."""
    return _union(
        [
            I.domain_counts(read_table(spark, tables_dir, "payments"), "payments", [("transId", 64)], amount="amount"),
            I.domain_counts(read_table(spark, tables_dir, "voucher_uses"), "voucher_uses", [("voucherCode", 64), ("status", 32)]),
        ]
    )


def transaction_reasons(
    spark: SparkSession, tables_dir: str, rows: DataFrame, first_days: DataFrame | None = None
) -> DataFrame:
    """Payments rows with their quarantine reasons (see :mod:`feedline.operators.quarantine`)."""
    types, type_rows = code_lookup(read_table(spark, tables_dir, "code_labels"), TRANS_TYPE)
    spec = TRANSACTIONS_FEED
    return with_reasons(
        rows,
        required=spec.required,
        limits=spec.limits,
        amount="amount",
        parent_checks=[ParentCheck("transType", types.select("code"), type_rows)],
        key=spec.key,
        first_days=first_days,
    )


def quarantine_split(
    spark: SparkSession, tables_dir: str, day: dt.date | None = None, work_dir: str | None = None
) -> DataFrame:
    """Split one day of payments into accepted and quarantined rows, each with its reasons.

    Writes every row with its reasons to ``<work_dir>/outcome``, partitioned by
    ``accepted`` (``accepted=true`` holds the rows for the load, ``accepted=false`` the
    quarantine), in one pass, and returns the outcome read back.
    """
    payments = read_table(spark, tables_dir, "payments")
    day = day or latest_batch_date(payments)
    work_dir = work_dir or new_work_dir(spark, "quarantine_split")
    verdicts = transaction_reasons(spark, tables_dir, feed_day(payments, day))
    verdicts.write.mode("overwrite").partitionBy("accepted").parquet(f"{work_dir}/outcome")
    stored = spark.read.parquet(f"{work_dir}/outcome")
    return stored.select("transId", "source_file", F.col("accepted").cast("boolean").alias("accepted"), "reasons")
