"""Jobs over the users feed (``profile_updates``): newest profiles, audits and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.ordering import asc_last
from feedline.operators import latest as L
from feedline.operators.lookup import code_lookup, decode, unmapped_codes
from feedline.session import new_work_dir
from feedline.sources.tables import feed_day, latest_batch_date, read_table
from feedline.specs import GENDER

PROFILE_COLUMNS = ["userid", "birthdate", "profileLevel", "gender", "updatedTime"]
DAY_KEY = ["batch_date", "userid"]


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_updates")


def decoded(df: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """``df`` with the gender code replaced by its label, NULL for NULL or unknown codes."""
    lookup, rows = code_lookup(read_table(spark, tables_dir, "code_labels"), GENDER)
    return decode(df, "gender", lookup, rows, on_missing="null")


def latest_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's newest profile within each day's batch, gender decoded.

    The core transformation of the daily users load: per ``(batch_date, userid)`` keep
    the whole rows at the greatest ``updatedTime`` (ties and repeats kept; all rows when
    every time is NULL), then decode gender (NULL for NULL or unknown codes).
    """
    newest = L.latest_per_key(_profiles(spark, tables_dir), DAY_KEY, "updatedTime")
    return decoded(newest, spark, tables_dir).select(*PROFILE_COLUMNS, "batch_date")


def current_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served users table: each user's newest profile over all days.

    Rows without a user or a time are left out. Versions tied at the newest time are all
    kept; a version delivered on several days appears once, dated by its first arrival.
    A late row (older time, later day) never replaces a newer one.
    """
    return current_profiles(_profiles(spark, tables_dir), spark, tables_dir)


CURRENT_DDL = "userid bigint, birthdate date, profileLevel int, gender int, updatedTime timestamp_ntz, batch_date date"


def current_versions(df: DataFrame) -> DataFrame:
    """Current profile versions of a change log, gender as its code: the newest time of each
    user, ties kept, each version once with the first day it arrived on. Parts of the log may be
    reduced first and their results together, in any order."""
    clean = df.where(F.col("userid").isNotNull() & F.col("updatedTime").isNotNull())
    newest = L.latest_per_key(clean, ["userid"], "updatedTime")
    return newest.groupBy(*PROFILE_COLUMNS).agg(F.min("batch_date").alias("batch_date"))


def current_profiles(df: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile per user of any profile change log (see :func:`current_user_profiles`)."""
    return decoded(current_versions(df), spark, tables_dir).select(*PROFILE_COLUMNS, "batch_date")


def latest_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest profile per user and day in the grouped-maximum and right-join form.

    A parity check of :func:`latest_user_profiles`: groups without any time, and the
    NULL-user group of a day, yield one row holding only ``batch_date`` and ``userid``.
    """
    out = L.latest_by_max_join(_profiles(spark, tables_dir).drop("source_file"), DAY_KEY, "updatedTime")
    return out.select(*PROFILE_COLUMNS, "batch_date")


LATEST_ONE_ORDER = ["birthdate", "profileLevel", "gender", "source_file"]


def latest_one_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one newest profile per user and day, ties broken by the other columns."""
    return one_per_key(_profiles(spark, tables_dir), DAY_KEY).select(
        "batch_date", "userid", "birthdate", "profileLevel", "gender", "updatedTime", "source_file"
    )


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-NULL user and ``keys``: newest time first (NULL last), then the
    other columns ascending (NULL last)."""
    order = [F.col("updatedTime").desc_nulls_last(), *asc_last(*LATEST_ONE_ORDER)]
    return L.first_per_key(df.where(F.col("userid").isNotNull()), keys, order)


def duplicate_user_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids occurring more than once in a day's batch, with row counts before and
    after newest-row selection. Reports only; it never stops a load."""
    df = _profiles(spark, tables_dir).where(F.col("userid").isNotNull())
    return L.duplicate_audit(df, DAY_KEY, "updatedTime").select(
        "batch_date", "userid", "rows_before", "rows_after"
    )


def tie_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose newest rows of a day are tied on time and would clash on the users key."""
    return L.tied_latest(
        _profiles(spark, tables_dir), DAY_KEY, "updatedTime", ["birthdate", "profileLevel", "gender"]
    ).select("batch_date", "userid", "updatedTime", "rows", "versions")


def returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users present on more than one day, which an append-only keyed load would reject."""
    return L.returning_keys(_profiles(spark, tables_dir), "userid").select(
        "userid", "days", "first_day", "last_day", "rows"
    )


def profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's profile history as validity intervals, for point-in-time lookups."""
    return L.version_intervals(
        _profiles(spark, tables_dir), "userid", "updatedTime", ["birthdate", "profileLevel", "gender"]
    ).select("userid", "valid_from", "valid_to", "birthdate", "profileLevel", "gender", "is_current")


PREVIEW_ROWS = 20


def batch_preview(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """A repeatable preview of the first rows of one day's users batch (newest day by default).

    Ordered by user, newest time first, then the other columns, NULLs last; the top-k is
    taken per partition before a single small merge.
    """
    df = _profiles(spark, tables_dir)
    day = day or latest_batch_date(df)
    order = [
        F.col("userid").asc_nulls_last(),
        F.col("updatedTime").desc_nulls_last(),
        *asc_last("birthdate", "profileLevel", "gender", "source_file"),
    ]
    top = feed_day(df, day).orderBy(*order).limit(PREVIEW_ROWS)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", *PROFILE_COLUMNS, "source_file"
    )


def decode_gender(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Profile updates with the gender code replaced by its label (NULL when unknown).

    Also writes the list of unmapped non-NULL codes with their row counts to
    ``<work_dir>/unmapped_gender`` (a fresh folder below the checkpoint folder by default).
    """
    df = _profiles(spark, tables_dir)
    lookup, rows = code_lookup(read_table(spark, tables_dir, "code_labels"), GENDER)
    work_dir = work_dir or new_work_dir(spark, "decode_gender")
    (
        unmapped_codes(df.where(F.col("gender").isNotNull()), "gender", lookup, rows)
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .parquet(f"{work_dir}/unmapped_gender")
    )
    return decode(df, "gender", lookup, rows, on_missing="null").select(
        *PROFILE_COLUMNS, "batch_date", "source_file"
    )


def unknown_code_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender codes per day that the strict decode cannot map (NULL or unknown)."""
    df = _profiles(spark, tables_dir)
    lookup, rows = code_lookup(read_table(spark, tables_dir, "code_labels"), GENDER)
    return (
        unmapped_codes(df, "gender", lookup, rows)
        .groupBy("batch_date", "gender")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("batch_date", "gender", "rows")
    )
