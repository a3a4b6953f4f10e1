"""Table maintenance jobs: cascading deletes and key updates, and merging into the
current users table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.broadcast import small_side
from feedline.operators.cascade import check_rename, key_set, present_keys, rename_keys, renamed_keys, split_by_keys
from feedline.plans.profiles import one_per_key
from feedline.session import new_work_dir
from feedline.sources.tables import latest_batch_date, read_table
from feedline.specs import PROFILE_LEVEL, TRANS_TYPE


def expired_campaigns(spark: SparkSession, tables_dir: str) -> list[int]:
    """Campaigns whose expiry lies before the newest staged promotions day."""
    newest = latest_batch_date(read_table(spark, tables_dir, "voucher_uses"))
    campaigns = read_table(spark, tables_dir, "campaigns")
    return [r[0] for r in campaigns.where(F.col("expireDate") < F.lit(newest)).select("campaignID").collect()]


def cascade_delete(
    spark: SparkSession,
    tables_dir: str,
    campaign_ids: Iterable[int] | None = None,
    profile_levels: Iterable[int] = (),
    trans_types: Iterable[int] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """Delete parent keys and, transitively, every row that depends on them.

    Edges: campaigns -> voucher uses (campaignID) -> users (voucherCode, absent from the
    users feed, so it removes nothing); profile levels -> profile updates; transaction
    types -> payments. By default the campaigns that expired before the newest promotions
    day are retired. The surviving rows of each table go to ``<work_dir>/<table>``; one
    row per table tells its rows before and rows deleted.
    """
    work_dir = work_dir or new_work_dir(spark, "cascade_delete")
    if campaign_ids is None:
        campaign_ids = expired_campaigns(spark, tables_dir)
    tables = {n: read_table(spark, tables_dir, n) for n in ("campaigns", "voucher_uses", "profile_updates", "payments", "code_labels")}
    labels = tables["code_labels"]

    campaigns_kept, campaigns_gone = split_by_keys(tables["campaigns"], "campaignID", key_set(spark, campaign_ids))
    uses_kept, uses_gone = split_by_keys(
        tables["voucher_uses"], "campaignID", present_keys(tables["campaigns"], "campaignID", key_set(spark, campaign_ids))
    )
    levels = labels.where(F.col("lookup") == PROFILE_LEVEL)
    types = labels.where(F.col("lookup") == TRANS_TYPE)
    level_keys = present_keys(levels, "code", key_set(spark, profile_levels))
    type_keys = present_keys(types, "code", key_set(spark, trans_types))
    profiles_kept, profiles_gone = split_by_keys(tables["profile_updates"], "profileLevel", level_keys)
    payments_kept, payments_gone = split_by_keys(tables["payments"], "transType", type_keys)
    doomed_labels = (
        (F.col("lookup") == PROFILE_LEVEL) & F.col("code").isin([int(v) for v in profile_levels])
    ) | ((F.col("lookup") == TRANS_TYPE) & F.col("code").isin([int(v) for v in trans_types]))
    labels_kept = labels.where(~F.coalesce(doomed_labels, F.lit(False)))

    survivors = {
        "campaigns": campaigns_kept,
        "voucher_uses": uses_kept,
        "profile_updates": profiles_kept,
        "payments": payments_kept,
        "code_labels": labels_kept,
    }
    del campaigns_gone, uses_gone, profiles_gone, payments_gone
    counts = []
    for name, kept in survivors.items():
        kept.write.mode("overwrite").parquet(f"{work_dir}/{name}")
        before = tables[name].count()
        after = spark.read.parquet(f"{work_dir}/{name}").count()
        counts.append((name, before, before - after))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, deleted bigint")


def campaign_renumbering(spark: SparkSession, tables_dir: str, offset: int = 10000) -> dict[int, int]:
    """A renumbering of every campaign into a new id range: ``id -> id + offset``."""
    return {r[0]: r[0] + offset for r in read_table(spark, tables_dir, "campaigns").select("campaignID").collect()}


def cascade_update(
    spark: SparkSession,
    tables_dir: str,
    mapping: Mapping[int, int] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Change campaign ids and carry the new ids into every promotion that refers to them.

    Fails, changing nothing, when a new id belongs to a campaign not being renamed or two
    old ids share a new one. By default every campaign moves into a new id range. The
    updated campaigns and promotions go to ``<work_dir>/campaigns`` and
    ``<work_dir>/voucher_uses``; one row per campaign id of the updated promotions tells
    its uses and whether the updated campaigns know it.
    """
    work_dir = work_dir or new_work_dir(spark, "cascade_update")
    mapping = dict(mapping) if mapping is not None else campaign_renumbering(spark, tables_dir)
    campaigns = read_table(spark, tables_dir, "campaigns")
    check_rename(campaigns, "campaignID", mapping)
    m = renamed_keys(spark, mapping)
    rename_keys(campaigns, "campaignID", m).write.mode("overwrite").parquet(f"{work_dir}/campaigns")
    rename_keys(read_table(spark, tables_dir, "voucher_uses"), "campaignID", m).write.mode("overwrite").parquet(f"{work_dir}/voucher_uses")
    new_campaigns = spark.read.parquet(f"{work_dir}/campaigns").select("campaignID").distinct().withColumn("known", F.lit(True))
    uses = spark.read.parquet(f"{work_dir}/voucher_uses").groupBy("campaignID").agg(F.count(F.lit(1)).alias("uses"))
    return uses.join(small_side(new_campaigns), "campaignID", "left").select(
        "campaignID", "uses", F.coalesce("known", F.lit(False)).alias("known")
    )


CURRENT_COLUMNS = ["userid", "birthdate", "profileLevel", "gender", "updatedTime", "batch_date"]


def merge_newer(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by ``userid``: a new user is inserted, a known one is replaced only by a
    strictly newer ``updatedTime`` (a NULL time is older than any time)."""
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in CURRENT_COLUMNS])
    i = incoming.select(*[F.col(x).alias(f"i_{x}") for x in CURRENT_COLUMNS])
    joined = c.join(i, F.col("c_userid") == F.col("i_userid"), "full_outer")
    take_new = F.col("c_userid").isNull() | (
        F.col("i_userid").isNotNull()
        & F.col("i_updatedTime").isNotNull()
        & (F.col("c_updatedTime").isNull() | (F.col("i_updatedTime") > F.col("c_updatedTime")))
    )
    return joined.select(*[F.when(take_new, F.col(f"i_{x}")).otherwise(F.col(f"c_{x}")).alias(x) for x in CURRENT_COLUMNS])


def upsert_current_profiles(
    spark: SparkSession, tables_dir: str, day: dt.date | None = None, work_dir: str | None = None
) -> DataFrame:
    """Merge one day's newest profiles into the current users table.

    The current table is the one-per-user newest profile of all days before ``day`` (the
    newest staged day by default); the day's one-per-user rows are merged into it and the
    table is rewritten at ``<work_dir>/users_current``. Applying the same day again
    changes nothing.
    """
    profiles = read_table(spark, tables_dir, "profile_updates")
    day = day or latest_batch_date(profiles)
    work_dir = work_dir or new_work_dir(spark, "upsert_current_profiles")
    current = one_per_key(profiles.where(F.col("batch_date") < F.lit(day)), ["userid"])
    incoming = one_per_key(profiles.where(F.col("batch_date") == F.lit(day)), ["userid"])
    merged = merge_newer(current.select(*CURRENT_COLUMNS), incoming.select(*CURRENT_COLUMNS))
    merged.write.mode("overwrite").parquet(f"{work_dir}/users_current")
    return spark.read.parquet(f"{work_dir}/users_current")
