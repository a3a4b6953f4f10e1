"""Dimension, merchant, conform and load jobs against their SQL; load properties."""

from __future__ import annotations

import datetime as dt

import pytest

from feedline.plans import loading
from feedline.sources.lookups import MalformedFile, parse_code_file, parse_merchant_file
from feedline.operators.lookup import LookupConflict
LOADING = [
    "conform_transactions",
    "conform_promotions",
    "known_merchant_transactions",
    "padded_merchant_join",
    "load_users_day",
    "load_promotions_day",
    "load_transactions_day",
    "load_all_feeds_day",
    "incremental_load",
]


LINES = "path string, line_no int, line string"


def test_lookup_file_rejects_a_code_with_two_labels(spark):
    # Lookup lines made up for the test; code 1 is given two labels on purpose.
    rows = [("m.tsv", 1, "code\tlabel"), ("m.tsv", 2, "1\tMale"), ("m.tsv", 3, "1\tMale"), ("m.tsv", 4, "1\tman")]
    with pytest.raises(LookupConflict):
        parse_code_file(spark.createDataFrame(rows, LINES), "m.tsv")
    ok = parse_code_file(spark.createDataFrame(rows[:3] + [("m.tsv", 5, "2\tGold  Member ")], LINES), "m.tsv")
    assert sorted(tuple(r) for r in ok.collect()) == [(1, "Male"), (2, "Gold  Member ")]


def test_merchant_file_rejects_repeated_ids(spark):
    rows = [("a.txt", 1, "appid appname"), ("a.txt", 2, "10  Shop  A "), ("a.txt", 3, "10  Shop B")]
    with pytest.raises(MalformedFile):
        parse_merchant_file(spark.createDataFrame(rows, LINES), "a.txt").collect()
    ok = parse_merchant_file(spark.createDataFrame(rows[:2], LINES), "a.txt")
    assert [tuple(r) for r in ok.collect()] == [(10, "Shop  A")]


def test_reloading_a_day_does_not_duplicate(spark, tables_dir, work_dir):
    t = dt.datetime(2022, 5, 1)
    once = loading.load_transactions_day(spark, tables_dir, load_time=t, target_root=work_dir).count()
    twice = loading.load_transactions_day(spark, tables_dir, load_time=t, target_root=work_dir).count()
    assert once == twice


def test_incremental_then_again_loads_nothing_new(spark, tables_dir, work_dir):
    t = dt.datetime(2022, 5, 1)
    first = sorted(tuple(r) for r in loading.incremental_load(spark, tables_dir, t, work_dir).collect())
    second = sorted(tuple(r) for r in loading.incremental_load(spark, tables_dir, t, work_dir).collect())
    assert first == second


def test_users_load_can_refuse_returning_users(spark, tables_dir, work_dir):
    from pyspark.sql import functions as F

    profiles = spark.read.parquet(f"{tables_dir}/profile_updates.parquet").where(F.col("userid").isNotNull())
    returning = (
        profiles.groupBy("userid")
        .agg(F.countDistinct("batch_date").alias("n"), F.min("batch_date").alias("first"), F.max("batch_date").alias("last"))
        .where("n >= 2")
        .orderBy("first", "userid")
    )
    t = dt.datetime(2022, 5, 1)
    first_day = returning.first()["first"]
    loaded = {r.userid for r in loading.load_users_day(spark, tables_dir, first_day, t, work_dir).collect()}
    candidate = next(r for r in returning.where(F.col("first") == first_day).collect() if r.userid in loaded)
    with pytest.raises(loading.ReturningKeys):
        loading.load_users_day(spark, tables_dir, candidate["last"], t, work_dir, on_conflict="error")
    assert loading.load_users_day(spark, tables_dir, candidate["last"], t, work_dir).count() > 0


def test_a_feed_without_rows_on_its_date_loads_an_empty_day(spark, tables_dir, work_dir):
    days = {"users": dt.date(2030, 1, 1), "promotions": None, "transactions": None}
    days = {k: v for k, v in days.items() if v}
    out = {r.feed: (r.written, r.quarantined) for r in loading.load_all_feeds_day(spark, tables_dir, days, dt.datetime(2022, 5, 1), work_dir).collect()}
    assert out["users"] == (0, 0)
    assert out["promotions"][0] > 0 and out["transactions"][0] > 0


def test_text_limits_are_exclusive_at_64(spark):
    from feedline.operators.integrity import domain_counts

    codes = ["A" * 64, "B" * 65, "é" * 65, None]
    df = spark.createDataFrame([(c, "USED") for c in codes], "voucherCode string, status string")
    out = {r.value for r in domain_counts(df, "voucher_uses", [("voucherCode", 64), ("status", 32)]).collect()}
    assert out == {"B" * 65, "é" * 65}
