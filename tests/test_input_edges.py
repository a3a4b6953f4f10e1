"""Input that is easy to lose or change, and the served users table. The rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedline.functions.parsing import money_value, parse_timestamp_ntz
from feedline.operators.cascade import split_by_keys
from feedline.plans.loading import Target, incremental_load, write_user_audit
from feedline.plans.profiles import current_user_profiles
from feedline.sources.landing import feed_lines, parse_lines
from feedline.specs import USERS_FEED

HEADER = "userid\tbirthdate\tprofileLevel\tgender\tupdatedTime"


def test_money_is_rounded_once(spark):
    texts = {"0.0049999999999999999999": "0.00", "0.005": "0.01", "-1.005": "-1.01", "7.": "7.00", ".5": "0.50", "1.2349": "1.23"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", money_value(F.col("t"))).collect()
    assert {t: v for t, v in rows} == {t: Decimal(v) for t, v in texts.items()}


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2022-05-01 17:47:60",), ("2022-05-01 17:47:59",)], "t string")
    assert [r[0] for r in df.select(parse_timestamp_ntz(F.col("t"))).collect()] == [None, dt.datetime(2022, 5, 1, 17, 47, 59)]


def test_lines_of_tabs_are_rows_and_other_landing_folders_are_not(spark):
    own, other = "landing/users/2022-05-02/a.csv", "old/landing/users/2022-05-02/b.csv"
    lines = [(own, 1, HEADER), (own, 2, "\t\t\t\t"), (own, 3, "   "), (own, 4, "\t\t"), (other, 1, HEADER), (other, 2, "5\t\t\t\t")]
    df = spark.createDataFrame(lines, "path string, line_no int, line string")
    parsed = parse_lines(feed_lines(df, "users"), USERS_FEED)
    assert [(r.userid, r.line_no) for r in parsed.rows.collect()] == [(None, 2)]
    assert [(r.line_no, r.reason) for r in parsed.quarantine.collect()] == [(4, "field count")]


def test_many_keys_are_deleted_without_a_forced_broadcast(spark):
    df = spark.range(10).select(F.col("id").cast("int").alias("k"))
    left, gone = split_by_keys(df, "k", df.where("k < 4"))
    assert (left.count(), gone.count()) == (6, 4)
    assert "hint" not in left._jdf.queryExecution().logical().toString().lower()


def test_users_audit_of_mended_rows_is_emptied(spark, tmp_path):
    day, root = dt.date(2022, 1, 1), str(tmp_path)
    columns = "userid long, birthdate date, profileLevel int, gender int, updatedTime timestamp_ntz, batch_date date, source_file string"
    row = (1, None, 1, 1, dt.datetime(2022, 1, 1, 5), day, "a.csv")
    target = Target(f"{root}/target")
    for copies in (2, 1):
        spark.createDataFrame([row] * copies, columns).write.mode("overwrite").parquet(f"{root}/profile_updates.parquet")
        write_user_audit(spark, root, [day], target)
        assert spark.read.parquet(f"{target.audit}/batch_date={day}").count() == copies - 1
