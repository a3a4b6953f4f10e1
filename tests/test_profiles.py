"""Profile jobs against the SQL that states them, plus properties of newest-row selection."""

from __future__ import annotations

import datetime as dt

import pytest

from feedline.operators import latest as L
from feedline.plans import profiles, job_sql
from tests.oracle import assert_same_rows

JOBS = [
    "latest_user_profiles",
    "current_user_profiles",
    "latest_with_ties",
    "latest_one_per_key",
    "duplicate_user_audit",
    "tie_violations",
    "returning_users",
    "profile_versions",
    "batch_preview",
    "decode_gender",
    "unknown_code_violations",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, tables_dir, name):
    df = getattr(profiles, name)(spark, tables_dir)
    assert_same_rows(df, job_sql(name), tables_dir)


SCHEMA = "userid bigint, birthdate date, profileLevel int, gender int, updatedTime timestamp_ntz, batch_date date, source_file string"
D = dt.date(2022, 1, 1)
T1 = dt.datetime(2022, 1, 1, 8, 0)
T2 = dt.datetime(2022, 1, 1, 9, 0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_newest_whole_row_wins_in_any_order(spark):
    old = (1, dt.date(1990, 1, 1), 1, 1, T1, D, "a.csv")
    new = (1, dt.date(1991, 2, 2), 2, 2, T2, D, "a.csv")
    for order in ([new, old], [old, new]):
        out = L.latest_per_key(spark.createDataFrame(order, SCHEMA), ["batch_date", "userid"], "updatedTime")
        assert rows(out) == [new]


def test_ties_null_times_and_null_keys(spark):
    data = [
        (1, None, 1, 1, T2, D, "a"),
        (1, None, 2, 1, T2, D, "a"),  # tied on the newest time
        (2, None, 1, 1, None, D, "a"),
        (2, None, 1, 2, T1, D, "a"),  # the real time beats NULL
        (3, None, 1, 1, None, D, "a"),
        (3, None, 1, 2, None, D, "a"),  # only NULL times: all kept
        (None, None, 1, 1, T1, D, "a"),
        (None, None, 1, 1, T2, D, "a"),  # NULL key is one group
    ]
    df = spark.createDataFrame(data, SCHEMA)
    out = rows(L.latest_per_key(df, ["batch_date", "userid"], "updatedTime"))
    assert len(out) == 6
    assert (2, None, 1, 2, T1, D, "a") in out
    assert (None, None, 1, 1, T2, D, "a") in out
    padded = rows(L.latest_by_max_join(df.drop("source_file"), ["batch_date", "userid"], "updatedTime"))
    # groups 3 and the NULL key give one padded row each
    assert (3, None, None, None, D, None) in [(r[1], r[2], r[3], r[4], r[0], r[5]) for r in padded]
    assert sum(1 for r in padded if r[1] is None) == 1


def test_one_per_key_is_deterministic(spark):
    data = [(1, None, 2, 1, T2, D, "b"), (1, None, 1, 1, T2, D, "c"), (1, None, 1, 1, T2, D, "a")]
    df = spark.createDataFrame(data, SCHEMA)
    out = rows(profiles.one_per_key(df, ["batch_date", "userid"]))
    assert out == [(1, None, 1, 1, T2, D, "a")]


def test_latest_is_idempotent(spark, tables_dir):
    df = spark.read.parquet(f"{tables_dir}/profile_updates.parquet")
    once = L.latest_per_key(df, ["batch_date", "userid"], "updatedTime")
    twice = L.latest_per_key(once, ["batch_date", "userid"], "updatedTime")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_plan_pre_limits_before_shuffle(spark, tables_dir):
    df = spark.read.parquet(f"{tables_dir}/profile_updates.parquet")
    plan = L.latest_per_key(df, ["batch_date", "userid"], "updatedTime")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_decode_has_no_python_and_broadcasts(spark, tables_dir):
    plan = profiles.latest_user_profiles(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Broadcast" in plan


def test_version_intervals_cross_days(spark):
    data = [
        (1, None, 1, 1, dt.datetime(2022, 1, 1, 10), D, "a"),
        (1, None, 2, 1, dt.datetime(2022, 1, 1, 12), D, "a"),
        (1, None, 3, 1, dt.datetime(2022, 1, 3, 1), D, "a"),
        (1, None, 3, 2, dt.datetime(2022, 1, 3, 1), D, "a"),  # tied versions share the interval
    ]
    out = rows(L.version_intervals(spark.createDataFrame(data, SCHEMA), "userid", "updatedTime", ["profileLevel", "gender"]))
    ends = {(r[1], r[3], r[4]): r[2] for r in out}
    assert ends[(dt.datetime(2022, 1, 1, 10), 1, 1)] == dt.datetime(2022, 1, 1, 12)
    assert ends[(dt.datetime(2022, 1, 1, 12), 2, 1)] == dt.datetime(2022, 1, 3, 1)
    assert ends[(dt.datetime(2022, 1, 3, 1), 3, 1)] is None and ends[(dt.datetime(2022, 1, 3, 1), 3, 2)] is None
