"""Cascading deletes and updates, and merging into the current users table."""

from __future__ import annotations

import datetime as dt

import pytest

from feedline.operators.cascade import KeyViolation
from feedline.plans import maintenance, job_sql
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", ["cascade_delete", "cascade_update", "upsert_current_profiles"])
def test_maintenance_matches_sql(spark, tables_dir, name):
    assert_same_rows(getattr(maintenance, name)(spark, tables_dir), job_sql(name), tables_dir)


def test_cascade_delete_follows_every_edge(spark, tables_dir, work_dir):
    out = {r.table_name: r.deleted for r in maintenance.cascade_delete(spark, tables_dir, [2001], [3], [5], work_dir).collect()}
    _, want = duckdb_rows(
        """SELECT (SELECT count(*) FROM campaigns WHERE campaignID = 2001),
                  (SELECT count(*) FROM voucher_uses WHERE campaignID = 2001),
                  (SELECT count(*) FROM profile_updates WHERE profileLevel = 3),
                  (SELECT count(*) FROM payments WHERE transType = 5),
                  (SELECT count(*) FROM code_labels WHERE (lookup = 'profile_level' AND code = 3) OR (lookup = 'trans_type' AND code = 5))""",
        tables_dir,
    )
    assert tuple(out[t] for t in ("campaigns", "voucher_uses", "profile_updates", "payments", "code_labels")) == want[0]


def test_cascade_update_rejects_taken_ids(spark, tables_dir, work_dir):
    with pytest.raises(KeyViolation):
        maintenance.cascade_update(spark, tables_dir, {2001: 2002}, work_dir)
    with pytest.raises(KeyViolation):
        maintenance.cascade_update(spark, tables_dir, {2001: 9001, 2002: 9001}, work_dir)
    out = {r.campaignID: r.known for r in maintenance.cascade_update(spark, tables_dir, {2001: 9001}, work_dir).collect()}
    assert out[9001] and 2001 not in out


SCHEMA = "userid bigint, birthdate date, profileLevel int, gender int, updatedTime timestamp_ntz, batch_date date"


def test_merge_only_replaces_with_newer_rows(spark):
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    cur = spark.createDataFrame([(1, None, 1, 1, t2, d1), (2, None, 1, 1, t1, d1), (3, None, 1, 1, None, d1)], SCHEMA)
    inc = spark.createDataFrame([(1, None, 2, 2, t1, d2), (2, None, 2, 2, t2, d2), (3, None, 2, 2, t1, d2), (4, None, 2, 2, None, d2)], SCHEMA)
    out = {r.userid: r.batch_date for r in maintenance.merge_newer(cur, inc).collect()}
    assert out == {1: d1, 2: d2, 3: d2, 4: d2}
    again = {r.userid: r.batch_date for r in maintenance.merge_newer(maintenance.merge_newer(cur, inc), inc).collect()}
    assert again == out
