"""Monitoring and integrity jobs against the SQL that states them."""

from __future__ import annotations

import pytest

from feedline.plans import checks, monitoring, job_sql
from tests.oracle import assert_same_rows, duckdb_rows

MONITORING = [
    "batch_row_counts",
    "feed_calendar_gaps",
    "payment_redeliveries",
    "voucher_user_coverage",
    "expired_campaign_redemptions",
    "late_arrivals",
    "merchant_daily_volume",
]
CHECKS = ["required_violations", "key_violations", "orphan_rows", "domain_violations", "quarantine_split"]


@pytest.mark.parametrize("name", MONITORING)
def test_monitoring_matches_sql(spark, tables_dir, name):
    assert_same_rows(getattr(monitoring, name)(spark, tables_dir), job_sql(name), tables_dir)


@pytest.mark.parametrize("name", CHECKS)
def test_checks_match_sql(spark, tables_dir, name):
    assert_same_rows(getattr(checks, name)(spark, tables_dir), job_sql(name), tables_dir)


def test_distinct_users_estimate_within_bound(spark, tables_dir):
    est = {(r.feed, r.batch_date): r.users for r in monitoring.distinct_users_approx(spark, tables_dir).collect()}
    _, exact = duckdb_rows(
        """SELECT 'users', batch_date, count(DISTINCT userid) FROM profile_updates GROUP BY ALL
           UNION ALL SELECT 'promotions', batch_date, count(DISTINCT userid) FROM voucher_uses GROUP BY ALL
           UNION ALL SELECT 'transactions', batch_date, count(DISTINCT userid) FROM payments GROUP BY ALL""",
        tables_dir,
    )
    assert len(est) == len(exact)
    for feed, day, n in exact:
        got = est[(feed, day)]
        assert (got == 0) if n == 0 else abs(got - n) <= 0.05 * n


def test_quarantine_keeps_every_row(spark, tables_dir):
    out = checks.quarantine_split(spark, tables_dir)
    _, n = duckdb_rows("SELECT count(*) FROM payments WHERE batch_date = (SELECT max(batch_date) FROM payments)", tables_dir)
    assert out.count() == n[0][0]
