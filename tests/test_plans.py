"""Plan shapes: pruned scans, broadcast dimensions, partial aggregation, no Python nodes."""

from __future__ import annotations

import datetime as dt

from feedline.plans import checks, loading, monitoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merchant_joins_broadcast_and_never_shuffle_payments(spark, tables_dir):
    plan = _plan(loading.known_merchant_transactions(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    scan = plan.index("payments.parquet")
    assert "Exchange" not in plan[plan.rfind("BroadcastHashJoin", 0, scan): scan]


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = _plan(monitoring.payment_redeliveries(spark, tables_dir))
    assert "ReadSchema: struct<transId:string,transStatus:int,batch_date:date>" in plan


def test_aggregations_combine_before_the_shuffle(spark, tables_dir):
    plan = _plan(checks.required_violations(spark, tables_dir))
    assert "partial_count" in plan
