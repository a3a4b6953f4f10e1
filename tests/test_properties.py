"""Properties: newest-row selection against a brute-force version on random rows, and
loads giving the same tables whether days are loaded one at a time or all at once."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from feedline.operators import latest as L
from feedline.plans import loading
from feedline.plans.loading import Target

SCHEMA = "userid bigint, profileLevel int, updatedTime timestamp_ntz, batch_date date"


def _random_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    days = [dt.date(2022, 1, d) for d in (1, 2, 3)]
    rows = []
    for _ in range(n):
        user = rnd.choice([None, 1, 2, 3, 4, 5, 6])
        t = None if rnd.random() < 0.15 else dt.datetime(2022, 1, 1, rnd.randrange(3), rnd.randrange(2))
        row = (user, rnd.randrange(4), t, rnd.choice(days))
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)  # an identical repeat
    return rows


def _brute_latest(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[3], r[0])].append(r)
    out = []
    for members in groups.values():
        times = [r[2] for r in members if r[2] is not None]
        top = max(times) if times else None
        out += [r for r in members if top is None or r[2] == top]
    return sorted(out, key=repr)


def test_latest_matches_brute_force_and_ignores_order(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        want = _brute_latest(rows)
        for order in (rows, list(reversed(rows))):
            df = spark.createDataFrame(order, SCHEMA).repartition(5)
            got = sorted((tuple(r) for r in L.latest_per_key(df, ["batch_date", "userid"], "updatedTime").collect()), key=repr)
            assert got == want


def test_latest_equals_max_and_join_without_nulls(spark):
    rows = [r for r in _random_rows(7) if r[0] is not None and r[2] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    window = L.latest_per_key(df, ["batch_date", "userid"], "updatedTime")
    joined = L.latest_by_max_join(df, ["batch_date", "userid"], "updatedTime").select(*df.columns)
    assert window.exceptAll(joined).count() == 0 and joined.exceptAll(window).count() == 0


def test_day_by_day_equals_all_at_once(spark, tables_dir, work_dir):
    t = dt.datetime(2022, 5, 1)
    payments = spark.read.parquet(f"{tables_dir}/payments.parquet")
    days = sorted(r[0] for r in payments.select("batch_date").distinct().orderBy(F.col("batch_date").desc()).limit(3).collect())
    together = Target(f"{work_dir}/together")
    loading.check_days(spark, tables_dir, "transactions", days, t, together)
    loading.publish_days(spark, "transactions", days, t, together)
    apart = Target(f"{work_dir}/apart")
    for day in reversed(days):
        loading.check_days(spark, tables_dir, "transactions", [day], t, apart)
        loading.publish_days(spark, "transactions", [day], t, apart)
    a = loading.read_written(spark, together, "transactions", days)
    b = loading.read_written(spark, apart, "transactions", days)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ledger = sorted((r.batch_date, r.rows) for r in loading.read_ledger(spark, apart).collect())
    assert ledger == sorted((d, a.where(F.col("batch_date") == d).count()) for d in days)
