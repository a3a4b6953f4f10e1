"""Settled payments and the jobs about customers, on small made-up rows and against SQL."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedline.operators.asof import state_at
from feedline.operators.ranking import level, level_starts
from feedline.plans import customers, payments, repeat_payments
from tests.oracle import normalized

STAGED = (
    "transId string, transStatus int, userid bigint, transactionTime timestamp_ntz, appId int, transType int, amount string, pmcId int, "
    "batch_date date, source_file string"
)
DAYS = [dt.date(2022, 1, d) for d in (1, 2, 3)]


def tables(spark, folder, payment_rows, voucher_rows=()) -> str:
    spark.createDataFrame(payment_rows, STAGED).write.parquet(f"{folder}/payments.parquet")
    spark.createDataFrame([("trans_type", 1, "pay"), ("gender", 1, "x")], "lookup string, code int, label string").write.parquet(f"{folder}/code_labels.parquet")
    uses = "voucherCode string, userid bigint, status string, campaignID int, time timestamp_ntz, batch_date date, source_file string"
    spark.createDataFrame(list(voucher_rows), uses).write.parquet(f"{folder}/voucher_uses.parquet")
    return folder


def payment(key, day, status=1, amount="1.005", user=5, kind=1, time=None, app=7):
    return (key, status, user, time or dt.datetime(2022, 1, 1, 8), app, kind, amount, None, DAYS[day], f"{day}.csv")


def test_days_settle_in_any_order(spark, work_dir):
    rows = [
        payment("a", 0, status=2), payment("a", 1, status=1, amount=" 3 "), payment("a", 2, status=0, amount="x"),  # the last is quarantined
        payment("b", 1), payment("b", 1), payment("B", 0), payment("c", 0), payment("c", 2, status=0), payment("c", 2, status=1),
        payment(None, 0), payment(None, 0), payment("d", 2, kind=9),
    ]
    folder = tables(spark, work_dir, rows)
    found = {r.transId: (r.transStatus, r.amount, r.first_day, r.last_day) for r in payments.settled_payments(spark, folder).collect()}
    cent = Decimal("1.01")
    assert found == {
        "a": (1, Decimal("3.00"), DAYS[0], DAYS[1]), "b": (1, cent, DAYS[1], DAYS[1]), "B": (1, cent, DAYS[0], DAYS[0]), "c": (1, cent, DAYS[0], DAYS[0]),
    }
    whole = normalized(payments.settled_payments(spark, folder).collect())
    for number, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 2, 2, 0, 1)]):
        for day in order:
            table = payments.settle_days(spark, folder, f"{work_dir}/{number}", [DAYS[day]])
        assert normalized(table.read().collect()) == whole
    reasons = spark.read.parquet(f"{work_dir}/0/settled_quarantine").groupBy("batch_date").count().collect()
    assert dict(reasons) == {DAYS[0]: 2, DAYS[1]: 1, DAYS[2]: 4}


def test_each_event_finds_the_state_of_its_time(spark):
    some, start = random.Random(2), dt.datetime(2022, 1, 1)
    events = [(i, some.choice([1, 1, 1, 2, 3, None]), some.choice([None, *[start + dt.timedelta(minutes=20 * k) for k in range(40)]])) for i in range(400)]
    states = {(some.choice([1, 2]), start + dt.timedelta(minutes=20 * some.randrange(40))): i for i in range(30)}
    left = spark.createDataFrame(events, "id int, key int, time timestamp_ntz")
    right = spark.createDataFrame([(*k, v) for k, v in states.items()], "key int, since timestamp_ntz, value int")
    want = {}
    for i, key, time in events:
        known = [(s, v) for (k, s), v in states.items() if key is not None and time is not None and k == key and s <= time]
        want[i] = max(known, default=(None, None))
    rows = state_at(left, right, "key", "time", "since").collect()
    assert len(rows) == len(events) and {r.id: (r.since, r.value) for r in rows} == want


@pytest.mark.parametrize("values", [[], [None], [3], [1, 1, 1, 1, 2], list(range(997)), [min(i, 700) // 3 for i in range(1000)] + [None]])
def test_levels_are_exact_ranks(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    known = [v for v in values if v is not None]
    found = df.select("v", level(F.col("v"), level_starts(df, "v"), "bigint").alias("level")).collect()
    assert all(r.level == (None if r.v is None else 1 + 5 * sum(k < r.v for k in known) // len(known)) for r in found)


def test_lift_windows_end_where_they_should(spark, work_dir):
    t, week = dt.datetime(2022, 1, 20, 12), dt.timedelta(days=7)
    tick = dt.timedelta(microseconds=1000)
    times = [t - week - tick, t - week, t - tick, t, t + week - tick, t + week]
    rows = [payment(f"p{i}", 0, amount=str(10**i), time=time) for i, time in enumerate(times)]
    uses = [("v", 5, "USED", 1, t, DAYS[0], "a"), ("v", 5, "USED", 1, t + week, DAYS[1], "b"), ("w", 6, None, 1, t, DAYS[0], "a"), ("x", 5, "USED", 2, None, DAYS[0], "a")]
    found = customers.campaign_payment_lift(spark, tables(spark, work_dir, rows, uses)).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 1, Decimal("110.00"), Decimal("11000.00"))]


def squares(points: np.ndarray, means: np.ndarray) -> np.ndarray:
    return ((points[:, None] - means[None]) ** 2).sum(2)


def test_groups_are_nearly_the_best(spark, tables_dir, work_dir):
    found = customers.customer_groups(spark, tables_dir, work_dir=work_dir).toPandas()
    sizes = np.log1p(found[["idle_days", "payments", "amount_total"]].astype(float).clip(lower=0).to_numpy())
    points, groups = (sizes - sizes.mean(0)) / sizes.std(0), found.group_no.to_numpy()
    means = np.array([points[groups == g].mean(0) for g in range(1, 6)])
    distance = squares(points, means)
    assert (distance.argmin(1) + 1 != groups).mean() <= 0.01 and (np.diff(means[:, 2]) > 0).all()
    best, some = np.inf, np.random.default_rng(0)
    for _ in range(10):
        own = points[some.choice(len(points), 5, replace=False)]
        for _ in range(60):
            nearest = squares(points, own).argmin(1)
            own = np.array([points[nearest == g].mean(0) if (nearest == g).any() else own[g] for g in range(5)])
        best = min(best, squares(points, own).min(1).sum())
    assert distance[np.arange(len(points)), groups - 1].sum() <= 1.1 * best
    stored = spark.read.parquet(f"{work_dir}/group_means").orderBy("group_no").toPandas()
    assert np.allclose(stored[customers.POINT], means, atol=0.02)


def test_few_customers_are_groups_of_their_own(spark, work_dir):
    rows = [payment("a", 0, user=1), payment("b", 0, user=2), payment("c", 0, user=3, amount="-5"), payment("d", 0, user=4, amount="90")]
    found = customers.customer_groups(spark, tables(spark, work_dir, rows)).collect()
    assert {r.userid: r.group_no for r in found} == {3: 1, 1: 2, 2: 2, 4: 3}
    empty = tables(spark, f"{work_dir}/empty", [])
    assert all(job(spark, empty).count() == 0 for job in (payments.settled_payments, customers.customer_groups, customers.campaign_payment_lift))


def test_scores_tell_who_pays_again(spark, tables_dir):
    found = repeat_payments.repeat_payment_scores(spark, tables_dir).toPandas()
    tested, ahead = found[found.paid.notna()], found[found.paid.isna()]
    settled = payments.settled_rows(spark, tables_dir, tested.as_of.iloc[0]).groupBy("userid").count().toPandas()
    assert len(tested) == len(settled) and len(ahead) == payments.settled_rows(spark, tables_dir).select("userid").distinct().count()
    assert found.score.between(0, 1).all() and abs(tested.score.mean() - tested.paid.mean()) <= 0.1

    def chance(scores) -> float:
        ranks, paid = scores.rank().to_numpy(), rows.paid.astype(bool).to_numpy()
        return (ranks[paid].sum() - paid.sum() * (paid.sum() + 1) / 2) / (paid.sum() * (~paid).sum())

    rows = tested.merge(settled, on="userid")
    assert chance(rows.score) >= chance(rows["count"]) - 0.05


def test_scores_come_after_an_observation(spark, work_dir):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    start = dt.datetime(2022, 1, 1, 8)
    paid = [(1, 0), (1, 5), (1, 40), (1, 80), (2, 0)]  # customer and day
    times = [(user, start + dt.timedelta(days=day)) for user, day in paid]
    rows = [(f"p{i}", 1, user, time, 7, 1, "1", None, time.date(), "a.csv") for i, (user, time) in enumerate(times)]
    found = {(r.as_of, r.userid): r for r in repeat_payments.repeat_payment_scores(spark, tables(spark, work_dir, rows)).collect()}
    then, ahead = dt.date(2022, 2, 21), dt.date(2022, 3, 23)
    assert {k: r.paid for k, r in found.items()} == {(then, 1): True, (then, 2): False, (ahead, 1): None, (ahead, 2): None}
    assert found[then, 1].score > 0.5 > found[then, 2].score and found[ahead, 1].score > 0.5 > found[ahead, 2].score


def test_scores_check_the_payments_once(spark, tables_dir, monkeypatch):
    calls, check = [], payments.transaction_reasons
    monkeypatch.setattr(payments, "transaction_reasons", lambda *given: calls.append(given) or check(*given))
    assert repeat_payments.repeat_payment_scores(spark, tables_dir).count() > 0 and len(calls) == 1


def test_tier_moves_bring_a_customer_together_once(spark, work_dir, monkeypatch):
    plans, keep = {}, customers.stored

    def seen(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return keep(df, name)

    monkeypatch.setattr(customers, "stored", seen)
    times = [(user, dt.datetime(2022, month, 3)) for user, month in [(1, 1), (1, 2), (1, 5), (2, 1), (2, 5), (3, 4)]]
    rows = [payment(f"p{i}", 0, user=user, amount=str(user), time=time) for i, (user, time) in enumerate(times)]
    found = customers.spending_tier_moves(spark, tables(spark, work_dir, rows), tiers=2).collect()
    moves = sorted((r.month.month, -1 if r.from_tier is None else r.from_tier, r.to_tier, r.users, int(r.amount_before), int(r.amount)) for r in found)
    assert moves == [
        (1, -1, 1, 1, 0, 1), (1, -1, 2, 1, 0, 2), (2, 1, 1, 1, 1, 1), (2, 2, 0, 1, 2, 0), (4, -1, 1, 1, 0, 3), (4, 0, 0, 2, 0, 0),
        (5, 0, 1, 1, 0, 1), (5, 0, 2, 1, 0, 2), (5, 1, 0, 1, 3, 0),
    ]
    assert plans["tier_moves"].count("Exchange hashpartitioning(userid") == 1
