"""Checking a batch much larger than what one task should take."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from feedline.operators import quarantine
from feedline.plans.loading import load_promotions_day

DAY = dt.date(2022, 1, 1)


@pytest.mark.parametrize("at_once", [3, 1_000_000])
def test_large_batches_are_dealt_to_more_tasks(spark, monkeypatch, at_once):
    monkeypatch.setattr(quarantine, "ROWS_AT_ONCE", at_once)
    rows = [("often", 1, DAY)] * 50 + [("clash", i % 2, DAY) for i in range(5)] + [(None, 1, DAY)] * 3 + [(f"k{i}", None, DAY) for i in range(40)]
    checked = quarantine.with_reasons(spark.createDataFrame(rows, "k string, v int, batch_date date"), required=["k"], key="k")
    assert checked.columns == ["k", "v", "batch_date", "reasons", "accepted"]
    if at_once == 3:
        assert checked.rdd.getNumPartitions() == len(rows) // 3 + 1
    counts = {(r.k, tuple(r.reasons)): r["count"] for r in checked.groupBy("k", "reasons").count().collect()}
    assert counts == {
        ("often", ()): 1, ("often", ("repeat",)): 49, ("clash", ("key",)): 2, ("clash", ("key", "repeat")): 3,
        (None, ("required",)): 1, (None, ("repeat", "required")): 2, **{(f"k{i}", ()): 1 for i in range(40)},
    }


def test_checked_days_are_published_without_another_shuffle(spark, small_tables_dir, work_dir, monkeypatch):
    frame, hints = type(spark.range(0)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, name, *given: hints.append(name) or hint(self, name, *given))
    assert isinstance(load_promotions_day(spark, small_tables_dir, target_root=work_dir), DataFrame)
    assert hints.count("rebalance") == 1
