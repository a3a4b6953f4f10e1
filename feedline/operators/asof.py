"""Joining each event to the state that held at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_at(events: DataFrame, states: DataFrame, key: str, time: str, since: str, slot: str = "hour") -> DataFrame:
    """``events`` with the columns of their key's latest row in ``states`` at or before ``time``.

    ``states`` holds at most one row for a key and a ``since``; its other columns, ``since``
    included, are added and are NULL where there is no such row. No event is lost or repeated.

    Events and states are put in order of time together and the last state is carried forward.
    That is done for each key and ``slot`` of time on its own, so that a key with very many
    events or states is spread over many tasks; what each slot starts with comes from one row
    for each slot of the key.
    """
    added = [c for c in states.columns if c != key]
    if set(added) & set(events.columns):
        raise ValueError(f"columns on both sides: {sorted(set(added) & set(events.columns))}")
    kind = events.select(F.struct(*events.columns).alias("event")).schema["event"].dataType
    none = F.lit(None)
    dated = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    happened = dated.select(
        F.col(key).alias("_key"), F.date_trunc(slot, time).cast("timestamp_ntz").alias("_slot"), F.col(time).alias("_time"), F.lit(1).alias("_order"),
        F.struct(*events.columns).alias("event"),
    )
    known = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.date_trunc(slot, since).cast("timestamp_ntz").alias("_slot"), F.col(since).alias("_time"), F.lit(0).alias("_order"),
        F.struct(*added).alias("state"),
    )
    slots = happened.select("_key", "_slot").distinct().withColumn("last", none.cast(known.schema["state"].dataType))
    ends = known.groupBy("_key", "_slot").agg(F.max_by("state", "_time").alias("last"))
    merged = slots.unionByName(ends).groupBy("_key", "_slot").agg(F.first("last", ignorenulls=True).alias("last"))
    before = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = merged.select("_key", "_slot", F.col("_slot").alias("_time"), F.lit(-1).alias("_order"), F.last("last", ignorenulls=True).over(before).alias("state"))
    rows = happened.unionByName(known, allowMissingColumns=True).unionByName(starts.where("state IS NOT NULL"), allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_slot").orderBy("_time", "_order").rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("_order = 1")
    undated = events.where(F.col(key).isNull() | F.col(time).isNull())
    undated = undated.select(F.struct(*events.columns).cast(kind).alias("event"), none.cast(known.schema["state"].dataType).alias("state"))
    return carried.select("event", "state").unionByName(undated).select("event.*", *(F.col(f"state.{c}") for c in added))
