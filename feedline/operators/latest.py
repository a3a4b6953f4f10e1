"""Newest record per key, and the audits around it.

The users feed is a change log: a user has several versions within a day and across
days, and file order is not time order. The load keeps, per key, the whole row(s) with
the greatest ``updatedTime`` - never a mix of columns from different versions.

``rank() == 1`` over the key is planned by Spark as a *partial* ``WindowGroupLimit``
before the shuffle and a final one after it, so each map task already drops every row
that is not locally newest: a hot key ships at most its local winners per task instead
of its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the greatest non-NULL ``ts`` of their key group.

    All rows tied at the maximum are kept, identical repeats included. A group whose
    times are all NULL keeps all its rows. NULL keys form one group each, like any value.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first in ``order`` (a total order makes it repeatable)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def latest_by_max_join(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Newest rows through a grouped maximum joined back with a right outer join.

    A parity form of :func:`latest_per_key` that keeps its NULL behaviour: a group whose
    maximum is NULL, and every group with a NULL key (NULL never equals NULL in a join),
    yields one row carrying only the group's non-NULL key columns.
    """
    cols = list(keys) + [ts]
    maxima = df.groupBy(*keys).agg(F.max(ts).alias(ts)).select(*[F.col(c).alias(f"_m_{c}") for c in cols])
    payload = [c for c in df.columns if c not in set(cols)]
    cond = [F.col(c) == F.col(f"_m_{c}") for c in cols]
    joined = df.join(maxima, cond, "right")
    # The right side provides the key columns, so unmatched groups keep their keys.
    return joined.select(
        *[F.col(f"_m_{k}").alias(k) for k in keys],
        *[F.col(c) for c in payload],
        F.col(ts),
    )


def key_row_counts(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Row count per key (repeats included), with partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_audit(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Keys with more than one row, with their counts before and after newest-row selection.

    ``rows_before`` counts all rows of the key, ``rows_after`` the rows
    :func:`latest_per_key` keeps. Both sides are aggregated per key before they meet, so
    the join is one row per key on each side.
    """
    before = key_row_counts(df, keys, "rows_before").where(F.col("rows_before") > 1)
    after = key_row_counts(latest_per_key(df, keys, ts), keys, "rows_after")
    return before.join(after, list(keys), "left")


def tied_latest(df: DataFrame, keys: Sequence[str], ts: str, version_cols: Sequence[str]) -> DataFrame:
    """Keys whose newest rows are two or more, tied on ``ts``.

    ``rows`` counts the tied rows with repeats; ``versions`` counts distinct value
    combinations of ``version_cols`` among them, NULL counting as a value.
    """
    clean = df.where(F.col(ts).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    newest = latest_per_key(clean, keys, ts)
    return (
        newest.groupBy(*keys, ts)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*version_cols)).alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )


def version_intervals(df: DataFrame, key: str, ts: str, value_cols: Sequence[str]) -> DataFrame:
    """Validity intervals of each version of a key, from a change log.

    A version is a distinct ``(key, ts, values...)``; ``valid_from`` is its time and
    ``valid_to`` the next greater time of the same key (NULL for the current version).

    The next time is found in two levels so that no task holds one key's whole history:
    within each ``(key, day)`` by ``lead``, and across days from the per-day minima, of
    which a key has at most one per calendar day.
    """
    versions = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts, *value_cols).distinct()
    times = versions.select(key, ts).distinct().withColumn("_day", F.to_date(ts))
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    times = times.withColumn("_next_in_day", F.lead(ts).over(in_day))
    day_first = times.groupBy(key, "_day").agg(F.min(ts).alias("_first"))
    by_day = Window.partitionBy(key).orderBy("_day")
    day_next = day_first.withColumn("_next_day_first", F.lead("_first").over(by_day)).drop("_first")
    bounds = times.join(day_next, [key, "_day"]).select(
        key, ts, F.coalesce("_next_in_day", "_next_day_first").alias("valid_to")
    )
    return (
        versions.join(bounds, [key, ts])
        .select(
            key,
            F.col(ts).alias("valid_from"),
            "valid_to",
            *value_cols,
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def returning_keys(df: DataFrame, key: str, day: str = "batch_date") -> DataFrame:
    """Keys present on two or more distinct days, with their first and last day and rows."""
    per_day = df.where(F.col(key).isNotNull()).groupBy(key, day).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_day.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.sum("_n").alias("rows"),
        )
        .where(F.col("days") >= 2)
    )
