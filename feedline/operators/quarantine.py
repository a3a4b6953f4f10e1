"""Split a batch into rows accepted for loading and rows quarantined with their reasons.

Reasons, each a separate rule of the target table:

``required``  a NULL in a NOT NULL column
``length``    text over its column limit
``amount``    money text that is not a number or does not fit ``DECIMAL(12,2)``
``orphan``    a code or parent id with no parent row
``key``       a key carried by two or more different rows of the day
``earlier``   a key already present on an earlier day
``repeat``    an identical copy of another row; one copy stays acceptable

Every input row yields exactly one output row, so accepted plus quarantined rows equal
the input. The batch is shuffled once, by key: identical copies are combined there into one row
with their number, and the distinct rows of a key lie next to each other, where neighbours of
the same day are a clash. A row repeated very many times is combined before the shuffle, so it
costs one row. At the end every row is repeated as often as it was delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.functions.parsing import amount_violation
from feedline.operators.broadcast import small_side
from feedline.operators.integrity import too_long


@dataclass(frozen=True)
class ParentCheck:
    """Values of ``column`` must appear among the keys of ``parents`` (NULL passes)."""

    column: str
    parents: DataFrame
    parent_rows: int


def _reason(cond: Column, name: str) -> Column:
    return F.when(cond, F.lit(name))


def _any(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


COPIES_AT_ONCE = 10_000


def spread_key(key: str, cols: Sequence[str]) -> Column:
    """The key as text; rows without one get a value of their own that no key can have, so that
    they are spread over all tasks and match nothing."""
    return F.coalesce(F.col(key).cast("string"), F.concat(F.lit("\u0000"), F.xxhash64(*cols).cast("string")))


ROWS_AT_ONCE = 250_000


def counted(df: DataFrame, key: str, copies: str) -> DataFrame:
    """The distinct rows of ``df`` with their number in ``copies``, dealt out by ``key``.

    A task gets about ``ROWS_AT_ONCE`` rows, however large ``df`` is. A row that alone could make up
    more than that is counted before, where it lies.
    """
    rows, least = df.count(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    single = df.withColumn(copies, F.lit(1).cast("bigint"))
    if rows > ROWS_AT_ONCE:
        row = F.xxhash64(*df.columns)
        share = max(ROWS_AT_ONCE / rows, 1e-4)
        often = df.select(row.alias("row")).stat.freqItems(["row"], share).first()[0]
        frequent = df.where(row.isin(often)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
        single = single.where(~row.isin(often)).unionByName(frequent)
    tasks = rows // ROWS_AT_ONCE + 1
    dealt = single.repartition(tasks, key) if tasks > least else single.repartition(key)
    return dealt.groupBy(*df.columns).agg(F.sum(copies).alias(copies))


def repeated(df: DataFrame, copies: str) -> DataFrame:
    """Each row ``copies`` times, numbered from 0 in ``_copy``; no array is longer than ``COPIES_AT_ONCE``."""
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(copies) - 1, F.lit(COPIES_AT_ONCE).cast("bigint")))
    last = F.least(F.col("_from") + COPIES_AT_ONCE, F.col(copies)) - 1
    return df.withColumn("_from", starts).withColumn("_copy", F.explode(F.sequence("_from", last))).drop("_from")


def with_reasons(
    df: DataFrame,
    required: Sequence[str],
    limits: Sequence[tuple[str, int]] = (),
    amount: str | None = None,
    parent_checks: Sequence[ParentCheck] = (),
    key: str | None = None,
    first_days: DataFrame | None = None,
    repeats: bool = True,
) -> DataFrame:
    """``df`` with ``reasons`` (sorted array, empty when accepted) and ``accepted``.

    ``first_days`` (``key``, ``_first_day``) flags keys first seen before the row's
    ``batch_date`` as ``earlier``. The key check always includes ``repeats``: it counts distinct rows.
    """
    cols = df.columns
    work = df
    if key is not None:
        # The key travels once, in the form that rows are dealt out by.
        keyed = df.withColumns({"_key": spread_key(key, cols), "_keyless": F.col(key).isNull()}).drop(key)
        own = F.when(~F.col("_keyless"), F.col("_key")).cast(df.schema[key].dataType)
        work = counted(keyed, "_key", "_copies").withColumn(key, own)
    elif repeats:
        work = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    reasons = [_reason(_any([F.col(c).isNull() for c in required]), "required")]
    if limits:
        reasons.append(_reason(_any([F.coalesce(too_long(F.col(c), n), F.lit(False)) for c, n in limits]), "length"))
    if amount is not None:
        reasons.append(_reason(amount_violation(F.col(amount)), "amount"))
    for i, check in enumerate(parent_checks):
        flag = f"_parent{i}"
        keys = small_side(
            check.parents.select(F.col(check.parents.columns[0]).alias(f"_pk{i}")).distinct(),
            known_rows=check.parent_rows,
        ).withColumn(flag, F.lit(True))
        work = work.join(keys, F.col(check.column) == F.col(f"_pk{i}"), "left").drop(f"_pk{i}")
        reasons.append(_reason(F.col(check.column).isNotNull() & F.col(flag).isNull(), "orphan"))
    if key is not None:
        same_key = Window.partitionBy("_key").orderBy("batch_date")
        beside = [f("batch_date").over(same_key) == F.col("batch_date") for f in (F.lag, F.lead)]
        work = work.withColumn("_clash", F.col(key).isNotNull() & _any([F.coalesce(b, F.lit(False)) for b in beside]))
        reasons.append(_reason(F.col("_clash"), "key"))
        if first_days is not None:
            work = work.join(first_days.withColumnRenamed(key, "_key"), "_key", "left")
            reasons.append(_reason(F.col("_first_day") < F.col("batch_date"), "earlier"))
    if repeats or key is not None:
        work = repeated(work, "_copies")
        reasons.append(_reason(F.col("_copy") > 0, "repeat"))
    listed = F.array_sort(F.array_compact(F.array(*reasons)))
    return work.select(*cols, listed.alias("reasons")).withColumn("accepted", F.size("reasons") == 0)
