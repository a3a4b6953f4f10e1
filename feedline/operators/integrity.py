"""Integrity rules of the target tables, as distributed jobs returning violations.

The warehouse declares NOT NULL columns, primary keys, foreign keys and column limits.
Parquet tables enforce none of them, so each rule is a DataFrame of violations; loaders
quarantine the offending rows with their reasons instead of failing a whole write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions.parsing import amount_violation
from feedline.operators.broadcast import small_side


def null_counts(df: DataFrame, feed: str, required: Sequence[str]) -> DataFrame:
    """``(feed, batch_date, column_name, rows)`` for each required column left NULL.

    One pass: each row contributes the names of its NULL required columns, which are
    exploded and counted per day; rows without violations contribute nothing.
    """
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (
        df.select("batch_date", F.explode(names).alias("column_name"))
        .groupBy("batch_date", "column_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "batch_date", "column_name", "rows")
    )


def key_clashes(df: DataFrame, feed: str, key: str) -> DataFrame:
    """Keys repeated within a day, or already present on an earlier day.

    Per ``(key, day)`` counts are aggregated first; the latest earlier day of each key is
    then a ``lag`` over the key's days - one row per day the key occurs on, never the
    key's rows themselves.
    """
    from pyspark.sql import Window

    per_day = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, "batch_date")
        .agg(F.count(F.lit(1)).alias("rows_in_day"))
    )
    w = Window.partitionBy(key).orderBy("batch_date")
    return (
        per_day.withColumn("earlier_day", F.lag("batch_date").over(w))
        .where((F.col("rows_in_day") >= 2) | F.col("earlier_day").isNotNull())
        .select(
            F.lit(feed).alias("feed"),
            "batch_date",
            F.col(key).cast("string").alias("key_value"),
            "rows_in_day",
            "earlier_day",
        )
    )


def orphans(child: DataFrame, column: str, parent_keys: DataFrame, parent_rows: int, relation: str) -> DataFrame:
    """``(relation, value, rows)`` for non-NULL child values with no parent key.

    Child rows are counted per value before the anti join, so the join sees one row per
    distinct value; the parent key set is a size-checked broadcast.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = small_side(parent_keys.select(F.col(parent_keys.columns[0]).alias("_pk")), known_rows=parent_rows)
    return values.join(parents, F.col("value") == F.col("_pk"), "left_anti").select(
        F.lit(relation).alias("relation"), "value", "rows"
    )


def too_long(c: Column, limit: int) -> Column:
    """More than ``limit`` characters (Unicode code points, no trimming)."""
    return F.length(c) > limit


def domain_counts(df: DataFrame, table: str, limits: Sequence[tuple[str, int]], amount: str | None = None) -> DataFrame:
    """``(table_name, column_name, rule, value, rows)`` for over-long text and bad amounts."""
    hits = [
        F.when(too_long(F.col(c), n), F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"), F.col(c).cast("string").alias("value")))
        for c, n in limits
    ]
    if amount is not None:
        hits.append(
            F.when(
                amount_violation(F.col(amount)),
                F.struct(F.lit(amount).alias("column_name"), F.lit("amount").alias("rule"), F.col(amount).alias("value")),
            )
        )
    found = df.select(F.explode(F.array_compact(F.array(*hits))).alias("h")).select("h.*")
    return (
        found.groupBy("column_name", "rule", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "rule", "value", "rows")
    )
