"""Ranks over all rows without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 200


def level_starts(df: DataFrame, value: str, levels: int = 5) -> list:
    """The smallest value of each level but the first, when all rows are ranked by ``value`` (see
    :func:`group_level_starts`)."""
    found = group_level_starts(df.select(F.lit(0).alias("all"), value), "all", value, levels).first()
    return found["starts"] if found else [None] * (levels - 1)


def group_level_starts(df: DataFrame, group: str, value: str, levels: int = 5) -> DataFrame:
    """``(group, starts)``: for each group the smallest value of each level but the first.

    A row's level is 1 + floor(levels * L / N), where L of the group's N rows have a strictly
    smaller value; equal values share a level, so some levels may be empty. Rows are counted by
    value, values by range, and L is then exact: the counts of the ranges before and of the values
    before within the range. The ranges come from approximate quantiles, which only spread the work.
    """
    steps = F.array(*(F.lit(i / RANGES) for i in range(1, RANGES)))
    known = df.where(F.col(value).isNotNull()).select(F.col(group).alias("group"), F.col(value).alias("value"))
    edges = known.groupBy("group").agg(F.array_distinct(F.percentile_approx("value", steps)).alias("edges"))
    counts = known.groupBy("group", "value").agg(F.count(F.lit(1)).alias("n")).join(edges, "group")
    counts = counts.select("group", "value", "n", F.size(F.filter("edges", lambda e: e <= F.col("value"))).alias("range"))
    by_range = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("group", "range").agg(F.sum("n").alias("n")).select(
        "group", "range", F.coalesce(F.sum("n").over(by_range), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("group")).alias("total")
    )
    earlier = Window.partitionBy("group", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    ranked = counts.join(totals, ["group", "range"]).select("group", "value", F.floor(smaller * levels / F.col("total")).alias("level"))
    firsts = F.array(*(F.min(F.when(F.col("level") >= i, F.col("value"))) for i in range(1, levels)))
    return ranked.groupBy(F.col("group").alias(group)).agg(firsts.alias("starts"))


def level(value: Column, starts: list, kind: str) -> Column:
    """The level of a value, given where levels start; NULL has none."""
    reached = [F.when(value >= F.lit(s).cast(kind), 1).otherwise(0) for s in starts if s is not None]
    return F.when(value.isNotNull(), sum(reached, F.lit(1)))
