"""Cascading deletes and key updates along the declared foreign keys.

Parquet tables have no row-level ``DELETE`` or ``UPDATE``; a cascade is a set of
transformations whose results are written to new locations, never over the tables
being read. The keys to delete or rename are joined as a table: Spark broadcasts few of them
and shuffles many.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A key update would give two parent rows the same key."""


def key_set(spark: SparkSession, values: Iterable[int], name: str = "_key") -> DataFrame:
    """A one-column DataFrame of distinct integer keys (a job parameter, hence small)."""
    return spark.createDataFrame([(int(v),) for v in sorted(set(values))], f"{name} int")


def split_by_keys(df: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(survivors, deleted)``: rows whose ``column`` is among ``keys`` are deleted.

    NULL values never match, so rows with a NULL key always survive.
    """
    k = keys.select(F.col(keys.columns[0]).alias("_k"))
    cond = df[column] == k["_k"]
    return df.join(k, cond, "left_anti"), df.join(k, cond, "left_semi")


def present_keys(parent: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The requested keys that a parent row actually carries (at most as many as requested)."""
    _, deleted = split_by_keys(parent, column, keys)
    return deleted.select(F.col(column).alias("_key")).distinct()


def renamed_keys(spark: SparkSession, mapping: Mapping[int, int]) -> DataFrame:
    """The old-to-new key map as a DataFrame ``(_old, _new)``."""
    return spark.createDataFrame([(int(o), int(n)) for o, n in sorted(mapping.items())], "_old int, _new int")


def rename_keys(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Rewrite ``column`` through ``mapping``; unmapped values and NULLs stay as they are."""
    joined = df.join(mapping, df[column] == mapping["_old"], "left")
    return joined.select(*[F.coalesce(mapping["_new"], df[c]).alias(c) if c == column else df[c] for c in df.columns])


def check_rename(parent: DataFrame, column: str, mapping: Mapping[int, int]) -> None:
    """Fail when two old keys map to one new key, or a new key belongs to a row not renamed."""
    news = list(mapping.values())
    if len(set(news)) != len(news):
        raise KeyViolation("two old keys map to the same new key")
    spark = parent.sparkSession
    staying, _ = split_by_keys(parent, column, key_set(spark, mapping.keys()))
    taken = staying.join(key_set(spark, news, "_new"), F.col(column) == F.col("_new"), "left_semi")
    if taken.limit(1).count():
        raise KeyViolation("a new key already belongs to a row that is not renamed")
