"""Code lookups: validated code -> label tables and decoding joins.

The coded columns of the feeds (gender, profile level, transaction type) are decoded
against the ``code_labels`` table, scoped by lookup name. A lookup is validated once -
identical repeated rows count once, a code with two labels fails the job - and then
joined as a size-checked broadcast, so the decode needs no shuffle of the feed and no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.broadcast import BROADCAST_ROW_LIMIT, small_side


class LookupConflict(ValueError):
    """A lookup maps one code to two different labels, or holds a code that is not a number."""


def scoped_lookup(code_labels: DataFrame, lookup: str) -> DataFrame:
    """Distinct ``(code, label)`` rows of one lookup scope of ``code_labels``."""
    return code_labels.where(F.col("lookup") == lookup).select("code", "label").distinct()


def validated(pairs: DataFrame, code: str = "code", label: str = "label", what: str = "lookup") -> tuple[DataFrame, int]:
    """Check that every code has one label; return the pairs and their number of codes.

    One small aggregation over the lookup; only two numbers reach the driver.
    """
    stats = (
        pairs.groupBy(code)
        .agg(F.count_distinct(F.coalesce(F.col(label).cast("string"), F.lit("\u0000"))).alias("n"))
        .agg(F.count(F.lit(1)).alias("codes"), F.max("n").alias("labels"))
        .first()
    )
    if stats["labels"] is not None and stats["labels"] > 1:
        raise LookupConflict(f"{what}: a code maps to more than one label")
    return pairs, stats["codes"]


def code_lookup(code_labels: DataFrame, lookup: str) -> tuple[DataFrame, int]:
    """The validated ``(code, label)`` table of one lookup scope and its size."""
    return validated(scoped_lookup(code_labels, lookup), what=lookup)


def decode(df: DataFrame, column: str, lookup: DataFrame, lookup_rows: int, on_missing: str = "null") -> DataFrame:
    """Replace the code in ``column`` with its label, keeping the column's position.

    ``on_missing='null'`` gives NULL for NULL or unknown codes; ``'error'`` raises when
    any row carries a NULL or unknown code (checked with an anti join before decoding).
    """
    if on_missing not in ("null", "error"):
        raise ValueError("on_missing must be 'null' or 'error'")
    if on_missing == "error":
        missing = unmapped_codes(df, column, lookup, lookup_rows)
        if missing.limit(1).count() > 0:
            raise LookupConflict(f"{column}: rows carry codes without a label")
    labels = small_side(
        lookup.select(F.col("code").alias("_code"), F.col("label").alias("_label")),
        BROADCAST_ROW_LIMIT,
        lookup_rows,
    )
    joined = df.join(labels, df[column] == labels["_code"], "left")
    cols = [F.col("_label").alias(column) if c == column else F.col(c) for c in df.columns]
    return joined.select(*cols)


def unmapped_codes(df: DataFrame, column: str, lookup: DataFrame, lookup_rows: int) -> DataFrame:
    """Rows whose code in ``column`` is NULL or has no label in ``lookup``."""
    codes = small_side(lookup.select(F.col("code").alias("_code")), BROADCAST_ROW_LIMIT, lookup_rows)
    return df.join(codes, df[column] == codes["_code"], "left_anti")
