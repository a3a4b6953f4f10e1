"""Restricting payments to known merchant apps.

Merchant apps are a small dimension while payments are the largest, heavily skewed feed,
so both forms keep the payments where they are: the known-merchant filter is a semi join
against the broadcast merchant ids, and the padded form adds the unused merchants from an
anti join of merchants against the distinct app ids of the payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.broadcast import small_side


def known_merchants(payments: DataFrame, merchants: DataFrame, merchant_rows: int) -> DataFrame:
    """Payments whose ``appId`` is a merchant app; repeats kept, none multiplied or added."""
    ids = small_side(merchants.select("appId").distinct(), known_rows=merchant_rows)
    return payments.join(ids, "appId", "left_semi").select(*payments.columns)


def padded_merchants(payments: DataFrame, merchants: DataFrame, merchant_rows: int) -> DataFrame:
    """Known-merchant payments plus one row per merchant app without payments.

    The padded rows carry the merchant's ``appId`` and NULL in every payment column - the
    result of a right outer join of payments to merchants, computed without shuffling the
    payments.
    """
    known = known_merchants(payments, merchants, merchant_rows)
    used = payments.where(F.col("appId").isNotNull()).select("appId").distinct()
    unused = merchants.select("appId").distinct().join(used, "appId", "left_anti")
    padding = unused.select(
        *[F.col("appId") if c == "appId" else F.lit(None).cast(t).alias(c) for c, t in payments.dtypes]
    )
    return known.unionByName(padding)
