"""The final state of payments that are delivered more than once.

A payment comes as pending first and as settled on a later day, or is delivered again as it
was. Status codes are opaque, so the newest delivery counts, whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.specs import STAGED_COLUMNS, TRANSACTIONS

VALUES = [c for c in STAGED_COLUMNS[TRANSACTIONS] if c != "transId"]
SETTLED_DDL = (
    "transId string, transStatus int, userid bigint, transactionTime timestamp_ntz, appId int, transType int, "
    "amount decimal(12,2), pmcId int, first_day date, last_day date"
)


def deliveries(verdicts: DataFrame) -> DataFrame:
    """The accepted ones of checked payments (with ``parsed_amount``) as rows of the settled table."""
    values = [F.col("parsed_amount").alias(c) if c == "amount" else F.col(c) for c in VALUES]
    day = F.col("batch_date")
    return verdicts.where("accepted").select("transId", *values, day.alias("first_day"), day.alias("last_day"))


def settled(rows: DataFrame) -> DataFrame:
    """One row per payment: the values of its newest day, with its first and last day.

    The order in which days are combined does not matter, nor whether one comes twice: each
    payment has one accepted row a day. All of this is partial aggregation, so a payment
    delivered very often is no hot key.
    """
    newest = F.max_by(F.struct(*VALUES), "last_day").alias("newest")
    found = rows.groupBy("transId").agg(newest, F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    return found.select("transId", "newest.*", "first_day", "last_day")
