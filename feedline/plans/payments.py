"""The keyed table of settled payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.parsing import parse_amount
from feedline.operators.settlement import SETTLED_DDL, deliveries, settled
from feedline.plans.checks import transaction_reasons
from feedline.session import new_work_dir, stored
from feedline.sinks.keyed import KeyedTable
from feedline.sinks.parquet import empty_days, write_days
from feedline.sources.tables import read_table


def accepted_and_quarantined(spark: SparkSession, tables_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """The payments of all staged days, or of ``days``, with verdict, reasons and ``parsed_amount``."""
    payments = read_table(spark, tables_dir, "payments")
    if days is not None:
        payments = payments.where(F.col("batch_date").isin(days))
    return checked_amounts(spark, tables_dir, payments)


def checked_amounts(spark: SparkSession, tables_dir: str, payments: DataFrame) -> DataFrame:
    return transaction_reasons(spark, tables_dir, payments).withColumn("parsed_amount", parse_amount(F.col("amount")))


def settled_rows(spark: SparkSession, tables_dir: str, before: dt.date | None = None) -> DataFrame:
    """Every payment's final state over all staged days, or those ``before`` a date, worked out anew."""
    payments = read_table(spark, tables_dir, "payments")
    if before is not None:
        payments = payments.where(F.col("batch_date") < F.lit(before))
    return settled(deliveries(checked_amounts(spark, tables_dir, payments)))


def settle_days(spark: SparkSession, tables_dir: str, work_dir: str, days: list[dt.date] | None = None) -> KeyedTable:
    """Merge all staged days, or only ``days``, into the settled table at ``<work_dir>/settled``.

    Days may be merged in any order and more than once. Quarantined deliveries are written to
    ``<work_dir>/settled_quarantine`` with their reasons, each day in its own partition.
    """
    verdicts = stored(accepted_and_quarantined(spark, tables_dir, days), "checked_payments")
    quarantined = verdicts.where("NOT accepted").drop("accepted", "parsed_amount")
    write_days(quarantined, f"{work_dir}/settled_quarantine")
    if days:
        found = {r[0] for r in quarantined.select("batch_date").distinct().collect()}
        empty_days(quarantined, f"{work_dir}/settled_quarantine", [d for d in days if d not in found])
    table = KeyedTable(spark, f"{work_dir}/settled", "transId", SETTLED_DDL)
    table.merge(deliveries(verdicts), settled)
    return table


def settled_payments(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The final state of every payment over all staged days, written as a keyed table and read back.

    A newer delivery that is quarantined leaves the earlier one in place.
    """
    return settle_days(spark, tables_dir, work_dir or new_work_dir(spark, "settled_payments")).read()
