"""Each customer's chance of paying again, learned from the month before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.plans.payments import accepted_and_quarantined
from feedline.session import stored
from feedline.sources.tables import latest_batch_date, read_table

HORIZON = 30
HABITS = ["often", "lately", "idle", "known"]


def known_payments(spark: SparkSession, tables_dir: str, days: list[dt.date]) -> DataFrame:
    """``as_of, userid, transactionTime``: every payment's final state as known before each of ``days``.

    A delivery is the state of its payment until the next one that is accepted. Payments are
    checked day by day, so one pass over them serves all ``days``.
    """
    accepted = accepted_and_quarantined(spark, tables_dir).where("accepted")
    until = F.lead("batch_date").over(Window.partitionBy("transId").orderBy("batch_date"))
    states = accepted.select("userid", "transactionTime", "batch_date", until.alias("until"))
    known = F.filter(F.array(*map(F.lit, days)), lambda d: (F.col("batch_date") < d) & (F.col("until").isNull() | (F.col("until") >= d)))
    return states.select(F.explode(known).alias("as_of"), "userid", "transactionTime")


def habits(known: DataFrame) -> DataFrame:
    """How often, how lately and for how long each customer has paid as of a day, on a log scale, and
    in ``paid`` whether any payment falls in the ``HORIZON`` days before it."""
    days = F.datediff("as_of", F.to_date("transactionTime"))
    age = F.greatest(days, F.lit(0))
    found = known.groupBy("as_of", "userid").agg(
        F.count(F.lit(1)).alias("often"), F.count_if(age <= HORIZON).alias("lately"), F.min(age).alias("idle"), F.max(age).alias("known"),
        F.count_if(days.between(1, HORIZON)).alias("since"),
    )
    return found.select("as_of", "userid", *(F.log1p(F.col(h).cast("double")).alias(h) for h in HABITS), (F.col("since") > 0).alias("paid"))


def payers(customers: DataFrame) -> DataFrame:
    """``userid, paid``: those of the customers who paid in the ``HORIZON`` days before their day."""
    return customers.where("paid").select("userid", "paid")


def chance(weights: Iterable[float], intercept: float) -> Column:
    """The chance that a logistic model gives for a row's habits.

    The fitted model itself would take its training summary, and with it the session, into every
    task, which Spark refuses once the session has made an observation.
    """
    odds = sum((F.col(h) * float(w) for h, w in zip(HABITS, weights, strict=True)), F.lit(float(intercept)))
    return 1 / (1 + F.exp(-odds))


def chances(before: DataFrame, now: DataFrame) -> DataFrame:
    """``userid, score`` for the customers and habits of ``now``.

    The model learns how the habits of ``HORIZON`` days before, from the payments known at that time
    (``before``), went with paying since. Without such a past, every customer gets an even chance.
    """
    past = before.drop("paid").join(payers(now), "userid", "left").withColumn("label", F.col("paid").isNotNull().cast("double"))
    past = stored(past.select(*HABITS, "label"), "past_habits")
    if past.select("label").distinct().count() < 2:
        return now.select("userid", F.coalesce(F.lit(past.agg(F.avg("label")).first()[0]), F.lit(0.5)).cast("double").alias("score"))
    model = LogisticRegression(regParam=1e-4).fit(VectorAssembler(inputCols=HABITS, outputCol="features").transform(past))
    return now.select("userid", chance(model.coefficients, model.intercept).alias("score"))


def repeat_payment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's estimated chance of paying within 30 days: a forecast from the day after the
    newest batch, and the same made 30 days earlier, with what came of it in ``paid``.

    A score rests only on payments delivered before its day.
    """
    newest = latest_batch_date(read_table(spark, tables_dir, "payments"))
    if newest is None:
        return spark.createDataFrame([], "as_of date, userid bigint, score double, paid boolean")
    forecast = newest + dt.timedelta(days=1)
    days = [forecast - dt.timedelta(days=HORIZON * i) for i in (2, 1, 0)]
    every = stored(habits(known_payments(spark, tables_dir, days)), "habits")
    oldest, older, latest = (every.where(F.col("as_of") == F.lit(day)).drop("as_of") for day in days)
    tested = chances(oldest, older).join(payers(latest), "userid", "left")
    tested = tested.select(F.lit(days[1]).alias("as_of"), "userid", "score", F.coalesce("paid", F.lit(False)).alias("paid"))
    ahead = chances(older, latest).select(F.lit(forecast).alias("as_of"), "userid", "score", F.lit(None).cast("boolean").alias("paid"))
    return tested.unionByName(ahead)
