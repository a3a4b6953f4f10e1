"""Jobs about customers: their profile, payments and vouchers together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.operators.asof import state_at
from feedline.operators.ranking import group_level_starts, level, level_starts
from feedline.plans.payments import settled_rows
from feedline.plans.profiles import decoded, one_per_key
from feedline.session import new_work_dir, stored
from feedline.sources.tables import read_table

PAYMENT_COLUMNS = ["transId", "transStatus", "userid", "transactionTime", "appId", "transType", "amount", "pmcId", "batch_date", "source_file"]


def payments_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged payment with the payer's profile as it stood at the time of payment.

    A profile holds from its ``updatedTime`` on, whenever it arrived; later profiles are never
    used instead. Of profiles with the same time, the first by birthdate, level and gender code is taken.
    """
    values = ["birthdate", "profileLevel", "gender"]
    profiles = read_table(spark, tables_dir, "profile_updates").where("userid IS NOT NULL AND updatedTime IS NOT NULL")
    first = F.min(F.struct(*(part.alias(f"{c}{i}") for c in values for i, part in enumerate((F.col(c).isNull(), F.col(c))))))
    versions = profiles.groupBy("userid", F.col("updatedTime").alias("profile_from")).agg(first.alias("v"))
    versions = versions.select("userid", "profile_from", *(F.col(f"v.{c}1").alias(c) for c in values))
    payments = read_table(spark, tables_dir, "payments").select(*PAYMENT_COLUMNS)
    return state_at(payments, decoded(versions, spark, tables_dir), "userid", "transactionTime", "profile_from")


def payment_activity(settled: DataFrame) -> DataFrame:
    """``userid, payments, amount_total, last_payment, top_app`` of each customer who paid.

    Counting by app first leaves few rows for the heaviest customer.
    """
    by_app = settled.groupBy("userid", "appId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.max("transactionTime").alias("last")
    )
    return by_app.groupBy("userid").agg(
        F.sum("n").alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount_total"), F.max("last").alias("last_payment"),
        F.min(F.struct((-F.col("n")).alias("n"), "appId"))["appId"].alias("top_app"),
    )


SCORES = {"recency_score": "last_payment", "frequency_score": "payments", "amount_score": "amount_total"}


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer of any feed: profile, activity, and scores from 1 to 5.

    Scores rank the customers who paid by how recently, how often and how much they paid.
    """
    activity = stored(payment_activity(settled_rows(spark, tables_dir)), "payment_activity")
    kinds = dict(activity.dtypes)
    activity = activity.withColumns({score: level(F.col(v), level_starts(activity, v), kinds[v]) for score, v in SCORES.items()})
    profiles = one_per_key(read_table(spark, tables_dir, "profile_updates"), ["userid"]).select("userid", "birthdate", "profileLevel", "gender")
    uses = read_table(spark, tables_dir, "voucher_uses").where("userid IS NOT NULL").select("userid", "voucherCode").distinct()
    vouchers = uses.groupBy("userid").agg(F.count("voucherCode").alias("vouchers"))
    every = profiles.join(activity, "userid", "full_outer").join(vouchers, "userid", "full_outer")
    return every.select(
        "userid", "birthdate", "profileLevel", "gender", F.coalesce("payments", F.lit(0)).alias("payments"), "amount_total", "last_payment", "top_app",
        F.coalesce("vouchers", F.lit(0)).alias("vouchers"), *SCORES,
    )


WEEK = "INTERVAL 7 DAYS"


def campaign_payment_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What voucher users paid in the week before and the week after their first use, per campaign.

    Each first use is looked up in the three calendar weeks that its two weeks can touch, so
    uses and payments of a customer meet by week and not all with all.
    """
    uses = read_table(spark, tables_dir, "voucher_uses").where("campaignID IS NOT NULL AND userid IS NOT NULL AND time IS NOT NULL")
    first = uses.groupBy("campaignID", "userid").agg(F.min("time").alias("t"))

    def week(time: Column) -> Column:
        return F.floor(F.datediff(time.cast("date"), F.lit("1970-01-01").cast("date")) / 7)

    spans = first.withColumn("week", F.explode(F.sequence(week(F.expr(f"t - {WEEK}")), week(F.expr(f"t + {WEEK}")))))
    payments = settled_rows(spark, tables_dir).select("userid", "transactionTime", "amount", week(F.col("transactionTime")).alias("week"))
    near = spans.join(payments, ["userid", "week"]).where(f"transactionTime >= t - {WEEK} AND transactionTime < t + {WEEK}")
    after = F.col("transactionTime") >= F.col("t")
    sides = {"before": ~after, "after": after}
    paid = near.groupBy("campaignID", "userid").agg(
        *(F.count_if(side).alias(f"n_{name}") for name, side in sides.items()), *(F.sum(F.when(side, F.col("amount"))).alias(name) for name, side in sides.items())
    )
    pairs = first.select("campaignID", "userid").join(paid, ["campaignID", "userid"], "left")
    return pairs.groupBy("campaignID").agg(
        F.count(F.lit(1)).alias("users"), *(F.count_if(F.col(f"n_{name}") > 0).alias(f"payers_{name}") for name in sides),
        *(F.coalesce(F.sum(name), F.lit(0)).cast("decimal(22,2)").alias(f"amount_{name}") for name in sides),
    )


def spending_tier_moves(spark: SparkSession, tables_dir: str, tiers: int = 5) -> DataFrame:
    """How customers move between spending tiers from month to month.

    The customers who pay in a month fall into ``tiers`` by the sum of their payments; tier 0 has
    those who paid before but not in this month. New customers come from no tier. Each customer's
    months are looked at in order, a month together with the ones beside it. Customers who
    stay silent are counted from the totals, so the work follows the payments, not all customers
    times all months.
    """
    month = F.trunc("transactionTime", "month")
    paid = stored(settled_rows(spark, tables_dir).groupBy("userid", month.alias("month")).agg(F.sum("amount").alias("amount")), "monthly_payments")
    starts = F.broadcast(group_level_starts(paid, "month", "amount", tiers))
    tier = F.lit(1) + F.size(F.filter("starts", lambda s: s <= F.col("amount")))
    months = F.broadcast(paid.select("month").distinct())
    own, none = Window.partitionBy("userid").orderBy("month"), F.lit(0).cast("decimal(22,2)")
    ranked = paid.join(starts, "month").select("userid", "month", "amount", tier.alias("tier"))
    last = [F.lag(c).over(own).alias(f"last_{c}") for c in ("month", "tier", "amount")]
    ranked = ranked.select("month", "tier", "amount", *last, F.lead("month").over(own).alias("next_month"))
    stayed, following = F.col("last_month") == F.add_months("month", -1), F.add_months("month", 1)
    came = F.when(F.col("last_month").isNotNull(), F.when(stayed, F.col("last_tier")).otherwise(0))
    here = F.struct("month", came.alias("from_tier"), F.col("tier").alias("to_tier"), F.when(stayed, F.col("last_amount")).otherwise(none).alias("amount_before"), "amount")
    gone = F.struct(following.alias("month"), F.col("tier").alias("from_tier"), F.lit(0).alias("to_tier"), F.col("amount").alias("amount_before"), none.alias("amount"))
    left = F.when(F.col("next_month").isNull() | (F.col("next_month") > following), gone)
    both = ranked.select(F.inline(F.array_compact(F.array(here, left)))).join(months, "month", "left_semi")
    sums = [F.sum(c).cast("decimal(22,2)").alias(c) for c in ("amount_before", "amount")]
    moves = stored(both.groupBy("month", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("users"), *sums), "tier_moves")
    totals = moves.groupBy("month").agg(
        F.sum("users").alias("seen"), F.coalesce(F.sum(F.when(F.col("from_tier").isNull(), F.col("users"))), F.lit(0)).alias("new")
    )
    known = F.sum("new").over(Window.orderBy("month"))  # one row a month
    silent = totals.select("month", F.lit(0).alias("from_tier"), F.lit(0).alias("to_tier"), (known - F.col("seen")).alias("users"))
    return moves.unionByName(silent.where("users > 0").withColumns({"amount_before": none, "amount": none}))


POINT = ["idle", "often", "much"]


def behaviour_points(activity: DataFrame) -> DataFrame:
    """Each customer's idle days, payments and amount on a log scale, with mean 0 and deviation 1."""
    newest = activity.agg(F.max(F.to_date("last_payment"))).first()[0]
    rows = activity.withColumn("idle_days", F.datediff(F.lit(newest), F.to_date("last_payment")))
    sizes = (F.col("idle_days"), F.col("payments"), F.greatest("amount_total", F.lit(0)))
    rows = rows.select("userid", "idle_days", "payments", "amount_total", *(F.log1p(c.cast("double")).alias(p) for c, p in zip(sizes, POINT, strict=True)))
    s = rows.agg(*(f(p) for p in POINT for f in (F.avg, F.stddev_pop))).first()
    scaled = {p: (F.col(p) - s[2 * i]) / s[2 * i + 1] if s[2 * i + 1] else F.lit(0.0) for i, p in enumerate(POINT)}
    return rows.withColumns(scaled)


def customer_groups(spark: SparkSession, tables_dir: str, groups: int = 5, starts: int = 4, work_dir: str | None = None) -> DataFrame:
    """All paying customers in ``groups`` groups of similar payment behaviour, by k-means.

    Of several starts with parallel seeding, the one with the least squared distance is taken.
    Groups are numbered by their mean amount. Their means, on the scale of
    :func:`behaviour_points`, are written to ``<work_dir>/group_means`` for assigning new
    customers. With fewer distinct points than groups, each point is a group.
    """
    work_dir = work_dir or new_work_dir(spark, "customer_groups")
    activity = stored(payment_activity(settled_rows(spark, tables_dir)), "payment_activity")
    if activity.isEmpty():
        return spark.createDataFrame([], "userid bigint, idle_days int, payments bigint, amount_total decimal(22,2), group_no int")
    points = VectorAssembler(inputCols=POINT, outputCol="features").transform(stored(behaviour_points(activity), "points"))
    distinct = points.select(*POINT).distinct().limit(groups + 1).collect()
    if len(distinct) <= groups:
        means = [tuple(p) for p in distinct]
        nearest = reduce(lambda c, i: F.when(same_point(means[i]), i).otherwise(c), range(len(means)), F.lit(None).cast("int"))
        grouped = points.withColumn("prediction", nearest)
    else:
        models = [KMeans(k=groups, seed=seed, maxIter=100, tol=1e-5).fit(points) for seed in range(starts)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        means, grouped = [tuple(float(x) for x in c) for c in best.clusterCenters()], best.transform(points)
    order = sorted(range(len(means)), key=lambda i: means[i][::-1])
    number = F.array(*(F.lit(order.index(i) + 1) for i in range(len(means))))
    numbered = [(order.index(i) + 1, *m) for i, m in enumerate(means)]
    spark.createDataFrame(numbered, "group_no int, " + ", ".join(f"{p} double" for p in POINT)).write.mode("overwrite").parquet(f"{work_dir}/group_means")
    return grouped.select("userid", "idle_days", "payments", "amount_total", F.get(number, F.col("prediction")).alias("group_no"))


def same_point(point: tuple) -> Column:
    return reduce(Column.__and__, (F.col(p) == F.lit(v) for p, v in zip(POINT, point, strict=True)))
