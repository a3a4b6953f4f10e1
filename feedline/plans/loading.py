"""Daily loads of the three feeds into typed target tables, and the incremental job.

A load runs in two phases. The *check* phase checks every staged row of the days being
loaded - conformed to the target types, with its quarantine reasons - and writes that
verdict to ``<target>/_checked/<feed>``. The *publish* phase then writes the accepted rows
to ``<target>/<table>`` and the rest to ``<target>/_quarantine/<feed>``, both partitioned
by ``batch_date`` and replaced day by day, and only then appends the days to the ledger
``<target>/_ledger``. A run that stops anywhere is finished by running it again: days
without a ledger entry are checked and written again in full, replacing any partial write.

Many days load in one job - the day is part of every key - so a backfill costs one pass
per feed, not one per day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedline.operators.conform import AMOUNT_PARSERS, conform
from feedline.operators.latest import latest_per_key
from feedline.operators.lookup import code_lookup, decode
from feedline.operators.merchants import known_merchants, padded_merchants
from feedline.operators.quarantine import ParentCheck, with_reasons
from feedline.plans.checks import transaction_reasons
from feedline.plans.ledger import pending_staged_days
from feedline.plans.profiles import CURRENT_DDL, current_versions, decoded
from feedline.session import new_work_dir, stored
from feedline.sinks.key_index import KeyIndex
from feedline.sinks.keyed import KeyedTable
from feedline.sinks.parquet import empty_days, read_days, write_days
from feedline.sources.tables import feed_day, feed_days, latest_batch_date, read_dimension, read_table, run_load_time, staged_feed
from feedline.specs import (
    FEED_SPECS,
    GENDER,
    LEDGER_SCHEMA,
    PROFILE_LEVEL,
    PROMOTIONS,
    TARGET_COLUMNS,
    TRANSACTIONS,
    USERS,
)

PUBLISH_ORDER = (PROMOTIONS, USERS, TRANSACTIONS)


def target_ddl(feed: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in TARGET_COLUMNS[feed]) + ", `batch_date` date"


def checked_ddl(feed: str) -> str:
    """Schema of a feed's verdicts: target columns, file, reasons, outcome and day."""
    cols = ", ".join(f"`{c}` {t}" for c, t in TARGET_COLUMNS[feed])
    return f"{cols}, `source_file` string, `reasons` array<string>, `accepted` boolean, `batch_date` date"


def read_checked(spark: SparkSession, target: "Target", feed: str) -> DataFrame:
    return read_days(spark, target.checked(feed), checked_ddl(feed))


def target_names(feed: str) -> list[str]:
    return [c for c, _ in TARGET_COLUMNS[feed]]


@dataclass(frozen=True)
class Target:
    """Folder layout of a load target."""

    root: str

    def table(self, feed: str) -> str:
        return f"{self.root}/{FEED_SPECS[feed].target_table}"

    def checked(self, feed: str) -> str:
        return f"{self.root}/_checked/{feed}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/_quarantine/{feed}"

    def keys(self, feed: str) -> str:
        return f"{self.root}/_keys/{feed}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/_ledger"

    @property
    def served_users(self) -> str:
        return f"{self.root}/users_current"

    @property
    def audit(self) -> str:
        return f"{self.root}/_audit/users"


# --- check phase -------------------------------------------------------------------------


def check_users(spark: SparkSession, tables_dir: str, rows: DataFrame, load_time: dt.datetime, first_days: DataFrame | None = None) -> DataFrame:
    """Newest users rows per day with gender decoded, conformed, with quarantine reasons.

    Quarantined: a NULL user or time, a user with two or more newest rows (a tie, identical
    repeats included), a profile level that is not a known code.
    """
    labels = read_table(spark, tables_dir, "code_labels")
    genders, gender_rows = code_lookup(labels, GENDER)
    levels, level_rows = code_lookup(labels, PROFILE_LEVEL)
    newest = latest_per_key(rows, ["batch_date", "userid"], "updatedTime")
    ties = (
        newest.where(F.col("userid").isNotNull())
        .groupBy("batch_date", "userid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("batch_date", "userid", F.lit(True).alias("_tie"))
    )
    # Ties are few (newest rows only), so a plain join; NULL users already fail 'required'.
    flagged = newest.join(ties, ["batch_date", "userid"], "left")
    verdicts = with_reasons(
        flagged,
        required=FEED_SPECS[USERS].required,
        parent_checks=[ParentCheck("profileLevel", levels.select("code"), level_rows)],
        repeats=False,
    )
    verdicts = verdicts.withColumn(
        "reasons",
        F.array_sort(F.array_compact(F.concat("reasons", F.array(F.when(F.col("_tie"), F.lit("key")))))),
    ).withColumn("accepted", F.size("reasons") == 0)
    decoded = decode(verdicts, "gender", genders, gender_rows, on_missing="null")
    return _checked_target(decoded, USERS, load_time)


def check_promotions(spark: SparkSession, tables_dir: str, rows: DataFrame, load_time: dt.datetime, first_days: DataFrame | None = None) -> DataFrame:
    """Voucher uses of the given days, conformed, with quarantine reasons.

    Quarantined: NULL required values, over-long code or status, unknown campaign, a code
    with two different rows that day or already used on an earlier day, and every
    identical copy beyond the first. Campaign expiry is not checked.
    """
    spec = FEED_SPECS[PROMOTIONS]
    campaigns, campaign_rows = read_dimension(spark, tables_dir, "campaigns")
    verdicts = with_reasons(
        rows,
        required=spec.required,
        limits=spec.limits,
        parent_checks=[ParentCheck("campaignID", campaigns.select("campaignID"), campaign_rows)],
        key=spec.key,
        first_days=first_days,
    )
    return _checked_target(verdicts, PROMOTIONS, load_time)


def check_transactions(spark: SparkSession, tables_dir: str, rows: DataFrame, load_time: dt.datetime, first_days: DataFrame | None = None) -> DataFrame:
    """Payments of the given days, conformed (amount parsed), with quarantine reasons.

    The reasons of :func:`feedline.plans.checks.quarantine_split`, plus ``earlier`` for a
    payment id already delivered on an earlier day. Unknown merchant apps load.
    """
    verdicts = transaction_reasons(spark, tables_dir, rows, first_days=first_days)
    return _checked_target(verdicts, TRANSACTIONS, load_time, AMOUNT_PARSERS)


VERDICT_COLUMNS = ["batch_date", "source_file", "reasons", "accepted"]


def _checked_target(verdicts: DataFrame, feed: str, load_time: dt.datetime, parsers: dict | None = None) -> DataFrame:
    """Target columns (typed, ``modifiedDate`` = load time) plus day, file and verdict."""
    targets = {n.lower() for n in target_names(feed)}
    body = verdicts.select(*[c for c in verdicts.columns if c.lower() in targets or c in VERDICT_COLUMNS])
    return conform(body, TARGET_COLUMNS[feed], load_time, drop=(), keep=VERDICT_COLUMNS, parsers=parsers)


def first_staged_days(spark: SparkSession, tables_dir: str, feed: str, days: list[dt.date], target: Target) -> DataFrame | None:
    """The first staged day of every key before the newest of ``days``, for feeds whose keys must
    be new. The target's key index is brought up to date with ``days`` on the way."""
    if feed == USERS:
        return None
    key, index = FEED_SPECS[feed].key, KeyIndex(spark, target.keys(feed))
    index.update(staged_feed(spark, tables_dir, feed), key, days)
    return index.first_days(key, max(days))


CHECKS = {USERS: check_users, PROMOTIONS: check_promotions, TRANSACTIONS: check_transactions}


def check_days(spark: SparkSession, tables_dir: str, feed: str, days: list[dt.date], load_time: dt.datetime, target: Target) -> DataFrame:
    """Check phase: check the staged rows of ``days`` and write the verdicts; returns them read back.

    The days that received verdicts are observed on the write itself; a day without any
    is emptied, so no verdict of an earlier attempt survives.
    """
    rows = staged_feed(spark, tables_dir, feed).where(F.col("batch_date").isin(days))
    verdicts = CHECKS[feed](spark, tables_dir, rows, load_time, first_staged_days(spark, tables_dir, feed, days, target))
    seen = Observation(f"checked_{feed}")
    write_days(verdicts.observe(seen, F.collect_set("batch_date").alias("days")), target.checked(feed))
    stored = read_checked(spark, target, feed).where(F.col("batch_date").isin(days))
    checked_days = set(seen.get["days"] or [])
    empty_days(stored, target.checked(feed), [d for d in days if d not in checked_days])
    return stored


def publish_days(
    spark: SparkSession,
    feed: str,
    days: list[dt.date],
    load_time: dt.datetime,
    target: Target,
    record: bool = True,
) -> list[tuple]:
    """Publish phase: write accepted and quarantined rows of ``days``, then the ledger.

    Each day is replaced whole, including days left with no accepted rows. Returns the
    ledger entries ``(feed, batch_date, rows, loaded_at)`` with the quarantined count.
    """
    checked = read_checked(spark, target, feed).where(F.col("batch_date").isin(days))
    accepted = checked.where("accepted").select(*target_names(feed), "batch_date")
    rejected = checked.where(~F.col("accepted")).select(*target_names(feed), "source_file", "reasons", "batch_date")
    write_days(accepted, target.table(feed), gathered=True)
    write_days(rejected, target.quarantine(feed), gathered=True)
    counts = {
        r["batch_date"]: (r["written"], r["quarantined"])
        for r in checked.groupBy("batch_date")
        .agg(
            F.count(F.when(F.col("accepted"), 1)).alias("written"),
            F.count(F.when(~F.col("accepted"), 1)).alias("quarantined"),
        )
        .collect()
    }
    empty_days(accepted, target.table(feed), [d for d in days if counts.get(d, (0, 0))[0] == 0])
    empty_days(rejected, target.quarantine(feed), [d for d in days if counts.get(d, (0, 0))[1] == 0])
    entries = [(feed, d, counts.get(d, (0, 0))[0], load_time) for d in days]
    if record and entries:
        spark.createDataFrame(entries, LEDGER_SCHEMA).write.mode("append").parquet(target.ledger)
    return [(e, counts.get(e[1], (0, 0))[1]) for e in entries]


def read_written(spark: SparkSession, target: Target, feed: str, days: list[dt.date]) -> DataFrame:
    return read_days(spark, target.table(feed), target_ddl(feed)).where(F.col("batch_date").isin(days))


def read_ledger(spark: SparkSession, target: Target) -> DataFrame:
    return read_days(spark, target.ledger, LEDGER_SCHEMA)


class ReturningKeys(ValueError):
    """An append-only keyed load met keys already loaded on an earlier day."""


def check_no_returning_keys(spark: SparkSession, target: Target, feed: str, day: dt.date) -> None:
    """Fail when an accepted key of ``day`` is already in the target on an earlier day."""
    key = FEED_SPECS[feed].key
    accepted = read_checked(spark, target, feed).where((F.col("batch_date") == F.lit(day)) & F.col("accepted"))
    earlier = read_days(spark, target.table(feed), target_ddl(feed)).where(F.col("batch_date") < F.lit(day))
    if accepted.select(key).join(earlier.select(key), key, "left_semi").limit(1).count():
        raise ReturningKeys(f"{feed} {day}: keys already loaded on an earlier day")


def _load_one_day(
    spark: SparkSession,
    tables_dir: str,
    feed: str,
    day: dt.date | None,
    load_time: dt.datetime | None,
    target_root: str | None,
    on_conflict: str = "latest",
) -> DataFrame:
    if on_conflict not in ("latest", "error"):
        raise ValueError("on_conflict must be 'latest' or 'error'")
    day = day or latest_batch_date(staged_feed(spark, tables_dir, feed))
    load_time = load_time or run_load_time(spark, tables_dir)
    target = Target(target_root or new_work_dir(spark, f"load_{feed}"))
    check_days(spark, tables_dir, feed, [day], load_time, target)
    if on_conflict == "error":
        check_no_returning_keys(spark, target, feed, day)
    if feed == USERS:
        write_user_audit(spark, tables_dir, [day], target)
    publish_days(spark, feed, [day], load_time, target)
    return read_written(spark, target, feed, [day]).select(*target_names(feed))


def write_user_audit(spark: SparkSession, tables_dir: str, days: list[dt.date], target: Target) -> None:
    """Duplicate-key audit of the users days, before and after newest-row selection. A day
    without duplicates is emptied, so a rerun over mended rows leaves no old findings."""
    from feedline.operators.latest import duplicate_audit

    rows = staged_feed(spark, tables_dir, USERS).where(F.col("batch_date").isin(days) & F.col("userid").isNotNull())
    audit = duplicate_audit(rows, ["batch_date", "userid"], "updatedTime").persist()
    try:
        write_days(audit, target.audit)
        found = {r["batch_date"] for r in audit.select("batch_date").distinct().collect()}
        empty_days(audit, target.audit, [d for d in days if d not in found])
    finally:
        audit.unpersist()


def load_users_day(
    spark: SparkSession,
    tables_dir: str,
    day: dt.date | None = None,
    load_time: dt.datetime | None = None,
    target_root: str | None = None,
    on_conflict: str = "latest",
) -> DataFrame:
    """The daily users load for one day (the newest staged by default): newest profile per
    user, gender decoded, conformed, checked and written, replacing that day.

    The target keeps each day's profiles, and the served table takes each user's newest
    (``on_conflict='latest'``). With ``'error'``, a user already loaded on an earlier day
    fails the load before anything is written, as an append-only keyed table would.
    """
    return _load_one_day(spark, tables_dir, USERS, day, load_time, target_root, on_conflict)


def load_promotions_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None, load_time: dt.datetime | None = None, target_root: str | None = None) -> DataFrame:
    """The daily promotions load for one day: conformed, checked against keys, campaigns
    and limits, and written, replacing that day."""
    return _load_one_day(spark, tables_dir, PROMOTIONS, day, load_time, target_root)


def load_transactions_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None, load_time: dt.datetime | None = None, target_root: str | None = None) -> DataFrame:
    """The daily transactions load for one day: conformed to target types (amount parsed),
    checked and written; unknown merchant apps load."""
    return _load_one_day(spark, tables_dir, TRANSACTIONS, day, load_time, target_root)


def load_all_feeds_day(
    spark: SparkSession,
    tables_dir: str,
    days: dict[str, dt.date] | None = None,
    load_time: dt.datetime | None = None,
    target_root: str | None = None,
) -> DataFrame:
    """Load one day of each feed, each on its own date (the newest staged by default).

    Every check finishes before any write; promotions are written before users (a user's
    voucher refers to a promotion), then transactions; each feed's ledger entry follows
    its write. A feed without rows on its date writes an empty day. One outcome row per feed.
    """
    load_time = load_time or run_load_time(spark, tables_dir)
    target = Target(target_root or new_work_dir(spark, "load_all_feeds_day"))
    days = dict(days or {})
    for feed in PUBLISH_ORDER:
        days.setdefault(feed, latest_batch_date(staged_feed(spark, tables_dir, feed)))
    for feed in PUBLISH_ORDER:
        check_days(spark, tables_dir, feed, [days[feed]], load_time, target)
    write_user_audit(spark, tables_dir, [days[USERS]], target)
    outcome = []
    for feed in PUBLISH_ORDER:
        for (f, d, written, _), quarantined in publish_days(spark, feed, [days[feed]], load_time, target):
            outcome.append((f, d, written, quarantined))
    return spark.createDataFrame(outcome, "feed string, batch_date date, written bigint, quarantined bigint")


def load_days(spark: SparkSession, tables_dir: str, target: Target, days: dict[str, list[dt.date]], load_time: dt.datetime) -> dict[tuple[str, dt.date], int]:
    """Check the given days of each feed, then write them, parents before children; returns the
    rows written for each feed and day."""
    feeds = [f for f in PUBLISH_ORDER if days.get(f)]
    for feed in feeds:
        check_days(spark, tables_dir, feed, days[feed], load_time, target)
    if days.get(USERS):
        write_user_audit(spark, tables_dir, days[USERS], target)
    return {(f, d): rows for feed in feeds for (f, d, rows, _), _ in publish_days(spark, feed, days[feed], load_time, target)}


def staged_days(spark: SparkSession, tables_dir: str) -> dict[str, list[dt.date]]:
    """Every staged day of each feed."""
    found = feed_days(spark, tables_dir).collect()
    return {f: sorted(r["batch_date"] for r in found if r["feed"] == f) for f in PUBLISH_ORDER}


def pending_days(spark: SparkSession, tables_dir: str, target: Target) -> dict[str, list[dt.date]]:
    """Staged days per feed recorded neither in the ledger table nor in the target's ledger."""
    pending = pending_staged_days(feed_days(spark, tables_dir), recorded_days(spark, tables_dir, target)).collect()
    out: dict[str, list[dt.date]] = {f: [] for f in PUBLISH_ORDER}
    for r in pending:
        out[r["feed"]].append(r["batch_date"])
    return {f: sorted(v) for f, v in out.items()}


def load_pending(
    spark: SparkSession,
    tables_dir: str,
    target_root: str,
    load_time: dt.datetime,
    feeds: tuple[str, ...] = PUBLISH_ORDER,
    record: bool = True,
) -> None:
    """Check and publish every pending day of ``feeds``, all days of a feed in one job.

    With ``record=False`` the days are written but not recorded in the ledger.
    """
    target = Target(target_root)
    todo = pending_days(spark, tables_dir, target)
    checked = [f for f in PUBLISH_ORDER if f in feeds and todo[f]]
    for feed in checked:
        check_days(spark, tables_dir, feed, todo[feed], load_time, target)
    for feed in checked:
        if feed == USERS:
            write_user_audit(spark, tables_dir, todo[feed], target)
        publish_days(spark, feed, todo[feed], load_time, target, record=record)
    if USERS in feeds and record:
        serve_users(spark, tables_dir, target, todo[USERS])


def recorded_days(spark: SparkSession, tables_dir: str, target: Target) -> DataFrame:
    """Days per feed recorded in the ledger table or in the target's ledger."""
    return read_table(spark, tables_dir, "load_ledger").select("feed", "batch_date").unionByName(
        read_ledger(spark, target).select("feed", "batch_date")
    )


def served_table(spark: SparkSession, target: Target) -> KeyedTable:
    return KeyedTable(spark, target.served_users, "userid", CURRENT_DDL)


def serve_users(spark: SparkSession, tables_dir: str, target: Target, days: list[dt.date] = ()) -> None:
    """Merge recorded users days into the served users: those not merged yet, and ``days``.

    The served table keeps each user's current profile, ties included. Only new days are read
    and only the buckets of their users rewritten. A run that stopped before this step, or
    within it, is made good by the next one; a day merged twice changes nothing.
    """
    done_path = f"{target.served_users}/days"
    recorded = recorded_days(spark, tables_dir, target).where(F.col("feed") == USERS).select("batch_date").distinct()
    missing = recorded.join(read_days(spark, done_path, "batch_date date"), "batch_date", "left_anti")
    todo = sorted({r[0] for r in missing.collect()} | set(days))
    if not todo:
        return
    rows = staged_feed(spark, tables_dir, USERS).where(F.col("batch_date").isin(todo))
    served_table(spark, target).merge(stored(current_versions(rows), "served_users"), current_versions)
    spark.createDataFrame([(d,) for d in todo], "batch_date date").coalesce(1).write.mode("append").parquet(done_path)


def read_served_users(spark: SparkSession, tables_dir: str, target: Target) -> DataFrame:
    """The served users table: each user's current profile over all recorded days, gender decoded."""
    return decoded(served_table(spark, target).read(), spark, tables_dir)


def incremental_load(
    spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None, target_root: str | None = None
) -> DataFrame:
    """Load every staged day not yet in the ledger, for each feed, and record each day.

    Late days older than a feed's newest ledger entry are included. Running all at once,
    day by day, or again after a stop gives the same rows. Returns the ledger entries the
    run (and any earlier attempt on the same target) appended.
    """
    load_time = load_time or run_load_time(spark, tables_dir)
    target_root = target_root or new_work_dir(spark, "incremental_load")
    load_pending(spark, tables_dir, target_root, load_time)
    return read_ledger(spark, Target(target_root)).select("feed", "batch_date", "rows", "loaded_at")


# --- shaping one day for a target, without writing ----------------------------------------


def conform_transactions(spark: SparkSession, tables_dir: str, day: dt.date | None = None, load_time: dt.datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """One day of payments shaped to the typed transactions table, amounts parsed.

    Amounts that fail to parse or fit are NULL here and listed in
    ``<work_dir>/amount_violations`` with their row counts.
    """
    from feedline.operators.integrity import domain_counts

    payments = staged_feed(spark, tables_dir, TRANSACTIONS)
    day = day or latest_batch_date(payments)
    load_time = load_time or run_load_time(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "conform_transactions")
    rows = feed_day(payments, day)
    domain_counts(rows, "payments", [], amount="amount").write.mode("overwrite").parquet(f"{work_dir}/amount_violations")
    return conform(rows, TARGET_COLUMNS[TRANSACTIONS], load_time, parsers=AMOUNT_PARSERS)


def conform_promotions(spark: SparkSession, tables_dir: str, day: dt.date | None = None, load_time: dt.datetime | None = None) -> DataFrame:
    """One day of voucher uses shaped to the typed promotions table (values as given)."""
    uses = staged_feed(spark, tables_dir, PROMOTIONS)
    day = day or latest_batch_date(uses)
    load_time = load_time or run_load_time(spark, tables_dir)
    return conform(feed_day(uses, day), TARGET_COLUMNS[PROMOTIONS], load_time)


def known_merchant_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose merchant app is in the merchant dimension."""
    merchants, rows = read_dimension(spark, tables_dir, "merchant_apps")
    return known_merchants(read_table(spark, tables_dir, "payments"), merchants, rows)


def padded_merchant_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-merchant payments plus one padded row per merchant app without payments."""
    merchants, rows = read_dimension(spark, tables_dir, "merchant_apps")
    out = padded_merchants(read_table(spark, tables_dir, "payments"), merchants, rows)
    return out.select(
        "appId", "transId", "transStatus", "userid", "transactionTime", "transType", "amount", "pmcId", "batch_date"
    )

