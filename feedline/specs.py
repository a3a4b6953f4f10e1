"""Feed and target-table specifications.

Three daily feeds arrive from the payments app: user profile updates (``users``),
voucher redemptions (``promotions``) and payments (``transactions``). Each is described
once here - its landing columns, staged table, required columns, key and text limits -
so the jobs handle all three with one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

USERS = "users"
PROMOTIONS = "promotions"
TRANSACTIONS = "transactions"
FEEDS = (USERS, PROMOTIONS, TRANSACTIONS)


@dataclass(frozen=True)
class FeedSpec:
    """One daily feed.

    ``landing`` lists the columns of its landing files in header order with their types;
    ``staged_table`` is the name of its staged Parquet table (landing columns plus
    ``batch_date`` and ``source_file``); ``required`` are the NOT NULL columns of its
    target table; ``key`` is the target primary key; ``limits`` are text length limits.
    """

    feed: str
    staged_table: str
    target_table: str
    landing: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    key: str
    limits: tuple[tuple[str, int], ...] = ()

    @property
    def landing_names(self) -> list[str]:
        return [name for name, _ in self.landing]

    def landing_ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.landing)


USERS_FEED = FeedSpec(
    feed=USERS,
    staged_table="profile_updates",
    target_table="users",
    landing=(
        ("userid", "bigint"),
        ("birthdate", "date"),
        ("profileLevel", "int"),
        ("gender", "int"),
        ("updatedTime", "timestamp_ntz"),
    ),
    required=("userid", "updatedTime"),
    key="userid",
)

PROMOTIONS_FEED = FeedSpec(
    feed=PROMOTIONS,
    staged_table="voucher_uses",
    target_table="promotions",
    landing=(
        ("userid", "bigint"),
        ("voucherCode", "string"),
        ("status", "string"),
        ("campaignID", "int"),
        ("time", "timestamp_ntz"),
    ),
    required=("voucherCode", "userid", "status", "campaignID", "time"),
    key="voucherCode",
    limits=(("voucherCode", 64), ("status", 32)),
)

TRANSACTIONS_FEED = FeedSpec(
    feed=TRANSACTIONS,
    staged_table="payments",
    target_table="transactions",
    landing=(
        ("transId", "string"),
        ("transStatus", "int"),
        ("userid", "bigint"),
        ("transactionTime", "timestamp_ntz"),
        ("appId", "int"),
        ("transType", "int"),
        ("amount", "string"),
        ("pmcId", "int"),
    ),
    required=(
        "transId",
        "transStatus",
        "userid",
        "transactionTime",
        "appId",
        "transType",
        "amount",
    ),
    key="transId",
    limits=(("transId", 64),),
)

FEED_SPECS = {s.feed: s for s in (USERS_FEED, PROMOTIONS_FEED, TRANSACTIONS_FEED)}

# Column order of the staged tables as stored (landing order differs for promotions).
STAGED_COLUMNS = {
    USERS: ["userid", "birthdate", "profileLevel", "gender", "updatedTime"],
    PROMOTIONS: ["voucherCode", "userid", "status", "campaignID", "time"],
    TRANSACTIONS: [
        "transId",
        "transStatus",
        "userid",
        "transactionTime",
        "appId",
        "transType",
        "amount",
        "pmcId",
    ],
}

# Typed target tables of the warehouse (column, type); modifiedDate is the load time.
TARGET_COLUMNS = {
    USERS: [
        ("userid", "bigint"),
        ("birthdate", "date"),
        ("profileLevel", "int"),
        ("gender", "string"),
        ("updatedTime", "timestamp_ntz"),
        ("voucherCode", "string"),
        ("modifiedDate", "timestamp_ntz"),
    ],
    PROMOTIONS: [
        ("voucherCode", "string"),
        ("userid", "bigint"),
        ("status", "string"),
        ("campaignID", "int"),
        ("time", "timestamp_ntz"),
        ("modifiedDate", "timestamp_ntz"),
    ],
    TRANSACTIONS: [
        ("transId", "string"),
        ("transStatus", "int"),
        ("userid", "bigint"),
        ("transactionTime", "timestamp_ntz"),
        ("appId", "int"),
        ("transType", "int"),
        ("amount", "decimal(12,2)"),
        ("pmcId", "int"),
        ("modifiedDate", "timestamp_ntz"),
    ],
}

# The dimension tables of the warehouse: column, type and whether it may not be NULL.
DIMENSION_TABLES = {
    "merchants": [("appId", "int", True), ("name", "string", True)],
    "profile": [("profileLevel", "int", True), ("profileLevelName", "string", True)],
    "type": [("transType", "int", True), ("transTypeName", "string", True)],
    "campaign": [
        ("campaignID", "int", True),
        ("type", "int", False),
        ("expireDate", "timestamp_ntz", True),
        ("expireTime", "bigint", True),
        ("startDate", "timestamp_ntz", False),
        ("modifiedDate", "timestamp_ntz", False),
    ],
}

# Code lookups kept in the code_labels table, scoped by their lookup name.
GENDER = "gender"
PROFILE_LEVEL = "profile_level"
TRANS_TYPE = "trans_type"

# Text limits of the dimension tables and the money column of transactions.
NAME_LIMIT = 64
AMOUNT_LIMIT = 10**10

# Schema of the load ledger: one row per loaded (feed, day).
LEDGER_SCHEMA = "feed string, batch_date date, rows bigint, loaded_at timestamp_ntz"
