"""From landing files to tables: files, staged days, targets by name and a database. Rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedline.plans import ingest, loading
from feedline.plans.loading import Target, read_ledger, read_served_users
from feedline.sinks.parquet import write_days
from feedline.sources.tables import table_path
from tests.oracle import normalized

T = dt.datetime(2022, 6, 1)
HEADERS = {
    "users": "userid\tbirthdate\tprofileLevel\tgender\tupdatedTime",
    "promotions": "userid\tvoucherCode\tstatus\tcampaignID\ttime",
    "transactions": "transId\ttransStatus\tuserid\ttransactionTime\tappId\ttransType\tamount\tpmcId",
}


def land(area: str, feed: str, day: int, *lines: str, header: str | None = None) -> None:
    folder = f"{area}/landing/{feed}/2022-05-0{day}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
        f.write("\n".join([header or HEADERS[feed], *lines]) + "\n")


def paid(key: str, amount: str = "1.00") -> str:
    return f"{key}\t1\t5\t2022-05-01 08:00:00\t1\t1\t{amount}\t"


@pytest.fixture()
def tables(spark, work_dir):
    """A tables folder with one staged day for each feed."""
    folder, day = f"{work_dir}/tables", dt.date(2022, 5, 1)
    staged = {
        "profile_updates": ("userid long, birthdate date, profileLevel int, gender int, updatedTime timestamp_ntz", (1, None, 1, 1, dt.datetime(2022, 5, 1))),
        "voucher_uses": ("voucherCode string, userid long, status string, campaignID int, time timestamp_ntz", ("v", 1, "USED", 1, dt.datetime(2022, 5, 1))),
        "payments": (
            "transId string, transStatus int, userid long, transactionTime timestamp_ntz, appId int, transType int, amount string, pmcId int",
            ("old", 1, 5, dt.datetime(2022, 5, 1), 1, 1, "1", None),
        ),
    }
    for name, (ddl, row) in staged.items():
        write_days(spark.createDataFrame([(*row, "s", day)], f"{ddl}, source_file string, batch_date date"), table_path(folder, name))
    small = {
        "code_labels": ("lookup string, code int, label string", [("gender", 1, "F"), ("profile_level", 1, "a"), ("trans_type", 1, "pay")]),
        "campaigns": ("campaignID int, type int, expireDate timestamp_ntz, expireTime long", [(1, 1, T, 0)]),
        "merchant_apps": ("appId int, name string", [(1, "shop")]),
        "load_ledger": ("feed string, batch_date date, loaded_at timestamp_ntz", [(f, day, T) for f in HEADERS]),
    }
    for name, (ddl, rows) in small.items():
        spark.createDataFrame(rows, ddl).write.parquet(table_path(folder, name))
    return folder


def outcome(df) -> dict:
    return {(r.feed, r.batch_date.day): (r.status, r.staged, r.rejected, r.written) for r in df.collect()}


def test_landing_files_are_ingested_once(spark, tables, work_dir, monkeypatch):
    area, target = f"{work_dir}/area", Target(f"{work_dir}/target")
    land(area, "transactions", 2, paid("a"), paid("old"), paid("b", "x"), "short")  # the last two lines are broken on purpose
    land(area, "transactions", 3, paid("a"), paid("c"))
    land(area, "users", 2, "1\t\t1\t1\t2022-05-02 10:00:00", "2\t\t1\t1\t2022-05-02 10:00:00")
    land(area, "promotions", 2, "1\tw\tUSED\t1\t2022-05-02 10:00:00", header="userid\tcode\tstatus\tcampaignID\ttime")
    land(area, "promotions", 1, "1\tw\tUSED\t1\t2022-05-02 10:00:00")  # loaded already

    def run():
        return outcome(ingest.ingest_landing_files(spark, area, tables, target.root, T))

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(loading, "publish_days", lambda *_: (_ for _ in ()).throw(InterruptedError))
        run()
    assert run() == {
        ("transactions", 2): ("staged", 3, 1, 1), ("transactions", 3): ("staged", 2, 0, 1), ("users", 2): ("staged", 2, 0, 2), ("promotions", 2): ("failed", 0, 0, 0),
    }
    before = normalized(read_ledger(spark, target).collect())
    assert run() == {("promotions", 2): ("failed", 0, 0, 0)} and normalized(read_ledger(spark, target).collect()) == before
    land(area, "promotions", 2, "1\tw\tUSED\t1\t2022-05-02 10:00:00")
    assert run() == {("promotions", 2): ("staged", 1, 0, 1)} and run() == {}
    assert {(r.userid, r.batch_date.day) for r in read_served_users(spark, tables, target).collect()} == {(1, 2), (2, 2)}
