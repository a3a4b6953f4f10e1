"""Streaming ingest over landing files the tests write, and exact line numbering."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedline.sources.text_lines import number_lines
from feedline.streaming.ingest import run_ingest, served_users, staged_output

USERS_HEADER = "userid\tbirthdate\tprofileLevel\tgender\tupdatedTime"
SEED = "userid bigint, birthdate date, profileLevel int, gender int, updatedTime timestamp_ntz, batch_date date, source_file string"


def _write(area: str, rel: str, lines: list[str]) -> None:
    path = os.path.join(area, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_line_numbers_match_file_order_across_splits(spark, work_dir):
    lines = [f"row {i}\t{'x' * (i % 7)}" for i in range(5000)]
    _write(work_dir, "big.txt", lines)
    _write(work_dir, "small.txt", ["only line"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = spark.read.text(work_dir).select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
        )
        assert raw.rdd.getNumPartitions() > 5
        got = {(os.path.basename(r.path), r.line_no): r.line for r in number_lines(raw).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("big.txt", i + 1): line for i, line in enumerate(lines)} | {("small.txt", 1): "only line"}
    assert got == want


def test_users_stream_keeps_current_profiles_across_restarts(spark, work_dir):
    area, out, ckpt = f"{work_dir}/area", f"{work_dir}/out", f"{work_dir}/ckpt"
    seed = spark.createDataFrame(
        [(1, None, 1, 1, dt.datetime(2022, 5, 1, 9), dt.date(2022, 5, 1), "s"),
         (2, None, 1, 1, dt.datetime(2022, 5, 1, 9), dt.date(2022, 5, 1), "s")],
        SEED,
    )
    _write(area, "landing/users/2022-05-03/a.csv", [USERS_HEADER, "1\t\t2\t2\t2022-05-03 10:00:00.000", "9\t\t1\tx\t2022-05-03 10:00:00"])
    # made up for the test: a wrong header, quarantined whole
    _write(area, "landing/users/2022-05-03/b.csv", ["userid\tbirthday\tprofileLevel\tgender\tupdatedTime", "2\t\t3\t1\t2022-05-03 11:00:00"])
    _write(area, "landing/users/2022-05-03/notes.txt", ["not a feed file"])
    run_ingest(spark, area, "users", out, ckpt, seed=seed, max_files_per_trigger=1)
    # a late folder dated before the processed day, with an older time for user 1
    _write(area, "landing/users/2022-05-02/c.csv", [USERS_HEADER, "1\t\t3\t1\t2022-05-02 08:00:00", "2\t\t2\t2\t2022-05-02 12:00:00"])
    run_ingest(spark, area, "users", out, ckpt, seed=seed, max_files_per_trigger=1)
    got = sorted((r.userid, r.profileLevel, r.batch_date) for r in served_users(spark, out).collect())
    assert got == [(1, 2, dt.date(2022, 5, 3)), (2, 2, dt.date(2022, 5, 2))]
    staged = staged_output(spark, out, "users")
    assert sorted(r.userid for r in staged.collect()) == [1, 1, 2]
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert [r.line_no for r in quarantined.collect()] == [3]
    rejected = spark.read.parquet(f"{out}/rejected_files")
    assert [r.path for r in rejected.collect()] == ["landing/users/2022-05-03/b.csv"]


def test_transactions_stream_reads_each_file_once(spark, work_dir):
    area, out, ckpt = f"{work_dir}/area", f"{work_dir}/out", f"{work_dir}/ckpt"
    header = "transId\ttransStatus\tuserid\ttransactionTime\tappId\ttransType\tamount\tpmcId"
    _write(area, "landing/transactions/2022-05-01/a.csv", [header, "T1\t1\t5\t2022-05-01 00:00:00\t1\t1\t 1.005\t", "T1\t1\t5\t2022-05-01 00:00:00\t1\t1\t 1.005\t"])
    run_ingest(spark, area, "transactions", out, ckpt)
    run_ingest(spark, area, "transactions", out, ckpt)
    rows = staged_output(spark, out, "transactions").collect()
    assert [(r.transId, r.amount, r.source_file) for r in rows] == [("T1", "1.005", "landing/transactions/2022-05-01/a.csv")] * 2
