"""Real-file sources and sinks: TSV reads, folder listing, catalog tables, strict decoding."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feedline.operators.lookup import LookupConflict, decode, validated
from feedline.sources.landing import folders_of_files, landing_file_paths
from feedline.sources.tsv import read_tsv_inferred, read_tsv_typed
from feedline.specs import USERS_FEED

HEADER = "userid\tbirthdate\tprofileLevel\tgender\tupdatedTime"


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def test_typed_read_checks_header_and_values(spark, work_dir):
    day = os.path.join(work_dir, "landing", "users", "2022-05-02")
    _write(work_dir, "landing/users/2022-05-02/a.csv", [HEADER, "1\t1990-01-01\t1\t2\t2022-05-02 10:00:00.123"])
    _write(work_dir, "landing/users/2022-05-02/b.csv", [HEADER, "2\t1991-01-01\t2\t1\t2022-05-02 11:00:00.000"])
    _write(work_dir, "landing/users/2022-05-02/notes.txt", ["not a feed file"])
    typed = read_tsv_typed(spark, day, USERS_FEED.landing_ddl())
    rows = sorted((r.userid, r.updatedTime, r.batch_date) for r in typed.collect())
    assert rows == [(1, dt.datetime(2022, 5, 2, 10, 0, 0, 123000), dt.date(2022, 5, 2)), (2, dt.datetime(2022, 5, 2, 11), dt.date(2022, 5, 2))]
    assert dict(typed.dtypes)["updatedTime"] == "timestamp_ntz"
    inferred = read_tsv_inferred(spark, day)
    assert inferred.columns == ["userid", "birthdate", "profileLevel", "gender", "updatedTime"]
    # made up for the test: text in an integer column must fail the typed read
    bad = os.path.join(work_dir, "landing", "users", "2022-05-03")
    _write(work_dir, "landing/users/2022-05-03/a.csv", [HEADER, "x\t1990-01-01\t1\t2\t2022-05-03 10:00:00"])
    with pytest.raises(Exception):
        read_tsv_typed(spark, bad, USERS_FEED.landing_ddl()).collect()
    # made up for the test: a renamed header column must fail the typed read
    renamed = os.path.join(work_dir, "landing", "users", "2022-05-04")
    _write(work_dir, "landing/users/2022-05-04/a.csv", [HEADER.replace("gender", "genderid"), "1\t1990-01-01\t1\t2\t2022-05-04 10:00:00"])
    with pytest.raises(Exception):
        read_tsv_typed(spark, renamed, USERS_FEED.landing_ddl()).collect()


def test_folder_listing_reads_only_csv_paths(spark, work_dir):
    _write(work_dir, "landing/users/2022-05-02/a.csv", [HEADER])
    _write(work_dir, "landing/users/2022-05-02/readme.txt", ["x"])
    _write(work_dir, "landing/promotions/2022-13-01/a.csv", ["bad folder date"])
    _write(work_dir, "landing/transactions/2022-05-01/a.csv", ["t"])
    paths = landing_file_paths(spark, work_dir)
    assert sorted(r.path for r in paths.collect()) == [
        "landing/promotions/2022-13-01/a.csv", "landing/transactions/2022-05-01/a.csv", "landing/users/2022-05-02/a.csv"]
    folders = sorted(tuple(r) for r in folders_of_files(paths).collect())
    assert folders == [("transactions", dt.date(2022, 5, 1)), ("users", dt.date(2022, 5, 2))]


def test_strict_decode_raises_on_unknown_codes(spark):
    lookup = spark.createDataFrame([(1, "Male"), (2, "Female")], "code int, label string")
    df = spark.createDataFrame([(1, 1), (2, 3), (3, None)], "id int, gender int")
    with pytest.raises(LookupConflict):
        decode(df, "gender", lookup, 2, on_missing="error")
    out = decode(df, "gender", lookup, 2, on_missing="null")
    assert out.columns == ["id", "gender"]
    assert sorted((r.id, r.gender) for r in out.collect()) == [(1, "Male"), (2, None), (3, None)]
    with pytest.raises(LookupConflict):
        validated(spark.createDataFrame([(1, "a"), (1, "b")], "code int, label string"))
