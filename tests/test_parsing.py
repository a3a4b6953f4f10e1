"""Strict text parsing against plain-Python reference versions on random and odd strings."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from feedline.functions.parsing import parse_amount, parse_date, parse_integer, parse_timestamp_ntz

ODD = ["", " ", "1.005", "-1.005", " 12.50 ", "+3", "1e5", "1,5", ".5", "5.", "-.5", "9999999999.994", "9999999999.995",
       "-9999999999.995", "10000000000", "n/a", "0012", "--1", "1.2.3", "\t7\r", "１２", "99999999999999999999999.5"]


def _money(text):
    s = text.strip(" \t\n\x0b\x0c\r")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 10 else None


def _random_money(rnd):
    whole = str(rnd.randrange(0, 10 ** rnd.randrange(1, 12)))
    frac = "".join(rnd.choice("0123456789") for _ in range(rnd.randrange(0, 5)))
    text = whole + ("." + frac if frac or rnd.random() < 0.2 else "")
    return (rnd.choice(["", "-", "+"]) + text).center(len(text) + rnd.randrange(3))


def test_money_matches_decimal_rounding(spark):
    rnd = random.Random(11)
    texts = ODD + [_random_money(rnd) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_amount(F.col("t")).alias("v")).collect()}
    for t in texts:
        assert got[t] == _money(t), t


def _int(text, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def test_integers_dates_and_timestamps_parse_strictly(spark):
    ints = ["1", "-7", "+3", "007", "2147483647", "2147483648", "1.0", " 1", "x", "", "9223372036854775807", "9223372036854775808"]
    dates = ["2022-02-28", "2022-02-29", "2024-02-29", "2022-13-01", "2022-1-01", "22-01-01", "2022-01-01 ", "0001-01-01"]
    stamps = ["2022-05-02 17:47:46.926", "2022-05-02 17:47:46", "2022-05-02 24:00:00", "2022-05-02 17:47:46.9",
              "2022-05-02T17:47:46", "2022-02-30 00:00:00", "2022-05-02 23:59:59.999", "2022-05-02 17:47"]
    rows = [(t, None, None) for t in ints] + [(None, t, None) for t in dates] + [(None, None, t) for t in stamps]
    df = spark.createDataFrame(rows, "i string, d string, s string").select(
        "i", "d", "s",
        parse_integer(F.col("i"), "int").alias("pi"),
        parse_integer(F.col("i"), "bigint").alias("pl"),
        parse_date(F.col("d")).alias("pd"),
        parse_timestamp_ntz(F.col("s")).alias("ps"),
    )
    for r in df.collect():
        if r.i is not None:
            assert (r.pi, r.pl) == (_int(r.i, 32), _int(r.i, 64)), r.i
        if r.d is not None:
            try:
                want = dt.datetime.strptime(r.d, "%Y-%m-%d").date() if re.fullmatch(r"\d{4}-\d{2}-\d{2}", r.d) else None
            except ValueError:
                want = None
            assert r.pd == want, r.d
        if r.s is not None:
            want = None
            for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S"):
                pattern = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}" + (r"\.\d{3}" if "%f" in fmt else "")
                if re.fullmatch(pattern, r.s):
                    try:
                        want = dt.datetime.strptime(r.s, fmt)
                    except ValueError:
                        want = None
            assert r.ps == want, r.s
