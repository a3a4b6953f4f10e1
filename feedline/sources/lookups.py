"""Lookup and dimension files in their raw layouts, parsed from landing lines.

Three layouts exist: tab-separated code lookups (``mapping/*.tsv``), the merchant file
with fields split by runs of spaces (``mapping/merchant_app.txt``), and the campaign
configuration with each whole line wrapped in double quotes (``configs/campaign.tsv``).
All three are small; a file that maps one key twice, or holds a value that does not
parse, fails the job instead of loading a wrong dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.parsing import empty_to_null, parse_integer, parse_timestamp_ntz, strip_space
from feedline.operators.lookup import LookupConflict, validated


class MalformedFile(ValueError):
    """A lookup or configuration file holds a line that does not parse."""


def _file_lines(lines: DataFrame, path: str) -> DataFrame:
    """Data lines of one file: header (line 1) and blank lines dropped."""
    return lines.where(
        (F.col("path") == path) & (F.col("line_no") > 1) & (strip_space(F.col("line")) != "")
    )


def _fail_if_any(bad: DataFrame, message: str) -> None:
    if bad.limit(1).count():
        raise MalformedFile(message)


def parse_code_file(lines: DataFrame, path: str) -> DataFrame:
    """``(code, label)`` from a tab-separated lookup file.

    Each line splits at its first tab: the code must be an integer, the label is the rest
    exactly as written. Identical repeated lines count once; a code with two labels fails.
    """
    data = _file_lines(lines, path)
    parts = F.split(F.col("line"), "\t", 2)
    text = strip_space(F.try_element_at(parts, F.lit(1)))
    parsed = data.select(
        parse_integer(text).alias("code"),
        F.try_element_at(parts, F.lit(2)).alias("label"),
        F.col("line"),
    )
    _fail_if_any(parsed.where(F.col("code").isNull() | F.col("label").isNull()), f"{path}: a line has no integer code and label")
    pairs = parsed.select("code", "label").distinct()
    validated(pairs, what=path)
    return pairs


def parse_merchant_file(lines: DataFrame, path: str) -> DataFrame:
    """``(appId, name)`` from the space-separated merchant file, one row per line.

    Each line splits at its first run of spaces or tabs; the name is the rest with
    surrounding white space removed. A repeated or non-integer id fails.
    """
    data = _file_lines(lines, path)
    parts = F.split(F.col("line"), "[ \t]+", 2)
    parsed = data.select(
        parse_integer(F.try_element_at(parts, F.lit(1))).alias("appId"),
        strip_space(F.try_element_at(parts, F.lit(2))).alias("name"),
    )
    _fail_if_any(parsed.where(F.col("appId").isNull()), f"{path}: a merchant id is not an integer")
    _fail_if_any(parsed.groupBy("appId").count().where("count > 1"), f"{path}: a merchant id appears twice")
    return parsed


CAMPAIGN_FIELDS = 4


def parse_campaign_file(lines: DataFrame, path: str) -> DataFrame:
    """``(campaignID, type, expireDate, expireTime)`` from the quoted campaign file.

    The leading and trailing double quote of each line are removed and the rest splits on
    tab; empty fields are NULL. A wrong field count, a value that does not parse, or a
    repeated campaign id fails the job.
    """
    data = _file_lines(lines, path)
    unquoted = F.regexp_replace(F.col("line"), r'^"|"$', "")
    fields = F.split(unquoted, "\t", -1)
    texts = [empty_to_null(F.try_element_at(fields, F.lit(i + 1))) for i in range(CAMPAIGN_FIELDS)]
    values = [
        parse_integer(texts[0], "int").alias("campaignID"),
        parse_integer(texts[1], "int").alias("type"),
        parse_timestamp_ntz(texts[2]).alias("expireDate"),
        parse_integer(texts[3], "bigint").alias("expireTime"),
    ]
    parsed = data.select(F.size(fields).alias("_n"), *[t.alias(f"_t{i}") for i, t in enumerate(texts)], *values)
    bad = (F.col("_n") != CAMPAIGN_FIELDS)
    for i, name in enumerate(["campaignID", "type", "expireDate", "expireTime"]):
        bad = bad | (F.col(f"_t{i}").isNotNull() & F.col(name).isNull())
    _fail_if_any(parsed.where(bad), f"{path}: a campaign line does not parse")
    out = parsed.select("campaignID", "type", "expireDate", "expireTime")
    _fail_if_any(out.groupBy("campaignID").count().where("count > 1"), f"{path}: a campaign id appears twice")
    return out


__all__ = ["LookupConflict", "MalformedFile", "parse_campaign_file", "parse_code_file", "parse_merchant_file"]
