"""Landing files of the three feeds, as lines: ``(path, line_no, line)``.

Feed files are ``landing/<feed>/<yyyy-MM-dd>/<name>.csv``: tab-separated, with a header
line naming the feed's columns. Parsing is strict: each file's header is checked, each
data line must have the right number of fields, and every non-empty field must parse as
its declared type; lines that fail are quarantined with the reason, never silently read
as NULLs. Lines of one file may be spread over many tasks: the header check is one
aggregated flag per file, joined back to the lines.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.parsing import empty_to_null, parse_value, strip_space
from feedline.functions.paths import is_csv, landing_day, landing_feed
from feedline.sources.text_lines import number_lines
from feedline.specs import FeedSpec


#: White space that makes a line blank; tabs separate fields, so a line of tabs has empty ones.
BLANK = " \n\x0b\x0c\r"


class HeaderMismatch(ValueError):
    """A landing file's first line does not name the feed's columns."""


def feed_lines(lines: DataFrame, feed: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Lines of ``.csv`` files directly inside feed folders, with ``feed`` and ``batch_date``.

    Other file names (notes, exports) and malformed folder names are ignored, and so are
    landing folders below another folder. The start of the path is compared as text, which
    Parquet can use to skip other feeds and days.
    """
    prefix = "landing/" + (f"{feed}/" + (f"{day}/" if day else "") if feed else "")
    lines = lines.where(F.col("path").startswith(prefix))
    tagged = lines.withColumn("feed", landing_feed(F.col("path"))).withColumn("batch_date", landing_day(F.col("path")))
    out = tagged.where(F.col("feed").isNotNull() & F.col("batch_date").isNotNull() & is_csv(F.col("path")))
    if feed is not None:
        out = out.where(F.col("feed") == feed)
    if day is not None:
        out = out.where(F.col("batch_date") == F.lit(day))
    return out


def landing_file_paths(spark, area: str) -> DataFrame:
    """``(path)`` of every ``.csv`` file below ``<area>/landing/``, listed by Spark.

    Only file paths are selected, so no file content is read; paths are given relative
    to ``area`` (``landing/<feed>/<day>/<name>``), ready for :func:`feed_lines`.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(f"{area.rstrip('/')}/landing")
        .select("path")
    )
    return listed.select(F.regexp_extract("path", r"(landing/.*)$", 1).alias("path"))


def relative_landing_path(path: F.Column) -> F.Column:
    """``landing/<feed>/<day>/<name>`` of a full file URI."""
    return F.regexp_extract(path, r"(landing/[^/]+/[^/]+/[^/]+)$", 1)


def read_landing_files(spark, area: str, folders: list[tuple[str, dt.date]]) -> DataFrame:
    """``(path, line_no, line)`` of the ``.csv`` files in feed folders ``(feed, day)`` below
    ``<area>/landing``; no other folder is read. Large files are read in parallel splits."""
    paths = [f"{area.rstrip('/')}/landing/{feed}/{day}" for feed, day in folders]
    text = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(paths)
    read = text.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split_start"))
    return number_lines(read).withColumn("path", relative_landing_path(F.col("path")))


def folders_of_files(paths: DataFrame) -> DataFrame:
    """Distinct ``(feed, batch_date)`` feed folders of a list of file paths."""
    return feed_lines(paths).select("feed", "batch_date").distinct()


def feed_folders(lines: DataFrame) -> DataFrame:
    """Distinct ``(feed, batch_date)`` folders holding at least one ``.csv`` line."""
    return feed_lines(lines).select("feed", "batch_date").distinct()


def header_ok(line: F.Column, spec: FeedSpec) -> F.Column:
    """The line names the feed's columns in order (tab-separated, case and spaces ignored)."""
    fields = F.transform(F.split(line, "\t", -1), lambda x: F.lower(strip_space(x)))
    return fields == F.array(*[F.lit(n.lower()) for n in spec.landing_names])


def file_headers(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per file: ``(feed, batch_date, path, header_ok, lines)``."""
    return lines.groupBy("feed", "batch_date", "path").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, header_ok(F.col("line"), spec))), F.lit(False)).alias("header_ok"),
        F.count(F.lit(1)).alias("lines"),
    )


@dataclass
class ParsedLines:
    """Typed rows, quarantined lines and per-file header outcomes of a set of landing lines."""

    rows: DataFrame
    quarantine: DataFrame
    files: DataFrame
    parsed: DataFrame


def parse_lines(lines: DataFrame, spec: FeedSpec) -> ParsedLines:
    """Parse feed lines (from :func:`feed_lines`) of one feed into typed rows.

    Lines of files whose header fails are left out of both ``rows`` and ``quarantine``;
    ``files`` tells which files those are.
    """
    files = file_headers(lines, spec)
    # One row per file: adaptive execution broadcasts it when the files are few and
    # falls back to a (skew-split) shuffle join otherwise.
    good = files.where("header_ok").select("path")
    data = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line"), F.lit(BLANK)) != "")).join(good, "path", "left_semi")
    fields = F.split(F.col("line"), "\t", -1)
    n = len(spec.landing)
    texts = [empty_to_null(F.try_element_at(fields, F.lit(i + 1))) for i in range(n)]
    typed = [parse_value(t, type_name) for t, (_, type_name) in zip(texts, spec.landing)]
    bad = [F.when(t.isNotNull() & v.isNull(), F.lit(f"unparsable {name}")) for t, v, (name, _) in zip(texts, typed, spec.landing)]
    reason = F.when(F.size(fields) != n, F.lit("field count")).otherwise(F.array_join(F.array_compact(F.array(*bad)), ", "))
    parsed = data.select(
        "feed",
        "batch_date",
        "path",
        "line_no",
        "line",
        F.when(reason != "", reason).alias("reason"),
        *[F.when(F.size(fields) == n, v).alias(name) for v, (name, _) in zip(typed, spec.landing)],
    )
    rows = parsed.where(F.col("reason").isNull()).select(
        *spec.landing_names, "batch_date", F.col("path").alias("source_file"), "line_no"
    )
    quarantine = parsed.where(F.col("reason").isNotNull()).select("feed", "batch_date", "path", "line_no", "line", "reason")
    return ParsedLines(rows=rows, quarantine=quarantine, files=files, parsed=parsed)
