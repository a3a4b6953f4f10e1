"""Continuous ingest of landing files with Structured Streaming.

A file stream over ``<area>/landing/<feed>/`` reads each new ``.csv`` file once; the
checkpoint remembers which files were taken, so a restart reads only files not yet
processed, whatever their folder date. Every micro-batch is parsed and checked like the
daily staging job, except that a file with a wrong header is quarantined whole and the
stream goes on. Each micro-batch writes its output under its own batch id, replacing
whatever an interrupted attempt of the same batch wrote, so every line lands once.

Output of an ingest at ``<out>``:

``staged/stream_batch=<id>/batch_date=<day>/``   accepted rows, staged columns
``quarantine/stream_batch=<id>/``                 rejected lines with their reason
``rejected_files/stream_batch=<id>/``             files whose header is wrong
``served/``                                       (users) current profiles; a batch rewrites the buckets of its users
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.plans.profiles import CURRENT_DDL, current_versions
from feedline.session import stored
from feedline.sinks.keyed import KeyedTable
from feedline.sources.landing import feed_lines, parse_lines, relative_landing_path
from feedline.sources.text_lines import number_lines
from feedline.specs import FEED_SPECS, STAGED_COLUMNS, USERS


def landing_stream(spark: SparkSession, area: str, feed: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Streaming lines of the ``.csv`` files below ``<area>/landing/<feed>/``.

    Old files are never skipped for their age, so a late folder of an early day is
    still picked up.
    """
    return (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("maxFileAge", "36500d")
        .load(f"{area.rstrip('/')}/landing/{feed}")
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
        )
    )


def served_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/served", "userid", CURRENT_DDL)


def batch_writer(spark: SparkSession, feed: str, out: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a feed's ingest."""
    spec = FEED_SPECS[feed]

    def process(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch).withColumn("path", relative_landing_path(F.col("path")))
        lines = numbered.persist()
        try:
            parsed = parse_lines(feed_lines(lines, feed), spec)
            staged = parsed.rows.select(*STAGED_COLUMNS[feed], "source_file", "batch_date")
            staged.write.mode("overwrite").partitionBy("batch_date").parquet(f"{out}/staged/stream_batch={batch_id}")
            parsed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/stream_batch={batch_id}")
            parsed.files.where(~F.col("header_ok")).select("path", "batch_date").write.mode("overwrite").parquet(
                f"{out}/rejected_files/stream_batch={batch_id}"
            )
            if feed == USERS:
                fresh = spark.read.schema(_staged_ddl(feed)).parquet(f"{out}/staged/stream_batch={batch_id}")
                served_table(spark, out).merge(stored(current_versions(fresh), "served_users"), current_versions)
        finally:
            lines.unpersist()

    return process


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def seed_served(spark: SparkSession, out: str, seed: DataFrame) -> None:
    """Fill the served users table with what the stream starts from, unless it exists already."""
    table = served_table(spark, out)
    if not table.versions()[0]:
        table.merge(stored(current_versions(seed), "served_users"), current_versions)


def run_ingest(
    spark: SparkSession,
    area: str,
    feed: str,
    out: str,
    checkpoint: str,
    seed: DataFrame | None = None,
    max_files_per_trigger: int = 1000,
):
    """Process every file available now, then stop; returns the finished query.

    Run it again (same ``out`` and ``checkpoint``) to take only the files that arrived
    since. For the users feed, ``seed`` is the staged history the served table starts from.
    """
    if feed == USERS:
        if seed is None:
            raise ValueError("the users ingest needs the staged history it starts from")
        seed_served(spark, out, seed)
    query = (
        landing_stream(spark, area, feed, max_files_per_trigger)
        .writeStream.foreachBatch(batch_writer(spark, feed, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _staged_ddl(feed: str, with_batch: bool = False) -> str:
    types = dict(FEED_SPECS[feed].landing)
    cols = ", ".join(f"`{c}` {types[c]}" for c in STAGED_COLUMNS[feed])
    return cols + ", source_file string" + (", stream_batch bigint" if with_batch else "") + ", batch_date date"


def staged_output(spark: SparkSession, out: str, feed: str) -> DataFrame:
    """All rows the ingest staged so far (empty when no batch ran)."""
    ddl = _staged_ddl(feed, with_batch=True)
    if not _exists(spark, f"{out}/staged"):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(f"{out}/staged")


def served_users(spark: SparkSession, out: str) -> DataFrame:
    """The served users table after the last processed batch (codes kept)."""
    return served_table(spark, out).read()
