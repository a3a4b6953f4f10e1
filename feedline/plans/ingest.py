"""The scheduled run from landing files to target tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedline.plans.loading import PUBLISH_ORDER, Target, load_days, recorded_days, serve_users
from feedline.plans.staging import stage_folders
from feedline.session import stored
from feedline.sources.landing import folders_of_files, landing_file_paths, read_landing_files
from feedline.specs import USERS

OUTCOME_DDL = "feed string, batch_date date, status string, staged bigint, rejected bigint, written bigint"


def ingest_landing_files(spark: SparkSession, area: str, tables_dir: str, target_root: str, load_time: dt.datetime) -> DataFrame:
    """Stage every landing folder below ``<area>/landing`` that no ledger has, then load its day.

    Staged days replace theirs in the feed tables of ``tables_dir``, which are partitioned by
    ``batch_date``. A folder with a wrong header fails alone, leaves its day as it was and is
    tried again by the next run. Each loaded day is recorded in the target's ledger after its
    rows are written, so a run that stopped is finished by running it again. Returns one row
    per pending folder with the lines staged and rejected and the rows written.
    """
    target = Target(target_root)
    folders = folders_of_files(landing_file_paths(spark, area))
    pending = folders.join(recorded_days(spark, tables_dir, target), ["feed", "batch_date"], "left_anti").collect()
    if not pending:
        return spark.createDataFrame([], OUTCOME_DDL)
    lines = stored(read_landing_files(spark, area, [tuple(r) for r in pending]), "pending_lines")
    outcomes = stage_folders(lines, spark.createDataFrame(pending, folders.schema), tables_dir).collect()
    days = {f: sorted(r["batch_date"] for r in outcomes if r["feed"] == f and r["status"] == "staged") for f in PUBLISH_ORDER}
    written = load_days(spark, tables_dir, target, days, load_time)
    serve_users(spark, tables_dir, target, days[USERS])
    rows = [(*r, written.get((r["feed"], r["batch_date"]), 0)) for r in outcomes]
    return spark.createDataFrame(rows, OUTCOME_DDL)
