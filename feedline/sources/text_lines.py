"""Line numbers for text files read in parallel splits.

Spark reads a large file in several splits, each in its own task, and every line belongs
to exactly one split. Within a task the lines of a split come one after another, so a
line's position in its split is its row id minus the split's first row id; adding the
line counts of the file's earlier splits gives the line number. Only per-split counts
(one row per split) are combined - no task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_lines(df: DataFrame, path: str = "path", split_start: str = "split_start", line: str = "line") -> DataFrame:
    """``(path, line_no, line)`` from rows of ``(path, split_start, line)`` as read.

    ``df`` must come straight from a text scan (no shuffle in between), with
    ``split_start`` taken from ``_metadata.file_block_start``.
    """
    tagged = df.withColumn("_rid", F.monotonically_increasing_id())
    splits = tagged.groupBy(path, split_start).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(path).orderBy(split_start).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return tagged.join(offsets, [path, split_start]).select(
        path,
        (F.col("_rid") - F.col("_first") + F.col("_before") + 1).cast("int").alias("line_no"),
        line,
    )
