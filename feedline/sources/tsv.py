"""Tab-separated landing files read with Spark's CSV reader.

``read_tsv_inferred`` is the staging job's default read: header names, types inferred
from the values (an extra pass over the files). ``read_tsv_typed`` declares the feed's
schema instead: no inference pass, the header is checked against the declared names, and
any value that does not fit fails the read rather than turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.paths import landing_day


def read_tsv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Every ``.csv`` file at ``path`` with names from the header and inferred types."""
    return spark.read.csv(path, sep="\t", header=True, inferSchema=True, pathGlobFilter="*.csv")


def read_tsv_typed(spark: SparkSession, path: str, ddl: str, with_day: bool = True) -> DataFrame:
    """Every ``.csv`` file at ``path`` with the declared schema, failing on bad headers or values.

    With ``with_day``, ``batch_date`` is taken from each file's folder name.
    """
    df = (
        spark.read.schema(ddl)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSS]")
        .csv(
            path,
            sep="\t",
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            pathGlobFilter="*.csv",
            dateFormat="yyyy-MM-dd",
        )
    )
    if with_day:
        df = df.withColumn("batch_date", landing_day(F.col("_metadata.file_path")))
    return df
