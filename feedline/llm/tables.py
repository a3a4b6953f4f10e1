"""Reading corpus tables and writing intermediate ones to shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.session import new_work_dir

ROW = "__row"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps then read files that survive a lost executor, and values such as row
    numbers stay the same however often a step is repeated.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a fixed unique number per row, so that repeated rows and rows without
    a document id can be told apart."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), name)


def file_rows(table: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of a Parquet table just read, with a fixed unique number per row.

    The number is the row's place in its file, so it stays the same in every read and no copy
    of the table is written.
    """
    path = F.col("_metadata.file_path").alias("__file")
    files = table.select(path).distinct().select("__file", F.row_number().over(Window.orderBy("__file")).cast("long").alias("__number"))
    rows = table.select(*columns, path, F.col("_metadata.row_index").alias("__at")).join(F.broadcast(files), "__file")
    return rows.select(*columns, (F.shiftleft("__number", 40) + F.col("__at")).alias(ROW))


def without_dropped(docs: DataFrame, name: str, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``judge`` does not keep; columns of any name stay as they are.

    ``judge`` gets ``__row, doc_id, text`` and returns ``__row`` and ``kept``.
    """
    whole = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc")
    rows = written(docs.select(whole, F.monotonically_increasing_id().alias(ROW)), name)
    dropped = judge(rows.select(ROW, "doc.doc_id", "doc.text")).filter("NOT kept").select(ROW)
    return rows.join(dropped, ROW, "left_anti").select("doc.*")


def positional(docs: DataFrame) -> DataFrame:
    """``docs`` with columns named by their place, for steps that cannot take just any name."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
