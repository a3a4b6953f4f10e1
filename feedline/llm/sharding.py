"""Stable assignment of documents to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedline.llm.tables import read_table, text_or_empty, written

FAST_STEPS = 64


def jump_shards(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, and among one more, as a struct (shard, grown).

    A key starts in shard 0 and jumps forward: from shard b it next moves when the number
    of shards grows beyond floor((b + 1) / u), with u uniform in (0, 1] drawn from the hash
    of (key, b). Its shard is the last one reached below the shard count. Nothing but the
    key and the count decides, there is no table of shards, and a further shard only takes
    keys into itself. A NULL key is one key like any other.

    Each step moves on by one shard at least, so ``shards + 1`` steps always suffice. About
    ln(shards) are needed, so the steps beyond ``FAST_STEPS`` run only for keys that need them.
    """

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        share = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(2**31))
        moved = F.struct(
            F.when(at < shards, at).otherwise(state["shard"]).alias("shard"),
            at.alias("grown"),
            F.floor((at + 1) / share).cast("long").alias("next"),
        )
        return F.when(at <= shards, moved).otherwise(state)

    start = F.struct(*(F.lit(0).cast("long").alias(n) for n in ("shard", "grown", "next")))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards + 1, FAST_STEPS))), start, jump)
    if shards + 1 > FAST_STEPS:
        rest = F.aggregate(F.sequence(F.lit(1), F.lit(shards + 1)), state, jump)
        state = F.when(state["next"] <= shards, rest).otherwise(state)
    return F.struct(state["shard"].cast("int").alias("shard"), state["grown"].cast("int").alias("grown"))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    Slots number the rows of a shard from 0 without gaps. The rows are written once with
    their input partition; each (partition, shard) is then numbered by itself and shifted by
    the rows of earlier partitions, so no task holds a whole shard. Columns of ``rows`` named
    like the new ones are replaced. An empty table gives an empty result.
    """
    placed = (
        rows.drop("shard", "grown_shard", "slot")
        .withColumn("__jump", jump_shards(F.col(key), shards))
        .withColumn("shard", F.col("__jump.shard"))
        .withColumn("grown_shard", F.col("__jump.grown"))
        .withColumn("__row", F.monotonically_increasing_id())
        .withColumn("__part", F.spark_partition_id())
        .drop("__jump")
    )
    placed = written(placed, "shards")
    counts = placed.groupBy("shard", "__part").agg(F.count("*").alias("__n"))
    before = W.partitionBy("shard").orderBy("__part").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select("shard", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(W.partitionBy("shard", "__part").orderBy("__row"))
    return (
        placed.withColumn("__at", within)
        .join(offsets, ["shard", "__part"])
        .withColumn("slot", (F.col("__before") + F.col("__at") - 1).cast("long"))
        .drop("__row", "__part", "__at", "__before")
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, its size (UTF-8 bytes and 8 more) and the CRC-32
    of its text. A NULL text counts as empty."""
    text = text_or_empty()
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
