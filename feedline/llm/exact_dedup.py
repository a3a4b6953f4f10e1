"""Groups of documents whose texts are equal apart from white space, and the one that stays."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedline.llm.tables import ROW, without_dropped, read_table, text_or_empty, written

SPACE = " \t\n\x0b\x0c\r"


def text_digest(column: str = "text") -> Column:
    """SHA-256 (lowercase hex) of the text without its white space; NULL counts as empty."""
    return F.sha2(F.translate(text_or_empty(column), SPACE, ""), 256)


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Digests that may hold more than 2 / (counters + 1) of all rows: at most ``counters + 1``.

    Each task keeps a Misra-Gries summary of ``counters`` digests. A summary's count falls
    short of the true one by at most rows / (counters + 1), so every digest above twice that
    share keeps a summed count above it; and no more than ``counters + 1`` digests can.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            kept = kept.add(batch["digest"].value_counts(), fill_value=0).astype("int64")
            if len(kept) > counters:
                kept = kept.sort_values(ascending=False)
                kept = kept - kept.iloc[counters]
                kept = kept[kept > 0]
        yield pd.DataFrame({"digest": kept.index.astype(object), "n": kept.to_numpy()})

    parts = digests.select("digest").mapInPandas(summarise, "digest string, n long")
    sums = parts.groupBy("digest").agg(F.sum("n").alias("n"))
    return sums.filter(F.col("n") * (counters + 1) >= digests.count()).select("digest")


def equal_texts(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, a unique ``__row``) with its group.

    Returns ``__row, doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the
    one with the most code points stays, then the smallest doc_id (NULL last), then the first
    row. NULL texts count as empty and form one group with empty and all-blank ones. Other columns
    are ignored, and an empty table gives an empty result.

    The few digests that hold a large share of all rows are counted and decided first, and
    their winners, ``counters + 1`` rows at most, are joined map-side. Only the other digests,
    none of them frequent, are shuffled.
    """
    digests = written(
        docs.select(ROW, "doc_id", F.length(text_or_empty()).alias("n_chars"), text_digest().alias("digest")), "digests"
    )
    rank = F.struct(
        F.col("n_chars"),
        F.col("doc_id").isNotNull().alias("has_id"),
        F.bitwise_not("doc_id").alias("low_id"),
        F.bitwise_not(ROW).alias("first"),
    )
    frequent = F.broadcast(frequent_digests(digests, counters))
    winners = written(
        digests.join(frequent, "digest").groupBy("digest").agg(F.count("*").alias("group_size"), F.max(rank).alias("best")),
        "winners",
    )
    found = digests.join(F.broadcast(winners), "digest", "left")
    same = W.partitionBy("digest")
    others = (
        found.filter("best IS NULL")
        .withColumn("group_size", F.count("*").over(same))
        .withColumn("best", F.max(rank).over(same))
    )
    return found.filter("best IS NOT NULL").unionByName(others).select(
        ROW,
        "doc_id",
        F.bitwise_not("best.low_id").alias("keep_id"),
        "group_size",
        (F.col("best.first") == F.bitwise_not(ROW)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal-text group it belongs to and whether it stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias(ROW))
    return equal_texts(docs).drop(ROW)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged, whatever their
    names. An empty table stays empty."""
    return without_dropped(docs, "copies", equal_texts)
