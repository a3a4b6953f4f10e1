"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.llm.decontamination import remove_benchmark
from feedline.llm.exact_dedup import drop_copies
from feedline.llm.near_dedup import drop_near_copies
from feedline.llm.packing import pack_documents
from feedline.llm.quality import keep_good
from feedline.llm.tables import read_table, written

#: Each stage takes (spark, docs, tables_dir) and returns the documents it leaves; the last
#: returns the packed pieces.
STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", remove_benchmark),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir``. Each stage's result is written
    to the shared checkpoint folder and read back, so a lost executor repeats one stage at most."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
