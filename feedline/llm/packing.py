"""Documents packed into token sequences of fixed length."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.byte_pairs import byte_pairs
from feedline.llm.chunk_table import blocks
from feedline.llm.tables import read_table, written

END_OF_DOCUMENT = 0


class OpenWindows:
    """A fixed number of sequences that still take pieces."""

    def __init__(self, size: int, limit: int, first_id: int):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.spaces: list[tuple[int, int]] = []
        self.held: dict[int, list[tuple]] = {}

    def place(self, piece: tuple, length: int) -> list[tuple]:
        """Put a piece where it leaves the least space; return the rows of a finished sequence.

        When no open sequence has room, the fullest one is finished and a new one opened.
        """
        done: list[tuple] = []
        at = bisect_left(self.spaces, (length, -1))
        if at == len(self.spaces):
            if len(self.spaces) == self.limit:
                done = self.held.pop(self.spaces.pop(0)[1])
            space, window = self.size, self.next_id
            self.next_id += 1
            self.held[window] = []
        else:
            space, window = self.spaces.pop(at)
        self.held[window].append((*piece, window, self.size - space))
        if space > length:
            insort(self.spaces, (space - length, window))
            return done
        return done + self.held.pop(window)

    def rest(self) -> list[tuple]:
        return [row for rows in self.held.values() for row in rows]


PIECES = "doc_id {id}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, windows: int = 64, merged_parts: int = 64) -> DataFrame:
    """Token sequences of at most ``size`` ids, as one row per piece of a document.

    Returns ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``. A document is
    its token ids and an end mark. Stretches of ``size`` ids fill sequences of their own; the
    rest of each document goes into one of ``windows`` open sequences of its task. What is
    still open at the end of a task is written too; the pieces of ``merged_parts`` tasks at a
    time are then placed again, longest first. NULL and empty texts are just the end mark.
    An empty table gives no pieces.
    """
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        opened = OpenWindows(size, windows, part << 32)
        for batch in batches:
            for block in blocks(batch, 1):
                rows = []
                tokens = byte_pairs(tokenizer).encode(block.column(1).to_pylist())
                for doc, ids in zip(block.column(0).to_pylist(), tokens, strict=True):
                    ids = np.append(ids, END_OF_DOCUMENT).astype("<u4").tobytes()
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        part_ids = ids[4 * start : 4 * (start + size)]
                        rows += opened.place((doc, start, len(part_ids) // 4, total, part_ids), len(part_ids) // 4)
                yield table(rows, -1)
        yield table(opened.rest(), part // merged_parts)

    def table(rows: Iterable[tuple], merge: int) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(fields)
        arrays = [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([merge] * len(arrays[0]), pa.int64())], [*fields.names, "merge"])

    def again(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        opened, done = OpenWindows(size, len(rows) + 1, (1 << 62) + (int(key[0]) << 32)), []
        for row in rows.sort_values(["length", "sequence_id", "offset"], ascending=False).itertuples(index=False):
            done += opened.place(tuple(row[:5]), row.length)
        return pd.DataFrame(done + opened.rest(), columns=fields.names)

    fields = arrow_schema(schema)
    packed = written(docs.select("doc_id", "text").mapInArrow(pieces, schema + ", merge long"), "packed")
    left = packed.filter("merge >= 0").groupBy("merge").applyInPandas(again, schema)
    return packed.filter("merge < 0").drop("merge").unionByName(left)


def arrow_schema(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with the CRC-32 of its ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer or default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The packed pieces of ``docs`` with their token ids, ready to be laid into sequences."""
    return pack(docs, default_tokenizer())
