"""Which tokens of two tokenizers stand for the same stretch of text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.byte_pairs import byte_pairs
from feedline.llm.chunk_table import blocks, contents, joined
from feedline.llm.packing import arrow_schema, default_tokenizer
from feedline.llm.sentence_pieces import default_model, piece_model
from feedline.llm.tables import ROW, numbered, read_table, written

#: Bits of a token id; two ids are one number, the A id above the B id.
ID_BITS = 20
#: Tokens whose bytes are compared at a time.
ROWS = 1 << 16
#: Bytes of text aligned at a time; they take some hundred times as much memory.
TEXT_BYTES = 1 << 20
#: Pairs whose links are looked up without a shuffle; links of rarer ones are joined.
FREQUENT_PAIRS = 1 << 18


@dataclass
class Incidence:
    """A sparse matrix in compressed rows: row i holds ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_stretches(cls, sizes: np.ndarray) -> Incidence:
        """Row i holds the next ``sizes[i]`` columns."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64))

    @classmethod
    def of_cells(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Incidence:
        """Cells given in the order of their rows."""
        return cls(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=height))]), columns, values)

    def transposed(self, width: int) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        return Incidence.of_cells(self.columns[order], self.rows()[order], self.values[order], width)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, other: Incidence) -> Incidence:
        """The product by rows: every cell (i, k) adds row k of ``other``, scaled, to row i.

        Rows here meet each column in one run, so equal neighbours are all there is to add up.
        """
        sizes = np.diff(other.starts)[self.columns]
        taken = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - np.cumsum(sizes) + sizes, sizes)
        rows, columns = np.repeat(self.rows(), sizes), other.columns[taken]
        new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])])[: len(rows)])
        values = np.add.reduceat(np.repeat(self.values, sizes) * other.values[taken], new) if len(new) else np.zeros(0, np.int64)
        return Incidence.of_cells(rows[new], columns[new], values, len(self.starts) - 1)


def shared_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, given how many bytes the tokens of both sequences take.

    The token-byte matrices' product tells how many bytes two tokens share; it is taken for
    ``ROWS`` A tokens at a time. Overlapping tokens belong together; a group ends where both
    sequences go on with a new token.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    links = []
    for low in range(0, len(a_sizes), ROWS):
        sizes = a_sizes[low : low + ROWS]
        start, stop = a_ends[low] - sizes[0], a_ends[low + len(sizes) - 1]
        first, last = np.searchsorted(b_ends, start, side="right"), np.searchsorted(b_ends, stop)
        others = np.diff(np.minimum(b_ends[first : last + 1], stop), prepend=start)
        overlaps = Incidence.of_stretches(sizes).times(Incidence.of_stretches(others).transposed(stop - start))
        links.append((overlaps.rows() + low, overlaps.columns + first))
    a, b = (np.concatenate([*side, np.zeros(0, np.int64)]) for side in (zip(*links, strict=True) if links else ((), ())))
    group = np.cumsum((np.diff(a, prepend=-1) > 0) & (np.diff(b, prepend=-1) > 0)) - 1
    a_group, b_group = np.zeros(len(a_sizes), np.int64), np.zeros(len(b_sizes), np.int64)
    a_group[a], b_group[b] = group, group
    return a_group, b_group


def linked_ids(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``document, pair, times``: how often two ids share a group in a document.

    ``docs`` names each group's document. The ids of a group are counted first, so a group of
    many equal tokens costs no more than one cell.
    """
    (a_cells, a_times), (b_cells, b_times) = (np.unique(g << ID_BITS | i, return_counts=True) for g, i in ((a_group, a), (b_group, b)))
    mask = (1 << ID_BITS) - 1
    a_side = Incidence.of_cells(np.arange(len(a_cells)), a_cells >> ID_BITS, a_times, len(a_cells))
    links = a_side.times(Incidence.of_cells(b_cells >> ID_BITS, b_cells & mask, b_times, len(docs)))
    cell = a_cells[links.rows()]
    keys = (docs[cell >> ID_BITS] << ID_BITS | cell & mask) << ID_BITS | links.columns
    order = np.argsort(keys)
    keys, times = keys[order], links.values[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new] >> 2 * ID_BITS, keys[new] & (1 << 2 * ID_BITS) - 1, np.add.reduceat(times, new) if len(new) else times


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, tokenizer: str, model: str):
        self.a, self.b = byte_pairs(tokenizer, special=False), piece_model(model)
        self.a_bytes = pa.array(self.a.token_bytes, pa.large_binary())
        self.b_bytes = pa.array(self.b.piece_bytes(), pa.large_binary())
        self.shown = [pa.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))], pa.large_string())]

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Per text: tokens A and B, groups, links, the groups as text, and ``[(pair, times)]``."""
        texts = texts.cast(pa.large_string()).fill_null("")
        spaced = joined(" ", texts)
        a_ids = self.a.encode(spaced.to_pylist())
        b_all, b_rows = contents(self.b.encode(texts))
        b_ids = np.split(b_all.view("<u4"), b_rows[1:-1] // 4)
        same = self.same_bytes(a_ids, self.a_bytes, spaced) & self.same_bytes(b_ids, self.b_bytes, spaced)
        empty = np.zeros(0, np.int64)
        a, b = ([i if s else empty for i, s in zip(ids, same, strict=True)] for ids in (a_ids, b_ids))
        n_a, n_b = np.array([len(i) for i in a]), np.array([len(i) for i in b])
        a, b = np.concatenate([*a, empty]).astype(np.int64), np.concatenate([*b, empty]).astype(np.int64)
        sizes_a, sizes_b = (pc.binary_length(table).to_numpy()[i] for table, i in ((self.a_bytes, a), (self.b_bytes, b)))
        a_group, b_group = shared_groups(sizes_a, sizes_b)
        ends = np.cumsum(n_a)
        docs = np.searchsorted(ends, np.searchsorted(a_group, np.arange(a_group[-1] + 1 if len(a) else 0)), side="right")
        doc, pair, times = linked_ids(a, b, a_group, b_group, docs)
        edges = np.searchsorted(doc, np.arange(len(texts) + 1))
        n_links = np.diff(np.concatenate([[0], np.cumsum(times)])[edges])
        pairs = pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"])
        return [
            pa.array(n_a), pa.array(n_b), pa.array(np.bincount(docs, minlength=len(texts))), pa.array(n_links),
            self.listed(a, b, a_group, b_group, n_a + n_b), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pairs),
        ]

    @staticmethod
    def same_bytes(ids: list[np.ndarray], table: pa.Array, texts: pa.Array) -> np.ndarray:
        """Whether the tokens of each text stand for exactly its bytes; no text is not a text."""
        found, offsets = contents(table.take(pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)]))))
        data, rows = contents(texts)
        starts = offsets[np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)]
        spans = zip(starts, starts[1:], rows, rows[1:], strict=False)
        return np.array([d - c > 1 and np.array_equal(found[a:b], data[c:d]) for a, b, c, d in spans], bool)

    def listed(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, tokens: np.ndarray) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a_group, b_group])))
        last = [np.diff(g, append=-1) != 0 for g in (a_group, b_group)]
        marks = np.concatenate([last[0] * 1, last[1] * 2])
        height = len(self.shown[0]) // 3
        parts, offsets = contents(self.shown[0].take(pa.array((np.concatenate([a, b]) + height * marks)[order])))
        bounds = np.ascontiguousarray(offsets[np.concatenate([[0], np.cumsum(tokens)])])
        whole = pa.Array.from_buffers(pa.large_string(), len(tokens), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(parts))])
        return pc.utf8_rtrim(whole, ";")


@lru_cache(maxsize=2)
def aligner(tokenizer: str, model: str) -> Aligner:
    return Aligner(tokenizer, model)


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair:long,times:long>>"


def aligned(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """``__row`` and ``doc_id`` of ``docs`` with the alignment of both tokenizers' tokens.

    Both read the text with a space before it. Byte offsets where tokens of both end cut the
    tokens into groups; every A and B token of a group are linked. ``groups`` lists the ids of
    each group, ``pairs`` how often two ids are linked. NULL and empty texts, and those that
    either tokenizer changes, have no tokens. An empty table stays empty.
    """
    fields = arrow_schema(ALIGNED)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, 2, TEXT_BYTES):
                found = [c.cast(f.type) for c, f in zip(aligner(tokenizer, model).align(block.column(2)), fields, strict=True)]
                yield pa.RecordBatch.from_arrays([*block.columns[:2], *found], [ROW, "doc_id", *fields.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(ROW, "doc_id", "text").mapInArrow(align, f"{ROW} long, doc_id {kind}, {ALIGNED}")


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair, n, best``: in how many documents two ids are linked, and whether no other B id is
    linked with the A id in more. An A id has at most one row for each id of B."""
    counts = links.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def scored(links: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``__row, n_best, count_sum``: each document's links judged by all documents' links.

    The ``frequent`` most frequent pairs are broadcast; they settle nearly all links where the
    documents are. The others are few and none of them is frequent, so they are joined.
    """
    counts = written(pair_counts(links), "pair_counts")
    top = F.broadcast(counts.orderBy(F.desc("n"), "pair").limit(frequent))
    each = links.select(ROW, F.inline("pairs"))

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy(ROW).agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), total(F.col("n") * F.col("times")))

    def total(c: Column) -> Column:
        return F.sum(c).alias("count_sum")

    rest = each.join(top, "pair", "left_anti").join(counts, "pair")
    both = sums(each.join(top, "pair")).unionByName(sums(rest))
    return both.groupBy(ROW).agg(F.sum("n_best").alias("n_best"), total(F.col("count_sum")))


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """How both tokenizers' tokens line up in each document, and how common its links are."""
    docs = numbered(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "alignment")
    found = aligned(docs, tokenizer or default_tokenizer(), model or default_model())
    hashed = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    links = written(found.select(ROW, "doc_id", "n_a", "n_b", "n_groups", "n_links", hashed, "pairs"), "links")
    judged = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum"))
    return links.drop("pairs").join(scored(links), ROW, "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *judged, "groups_sha256")
