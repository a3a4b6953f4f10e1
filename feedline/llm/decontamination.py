"""Passages of benchmark items found in documents, and documents without them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.fm_index import FMIndex
from feedline.llm.tables import positional, read_table

#: Words are ASCII digits, ASCII letters (compared in lower case) and anything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


@dataclass
class Phrases:
    """Distinct windows of consecutive item words, as rows of word numbers from 2 on."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]
    pairs: np.ndarray

    @classmethod
    def of(cls, items: Iterable[tuple[object, str | None]], width: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 2) for w in words_of(text)]
            for at in range(max(1, len(ids) - width + 1) if ids else 0):
                owners[tuple(ids[at : at + width])].add(str(item))
        lengths = np.array([len(w) for w in owners], np.int64)
        windows = np.array([(0,) * (width - len(w)) + w for w in owners], np.int64).reshape(-1, width)
        pairs = np.unique((windows[:, :-1] << 32 | windows[:, 1:])[windows[:, :-1] > 0])
        return cls(vocabulary, windows, lengths, [sorted(x) for x in owners.values()], pairs)


def find_phrases(texts: list[str | None], phrases: Phrases) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
    """Per text: its number of words, which words lie in an occurrence, and the items found.

    An occurrence consists of words and word pairs of the phrases. Only stretches made of
    these, no shorter than the shortest phrase, enter the index, each closed by symbol 1.
    """
    number = phrases.vocabulary.get
    ids = [np.array([number(w, 0) for w in words_of(t)], np.int64) for t in texts]
    sizes = np.array([len(x) for x in ids], np.int64)
    edges = np.concatenate([[0], np.cumsum(sizes + 1)])
    stream = np.zeros(edges[-1] + 1, np.int64)
    for start, x in zip(edges, ids, strict=False):
        stream[start : start + len(x)] = x
    pair = stream[:-1] << 32 | stream[1:]
    at = np.minimum(np.searchsorted(phrases.pairs, pair), max(0, len(phrases.pairs) - 1))
    joined = (phrases.pairs[at] == pair) if len(phrases.pairs) else np.zeros(len(pair), bool)
    known = stream[:-1] > 0
    begins = np.flatnonzero(known & ~np.concatenate([[False], joined[:-1]]))
    ends = np.flatnonzero(known & ~joined) + 1
    long = ends - begins >= phrases.lengths.min(initial=1 << 30)
    begins, ends = begins[long], ends[long]
    hit = np.zeros(len(stream) + 1, np.int64)
    found: list[set[str]] = [set() for _ in texts]
    if len(begins):
        spread = np.repeat(begins - np.concatenate([[0], np.cumsum(ends - begins + 1)[:-1]]), ends - begins + 1)
        source = np.arange(len(spread)) + spread
        text = stream[source].copy()
        text[np.cumsum(ends - begins + 1) - 1] = 1
        index = FMIndex(text)
        low, high = index.search(phrases.windows)
        count = high - low
        which = np.repeat(np.arange(len(low)), count)
        rows = np.arange(count.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        starts = source[index.locate(rows)]
        np.add.at(hit, starts, 1)
        np.add.at(hit, starts + phrases.lengths[which], -1)
        docs = np.searchsorted(edges, starts, side="right") - 1
        for doc, window in np.unique(np.stack([docs, which], 1), axis=0):
            found[doc].update(phrases.items[window])
    covered = np.cumsum(hit) > 0
    return sizes, [covered[a : a + n] for a, n in zip(edges, sizes, strict=False)], found


def phrase_blocks(benchmark: DataFrame, width: int, block_chars: int) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about ``block_chars`` characters of item text, so
    that what is sent to every task stays bounded however large the benchmark is."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= block_chars:
            yield Phrases.of(block, width)
            block, size = [], 0
    yield Phrases.of(block, width)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_chars: int = 8_000_000) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``docs``.

    A phrase is ``width`` consecutive words of an item, or all words of a shorter item. Each
    batch of documents is indexed as a shard, in which the phrases of one block are searched;
    further blocks are further passes over the same rows, without a shuffle. ``n_hit`` counts
    words inside any occurrence and ``items`` lists the items found, sorted. NULL texts have
    no words; an empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, n_words long, n_hit long, hit binary, items array<string>"
    found = docs.select("doc_id", "text").selectExpr(
        "doc_id", "text", "0L AS n_words", "0L AS n_hit", "CAST(NULL AS BINARY) AS hit", "CAST(array() AS array<string>) AS items"
    )
    blocks = [spark.sparkContext.broadcast(b) for b in phrase_blocks(benchmark, width, block_chars)]
    for number, block in enumerate(blocks):
        found = found.mapInArrow(_searcher(block, last=number == len(blocks) - 1), schema)
    return found.select("doc_id", "n_words", "n_hit", "items")


def _searcher(block, last: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, covered, items = find_phrases(batch.column(1).to_pylist(), block.value)
            hits, before, listed = [], batch.column("hit").to_pylist(), batch.column("items").to_pylist()
            for mask, old, new, more in zip(covered, before, items, listed, strict=True):
                hits.append(mask if old is None else mask | (np.frombuffer(old, np.uint8) > 0))
                new.update(more)
            done = {
                "doc_id": batch.column(0),
                "text": pa.nulls(len(batch), pa.string()) if last else batch.column(1),
                "n_words": pa.array(sizes),
                "n_hit": pa.array([int(m.sum()) for m in hits], pa.int64()),
                "hit": pa.array([m.tobytes() if m.any() and not last else None for m in hits], pa.binary()),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(done)

    return search


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def cut_words(text: str, covered: np.ndarray) -> str:
    """``text`` without the stretches of covered words; a line break is left in their place."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    spans = [m.span() for m in WORD.finditer(text)]
    kept, last = [], 0
    for begin, end in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[last : spans[begin][0]].rstrip())
        last = spans[end - 1][1]
    return "\n".join([*kept, text[last:].lstrip()])


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str, width: int = 10, block_chars: int = 8_000_000) -> DataFrame:
    """``docs`` without benchmark passages.

    The passages are cut out, again if the cut brings a new one about, and ``n_chars`` follows
    the new text. Documents of which no word is left go. All others stay as they are, NULL
    and empty ones too, and so do other columns, whatever their names.
    """
    columns, docs = docs.columns, positional(docs)
    for phrases in phrase_blocks(read_table(spark, tables_dir, "benchmark"), width, block_chars):
        block = spark.sparkContext.broadcast(phrases)

        def cut(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            at = columns.index("text")
            for batch in batches:
                texts, changed = batch.column(at).to_pylist(), set()
                todo = list(range(len(texts)))
                while todo:
                    _, covered, _ = find_phrases([texts[i] for i in todo], block.value)
                    again = [(i, c) for i, c in zip(todo, covered, strict=True) if c.any()]
                    for i, c in again:
                        texts[i] = cut_words(texts[i], c)
                    todo = [i for i, _ in again]
                    changed.update(todo)
                if not changed:
                    yield batch
                    continue
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
                if "n_chars" in columns:
                    n = columns.index("n_chars")
                    sizes = [len(texts[i]) if i in changed else x for i, x in enumerate(batch.column(n).to_pylist())]
                    batch = batch.set_column(n, batch.schema.field(n), pa.array(sizes, batch.schema.field(n).type))
                yield batch.filter(pa.array([i not in changed or bool(words_of(t)) for i, t in enumerate(texts)]))

        docs = docs.mapInArrow(cut, docs.schema)
    return docs.toDF(*columns)
