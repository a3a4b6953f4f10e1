"""Long passages that occur more than once in a corpus, removed to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.rolling import PrefixHashes, mixed
from feedline.llm.suffix_sort import SuffixSort
from feedline.llm.tables import read_table, written

LENGTH = 400
GRAM = 96
CHUNK = 200_000
HELD = 2_000_000
ROWS = 200
#: An anchor with more different surroundings is compared in parts.
HOT_CONTEXTS = 1000
STEP = 50


def anchors(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Anchors of all strings of ``LENGTH`` bytes that lie within one text.

    A string's anchor is its substring of ``GRAM`` bytes with the lowest hash, the first of
    equal ones, so equal strings have equal anchors at equal places. Rows are (position, first
    and last start of the strings that share it).
    """
    starts = len(data) - LENGTH + 1
    if starts < 1:
        return np.zeros((0, 3), np.int64)
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(len(data).bit_length())
    rank = (mixed(hashes.of(at, at + GRAM)) >> bits << bits) | at.astype(np.uint64)
    width = LENGTH - GRAM + 1
    blocks = np.full(-(-len(rank) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(rank)] = rank
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, 1).reshape(-1)
    lowest = np.minimum(ahead[:starts], behind[width - 1 : width - 1 + starts])
    place = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    crossing = np.zeros(starts + 1, np.int64)
    np.add.at(crossing, np.clip(edges[1:-1] - LENGTH + 1, 0, starts), 1)
    np.add.at(crossing, np.clip(edges[1:-1], 0, starts), -1)
    place[np.cumsum(crossing)[:-1] > 0] = -1
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.concatenate([first[1:], [starts]]) - 1
    found = np.stack([place[first], first, last], 1)
    return found[found[:, 0] >= 0]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into ``ROWS`` rows each, so that few texts are held as Python objects at once."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def chunks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts joined up to about ``CHUNK`` bytes: the first one's number, the bytes, the edges."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK or i == len(texts) - 1:
            some = texts[first : i + 1]
            yield first, np.frombuffer(b"".join(some), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in some])]).astype(np.int64)
            first, size = i + 1, 0


def anchor_table(texts: DataFrame) -> DataFrame:
    """``digest, at, low, high, gram, context`` of every anchor in ``texts`` (digest, text).

    ``low`` and ``high`` bound the starts of its strings. ``gram`` hashes the anchor and
    ``context`` all bytes of its strings and where the anchor lies among them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for first, data, edges in chunks([(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column(1)]):
                found = anchors(data, edges)
                hashes, (at, low, high) = PrefixHashes(data), found.T
                gram = mixed(hashes.of(at, at + GRAM))
                context = mixed(mixed(hashes.of(low, high + LENGTH) + (at - low).astype(np.uint64)) + (high - low).astype(np.uint64))
                owner = np.searchsorted(edges, at, side="right") - 1
                places = [pa.array(x - edges[owner], pa.int32()) for x in (at, low, high)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + first)), *places, pa.array(gram.view(np.int64)), pa.array(context.view(np.int64))],
                    ["digest", "at", "low", "high", "gram", "context"],
                )

    return texts.mapInArrow(find, "digest binary, at int, low int, high int, gram long, context long")


def sorted_stretches(gram: np.ndarray, data: bytes, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of stretches within their groups, and what each has in common with the one before."""
    stretches = SuffixSort(data, start, size)
    order = stretches.sort(gram)
    return order, stretches.neighbours(order, gram)


def shared_offsets(gram: np.ndarray, data: list[bytes], at: np.ndarray) -> np.ndarray:
    """For contexts sorted by anchor: which of their strings another context has too.

    Column d stands for the string that begins d bytes before the anchor. Two contexts share it
    if they agree in d bytes before and LENGTH - d bytes from the anchor on. Both directions are
    sorted, after which contexts that agree in n bytes lie side by side for every n.
    """
    size = np.array([len(x) for x in data], np.int64)
    start = np.cumsum(size) - size
    joined, n = b"".join(data), len(data)
    ahead = sorted_stretches(gram, joined, start + at, size - at)
    behind = sorted_stretches(gram, joined[::-1], len(joined) - start - at, at)
    shared = np.zeros((n, LENGTH - GRAM + 1), bool)
    classes = np.zeros((2, n), np.int64)
    for d in range(shared.shape[1]):
        for row, (order, same), need in zip(classes, (ahead, behind), (LENGTH - d, d), strict=True):
            row[order] = np.cumsum(same < need)
        valid = np.flatnonzero((at >= d) & (size - at >= LENGTH - d))
        key = classes[0, valid] * (n + 1) + classes[1, valid]
        order = np.argsort(key, kind="stable")
        twin = key[order][1:] == key[order][:-1]
        shared[valid[order[1:][twin]], d] = shared[valid[order[:-1][twin]], d] = True
    return shared


def apart(contexts: DataFrame, hot: int) -> DataFrame:
    """``contexts`` with the ``part`` in which each is compared: its anchor, or several parts if
    the anchor has more than ``hot`` contexts.

    Two contexts that share a string beginning d bytes before the anchor agree in all bytes that
    the strings beginning ``STEP`` bytes around d have in common. The parts are made by these bytes,
    for all d, so contexts that share a string meet in one of them, while a common header of
    fewer than ``LENGTH - STEP`` bytes brings nothing together.
    """
    parts = []
    for low in range(0, LENGTH - GRAM + 1, STEP):
        core = F.substring("data", F.col("at") - low + 1, F.lit(LENGTH - STEP))
        parts.append(F.when((F.col("at") >= low) & (F.octet_length(core) == LENGTH - STEP), F.xxhash64("gram", F.lit(low), core)))
    part = F.when(F.col("contexts") > hot, F.array_compact(F.array(*parts))).otherwise(F.array("gram"))
    return contexts.select("gram", "context", "at", "data", F.explode(part).alias("part"))


def partly_repeated(contexts: DataFrame) -> DataFrame:
    """``gram, context, first, last``: ranges of d, see :func:`shared_offsets`, for ``contexts``
    (gram, context, at, data, part). Whole parts are taken together."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > HELD:
                table = pa.Table.from_batches(held).combine_chunks()
                part = table.column("part").to_numpy()
                cut = int(np.searchsorted(part, part[-1]))
                if cut:
                    yield ranges(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield ranges(pa.Table.from_batches(held))

    def ranges(table: pa.Table) -> pa.RecordBatch:
        shared = shared_offsets(*(table.column("part").to_numpy(), table.column("data").to_pylist(), table.column("at").to_numpy().astype(np.int64)))
        edge = np.diff(np.pad(shared, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), last = np.nonzero(edge == 1), np.nonzero(edge == -1)[1] - 1
        columns = [table.column(c).combine_chunks().take(pa.array(row)) for c in ("gram", "context")]
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
        return pa.RecordBatch.from_arrays([*columns, pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["gram", "context", "first", "last"])

    whole = contexts.repartition("part").sortWithinPartitions("part")
    return whole.mapInArrow(solve, "gram long, context long, first int, last int")


def repeated_spans(texts: DataFrame, hot: int) -> DataFrame:
    """``digest, spans`` of each text that has bytes in a repeated string, from ``texts`` (digest,
    text; equal texts have equal digests). Spans are (start, stop) in bytes and may overlap."""
    found = written(anchor_table(texts).groupBy("digest", "at", "low", "high", "gram", "context").agg(F.count("*").alias("n")), "anchors")
    contexts = found.groupBy("gram", "context").agg(F.sum("n").alias("n"), F.min(F.struct("digest", "at", "low", "high")).alias("one"))
    several = contexts.groupBy("gram").agg(F.count("*").alias("contexts"), F.max("n").alias("most")).filter("contexts > 1 OR most > 1")
    contexts = written(contexts.join(several, "gram"), "contexts")
    wanted = contexts.filter("contexts > 1").groupBy("one.digest").agg(F.collect_list(F.struct("gram", "context", "contexts", "one.at", "one.low", "one.high")).alias("wanted"))
    cut = texts.join(wanted, "digest").select(F.encode("text", "UTF-8").alias("bytes"), F.explode("wanted").alias("w")).select(
        "w.gram", "w.context", "w.contexts", (F.col("w.at") - F.col("w.low")).alias("at"), F.expr(f"substring(bytes, w.low + 1, w.high - w.low + {LENGTH})").alias("data")
    )
    partly = partly_repeated(apart(cut.dropDuplicates(["gram", "context"]), hot))
    wholly = contexts.filter("n > 1").select(
        "gram", "context", F.expr("one.at - one.high").alias("first"), F.expr("one.at - one.low").alias("last")
    )
    shared = written(partly.unionByName(wholly), "shared")
    spans = found.join(shared, ["gram", "context"]).select("digest", F.expr(f"struct(at - last AS start, at - first + {LENGTH} AS stop)").alias("span"))
    return spans.groupBy("digest").agg(F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame, hot: int = HOT_CONTEXTS) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs`` (doc_id, text).

    ``spans`` are the maximal runs of bytes (start, stop) covered by a string of ``LENGTH``
    bytes that starts anywhere else in the corpus too, and ``kept`` the other bytes. Strings
    are judged on the input and lie within one text. NULL counts as empty; shorter texts stay.

    Only anchors, one in about 150 bytes, are compared across the corpus. Anchors whose
    surroundings are all the same, as in copies, are settled by counting. The surroundings of
    the rest are gathered by anchor and sorted, each distinct one once; an anchor with more than
    ``hot`` of them is split, see :func:`apart`. Other columns are ignored, and an empty table gives
    an empty result.
    """
    texts = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    spans = written(repeated_spans(texts.select("digest", "text"), hot), "spans")
    joined = texts.join(spans, "digest", "left").select("doc_id", "text", "spans")
    schema = joined.select("doc_id", F.lit(0).cast("long").alias("n_bytes"), F.col("spans"), F.lit(b"").alias("kept")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, runs, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, last, merged, rest = text.encode("utf-8", "surrogatepass"), 0, [], []
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    if merged and span["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                    else:
                        merged.append(span)
                for span in merged:
                    rest.append(data[last : span["start"]])
                    last = span["stop"]
                sizes.append(len(data))
                runs.append(merged)
                kept.append(b"".join([*rest, data[last:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, batch.column(2).type), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return joined.mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, with a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
