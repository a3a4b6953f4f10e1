"""Groups of documents that share most of their word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.chunk_table import blocks
from feedline.llm.components import components
from feedline.llm.rolling import PrefixHashes, mixed
from feedline.llm.tables import ROW, file_rows, read_table, without_dropped, written

WORDS = 5
BANDS, BAND_ROWS = 36, 5
SIGNATURE = BANDS * BAND_ROWS
COMPARED = 3
CELLS = 1 << 18
TEXT_BYTES = 1 << 20
PARITY = [f"parity{i}" for i in range(8)]
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the text that each belongs to.

    Words lie between ASCII white space. A text of fewer words is one run; one without any has
    none.
    """
    data = np.frombuffer("\n".join([*(t or "" for t in texts), ""]).encode("utf-8", "surrogatepass"), np.uint8)
    sizes = [len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts]
    edge = np.diff(np.concatenate([[True], SPACE[data], [True]]).astype(np.int8))
    start, stop = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    word = mixed(PrefixHashes(data).of(start, stop))
    doc = np.searchsorted(np.cumsum(sizes), start, side="right")
    first = np.searchsorted(doc, doc)
    last = np.searchsorted(doc, doc, side="right")
    runs, place = np.zeros(len(word), np.uint64), np.arange(len(word))
    for i in range(WORDS):
        at = place + i
        runs = mixed(runs + np.where(at < last, word[np.minimum(at, max(0, len(word) - 1))], np.uint64(0)) + np.uint64(i + 1))
    whole = (place + WORDS <= last) | (place == first)
    return runs[whole], doc[whole]


def weighted(runs: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, run) with how often the run occurs in the text."""
    order = np.argsort(doc.astype(np.uint64) << np.uint64(48) | runs >> np.uint64(16))
    runs, doc = runs[order], doc[order]
    new = np.flatnonzero(np.concatenate([[True], (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])])) if len(runs) else np.zeros(0, np.int64)
    return runs[new], doc[new], np.diff(np.concatenate([new, [len(runs)]]))


def signatures(runs: np.ndarray, doc: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """One BagMinHash signature per text: two texts agree in a component with the probability
    of their weighted Jaccard similarity.

    The weights of a run are cut into blocks 0-1, 1-2, 2-4, 4-8 and so on. Every (run, block)
    has its own Poisson process, as dense as the block is long; each point has a time, a
    component and a weight within the block, and counts if the run's weight exceeds it. The
    earliest point of a component signs it. Only points up to a time by which all components
    are likely to have one are drawn; texts that still lack one are drawn again for longer.
    """
    signed = np.zeros((texts, SIGNATURE), np.uint64)
    total = np.bincount(doc, weight, texts)
    levels = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    run = np.repeat(np.arange(len(runs)), levels)
    block = np.arange(len(run)) - np.repeat(np.cumsum(levels) - levels, levels)
    low, length = np.where(block > 0, 1 << np.maximum(block - 1, 0), 0), 1 << np.maximum(block - 1, 0)
    seed, owner, most = mixed(runs[run] + block.astype(np.uint64)), doc[run], (weight[run] - low) / length
    todo, limit = total > 0, (np.log(SIGNATURE) + 4) / np.maximum(total, 1)
    while todo.any():
        best = np.full(texts * SIGNATURE, np.inf)
        live = np.flatnonzero(todo[owner])
        time, drawn, count = np.zeros(len(live)), 0, 2
        while len(live):
            draw = mixed(seed[live, None] + np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            gap = -np.log(((draw >> np.uint64(32)) + 0.5) / 2.0**32) / (SIGNATURE * length[live, None])
            times = time[:, None] + np.cumsum(gap, 1)
            part = ((draw & np.uint64(0xFFFF)) * np.uint64(SIGNATURE) >> np.uint64(16)).astype(np.int64)
            counts = (times <= limit[owner[live], None]) & ((draw >> np.uint64(16) & np.uint64(0xFFFF)) / 65536 < most[live, None])
            slot = (owner[live, None] * SIGNATURE + part)[counts]
            when, name = times[counts], draw[counts]
            np.minimum.at(best, slot, when)
            won = when == best[slot]
            signed.reshape(-1)[slot[won]] = name[won]
            more = times[:, -1] <= limit[owner[live]]
            live, time, drawn, count = live[more], times[more, -1], drawn + count, min(2 * count, 256)
        todo &= np.isinf(best.reshape(texts, SIGNATURE)).any(1)
        limit = limit * 2
    return signed


def signed_texts(docs: DataFrame) -> DataFrame:
    """``__row, doc_id, digest, bands, runs`` for each row: the text's hash, one hash for every
    band of its signature (none without words), and its number of word runs."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in blocks(batch, 3, TEXT_BYTES):
                runs, doc, weight = weighted(*shingles(some.column(3).to_pylist()))
                rows = signatures(runs, doc, weight, len(some)).reshape(len(some), BANDS, BAND_ROWS)
                band = np.zeros((len(some), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for i in range(BAND_ROWS):
                    band = mixed(band + rows[:, :, i])
                held = np.bincount(doc, weight, len(some)).astype(np.int64)
                bands = [b if n else [] for b, n in zip(band.view(np.int64).tolist(), held, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:3], pa.array(bands, pa.list_(pa.int64())), pa.array(held)], [ROW, "doc_id", "digest", "bands", "runs"]
                )

    chosen = docs.select(ROW, "doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"), "text")
    return chosen.mapInArrow(sign, chosen.drop("text").withColumns({"bands": F.lit(None).cast("array<long>"), "runs": F.lit(0).cast("long")}).schema)


def similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` (a, b) whose word runs, repeats counted, overlap by ``similarity`` or more."""
    one, other = (sets.select(F.col("node").alias(c), F.col("runs").alias(f"runs_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    full = pairs.join(one, "a").join(other, "b").select("a", "b", shared.alias("shared"), (F.size("runs_a") + F.size("runs_b")).alias("both"))
    return full.filter(F.col("shared") >= F.lit(similarity) * (F.col("both") - F.col("shared"))).select("a", "b")


def hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word runs of each text (node, text) as hashes.

    Hashing takes many times the memory of the text, so ``TEXT_BYTES`` of text are hashed at a time.
    """
    for batch in batches:
        for some in blocks(batch, 1, TEXT_BYTES):
            runs, doc, weight = weighted(*shingles(some.column(1).to_pylist()))
            repeat = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            each, owner = mixed(np.repeat(runs, weight) + repeat.astype(np.uint64)), np.repeat(doc, weight)
            edges = np.searchsorted(owner, np.arange(len(some) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([some.column(0), pa.ListArray.from_arrays(edges, each.view(np.int64))], ["node", "runs"])


def run_sets(docs: DataFrame) -> DataFrame:
    """``node, runs``: each text's word runs as hashes, the repeats of a run as hashes of their own."""
    return docs.select(ROW, "text").mapInArrow(hashed_runs, "node long, runs array<long>")


def run_counts(sets: DataFrame) -> np.ndarray:
    """How often the word runs of ``sets`` (runs) occur, summed in ``CELLS`` cells by their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            runs = batch.column(0).flatten().to_numpy().view(np.uint64)
            cells += np.bincount((runs % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "n"])

    found = sets.select("runs").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(CELLS, np.int64)
    cells[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return cells


def rare_runs(texts: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """The rarest word runs of ``texts`` (node, component, runs), enough for similar ones to share one.

    Two sets that overlap by ``similarity`` share one of their rarest members: with all members
    in one common order, the first that both have leaves enough others behind it in either set.
    Each text therefore offers only its first runs, rare ones before frequent ones, so copies of
    a passage that differ too much do not meet. The order rests on ``CELLS`` counts, however many
    texts there are; it affects the number of pairs and never loses one.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                runs = batch.column(2)[i].values.to_numpy().view(np.uint64)
                order = np.lexsort((runs, counts[runs % np.uint64(CELLS)]))[: int(len(runs) * (1 - similarity) + 1e-6) + 1]
                odd = np.bincount((runs % np.uint64(64 * len(PARITY))).astype(np.int64), minlength=64 * len(PARITY)) & 1
                values = (batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), len(runs), *np.packbits(odd.astype(np.uint8)).view(np.int64))
                same = [pa.array(np.full(len(order), v, np.int64)) for v in values]
                rest = pa.array(len(runs) - np.arange(len(order)))
                yield pa.RecordBatch.from_arrays([pa.array(runs[order].view(np.int64)), *same, rest], names)

    names = ["run", "node", "component", "size", *PARITY, "rest"]
    return written(texts.select("node", "component", "runs").mapInArrow(first, ", ".join(f"{n} long" for n in names)), "offered")


def run_hubs(offered: DataFrame) -> DataFrame:
    """One of the texts of each run that texts of several components offer, another one for each run."""
    hub = F.min_by(F.struct(*offered.columns[1:]), F.xxhash64("run", "node")).alias("hub")
    runs = offered.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high"), hub)
    return runs.filter("low < high").select("run", "hub.*")


def meeting(offered: DataFrame, others: DataFrame, similarity: float) -> DataFrame:
    """``a, b, different`` for texts of two components that offer the same run and may be similar.

    They are compared by the parities of their runs in 512 cells: every run that only one of them
    has changes one parity, so sets with more different parities than similar sets may have
    different runs are not similar.
    """
    other = others.select("run", *(F.col(c).alias(f"other_{c}") for c in offered.columns[1:]))
    overlap = (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6
    different = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in PARITY), F.lit(0))
    most = (F.col("size") + F.col("other_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    met = offered.join(other, "run").filter(
        (F.col("component") != F.col("other_component")) & (F.least("rest", "other_rest") >= overlap) & (different <= most)
    )
    return met.select(F.col("node").alias("a"), F.col("other_node").alias("b"), different.alias("different"))


def nearest_pairs(offered: DataFrame, similarity: float) -> DataFrame:
    """Each text with the one, among the hubs of its runs, whose parities differ least."""
    near = meeting(offered, run_hubs(offered), similarity)
    return near.groupBy("a").agg(F.min(F.struct("different", "b")).alias("x")).select("a", "x.b")


def all_pairs(offered: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of two components that share an offered run and may be similar."""
    apart = written(offered.join(run_hubs(offered).select("run"), "run"), "met")
    return meeting(apart, apart, similarity).filter("a < b").select("a", "b").distinct()


def rare_run_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``texts`` (node, component, runs) of two components that may be similar."""
    return all_pairs(rare_runs(texts, run_counts(texts), similarity), similarity)


def joined_components(names: DataFrame, links: DataFrame) -> DataFrame:
    """``names`` (node, component) after ``links`` (a, b) between nodes have joined components.
    Earlier links are not needed again: each component counts as one node."""
    one, other = (names.toDF(end, f"{end}_component") for end in "ab")
    between = links.join(one, "a").join(other, "b").select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    lowest = components(between).toDF("component", "lowest")
    return written(names.join(lowest, "component", "left").select("node", F.coalesce("lowest", "component").alias("component")), "names")


def near_groups(rows: DataFrame, similarity: float = 0.8, rounds: int = 2) -> DataFrame:
    """``__row, doc_id, class_id, class_size, kept`` for each row of ``rows`` (__row, doc_id, text).

    A class is a connected component of texts linked by a similarity of ``similarity`` or more;
    its smallest doc_id (NULL last, then the first row) names it and stays. Equal texts count as
    one until the end. Texts that share a signature band are candidates. In each of the first
    ``rounds`` rounds every band offers one text, and each text is compared with those few of another
    component that its bands offer most often. This joins large groups without comparing all
    their pairs. After that, texts that still share a band with another component are linked to the
    nearest text that shares one of their rarest runs. What is still apart then is compared wherever
    it shares such a run, which every similar pair does, so no link is left out. Texts without words are alike only if equal. An empty table gives an empty result.
    """
    signed = written(signed_texts(rows), "signed")
    nodes = signed.groupBy("digest").agg(F.min(ROW).alias("node"), F.first("bands").alias("bands"), F.first("runs").alias("size"))
    bands = written(nodes.select("node", "size", F.explode("bands").alias("band")), "bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = written(bands.join(shared, "band"), "members")
    names = written(members.select("node", F.col("node").alias("component")).distinct(), "names")
    sets = written(run_sets(rows.join(names.select(F.col("node").alias(ROW)), ROW)), "runs")
    for turn in range(rounds + 1):
        named = members.join(names, "node")
        apart = named.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("node", "component", "size"), F.xxhash64("node", F.lit(turn))).alias("other"),
        ).filter("low < high")
        named = written(named.join(apart, "band"), "apart")
        if named.isEmpty():
            break
        near = F.least("size", "other.size") >= similarity * F.greatest("size", "other.size")
        if turn < rounds:
            met = named.filter(near & (F.col("component") != F.col("other.component"))).groupBy("node", "other.node").count()
            best = met.toDF("a", "b", "n").groupBy("a").agg(F.sort_array(F.collect_list(F.struct("n", "b")), False).alias("best"))
            pairs = best.select("a", F.explode(F.slice("best", 1, COMPARED)).alias("x")).select("a", "x.b")
        else:
            texts = named.select("node", "component").distinct().join(sets, "node")
            offered = rare_runs(texts, run_counts(sets), similarity)
            nearest = written(similar(nearest_pairs(offered, similarity), sets, similarity), "similar")
            names = joined_components(names, nearest)
            pairs = all_pairs(offered.drop("component").join(names, "node").select(offered.columns), similarity)
        names = joined_components(names, written(similar(pairs, sets, similarity), "similar"))
    named = signed.select(ROW, "doc_id", "digest").join(nodes.select("digest", "node"), "digest").join(names, "node", "left")
    named = written(named.select(ROW, "doc_id", F.coalesce("component", "node").alias("component")), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first")
    classes = named.groupBy("component").agg(first, F.count("*").alias("class_size"))
    return named.join(classes, "component").select(
        ROW, named["doc_id"], F.col("first.doc_id").alias("class_id"), "class_size", (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept")
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies, and whether it is the one that stays."""
    return near_groups(file_rows(read_table(spark, tables_dir, "documents"), "doc_id", "text")).drop(ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one row of each class of near copies, all columns unchanged, whatever their
    names. An empty table stays empty."""
    return without_dropped(docs, "near", near_groups)
