"""A quality score for documents: linear support vectors over naive Bayes scaled n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import positional, read_table, text_or_empty, written

#: Indicators: hashed n-grams of 2 and 4 bytes; repeats of a word, by length and by their share.
BITS = 17
REPEATS = 16
FEATURES = (1 << BITS) + REPEATS


def indicators(text: str | None) -> np.ndarray:
    """The numbers of the n-grams a text holds, sorted.

    A word that follows itself is one n-gram whatever the word is. It has an indicator for
    each doubling of the longest row, and one for each eighth of the text that it makes up.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    held = np.zeros(FEATURES, bool)
    two = data[:-1].astype(np.uint32) | data[1:].astype(np.uint32) << 8
    four = two[:-2] | two[2:] << 16
    for gram, factor in ((two, 0x9E3779B1), (four, 0x85EBCA6B)):
        held[(gram * np.uint32(factor)) >> np.uint32(32 - BITS)] = True
    words = (text or "").split()
    same = bytes(map(str.__eq__, words, words[1:]))
    if repeated := same.count(1):
        longest = max(map(len, same.split(b"\0")))
        held[1 << BITS : (1 << BITS) + min(REPEATS // 2, longest.bit_length())] = True
        held[FEATURES - REPEATS // 2 : FEATURES - REPEATS // 2 + 8 * repeated // len(same)] = True
    return np.flatnonzero(held)


@dataclass
class QualityModel:
    """Weights per indicator, with the scale and shift that make a margin a probability."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def margin(self, held: np.ndarray) -> float:
        return float(self.weights[held].sum()) / max(1.0, len(held)) ** 0.5 + self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.margin(indicators(text)) + self.shift, -30, 30))))


def support_vectors(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, cost: float, rounds: int) -> QualityModel:
    """Hinge-loss weights by dual coordinate descent: one multiplier per row, kept within
    [0, cost], with the weight vector updated after each step. A row's indicators are scaled
    by their log-count ratios and by the root of their number."""
    weights, bias, sign = np.zeros(FEATURES), 0.0, np.where(good, 1.0, -1.0)
    values = [ratio[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    alpha, order = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias, alpha[i] = bias + step, new
    return QualityModel(weights * ratio, bias)


def calibrate(model: QualityModel, rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit scale and shift by Newton steps on the logistic loss of rows not used for the weights."""
    x = np.stack([np.array([model.margin(r) for r in rows]), np.ones(len(rows))], 1)
    beta = np.array([1.0, 0.0])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (beta - [1.0, 0.0]))
    return QualityModel(model.weights, model.bias, *beta.tolist())


def train(labelled: DataFrame, sample_rows: int = 12_000, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Learn from rows of (text, good boolean, draw long), which are read twice.

    How many good and bad texts hold each indicator is counted over all rows; its log-count
    ratio scales it. The weights are fitted by one task to at most ``sample_rows`` rows, those
    with the smallest ``draw``, and calibrated on every fifth of them. Without
    rows of both classes the score is the same for every text.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, FEATURES + 1), np.int64)
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"], strict=True):
                held[int(good), indicators(text)] += 1
                held[int(good), FEATURES] += 1
        at = np.flatnonzero(held.sum(0))
        yield pd.DataFrame({"gram": at, "bad": held[0, at], "good": held[1, at]})

    grams = labelled.mapInPandas(count, "gram int, bad long, good long").groupBy("gram").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    ).toPandas()
    held = np.zeros((2, FEATURES + 1))
    held[:, grams["gram"]] = grams[["bad", "good"]].to_numpy().T
    rates = (held[:, :FEATURES] + 1) / (held[:, FEATURES:] + 2)
    ratio = np.log(rates[1] / rates[0])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, good = [], []
        for batch in batches:
            rows += [indicators(t) for t in batch["text"]]
            good += batch["good"].tolist()
        good, kept = np.array(good, bool), np.arange(len(rows)) % 5 > 0
        model = QualityModel(np.zeros(FEATURES), 0.0)
        if len(set(good[kept])) == 2:
            model = support_vectors([r for r, k in zip(rows, kept, strict=True) if k], good[kept], ratio, cost, rounds)
            model = calibrate(model, [r for r, k in zip(rows, kept, strict=True) if not k], good[~kept])
        yield pd.DataFrame(
            {"weights": [model.weights.astype("<f8").tobytes()], "rest": [[model.bias, model.scale, model.shift]]}
        )

    last = labelled.select("draw").orderBy("draw").limit(sample_rows).agg(F.max("draw")).first()[0]
    sample = labelled.filter(F.col("draw") <= last).limit(sample_rows).coalesce(1)
    found = sample.mapInPandas(fit, "weights binary, rest array<double>").first()
    return QualityModel(np.frombuffer(found.weights, "<f8"), *found.rest) if found else QualityModel(np.zeros(FEATURES), 0.0)


def held_out(folds: int = 5) -> F.Column:
    """Whether a document is kept from training: CRC-32 of its id as text divisible by ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == 0


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of the documents that may be learned from. Rows without a label are
    left out; of several labels of one document the lowest counts. The result is written, so
    that all texts are shuffled once."""
    marks = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    learnt = docs.filter(~held_out()).select("doc_id", text_or_empty().alias("text")).join(marks.hint("merge"), "doc_id")
    return written(learnt.select("text", "good", F.xxhash64("doc_id").alias("draw")), "labelled")


def score_texts(docs: DataFrame, model: QualityModel, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of ``docs`` and a ``quality_score`` from 0 to 1, from the whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*columns).withColumn("quality_score", F.lit(0.0)).schema
    sent = columns if text in columns else [*columns, text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch.column(sent.index(text))], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], scores], [*columns, "quality_score"])

    return docs.select(*sent).mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document and whether it reaches ``threshold``."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return score_texts(docs, model, ["doc_id"]).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, all columns unchanged, whatever
    their names. NULL and empty texts are scored like others; an empty table stays empty."""
    model = train(labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    plain = positional(docs)
    scored = score_texts(plain, model, plain.columns, f"c{docs.columns.index('text')}")
    return scored.filter(F.col("quality_score") >= threshold).drop("quality_score").toDF(*docs.columns)
