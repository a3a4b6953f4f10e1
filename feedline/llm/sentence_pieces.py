"""Texts to and from the ids of a SentencePiece model."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedline.llm.chunk_table import blocks, contents, converted, joined, packed
from feedline.llm.tables import read_table

MARK = "▁"


class PieceModel:
    """A model whose pieces hold white-space markers at their start only.

    No piece can then reach from a word into the next marker, so a text's ids are the ids of
    its marked words one after another. Each distinct word of a block of texts is segmented
    once. Models with other pieces, or that change texts before segmenting, are refused.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        changed = self.model.normalize("  ﬁ  ") != MARK * 3 + "ﬁ" + MARK * 2
        if changed or any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError(f"{path}: words cannot be segmented on their own")
        self.marked = np.array([p.startswith(MARK) for p in pieces])
        self.control = np.array([self.model.is_control(i) for i in range(len(pieces))])

    def piece_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size())]
        return [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace(MARK, " ").encode() for i, p in pieces]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, without begin and end, as little-endian unsigned 32-bit integers."""
        plain = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), MARK, " ")
        data, rows = contents(pc.if_else(pc.equal(plain, ""), plain, joined(" ", plain)))
        space = data == ord(" ")
        first = space & ~np.concatenate([[False], space[:-1]])
        first[rows[:-1][np.diff(rows) > 0]] = True
        return converted(data, rows, np.flatnonzero(first), self.word_ids)

    def word_ids(self, words: pa.Array) -> pa.Array:
        """The model puts a marker before every text, so the word's own first one is left out."""
        alone = self.model.piece_to_id(MARK)
        texts = [w[1:] for w in words.cast(pa.large_string()).to_pylist()]
        return packed([ids or [alone] for ids in self.model.encode(texts, num_threads=1)], "<u4")

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each sequence of ids."""
        data, rows = contents(ids.cast(pa.large_binary()).fill_null(b""))
        number, rows = data.view("<u4"), rows // 4
        first = self.marked[number]
        first[rows[:-1][np.diff(rows) > 0]] = True
        texts = converted(data, 4 * rows, 4 * np.flatnonzero(first), self.word_texts).cast(pa.large_string())
        shown = np.append(np.flatnonzero(~self.control[number]), len(number))
        start = shown[np.searchsorted(shown, rows[:-1])]
        led = (start < rows[1:]) & np.append(self.marked[number], False)[start]
        return pc.if_else(pa.array(led), pc.utf8_slice_codeunits(texts, 1), texts)

    def word_texts(self, words: pa.Array) -> pa.Array:
        """The model leaves out the marker at the start of a text; inside one it is a space."""
        ids = [np.frombuffer(w, "<u4") for w in words.to_pylist()]
        texts = self.model.decode([i.tolist() for i in ids], num_threads=1)
        return pa.array([(" " if self.marked[i[0]] else "") + t for i, t in zip(ids, texts, strict=True)], pa.large_string()).cast(pa.large_binary())


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text`` in a binary column ``ids``, begin and end included.

    Ids are little-endian unsigned 32-bit integers. NULL and empty texts have begin and end
    only; texts may be of any length. Other columns pass unchanged, an earlier column of the
    name ``ids`` is replaced, and an empty table stays empty. No row leaves its task.
    """
    return _mapped(docs, text, ids, "binary", _encode_with, model)


def decoded(docs: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids in the binary column ``ids``; NULL gives an empty text."""
    return _mapped(docs, ids, text, "string", _decode_with, model)


def _encode_with(model: str, texts: pa.Array) -> pa.Array:
    pieces = piece_model(model)
    begin, end = (np.array([i], "<u4").tobytes() for i in (pieces.model.bos_id(), pieces.model.eos_id()))
    return joined(begin, pieces.encode(texts), end).cast(pa.binary())


def _decode_with(model: str, ids: pa.Array) -> pa.Array:
    return piece_model(model).decode(ids).cast(pa.string())


def _mapped(docs: DataFrame, source: str, target: str, kind: str, convert, model: str) -> DataFrame:
    """``docs`` with ``convert(model, source)`` as its last column ``target``."""
    kept = docs.select(*(docs[f"`{c}`"] for c in docs.columns if c != target or c == source), docs[f"`{source}`"].alias("__source"))
    names = [c for c in docs.columns if c != target or c == source]

    def convert_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, len(names)):
                yield pa.RecordBatch.from_arrays([*block.columns[:-1], convert(model, block.column(len(names)))], [*names, target])

    return kept.mapInArrow(convert_blocks, kept.drop("__source").withColumn(target, F.lit(None).cast(kind)).schema)


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every document's ids, counted and hashed, and the hash of the text they decode to."""
    model = model or default_model()
    docs = encoded(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text")
    return decoded(docs, model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
