"""Credentials in texts: keyword automaton, anchored patterns near its hits, checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedline.llm.tables import read_table

#: Kinds in the order in which spans of one start are listed. Each has its keywords, in lower
#: case, the pattern that must match where a keyword begins, and the least length of a group.
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KINDS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"), ASSIGN, 1, 6),
    "access": (("akia",), ACCESS, 0, 20),
    "hex": (("#" * 24,), HEX, 0, 24),
    "checked": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), CHECKED, 0, 0),
}
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Lower-cases A-Z and hides bytes outside ASCII, so that one character is one byte.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b < 128 else 0 for b in range(256))
#: Shows every lowercase hexadecimal digit as #, so that a run of 24 digits is a keyword too.
DIGITS = bytes(35 if b in b"0123456789abcdef" else 0 for b in range(256))


def automaton(kinds: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind in kinds:
        for word in KINDS[kind][0]:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(body: bytes, check: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of the others in base 62."""
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body)


def find_secrets(text: str, words: ahocorasick.Automaton, runs: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then by kind.

    Matches of one kind do not overlap: the leftmost one counts, and the search goes on
    behind it even when it is too short to be reported.
    """
    data = text.encode("utf-8", "surrogatepass")
    behind = dict.fromkeys(KINDS, 0)
    spans = []
    for searched, image in ((words, LOWER), (runs, DIGITS)):
        hits = sorted((end + 1 - size, kind) for end, (kind, size) in searched.iter(data.translate(image).decode("ascii")))
        for start, kind in hits:
            _, pattern, group, least = KINDS[kind]
            if start < behind[kind] or not (m := pattern.match(data, start)):
                continue
            behind[kind] = m.end()
            if len(m[group]) >= least and (kind != "checked" or checksum_holds(m[1], m[2])):
                spans.append((start, m.end(), kind))
    if len(data) > len(text):
        points, last, at = {}, 0, 0
        for edge in sorted({e for s in spans for e in s[:2]}):
            at += len(data[last:edge].decode("utf-8", "surrogatepass"))
            points[edge], last = at, edge
        spans = [(points[a], points[b], kind) for a, b, kind in spans]
    order = list(KINDS)
    return sorted(spans, key=lambda s: (s[0], order.index(s[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every text: ``doc_id, spans``, an array of (kind, start, end).

    Offsets count code points and the end is exclusive. Whole texts are searched, one task
    per input split and no shuffle. A NULL or empty text has none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = automaton(("assign", "access", "checked")), automaton(("hex",))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t.as_py() or "", words, runs)]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long>>"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of password assignments, access keys and hexadecimal keys per document, with a
    digest of their spans and the list of all spans, checksummed tokens included."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in ("assign", "access", "hex")]
    return found.selectExpr(
        "doc_id",
        *counts,
        f"sha2({listed.format("filter(spans, s -> s.kind <> 'checked')")}, 256) AS base_sha256",
        f"{listed.format('spans')} AS spans",
    )
