"""Converting many strings by way of a table of their distinct chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def blocks(batch: pa.RecordBatch, column: int, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose strings in ``column`` take about ``size`` bytes together; a
    longer string has a slice of its own."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes, dtype=np.int64) // size
    edges = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1, [len(batch)]])
    for a, b in zip(edges, edges[1:], strict=False):
        yield batch.slice(a, b - a)


def joined(*parts: pa.Array | str | bytes) -> pa.Array:
    """The parts of each row, arrays or constants, as one string."""
    kind = next(p.type for p in parts if isinstance(p, pa.Array))
    return pc.binary_join_element_wise(*(p if isinstance(p, pa.Array) else pa.scalar(p, kind) for p in parts), pa.scalar("", pa.large_string()).cast(kind))


def packed(parts: list, dtype: str) -> pa.Array:
    """Lists of numbers as one binary value each."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]) * np.dtype(dtype).itemsize
    data = np.fromiter((n for p in parts for n in p), dtype)
    return pa.Array.from_buffers(pa.large_binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def contents(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large binary or string array, joined, and where each value starts and the last ends."""
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def converted(data: np.ndarray, rows: np.ndarray, starts: np.ndarray, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``data`` cut into chunks at ``starts``; each distinct chunk is converted once and the
    results are joined back by position, one value for every stretch between ``rows``.

    ``convert`` takes and returns a large binary array. ``rows`` must be among the starts,
    but for empty stretches and the end.
    """
    edges = np.append(starts, len(data)).astype(np.int64)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])
    table = chunks.dictionary_encode()
    parts, offsets = contents(convert(table.dictionary).take(table.indices))
    bounds = np.ascontiguousarray(offsets[np.searchsorted(edges, rows)])
    return pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(parts))])
