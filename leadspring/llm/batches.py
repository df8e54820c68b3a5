"""Helpers for processing a task's Arrow batches in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of at most ``max_bytes``. A longer text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches using the ``block_slices`` of ``column``."""
    for batch in batches:
        for row_slice in block_slices(batch[column]):
            yield batch[row_slice]


def each_value(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects, one at a time."""
    return (value.as_py() for value in values)


def leading_bytes(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))
