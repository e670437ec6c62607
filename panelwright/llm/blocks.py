"""Arrow helpers that bound the memory usage of a Python task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 * 2**20


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `BLOCK_BYTES` of `text` each."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        for start, end in group_segments_by_size(offsets, BLOCK_BYTES):
            yield batch[start:end]
            # Arrow otherwise retains memory freed while processing a block, even in an idle worker.
            pa.default_memory_pool().release_unused()


def group_segments_by_size(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return segment index ranges, each covering about `target_size` or a single segment."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def to_binary_array(
    data: pa.Buffer | np.ndarray | bytes, offsets: np.ndarray
) -> pa.Array:
    """Return a zero-copy view of a buffer as binary values delimited by the byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert `to_binary_array` for a string or binary array without nulls."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
