"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value per slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totaling under ``limit`` excluding its last item."""
    chunk_ids = counts_to_offsets(sizes)[:-1] // limit
    return pairwise([*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(sizes)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def enumerate_lists(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    list_ids = np.repeat(np.arange(len(counts)), counts)
    return list_ids, np.arange(len(list_ids)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def unpack_binary(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary or string column into values and offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting the items (or rows) of ``values`` at ``offsets``."""
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = (offsets * item_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
