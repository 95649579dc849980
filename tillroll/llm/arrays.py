"""Ragged array helpers for Spark tasks: short lists stored as a flat NumPy array with offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_lists(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list of integers, returning 0 for empty lists."""
    return np.diff(lengths_to_bounds(values)[bounds])


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of the positions covered by any window. ``starts`` must be distinct."""
    deltas = np.zeros(length + width, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:length], dtype=np.int32) > 0


def pack_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each list as one binary value to avoid per-element processing in Spark."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_lists(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack_lists`` into values and bounds."""
    lengths = pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(packed.to_numpy()), dtype), lengths_to_bounds(lengths)


def utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each string to a UTF-8 ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split rows into contiguous slices of about ``SLICE_BYTES`` of text to limit memory usage."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    return (slice(*bounds) for bounds in pairwise(run_bounds(slice_ids)))


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )
