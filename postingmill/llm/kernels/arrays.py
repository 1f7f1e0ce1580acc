"""Conversions between Arrow string or list arrays and NumPy buffer views."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets; the inverse of ``as_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix, one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each at most ``slice_bytes`` bytes excluding its first text."""
    end_offsets = as_bytes(texts)[1][1:]
    boundaries = (np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries, len(texts)])
        if stop
    )


def cut(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split texts before each byte flagged by ``boundary_fn``. Empty texts yield empty lists."""
    data, offsets = as_bytes(texts)
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_lists(
        from_bytes(data, boundaries, pa.string()), np.searchsorted(boundaries, offsets)
    )
