"""Ragged arrays within a task, stored as flat values plus ``offsets`` (each list's start, then the last list's end)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays use roughly 30x as much memory.
CHUNK_BYTES = 3 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value within its list."""
    return concat_ranges(0, np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_after_repeat(repeats: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets after repeating each value ``repeats`` times. A boolean mask acts as a filter."""
    return lengths_to_offsets(repeats)[offsets]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the offsets of an Arrow list column, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list column."""
    return pc.list_flatten(lists).to_numpy(), list_offsets(lists)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to ``width`` (by default, the length of the longest list)."""
    values, offsets = from_lists(lists)
    lengths = np.diff(offsets)
    has_value = (
        np.arange(lengths.max(initial=0) if width is None else width) < lengths[:, None]
    )
    matrix = np.zeros(has_value.shape, dtype)
    matrix[has_value] = values
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_chunks(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of consecutive lists totaling about ``size`` values each, without splitting a list.

    Arrow's allocator retains freed memory, which adds to what NumPy and DuckDB allocate later, so unused memory is
    released after each chunk.
    """
    starts = np.unique(offsets[:-1] // size, return_index=True)[1].tolist()
    for start, stop in pairwise([*starts, len(offsets) - 1]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Return the byte offsets of a text column, treating nulls as empty strings."""
    return lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())


def iter_text_chunks(
    batches: Iterable[pa.Array], size: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split Spark batches of any size into chunks of about ``size`` bytes of whole texts. Nulls become empty strings."""
    for texts in batches:
        for chunk_slice in iter_chunks(text_offsets(texts), size):
            yield texts[chunk_slice].fill_null("")
