"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_300_000


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    run_starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(values))
    )


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by each column summed by key."""
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    run_starts = find_run_starts(keys)
    return keys[run_starts], *(
        np.add.reduceat(column[sort_indices], run_starts) for column in columns
    )


def iter_bounded_ranges(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges covering all items, each with a total size of at most `max_size`.

    An item larger than `max_size` gets its own range.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) batches sized to bound a task's memory usage.

    Individual texts are never split, and nulls become empty strings.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    for start, stop in iter_bounded_ranges(to_utf8_buffers(texts)[1], max_bytes):
        yield slice(start, stop), texts[start:stop]
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return (offsets, values) for a numeric list array, treating null lists as empty."""
    return (
        sizes_to_offsets(list_array.value_lengths().fill_null(0).to_numpy()),
        list_array.flatten().to_numpy(),
    )
