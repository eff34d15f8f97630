"""Executor-side helpers for converting between Arrow batches and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 1 << 15


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def column_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return combine_chunks(column).to_numpy(zero_copy_only=False)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, preserving order."""
    return column_to_numpy(combine_chunks(lists).flatten())


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return column_to_numpy(pc.list_value_length(lists).fill_null(0)).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def positions_in_runs(key: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    offsets = run_offsets(key)
    return np.arange(len(key)) - np.repeat(offsets[:-1], np.diff(offsets))


def lookup_indices(
    values: np.ndarray | pa.ChunkedArray, dictionary: pa.ChunkedArray
) -> np.ndarray:
    """Return each value's index in ``dictionary``, which must contain every value exactly once."""
    return column_to_numpy(pc.index_in(values, dictionary))


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and byte offsets of a text column without nulls."""
    texts = combine_chunks(texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary column from a byte buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(
    sizes: np.ndarray, max_size: int, max_items: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        end = min(max(end, start + 1), start + max_items)
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts that are small enough for vectorised processing."""
    yield from iter_chunk_slices(
        column_to_numpy(pc.binary_length(texts).fill_null(0)), max_bytes
    )
    # Python workers are reused across tasks and would otherwise retain freed memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the size of their ``text`` column."""
    return (
        batch[span]
        for batch in batches
        for span in iter_text_slices(batch["text"], max_bytes)
    )


def split_words(texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(combine_chunks(texts))
    )
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    # Splitting a blank text produces one empty string, which must be dropped.
    empty_indices = np.flatnonzero(column_to_numpy(pc.binary_length(words)) == 0)
    if len(empty_indices):
        words = words.filter(pc.not_equal(words, ""))
    return list_column(words, offsets - np.searchsorted(empty_indices, offsets))
