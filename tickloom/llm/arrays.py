"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds a task's temporary arrays.
SLICE_BYTES = 4 << 20


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """(start, stop) of consecutive runs whose sizes add up to at most `limit`. A larger item is a run of its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield start, stop
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def release_memory() -> None:
    """Give freed memory back to the system. Workers are reused, and would keep the most that any task ever took."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most `limit` bytes in `column`, or a single row."""
    for batch in batches:
        for start, stop in chunk_by_size(byte_lengths(batch[column]), limit):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
    release_memory()


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Like `sliced`, but also joining small batches up to the limit."""
    parts, size = [], 0

    def joined() -> pa.RecordBatch:
        whole = pa.concat_batches(parts)
        parts.clear()
        return whole

    for batch in split_batches(batches, column, limit):
        own = byte_lengths(batch[column]).sum()
        if parts and size + own > limit:
            yield joined()
            size = 0
        parts.append(batch)
        size += own
    if parts:
        yield joined()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive items, the index of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + size)` for all pairs."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of strings or binaries without nulls, and the offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The elements of `data` between consecutive offsets, as binaries."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_column_array(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks()


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map of uint64 whose output looks random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts(NamedTuple):
    """The words of several texts in order, as `codes` into `vocabulary`, and each text's number of them."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Runs of anything but ASCII white space, with A to Z in lower case."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = parts.flatten()
    is_word = byte_lengths(flat) > 0
    coded = flat.filter(is_word).dictionary_encode()
    counts = np.diff(sizes_to_offsets(is_word)[parts.offsets.to_numpy()])
    return TokenizedTexts(coded.indices.to_numpy(), coded.dictionary, counts)
