"""Conversions between Arrow batches and flat NumPy arrays within a task, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Per-row overhead added to the text size, which also caps the row count in a slice of short texts.
BYTES_PER_ROW = 256

Batches = Iterable[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rehash(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash unsigned 64-bit integers, with an independent hash function for each seed."""
    return mix64(values + (seed + 1) * 0x9E3779B97F4A7C15 % 2**64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = offsets(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of `values`. Empty segments sum to 0."""
    totals = np.zeros(len(lengths), values.dtype)
    totals[lengths > 0] = np.add.reduceat(values, offsets(lengths)[:-1][lengths > 0])
    return totals


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list, treating null lists as empty."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap a contiguous array as a zero-copy binary array, split at the byte offsets `bounds`."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def iter_text_spans(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into spans of roughly equal size, each exceeding `max_bytes` by at most one text."""
    bounds = offsets(pc.binary_length(texts).fill_null(0).to_numpy() + BYTES_PER_ROW)
    num_spans = -(-bounds[-1] // max_bytes)
    split_points = np.unique(
        np.searchsorted(bounds, np.linspace(0, bounds[-1], num_spans + 1))
    )
    return (slice(start, end) for start, end in pairwise(split_points.tolist()))


def split_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `iter_text_spans` to its `text` column."""
    for batch in batches:
        for span in iter_text_spans(batch["text"], max_bytes):
            yield batch[span]


def iter_key_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with the same integer `key`. The caller must limit group size."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            split_points = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, end in pairwise([0, *split_points.tolist(), len(keys)]):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        first, *rest = (chunk for _, chunk in group)
        yield pa.concat_batches([first, *rest]) if rest else first
