"""Vectorised NumPy helpers for tasks that process batches of texts.

A batch of texts is one flat array and ``offsets``: text ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


class WordBoundaries(NamedTuple):
    """Start and end byte positions of each word, and each text's offsets into those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive items with the given lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def outside_ranges_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions outside the given sorted, disjoint ranges."""
    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=length
    )
    return np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, start and end of each maximal run of true values within an item."""
    same_run = np.zeros(len(mask) + 1, bool)
    same_run[1:-1] = mask[:-1] & mask[1:]
    same_run[offsets] = False
    starts = np.flatnonzero(mask & ~same_run[:-1])
    ends = np.flatnonzero(mask & ~same_run[1:]) + 1
    return parent_indices(np.searchsorted(starts, offsets)), starts, ends


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows hold the raw bytes of consecutive slices of an array."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``size`` bytes of ``content`` plus one row."""
    for batch in filter(len, batches):
        _, offsets = flatten_binary_column(batch["content"])
        chunk_starts = np.flatnonzero(run_start_mask(offsets[:-1] // size))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & ((data < 9) | (data > 13))


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordBoundaries:
    """Find word boundaries by splitting texts on ASCII whitespace."""
    _, starts, ends = find_true_runs(non_whitespace_mask(data), offsets)
    return WordBoundaries(starts, ends, np.searchsorted(starts, offsets))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the big-endian uint64 starting at byte ``i``."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_words(data: np.ndarray, words: WordBoundaries) -> np.ndarray:
    """Compute a 64-bit hash of each word, regardless of its length."""
    view = sliding_uint64_view(data)
    lengths = words.ends - words.starts

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix(
            (view[starts] >> (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _GOLDEN_RATIO_64
        )

    hashes = hash_chunks(words.starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(words.starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``size`` values in O(log size) passes."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    hashes = values.astype(np.uint64, copy=False)
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        hashes = (
            hashes[:-step] * pow(_GOLDEN_RATIO_64, window_size, 1 << 64) + hashes[step:]
        )
        window_size += step
    return mix(hashes)


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
