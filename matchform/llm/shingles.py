"""Task-local operations on word shingle sets: MinHash sketches and exact Jaccard similarity."""

import numpy as np
import pyarrow as pa

from matchform.llm.arrays import (
    find_words,
    flatten_binary_column,
    hash_ngrams,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hash_words,
)

SKETCH_SIZE = 128
_MAX_MATRIX_CELLS = 1 << 22


def hash_shingles(contents: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. A text under ``size`` words is one shingle."""
    data, offsets = flatten_binary_column(contents)
    words = find_words(data, offsets)
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(
        data, words
    )
    shingle_counts = np.diff(padded_offsets) - size + 1
    return hash_ngrams(padded_hashes, size)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def minhash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash sketch using ``SKETCH_SIZE`` fixed pseudorandom permutations."""
    tokens = (hashes >> 32).astype(np.uint32)
    multipliers = (
        mix(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    return np.stack(
        [
            np.minimum.reduceat(tokens * multiplier, offsets[:-1])
            for multiplier in multipliers
        ],
        axis=1,
    )


def build_incidence_pairs(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct shingles and the sorted, unique (shingle, set) index pairs as two arrays."""
    shingles, shingle_ids = np.unique(hashes, return_inverse=True)
    pairs = np.sort(shingle_ids << 32 | parent_indices(offsets))
    pairs = pairs[run_start_mask(pairs)]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def pairwise_jaccard(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity between each ``left`` set and each ``right`` set.

    Intersection sizes are a product of incidence matrices. Shingles that occur in the same sets are
    merged into one weighted column, which keeps the matrices narrow for similar texts.
    """
    n_sets = len(offsets) - 1
    _, shingle_ids, set_ids = build_incidence_pairs(hashes, offsets)
    run_starts = np.flatnonzero(run_start_mask(shingle_ids))
    signatures = np.add.reduceat(mix(set_ids.astype(np.uint64) + 1), run_starts)
    _, columns, weights = np.unique(signatures, return_index=True, return_counts=True)
    doc_freqs = np.diff(run_starts, append=len(shingle_ids))

    intersections = np.zeros((len(left), len(right)))
    chunk_size = max(_MAX_MATRIX_CELLS // n_sets, 1)
    for start in range(0, len(columns), chunk_size):
        chunk = columns[start : start + chunk_size]
        incidence = np.zeros((n_sets, len(chunk)))
        cells = set_ids[
            concat_ranges(run_starts[chunk], doc_freqs[chunk])
        ], parent_indices(lengths_to_offsets(doc_freqs[chunk]))
        incidence[cells] = 1
        intersections += (
            incidence[left] * weights[start : start + chunk_size]
        ) @ incidence[right].T
    set_sizes = np.bincount(set_ids, minlength=n_sets)
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
