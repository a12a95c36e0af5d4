"""FM-index over the symbol sequences of one shard, with vectorized multi-pattern search.

The index stores only the Burrows-Wheeler transform, as an entropy-coded wavelet tree (Ferragina
and Manzini, 2005), and the owner id of each row. The text and suffix array are discarded.
"""

import numpy as np

from matchform.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

_SEPARATOR = 0
# Searches run in lockstep, so long patterns are split into parallel lanes to avoid stragglers.
_LANE_WINDOWS = 8


class WaveletTree:
    """A compressed wavelet tree stored level by level, as in Claude, Navarro and Ordóñez (2015).

    Frequent symbols have short codes, so storage is within one bit per symbol of the entropy.
    Each level is a bit vector packed into 32-bit words, with a cumulative popcount per word.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._codes, self._depths = _build_prefix_code(np.maximum(counts, 1))
        self._levels, codes = [], self._codes[symbols]
        for bit in range(int(self._depths.max())):
            codes = codes[: counts[self._depths > bit].sum()]
            is_set = (codes >> bit & 1).astype(bool)
            padded = np.append(is_set, np.zeros(32 - len(is_set) % 32, bool))
            words = np.packbits(padded, bitorder="little").view("<u4")
            word_ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            self._levels.append((words, word_ranks, len(is_set) - int(word_ranks[-1])))
            codes = np.concatenate((codes.compress(~is_set), codes.compress(is_set)))
        leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros(len(counts), np.uint32)
        )
        self._shifts = lengths_to_offsets(counts)[:-1].astype(np.uint32) - leaf_starts

    @property
    def bits(self) -> int:
        """Size of the encoded sequence in bits, excluding the lookup tables."""
        return sum(8 * words.nbytes for words, _, _ in self._levels)

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: count all smaller symbols plus equal ones before the position."""
        return self._descend(symbols, positions) + self._shifts.take(symbols)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to their symbols' leaves, deepest first so active queries form a prefix."""
        heights = len(self._levels) - self._depths.take(symbols)
        order = np.argsort(heights, kind="stable")
        active_counts = np.cumsum(np.bincount(heights, minlength=len(self._levels)))[
            ::-1
        ]
        codes = self._codes.take(symbols.take(order))
        positions = positions.take(order, axis=-1).astype(np.uint32, copy=False)
        for bit, (words, word_ranks, n_zeros) in enumerate(self._levels):
            active = positions[..., : active_counts[bit]]
            word_idx = (active >> 5).astype(np.intp)
            rank1 = word_ranks.take(word_idx) + np.bitwise_count(
                words.take(word_idx) << 32 - (active & 31)
            )
            active -= rank1
            active += (codes[: active_counts[bit]] >> bit & 1) * (
                n_zeros + rank1 - active
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=-1)


def _build_prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's prefix code (least significant bit first) and Shannon code length.

    Codes that end at a level take its last nodes, so the next level can drop them by truncation.
    """
    depths = np.maximum(np.frexp((counts.sum() - 1) // counts)[1], 1).astype(np.uint8)
    codes = np.zeros(len(counts), np.uint32)
    nodes = np.zeros(1, np.uint32)
    for bit in range(int(depths.max())):
        leaf_symbols = np.flatnonzero(depths == bit + 1)
        nodes = np.concatenate((nodes, nodes | 1 << bit))
        nodes, codes[leaf_symbols] = np.split(nodes, [len(nodes) - len(leaf_symbols)])
    return codes, depths


class FMIndex:
    """Index of positive-symbol sequences, each with an owner id. Matches never span sequences."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols, offsets[1:], _SEPARATOR)
        suffix_array = build_suffix_array(text)
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        # Range-minimum tree: level ``k`` holds the minimum owner id per block of ``2 ** k`` rows.
        owners = owners.astype(np.min_scalar_type(owners.max()))
        self._smallest = [np.repeat(owners, np.diff(offsets) + 1)[suffix_array]]
        while len(level := self._smallest[-1]) > 1:
            self._smallest.append(np.minimum(level[:-1:2], level[1::2]))

    def long_matches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find matches of at least ``min_length`` symbols in sequences with a smaller owner id.

        The matching statistic at a position is the length of the longest such match that ends
        there; backward search computes it one symbol at a time. Each pattern is scanned right to
        left, skipping positions whose window is already covered by an interval. Returns the start
        and end offsets of the pattern intervals, which together cover every matching window.
        """
        lane_counts = (
            np.maximum(np.diff(offsets) - min_length + _LANE_WINDOWS, 0)
            // _LANE_WINDOWS
        )
        pattern_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)
        lane_start = offsets[pattern_ids] + _LANE_WINDOWS * concat_ranges(
            0, lane_counts
        )
        owner = owners[pattern_ids]
        end = np.minimum(
            lane_start + _LANE_WINDOWS + min_length - 1, offsets[pattern_ids + 1]
        )
        full_range = np.array([[0], [self._rows]])
        start = end
        row_ranges = np.repeat(full_range, len(pattern_ids), axis=1)
        intervals = [np.zeros((2, 0), np.int64)]
        while len(end):
            row_ranges = self._transform.sorted_position(symbols[start - 1], row_ranges)
            can_extend = self._has_smaller_owner(row_ranges[0], row_ranges[1], owner)
            start = start - can_extend
            is_maximal = ~can_extend | (start == lane_start)
            matched = np.flatnonzero(is_maximal & (end - start >= min_length))
            intervals.append(np.stack((start[matched], end[matched])))

            restart = np.flatnonzero(is_maximal)
            end[restart] = np.minimum(end[restart] - 1, start[restart] - 1 + min_length)
            start[restart], row_ranges[:, restart] = end[restart], full_range
            active = np.flatnonzero(end - lane_start >= min_length)
            lane_start = lane_start[active]
            start = start[active]
            end = end[active]
            owner = owner[active]
            row_ranges = row_ranges.take(active, axis=1)
        starts, ends = np.concatenate(intervals, axis=1)
        return starts, ends

    def _has_smaller_owner(
        self, low: np.ndarray, high: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        has_smaller = np.zeros(len(low), bool)
        query_ids = np.arange(len(low))
        for level in self._smallest:
            pending = np.flatnonzero((low < high) & ~has_smaller[query_ids])
            if not len(pending):
                break
            query_ids = query_ids[pending]
            low = low[pending]
            high = high[pending]
            has_smaller[query_ids] = (
                np.minimum(level[low], level[high - 1]) < owners[query_ids]
            )
            low, high = (low + 1) >> 1, high >> 1
        return has_smaller


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a separator-terminated text by prefix doubling.

    Separators are ranked by position, so comparisons never continue past one.
    """
    suffix_array = np.arange(len(text))
    rank = np.zeros(len(text), np.int64)
    tied, prefix_len = suffix_array.copy(), 1
    keys = np.where(text == _SEPARATOR, suffix_array - len(text), text)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        suffix_array[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_run_start
        )
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start, True)[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] << 32 | rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array
