"""Remove repeated byte strings using a depth-limited suffix sort.

To find repeated strings of a given length, suffixes only need to be sorted by that many leading
bytes. A most-significant-digit radix sort does this, and the groups still tied at that depth are
exactly the repeated windows. The first distribution pass is the shuffle in ``window_shards``; the
remaining passes run within each shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.llm.arrays import (
    to_binary_column,
    sliding_uint64_view,
    flatten_binary_column,
    split_batches,
    lengths_to_offsets,
    outside_ranges_mask,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)
from matchform.llm.corpus import deduplicate_by_id, select_utf8_content
from matchform.llm.window_shards import (
    ShardSizes,
    Spans,
    anchored_runs,
    merge_spans,
    find_repeated_spans,
    to_span_lists,
)

_MAX_BATCH_BYTES = 2 << 20
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, n_removed bigint,
    spans array<struct<start: bigint, end: bigint>>, kept binary"""


def remove_repeated_bytes(
    documents: DataFrame, window: int = 400, sizes: ShardSizes = ShardSizes()
) -> DataFrame:
    """Remove every substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary, and are matched against the original input.

    Returns one row per document with the UTF-8 length ``n_bytes``, ``n_removed``, the merged
    removed ``spans``, and the ``kept`` bytes, which may contain partial characters. A null text is
    treated as empty, and a text shorter than the window is unchanged. Rows with a null id are
    dropped, and duplicate ids resolve to the greatest text. Other columns are ignored. Empty input
    gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    gram_sizes = [max(window // 3, 1), window - window // 12, window]
    splitter = partial(anchored_runs, window=window)
    searcher = partial(_search_shard, window=window)
    matches_df = find_repeated_spans(
        select_utf8_content(deduplicate_by_id(documents)),
        gram_sizes,
        splitter,
        searcher,
        sizes,
    )
    return matches_df.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def group_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that share a ``depth``-byte prefix, and a mask of group starts.

    Each radix digit is eight bytes. A pass sorts only the groups in which the next digit differs,
    and singleton groups are dropped immediately.
    """
    digits = sliding_uint64_view(data)
    is_group_start = np.arange(len(suffixes)) == 0
    for sorted_bytes in range(0, depth, 8):
        digit = digits[sorted_bytes:][suffixes] >> 8 * max(sorted_bytes + 8 - depth, 0)
        is_split = run_start_mask(digit) & ~is_group_start
        if sorted_bytes and not is_split.any():
            continue
        group_offsets = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        groups = np.searchsorted(group_offsets, np.flatnonzero(is_split), "right") - 1
        groups = groups[run_start_mask(groups)]
        sizes = group_offsets[groups + 1] - group_offsets[groups]
        members = concat_ranges(group_offsets[groups], sizes)

        digit_order = np.argsort(digit[members])
        sorted_keys = np.sort(
            np.repeat(groups, sizes)[digit_order] << 32 | np.arange(len(members))
        )
        sorted_members = members[digit_order[sorted_keys & 0xFFFFFFFF]]
        suffixes[members] = suffixes[sorted_members]
        is_group_start[members] |= run_start_mask(digit[sorted_members])

        has_duplicate = ~(is_group_start & np.append(is_group_start, True)[1:])
        suffixes = suffixes[has_duplicate]
        is_group_start = is_group_start[has_duplicate]
    return suffixes, is_group_start


def _search_shard(
    contents: pa.Array, doc_ids: np.ndarray, window: int
) -> tuple[Spans, Spans]:
    """Find a shard's repeats by suffix sort. Identical pieces are sorted once and share results."""
    encoded = contents.dictionary_encode()
    content_ids, (data, offsets) = encoded.indices.to_numpy(), flatten_binary_column(
        encoded.dictionary
    )
    _, first_indices, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    distinct_mask = np.zeros(len(data), bool)
    distinct_mask[starts] = True
    repeated_mask = distinct_mask & np.repeat(counts > 1, np.diff(offsets))

    suffixes, is_group_start = group_suffixes_by_prefix(data, starts, window)
    repeated_mask[suffixes], distinct_mask[suffixes] = True, False
    distinct_mask[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = True

    repeated_spans, distinct_spans = (
        _get_covered_spans(mask, offsets, window)
        for mask in (repeated_mask, distinct_mask)
    )
    return repeated_spans.for_each(content_ids), distinct_spans._replace(
        item=first_indices[distinct_spans.item]
    )


def _get_covered_spans(
    start_mask: np.ndarray, offsets: np.ndarray, window: int
) -> Spans:
    """Return the byte spans covered by runs of marked window starts, relative to each piece."""
    piece_ids, run_starts, run_ends = find_true_runs(start_mask, offsets)
    return Spans(
        piece_ids,
        run_starts - offsets[piece_ids],
        run_ends + window - 1 - offsets[piece_ids],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        data, offsets = flatten_binary_column(batch["content"])
        spans = merge_spans(batch["found"], offsets)
        keep_mask = outside_ranges_mask(spans.start, spans.end, len(data))
        n_removed = np.bincount(spans.item, spans.end - spans.start, len(batch)).astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "spans": to_span_lists(spans, offsets),
                "kept": to_binary_column(
                    data[keep_mask], offsets - lengths_to_offsets(n_removed)
                ),
            }
        )
