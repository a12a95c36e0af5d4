"""Deduplicate passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size, so shards are
partitioned by content (``window_shards``). Each shard indexes its distinct pieces, and every piece
of a document is queried against the only index that can contain its windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchform.llm.arrays import (
    WordBoundaries,
    to_binary_column,
    find_words,
    flatten_binary_column,
    hash_ngrams,
    split_batches,
    non_whitespace_mask,
    mix,
    lengths_to_offsets,
    outside_ranges_mask,
    concat_ranges,
    run_start_mask,
    find_true_runs,
    hash_words,
)
from matchform.llm.corpus import deduplicate_by_id, select_utf8_content
from matchform.llm.fm_index import FMIndex
from matchform.llm.window_shards import (
    AnchorRuns,
    ShardSizes,
    Spans,
    anchored_runs,
    merge_spans,
    find_repeated_spans,
    to_span_lists,
)

_PORTION_BYTES = 2 << 20
_RESULT = """doc_id bigint, n_words bigint, n_removed bigint,
    spans array<struct<start: bigint, end: bigint>>, kept string"""


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, sizes: ShardSizes = ShardSizes()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, and a passage repeated only within its first document is kept.

    Returns one row per document with ``n_words``, ``n_removed``, the removed ``spans`` as UTF-8
    byte offsets, and the ``kept`` words joined by single spaces. A null text has no words. Rows
    with a null id are dropped, and duplicate ids resolve to the greatest text. Other columns are
    ignored. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    gram_sizes = [max(window // 2, 1), window]
    splitter = partial(_split_into_runs, window=window)
    searcher = partial(_search_shard, window=window)
    matches_df = find_repeated_spans(
        select_utf8_content(deduplicate_by_id(documents)),
        gram_sizes,
        splitter,
        searcher,
        sizes,
    )
    return matches_df.mapInArrow(_remove_words, _RESULT)


def _split_into_runs(
    data: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> AnchorRuns:
    words = find_words(data, offsets)
    runs = anchored_runs(hash_words(data, words), words.offsets, window, gram)
    return runs._replace(start=words.starts[runs.start], end=words.ends[runs.end - 1])


def _word_column(data: np.ndarray, words: WordBoundaries) -> pa.Array:
    return to_binary_column(
        data.compress(non_whitespace_mask(data)),
        lengths_to_offsets(words.ends - words.starts),
    )


def _search_shard(
    contents: pa.Array, doc_ids: np.ndarray, window: int
) -> tuple[Spans, Spans]:
    """Index the first occurrence of each piece in a shard, then query the index with the pieces.

    Copies of a piece have the same matches if they are all in its first document or all in later
    ones, so at most two copies are queried.
    """
    content_ids = contents.dictionary_encode().indices.to_numpy()
    doc_ranks = np.cumsum(run_start_mask(doc_ids))
    first_indices = np.unique(content_ids, return_index=True)[1]
    query_keys = 2 * content_ids + (doc_ranks > doc_ranks[first_indices][content_ids])
    query_keys, query_pieces, piece_to_query = np.unique(
        query_keys, return_index=True, return_inverse=True
    )

    data, offsets = flatten_binary_column(contents.take(query_pieces))
    words = find_words(data, offsets)
    query_ranks = doc_ranks[query_pieces]
    symbols = _word_column(data, words).dictionary_encode().indices.to_numpy() + 1
    lengths = np.diff(words.offsets)
    is_match, is_window_start = np.zeros((2, len(symbols)), bool)
    is_window_start[concat_ranges(words.offsets[:-1], lengths - window + 1)] = True
    is_match[
        _find_matching_windows(
            symbols, words.offsets, query_ranks, query_keys % 2 == 0, window
        )
    ] = True

    def get_covered_spans(start_mask: np.ndarray) -> Spans:
        query_ids, run_starts, run_ends = find_true_runs(start_mask, words.offsets)
        start = words.starts[run_starts]
        end = words.ends[run_ends + window - 2]
        return Spans(
            query_ids, start - offsets[query_ids], end - offsets[query_ids]
        ).for_each(piece_to_query)

    return get_covered_spans(is_match), get_covered_spans(is_window_start & ~is_match)


def _find_matching_windows(
    symbols: np.ndarray,
    offsets: np.ndarray,
    doc_ranks: np.ndarray,
    earliest: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the starts of windows that occur in an ``earliest`` piece of an earlier document.

    Pieces may share only their anchor, and a failed search restarts at every word. Equal windows
    have equal hashes, so a window is indexed only if a later document has its hash, and queried
    only if an earlier one does. Hashes are just a prefilter: the index matches the actual words.
    """
    window_counts = np.diff(offsets) - window + 1
    window_starts = concat_ranges(offsets[:-1], window_counts)
    hashes = hash_ngrams(mix(symbols.astype(np.uint64)), window)[window_starts]
    hash_order = np.argsort(hashes)
    is_group_start, window_starts = (
        run_start_mask(hashes[hash_order]),
        window_starts[hash_order],
    )
    piece_ids = np.repeat(np.arange(len(window_counts)), window_counts)[hash_order]

    def rank_differs_from(reducer: np.ufunc) -> np.ndarray:
        group_ranks = reducer.reduceat(
            doc_ranks[piece_ids], np.flatnonzero(is_group_start)
        )
        return doc_ranks[piece_ids] != group_ranks[np.cumsum(is_group_start) - 1]

    def merge_windows(
        window_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start_mask = np.zeros(len(symbols), bool)
        start_mask[window_starts[window_mask]] = True
        run_pieces, run_starts, run_ends = find_true_runs(start_mask, offsets)
        lengths = run_ends - run_starts + window - 1
        return (
            concat_ranges(run_starts, lengths),
            lengths_to_offsets(lengths),
            doc_ranks[run_pieces],
        )

    query_positions, *query_args = merge_windows(rank_differs_from(np.minimum))
    if not len(query_positions):
        return query_positions
    index_positions, *index_args = merge_windows(
        earliest[piece_ids] & rank_differs_from(np.maximum)
    )
    # Map all out-of-vocabulary words to symbol 1, which the index does not use.
    in_vocabulary = (
        np.bincount(symbols[index_positions], minlength=symbols.max() + 1) > 0
    )
    symbols = (1 + in_vocabulary * np.cumsum(in_vocabulary))[symbols]
    index = FMIndex(symbols[index_positions], *index_args)
    starts, ends = index.long_matches(symbols[query_positions], *query_args, window)
    return query_positions[concat_ranges(starts, ends - starts - window + 1)]


def _remove_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _PORTION_BYTES):
        data, offsets = flatten_binary_column(batch["content"])
        words = find_words(data, offsets)
        spans = merge_spans(batch["found"], offsets)
        start_indices, end_indices = np.searchsorted(
            words.starts, [spans.start, spans.end]
        )
        keep_mask = outside_ranges_mask(start_indices, end_indices, len(words.starts))
        kept_offsets = lengths_to_offsets(keep_mask)[words.offsets]
        kept_words = pa.LargeListArray.from_arrays(
            kept_offsets, _word_column(data, words).filter(keep_mask)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - kept_offsets),
                "spans": to_span_lists(spans, offsets),
                "kept": pc.binary_join(kept_words, b" ").view(pa.string()),
            }
        )
