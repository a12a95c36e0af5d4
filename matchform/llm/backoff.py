"""Stupid Backoff language-model scoring (Brants, Popat, Xu, Och and Dean, 2007) using joins.

For each order the documents are exploded into n-grams, the n-grams are hash-partitioned and
aggregated into a count table, and that table is joined back to them. No model is ever broadcast.

One Spark row per n-gram would make the shuffle many times the size of the text. Instead, documents
are grouped into blocks, and each row packs a block's distinct n-grams for one hash partition into a
binary column. This also reduces even the most frequent n-gram to one entry per block. Rows hold
fewer n-grams as the partition count grows, so on a very large corpus use the largest blocks and
partitions that fit in memory.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.llm.arrays import (
    to_binary_column,
    find_words,
    flatten_binary_column,
    hash_ngrams,
    split_batches,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hash_words,
)
from matchform.llm.corpus import deduplicate_by_id, select_utf8_content
from matchform.llm.staging import Staging, stage_persistent_table
from matchform.operators.rows import union_batches

_BLOCK_SCHEMA = (
    "block bigint, n_words bigint, doc_ids binary, offsets binary, data binary"
)
_EXPLODED_SCHEMA = "part bigint, block bigint, keys binary, counts binary"
_JOINED_SCHEMA = "part bigint, block bigint, counts binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_words bigint, n_full bigint, n_unknown bigint, log10_score double"
)


class _NGrams(NamedTuple):
    """A block's n-grams sorted by hash: distinct keys, last-word positions and offsets per key."""

    keys: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def backoff_scores(
    documents: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
    block_bytes: int = 4 << 20,
    part_keys: int = 1 << 20,
) -> DataFrame:
    """Score each document using n-gram counts from ``training``, or leave-one-out if it is omitted.

    A word scores ``count(n-gram) / count(its context)`` for the longest seen n-gram ending at it,
    times ``alpha`` for each longer, unseen one. The context count of a unigram is the number of
    training words plus one, and an unknown word backs off once more, to a count of one. N-grams
    never cross document boundaries and are identified by 64-bit hashes. ``block_bytes`` and
    ``part_keys`` set the size of the blocks and hash partitions, and do not affect the result.

    Returns per document ``n_words``, ``n_full`` (words that needed no backoff), ``n_unknown``, the
    summed ``log10_score`` and its ``perplexity``. A null or empty text scores 0 and has a null
    perplexity. Rows with a null id are dropped, and duplicate ids keep the lexicographically
    greatest text. Other columns are ignored. Empty input gives an empty result.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError("order must be at least 1, and alpha above 0 and at most 1")
    leave_one_out = training is None

    with Staging(documents.sparkSession) as staging:

        def stage_blocks(df: DataFrame) -> tuple[DataFrame, int]:
            texts = select_utf8_content(deduplicate_by_id(df))
            packed = texts.mapInArrow(
                partial(_pack_blocks, size=block_bytes), _BLOCK_SCHEMA
            )
            blocks = staging.table(packed, large_rows=True)
            return blocks, blocks.selectExpr("coalesce(sum(n_words), 0)").first()[0]

        doc_blocks, n_doc_words = stage_blocks(documents)
        train_blocks, n_train_words = (
            (doc_blocks, n_doc_words) if leave_one_out else stage_blocks(training)
        )
        n_partitions = 1 + max(n_doc_words, n_train_words) // part_keys

        counts_by_order = []
        for size in range(1, order + 1):
            explode_ngrams = partial(
                _partition_ngram_counts, size=size, parts=n_partitions
            )
            ngrams = doc_blocks.mapInArrow(explode_ngrams, _EXPLODED_SCHEMA)
            if not leave_one_out:
                train_ngrams = train_blocks.mapInArrow(
                    explode_ngrams, _EXPLODED_SCHEMA
                ).drop("block")
                ngrams = union_batches([ngrams.drop("counts"), train_ngrams])
            ngram_counts = ngrams.groupBy("part").applyInArrow(
                _count_and_join, _JOINED_SCHEMA
            )
            counts_by_order.append(
                staging.table(ngram_counts.selectExpr("*", f"{size} AS size"))
            )

        def score_block(block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
            return _score(
                block, ngram_counts, order, alpha, n_train_words, leave_one_out
            )

        cogrouped = doc_blocks.groupBy("block").cogroup(
            union_batches(counts_by_order).groupBy("block")
        )
        scores = stage_persistent_table(
            cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)
        )
    return scores.selectExpr(
        "*", "pow(10, -try_divide(log10_score, n_words)) AS perplexity"
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size):
        doc_ids, (data, offsets) = batch["doc_id"].to_numpy(), flatten_binary_column(
            batch["content"]
        )
        yield pa.record_batch(
            {
                "block": doc_ids[:1],
                "n_words": find_words(data, offsets).offsets[-1:],
                "doc_ids": [doc_ids.tobytes()],
                "offsets": [offsets.tobytes()],
                "data": [data.tobytes()],
            }
        )


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_binary_column(column)[0].view(np.int64)


def _hash_block_words(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word hashes and each document's offset into them."""
    data, _ = flatten_binary_column(block["data"])
    words = find_words(data, _numbers(block["offsets"]))
    return hash_words(data, words), words.offsets


def _build_ngrams(hashes: np.ndarray, offsets: np.ndarray, size: int) -> _NGrams:
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))
    keys = hash_ngrams(hashes, size)[starts]
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    run_starts = np.flatnonzero(run_start_mask(keys))
    return _NGrams(
        keys[run_starts], starts[sort_idx] + size - 1, np.append(run_starts, len(keys))
    )


def _partition_ngram_counts(
    batches: Iterator[pa.RecordBatch], size: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their local counts, partitioned by hash range."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        ngrams = _build_ngrams(*_hash_block_words(block), size)
        partition_ids = ((ngrams.keys >> 32) * parts >> 32).astype(np.int64)
        offsets = np.append(
            np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
        )
        yield pa.record_batch(
            {
                "part": partition_ids[offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "keys": to_binary_column(ngrams.keys, offsets),
                "counts": to_binary_column(np.diff(ngrams.bounds), offsets),
            }
        )


def _count_and_join(rows: pa.Table) -> pa.Table:
    """Aggregate one partition's n-gram counts and join the totals back to each block."""
    keys, offsets = flatten_binary_column(rows["keys"])
    distinct_keys, key_idx = np.unique(keys.view(np.int64), return_inverse=True)
    is_training = np.repeat(rows["counts"].is_valid().to_numpy(), np.diff(offsets) // 8)
    totals = np.zeros(len(distinct_keys), np.int64)
    np.add.at(totals, key_idx[is_training], _numbers(rows["counts"].drop_null()))
    counts = to_binary_column(totals[key_idx], offsets // 8)
    return rows.select(["part", "block"]).append_column("counts", counts).drop_null()


def _count_within_document(ngrams: _NGrams, doc_idx: np.ndarray) -> np.ndarray:
    """Return the within-document count of the n-gram at each occurrence."""
    pairs = parent_indices(ngrams.bounds) << 32 | doc_idx[ngrams.ends]
    _, pair_idx, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    return counts[pair_idx]


def _score(
    block: pa.Table,
    ngram_counts: pa.Table,
    order: int,
    alpha: float,
    n_train_words: int,
    leave_one_out: bool,
) -> pa.Table:
    hashes, offsets = _hash_block_words(block)
    doc_idx = parent_indices(offsets)
    lengths = np.diff(offsets)
    context_counts = n_train_words + 1 - leave_one_out * lengths[doc_idx]
    ratio = 1 / context_counts
    matched_order = np.zeros(len(hashes), np.int64)
    for size in range(1, order + 1):
        ngrams = _build_ngrams(hashes, offsets, size)
        order_counts = ngram_counts.filter(
            ngram_counts["size"].to_numpy() == size
        ).sort_by("part")
        totals = np.repeat(_numbers(order_counts["counts"]), np.diff(ngrams.bounds))
        counts = np.zeros(len(hashes), np.int64)
        counts[ngrams.ends] = (
            totals - _count_within_document(ngrams, doc_idx)
            if leave_one_out
            else totals
        )
        seen = np.flatnonzero((counts > 0) & (context_counts > 0))
        ratio[seen], matched_order[seen] = counts[seen] / context_counts[seen], size
        context_counts = np.roll(counts, 1)

    backoffs = np.minimum(concat_ranges(1, lengths), order) - matched_order
    scores = np.log10(ratio) + backoffs * np.log10(alpha)
    return pa.table(
        {
            "doc_id": _numbers(block["doc_ids"]),
            "n_words": lengths,
            "n_full": np.bincount(doc_idx[backoffs == 0], minlength=len(lengths)),
            "n_unknown": np.bincount(
                doc_idx[matched_order == 0], minlength=len(lengths)
            ),
            "log10_score": np.bincount(doc_idx, scores, len(lengths)).astype(
                np.float64
            ),
        }
    )
