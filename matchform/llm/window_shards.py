"""Partition the windows of a corpus into shards so that equal windows are always compared.

A window's *anchor* is its minimiser, the smallest hash among its n-grams, so equal windows have
equal anchors. Adjacent windows usually share an anchor and are shuffled together as one *piece* of
text, which keeps the shuffle close to the size of the input. Pieces are partitioned by anchor, and
each shard is searched independently. Hashes only determine placement; the search compares the text.

A piece with a unique anchor cannot have a duplicate and is not shuffled. A skewed anchor, one with
too many pieces, is salted across several shards. Each of those forwards one copy of every distinct
window to the next pass, where longer n-grams make the anchors more selective.

There is a piece for every few words, and most are unique. Pieces therefore stay packed in blocks
until their anchors are counted, and only those that must be searched are expanded into rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchform.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    hash_ngrams,
    split_batches,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from matchform.llm.staging import Staging, stage_persistent_table
from matchform.operators.rows import summarize, union_batches

_MAX_BATCH_BYTES = 1 << 20
# Anchors are computed in blocks that fit in the CPU cache.
_BLOCK_WINDOWS = 1 << 15
# The anchor never changes in periodic text, so pieces are split after about this many windows.
_PIECE_WINDOWS = 1024

# The packed columns of a block that describe its texts, its pieces, and its distinct anchors.
_TEXT_DTYPES = {"doc_ids": np.int64, "origins": np.int32, "n_pieces": np.int32}
_PIECE_DTYPES = {"starts": np.int32, "lengths": np.int32, "entries": np.int32}
_ANCHOR_DTYPES = {"anchors": np.uint64, "counts": np.int32}
_PACKED_DTYPES = _TEXT_DTYPES | _PIECE_DTYPES | _ANCHOR_DTYPES
# A repeated anchor: its index among a block's distinct anchors, its hash, and its global count.
_SHARED_ANCHOR_DTYPE = np.dtype(
    [("entry", np.int32), ("anchor", np.uint64), ("crowd", np.int64)]
)

_BLOCK_SCHEMA = f"block string, n_anchors bigint, {', '.join(f'{name} binary' for name in _PACKED_DTYPES)}"
_ANCHOR_COUNT_SCHEMA = (
    "part bigint, block string, entry bigint, anchors binary, counts binary"
)
_SHARED_ANCHOR_SCHEMA = "block string, crowd bigint, shared binary"
_PLAN_SCHEMA = """doc_id bigint, origin int,
    pieces array<struct<start: int, length: int, bucket: int, salted: boolean>>, n_bytes bigint"""
_SEARCH_RESULT_SCHEMA = "doc_id bigint, start int, end int, content binary"


class Spans(NamedTuple):
    """Byte ranges, each within the text or piece whose index is ``item``."""

    item: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def for_each(self, source_items: np.ndarray) -> "Spans":
        """Copy the spans of ``source_items[i]`` to new item ``i``. Spans must be sorted by item."""
        lower, upper = np.searchsorted(self.item, [source_items, source_items + 1])
        indices = concat_ranges(lower, upper - lower)
        return Spans(
            parent_indices(lengths_to_offsets(upper - lower)),
            self.start[indices],
            self.end[indices],
        )


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, with their text index and range in the symbol array."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


@dataclass(frozen=True)
class ShardSizes:
    """Partition size settings, which do not affect the results.

    A shard holds about ``shard_bytes`` of text. An anchor with more than ``anchor_pieces`` pieces
    is salted. Pieces are packed in blocks of about ``block_pieces``, and their anchors are counted
    in hash partitions of about ``part_anchors``.
    """

    shard_bytes: int = 2 << 20
    anchor_pieces: int = 2000
    block_pieces: int = 1 << 17
    part_anchors: int = 1 << 19


# Maps ``(data, offsets, gram)`` to the anchor runs of those texts, with ranges in bytes.
Splitter = Callable[[np.ndarray, np.ndarray, int], AnchorRuns]
# Maps ``(contents, doc_ids)`` of a shard's pieces, sorted by document, to the repeated spans and
# the spans that together cover every window still to be compared with other shards.
Searcher = Callable[[pa.Array, np.ndarray], tuple[Spans, Spans]]


def find_repeated_spans(
    texts: DataFrame,
    gram_sizes: Sequence[int],
    cut: Splitter,
    searcher: Searcher,
    sizes: ShardSizes,
) -> DataFrame:
    """Add a ``found`` column listing the byte ranges that ``searcher`` reports, or null if none.

    ``gram_sizes`` gives the anchor n-gram length for each pass, ending with the full window length.
    The last pass repeats while anchors are skewed, dividing their counts by ``anchor_pieces`` each
    time.
    """
    pending = texts.selectExpr("doc_id", "0 AS origin", "content")
    with Staging(texts.sparkSession) as staging:
        pass_results, prev_max_count = [], math.inf
        while pending is not None:
            gram = gram_sizes[min(len(pass_results), len(gram_sizes) - 1)]
            plan, max_salted_count = _plan_pieces(
                pending, partial(cut, gram=gram), sizes, prev_max_count, staging
            )
            search_results = staging.table(
                _search_shards(pending, plan, searcher, sizes)
            )
            pass_results.append(search_results.filter("content IS NULL"))
            forwarded = search_results.filter("content IS NOT NULL").withColumnRenamed(
                "start", "origin"
            )
            pending = forwarded.drop("end") if max_salted_count else None
            prev_max_count = (
                max_salted_count if len(pass_results) >= len(gram_sizes) else math.inf
            )
        spans_expr = "collect_list(struct(start, end))"
        spans_by_doc = stage_persistent_table(
            summarize(union_batches(pass_results), ["doc_id"], found=spans_expr)
        )
    return texts.join(spans_by_doc, "doc_id", "left")


def merge_spans(span_lists: pa.Array, offsets: np.ndarray) -> Spans:
    """Merge each text's overlapping or adjacent spans into sorted ranges of the flattened batch."""
    text_ids = span_lists.value_parent_indices().to_numpy()
    spans = span_lists.flatten()
    # Pad by one position per text so that ranges from adjacent texts are not merged.
    starts = np.sort(spans.field("start").to_numpy() + offsets[text_ids] + text_ids)
    ends = np.sort(spans.field("end").to_numpy() + offsets[text_ids] + text_ids)
    gaps = np.ones(len(text_ids) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    text_ids = text_ids[gaps[:-1]]
    return Spans(text_ids, starts[gaps[:-1]] - text_ids, ends[gaps[1:]] - text_ids)


def to_span_lists(spans: Spans, offsets: np.ndarray) -> pa.Array:
    """Convert merged spans to one list per text, with ``start`` and ``end`` relative to the text."""
    fields = [spans.start - offsets[spans.item], spans.end - offsets[spans.item]]
    list_offsets = np.searchsorted(spans.item, np.arange(len(offsets))).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, ["start", "end"])
    )


def anchored_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Group each text's consecutive windows into runs with the same anchor.

    ``recurs`` flags runs in which the anchor occurs more than once, as they may contain repeats.
    """
    change_points, positions, anchors = _find_minimisers(symbols, window, gram)
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate((change_points, offsets, limits)))
    boundaries = boundaries[run_start_mask(boundaries)]
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[text_ids]
    text_ids = text_ids[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    anchor_indices = np.searchsorted(change_points, starts, "right") - 1
    position = positions[anchor_indices]
    anchor = anchors[anchor_indices]

    run_first = np.flatnonzero(
        run_start_mask(text_ids, anchor, position // _PIECE_WINDOWS)
    )
    run_last = np.append(run_first, len(text_ids))[1:] - 1
    run_ends = ends[run_last] + window - 1
    return AnchorRuns(
        text_ids[run_first],
        starts[run_first],
        run_ends,
        anchor[run_first],
        position[run_first] != position[run_last],
    )


def _find_minimisers(symbols: np.ndarray, window: int, gram: int) -> list[np.ndarray]:
    """Return the window starts at which the minimiser changes, with its position and hash."""
    width = window - gram + 1
    position_mask = np.uint64((1 << (_BLOCK_WINDOWS + width).bit_length()) - 1)
    positions = np.arange(_BLOCK_WINDOWS + width, dtype=np.uint64)
    block_results = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for base in range(0, len(symbols) - window + 1, _BLOCK_WINDOWS):
        hashes = hash_ngrams(symbols[base : base + _BLOCK_WINDOWS + window - 1], gram)
        minima = (hashes & ~position_mask) | positions[: len(hashes)]
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        change_points = np.flatnonzero(run_start_mask(minima))
        min_positions = (minima[change_points] & position_mask).astype(np.int64)
        block_results.append(
            (base + change_points, base + min_positions, hashes[min_positions])
        )
    return [np.concatenate(column) for column in zip(*block_results, strict=True)]


def _plan_pieces(
    texts: DataFrame,
    cut: Callable,
    sizes: ShardSizes,
    prev_max_count: float,
    staging: Staging,
) -> tuple[DataFrame, int]:
    """Return each text's pieces to search, and the highest salted anchor count (0 if none).

    Salting stops if that count is not below ``prev_max_count``, from the previous pass. What
    remains then are occurrences of one window in one document, which no search can reduce.
    """
    with Staging(texts.sparkSession) as temp_staging:
        pack = partial(_pack_pieces, cut=cut, size=sizes.block_pieces)
        blocks = temp_staging.table(
            texts.mapInArrow(pack, _BLOCK_SCHEMA), large_rows=True
        )
        n_anchors = blocks.selectExpr("coalesce(sum(n_anchors), 0)").first()[0]
        partition_anchors = partial(
            _partition_anchor_counts, parts=1 + n_anchors // sizes.part_anchors
        )
        partial_counts = blocks.select("block", *_ANCHOR_DTYPES).mapInArrow(
            partition_anchors, _ANCHOR_COUNT_SCHEMA
        )
        shared_anchors = temp_staging.table(
            partial_counts.groupBy("part").applyInArrow(
                _count_anchors, _SHARED_ANCHOR_SCHEMA
            )
        )
        max_count = shared_anchors.selectExpr("coalesce(max(crowd), 0)").first()[0]
        should_salt = sizes.anchor_pieces < max_count < prev_max_count

        def assign_buckets(block: pa.Table, anchor_counts: pa.Table) -> pa.Table:
            return _bucket_shared_pieces(
                block,
                anchor_counts,
                sizes.anchor_pieces if should_salt else max(max_count, 1),
            )

        cogrouped = (
            blocks.drop(*_ANCHOR_DTYPES)
            .groupBy("block")
            .cogroup(shared_anchors.groupBy("block"))
        )
        return staging.table(cogrouped.applyInArrow(assign_buckets, _PLAN_SCHEMA)), (
            max_count if should_salt else 0
        )


def _pack_pieces(
    batches: Iterator[pa.RecordBatch], cut: Callable, size: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces, packed in blocks of about ``size``. No text spans two blocks."""
    buffer, n_pieces = [], 0
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        data, offsets = flatten_binary_column(batch["content"])
        runs = cut(data, offsets)
        text_columns = (
            batch["doc_id"].to_numpy().copy(),
            batch["origin"].to_numpy().copy(),
        )
        piece_columns = (
            runs.start - offsets[runs.text],
            runs.end - runs.start,
            runs.anchor,
            runs.recurs,
        )
        buffer.append(
            (
                *text_columns,
                np.bincount(runs.text, minlength=len(batch)),
                *piece_columns,
            )
        )
        if (n_pieces := n_pieces + len(runs.text)) >= size:
            yield _build_block(buffer)
            buffer, n_pieces = [], 0
    if n_pieces:
        yield _build_block(buffer)


def _build_block(batch_arrays: Sequence[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Pack the pieces of the buffered batches into one row, keyed by its first text."""
    *metadata, anchors, recurs = map(np.concatenate, zip(*batch_arrays, strict=True))
    # Anchors are minima and so are biased towards zero. Rehash them to fill all hash ranges evenly.
    anchors, anchor_indices = np.unique(mix(anchors), return_inverse=True)
    columns = (
        *metadata,
        anchor_indices,
        anchors,
        np.bincount(anchor_indices, 1 + recurs),
    )
    packed = {
        name: [column.astype(dtype).tobytes()]
        for (name, dtype), column in zip(_PACKED_DTYPES.items(), columns, strict=True)
    }
    doc_ids, origins, *_ = metadata
    block_id = f"{doc_ids[0]}+{origins[0]}"
    return pa.record_batch({"block": [block_id], "n_anchors": [len(anchors)], **packed})


def _unpack_columns(
    rows: pa.RecordBatch | pa.Table, names: Iterable[str]
) -> list[np.ndarray]:
    return [
        flatten_binary_column(rows[name])[0].view(_PACKED_DTYPES[name])
        for name in names
    ]


def _partition_anchor_counts(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Partition each block's distinct anchors and their partial counts by hash range.

    Even the most frequent anchor has only one entry per block, so no partition is skewed.
    """
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        anchors, counts = _unpack_columns(block, _ANCHOR_DTYPES)
        partition_ids = ((anchors >> 32) * parts >> 32).astype(np.int64)
        offsets = np.append(
            np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
        )
        yield pa.record_batch(
            {
                "part": partition_ids[offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "entry": offsets[:-1],
                "anchors": to_binary_column(anchors, offsets),
                "counts": to_binary_column(counts, offsets),
            }
        )


def _count_anchors(tallies: pa.Table) -> pa.Table:
    """Sum one partition's anchor counts and return each block's anchors with a total above one."""
    anchors, counts = _unpack_columns(tallies, _ANCHOR_DTYPES)
    offsets = lengths_to_offsets(
        pc.binary_length(tallies["anchors"]).to_numpy() // anchors.itemsize
    )
    _, anchor_ids = np.unique(anchors, return_inverse=True)
    total_counts = np.bincount(anchor_ids, counts).astype(np.int64)[anchor_ids]
    shared_indices = np.flatnonzero(total_counts > 1)
    shared = np.empty(len(shared_indices), _SHARED_ANCHOR_DTYPE)
    shared["entry"] = concat_ranges(tallies["entry"].to_numpy(), np.diff(offsets))[
        shared_indices
    ]
    shared["anchor"], shared["crowd"] = (
        anchors[shared_indices],
        total_counts[shared_indices],
    )
    shared_offsets = np.searchsorted(shared_indices, offsets)
    columns = {
        "block": tallies["block"],
        "crowd": np.full(len(tallies), total_counts.max()),
        "shared": to_binary_column(
            shared.view(np.uint8), shared_offsets * _SHARED_ANCHOR_DTYPE.itemsize
        ),
    }
    return pa.table(columns).filter(np.diff(shared_offsets) > 0)


def _bucket_shared_pieces(
    block: pa.Table, anchor_counts: pa.Table, pieces_per_bucket: int
) -> pa.Table:
    """Assign buckets to a block's pieces that have a shared anchor, and group them by text."""
    doc_ids, origins, n_pieces, starts, lengths, anchor_indices = _unpack_columns(
        block, _TEXT_DTYPES | _PIECE_DTYPES
    )
    shared = flatten_binary_column(anchor_counts["shared"])[0].view(
        _SHARED_ANCHOR_DTYPE
    )
    shared_lookup = np.full(len(anchor_indices), -1)
    shared_lookup[shared["entry"]] = np.arange(len(shared))
    piece_ids = np.flatnonzero(shared_lookup[anchor_indices] >= 0)
    shared = shared[shared_lookup[anchor_indices[piece_ids]]]
    text_ids = parent_indices(lengths_to_offsets(n_pieces))[piece_ids]

    n_salts = (1 + (shared["crowd"] - 1) // pieces_per_bucket).astype(np.uint64)
    salts = mix(mix(doc_ids[text_ids].view(np.uint64)) + shared["anchor"]) % n_salts
    buckets = mix(shared["anchor"] + salts).astype(np.int32)
    pieces = pa.StructArray.from_arrays(
        [starts[piece_ids], lengths[piece_ids], buckets, n_salts > 1],
        ["start", "length", "bucket", "salted"],
    )
    list_offsets = np.append(np.flatnonzero(run_start_mask(text_ids)), len(text_ids))
    return pa.table(
        {
            "doc_id": doc_ids[text_ids[list_offsets[:-1]]],
            "origin": origins[text_ids[list_offsets[:-1]]],
            "pieces": pa.ListArray.from_arrays(list_offsets.astype(np.int32), pieces),
            "n_bytes": np.diff(lengths_to_offsets(lengths[piece_ids])[list_offsets]),
        }
    )


def _search_shards(
    texts: DataFrame, plan: DataFrame, searcher: Searcher, sizes: ShardSizes
) -> DataFrame:
    """Return each shard's repeated spans (null ``content``) and the spans for the next pass."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_ids = shard["doc_id"].to_numpy()
        starts = shard["start"].to_numpy()
        contents = shard["content"].combine_chunks()
        repeated_spans, distinct_spans = searcher(contents, doc_ids)

        def to_table(spans: Spans, content: pa.Array) -> pa.Table:
            start, end = (
                (starts[spans.item] + offset).astype(np.int32) for offset in spans[1:]
            )
            columns = [doc_ids[spans.item], start, end, content]
            return pa.table(columns, ["doc_id", "start", "end", "content"])

        is_salted = shard["salted"].to_numpy()[distinct_spans.item]
        forwarded = Spans(*(column[is_salted] for column in distinct_spans))
        (data, offsets), lengths = (
            flatten_binary_column(contents),
            forwarded.end - forwarded.start,
        )
        forwarded_bytes = data[
            concat_ranges(offsets[forwarded.item] + forwarded.start, lengths)
        ]
        return pa.concat_tables(
            [
                to_table(
                    repeated_spans, pa.nulls(len(repeated_spans.item), pa.binary())
                ),
                to_table(
                    forwarded,
                    to_binary_column(forwarded_bytes, lengths_to_offsets(lengths)),
                ),
            ]
        )

    n_shards = (
        1 + plan.selectExpr("coalesce(sum(n_bytes), 0)").first()[0] // sizes.shard_bytes
    )
    pieces_expr = f"""transform(pieces, piece -> struct(
        pmod(piece.bucket, {n_shards}) AS shard,
        piece.salted,
        origin + piece.start AS start,
        substring(content, piece.start + 1, piece.length) AS content))"""
    return (
        texts.join(plan, ["doc_id", "origin"])
        # Bind the content to a lambda variable so that Spark does not copy it for every piece.
        .selectExpr(
            "doc_id", f"inline(transform(array(content), content -> {pieces_expr})[0])"
        )
        .groupBy("shard")
        .applyInArrow(search_shard, _SEARCH_RESULT_SCHEMA)
    )
