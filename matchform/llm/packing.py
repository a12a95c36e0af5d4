"""Order-preserving packing of documents into training sequences, using dynamic programming.

The ordered corpus is treated as one stream of token ids, and packing selects the cut points. The
cost of a sequence is its padding plus a penalty for its final cut: zero between documents, small
between sentences and larger inside a sentence. The stream is split into segments of whole
documents, and the cost is minimised within each segment.
"""

from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.functions.compose import struct
from matchform.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    concat_ranges,
    run_start_mask,
)
from matchform.llm.byte_bpe import ByteBPE
from matchform.llm.corpus import deduplicate_by_id
from matchform.llm.vocabularies import broadcast_vocabulary
from matchform.operators.landmarks import RangeBoundaries
from matchform.operators.rows import summarize

# Limits the range boundaries to about 1 MB. Larger inputs get larger ranges instead of more.
_MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 16
_SEQUENCE_BITS = 40
_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""


@dataclass(frozen=True)
class CutCosts:
    """Penalties for splitting a document, measured in padding tokens.

    A sentence longer than ``stride`` tokens, or than a sequence, may be cut at that interval.
    """

    between_sentences: int = 16
    inside_sentence: int = 64
    stride: int = 32


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    order_by: Sequence[str] = (),
    costs: CutCosts = CutCosts(),
    range_documents: int = 4096,
    segment_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path to a byte-level BPE file. Documents are sorted by ``order_by`` (nulls
    first), then by id, and partitioned into ranges of about ``range_documents`` documents. Each
    task streams through its range in segments of ``segment_bytes``. Range and segment boundaries
    depend only on the data, so the result is deterministic across clusters.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id``, its ``offset`` in that sequence, and its ``ids``
    encoded as little-endian uint32. Sequence ids increase in sort order, with gaps between ranges.
    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Rows with
    a null id are dropped; for duplicate ids, the text that sorts last is kept. Other columns are
    ignored. Empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    get_encoder = broadcast_vocabulary(documents.sparkSession, tokenizer, ByteBPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for range_no, segment in _iter_segments(batches, segment_bytes):
            next_id = max(next_id, range_no << _SEQUENCE_BITS)
            pieces = _pack_segment(
                segment, get_encoder(), end_id, length, costs, next_id
            )
            next_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    sort_key = struct(
        {f"key{i}": column for i, column in enumerate([*order_by, "doc_id"])}
    )
    df = deduplicate_by_id(documents).selectExpr(
        "bigint(doc_id) AS doc_id",
        "binary(coalesce(text, '')) AS content",
        f"{sort_key} AS place",
    )
    return (
        _sample_range_boundaries(df, range_documents)
        .locate(df, "place", range_no=RangeBoundaries.PASSED)
        .repartition("range_no")
        .sortWithinPartitions("range_no", "place")
        .select("range_no", "doc_id", "content")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, length: int = 2048
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into padded training sequences.

    Returns one row per ``sequence_id`` with ``n_tokens`` before padding, the ``doc_ids`` and
    ``offsets`` of its pieces (where attention masks reset), and exactly ``length`` token ``ids`` in
    the same encoding as the pieces. A longer sequence raises an error. Empty input produces an
    empty result.
    """
    sorted_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    concat_expr = "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    padded_expr = (
        f"rpad({concat_expr}, {4 * length}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    error_expr = f"raise_error('a sequence has more than {length} tokens')"
    return summarize(
        pieces, ["sequence_id"], pieces=sorted_expr, n_tokens="sum(length)"
    ).selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"if(n_tokens <= {length}, {padded_expr}, {error_expr}) AS ids",
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the cut positions, including both endpoints, that minimise padding plus penalties.

    ``cost[j] = penalty[j] + min(cost[i] + length - (position[j] - position[i]))`` over all ``i``
    at most ``length`` tokens back. Offsetting each cost by its position gives a sliding window
    minimum, which a monotonic queue computes in amortised constant time. Ties go to the later cut.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, 0, positions[0] + length)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][2] < position:
            queue.popleft()
        cost, predecessors[index], _ = queue[0]
        cost += length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, index, position + length))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _sample_range_boundaries(df: DataFrame, range_documents: int) -> RangeBoundaries:
    """Select evenly spaced sort keys from a sample drawn by id hash, bounded by ``_MAX_RANGES``."""
    range_size = max(range_documents, df.count() // _MAX_RANGES)
    step = min(_SAMPLES_PER_RANGE, range_size)
    sample = df.filter(f"pmod(xxhash64(doc_id), {range_size // step}) = 0")
    bounds_expr = f"filter(sort_array(collect_list(place)), (place, i) -> i % {step} = {step - 1})"
    return RangeBoundaries(sample.selectExpr(f"explode({bounds_expr}) AS place"))


def _iter_segments(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[int, pa.Table]]:
    """Regroup sorted rows into segments by range and by byte offset within the range."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        bytes_seen = Counter()
        for batch in batches:
            for range_no, range_batch in _split_batch_by_key(
                batch, batch["range_no"].to_numpy()
            ):
                _, offsets = flatten_binary_column(range_batch["content"])
                range_offsets = bytes_seen[range_no] + offsets + np.arange(len(offsets))
                bytes_seen[range_no] = range_offsets[-1]
                for segment_no, part in _split_batch_by_key(
                    range_batch, range_offsets[:-1] // size
                ):
                    yield (range_no, segment_no), part

    for (range_no, _), parts in groupby(iter_keyed_slices(), itemgetter(0)):
        yield range_no, pa.Table.from_batches(part for _, part in parts)


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, end in pairwise([*np.flatnonzero(run_start_mask(keys)), len(keys)]):
        yield int(keys[start]), batch.slice(start, end - start)


def _pack_segment(
    segment: pa.Table,
    encoder: ByteBPE,
    end_id: int,
    length: int,
    costs: CutCosts,
    first_id: int,
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(*flatten_binary_column(segment["content"]))
    sentence_starts = encoder.sentence_starts(ids)
    sentence_starts += np.searchsorted(offsets[1:], sentence_starts, "right")
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))

    penalties = np.full(len(ids) + 1, -1, np.int32)
    penalties[sentence_starts], penalties[offsets] = costs.between_sentences, 0
    sentence_bounds = np.flatnonzero(penalties >= 0)
    stride = min(costs.stride, length)
    n_splits = (np.diff(sentence_bounds) - 1) // stride
    penalties[
        np.repeat(sentence_bounds[:-1], n_splits) + stride * concat_ranges(1, n_splits)
    ] = costs.inside_sentence
    candidates = np.flatnonzero(penalties >= 0)
    cuts = np.array(
        find_optimal_cuts(candidates.tolist(), penalties[candidates].tolist(), length)
    )

    piece_bounds = np.union1d(cuts, offsets)
    doc_indices = np.searchsorted(offsets, piece_bounds[:-1], "right") - 1
    sequence_indices = np.searchsorted(cuts, piece_bounds[:-1], "right") - 1
    return pa.record_batch(
        {
            "doc_id": segment["doc_id"].to_numpy()[doc_indices],
            "start": piece_bounds[:-1] - offsets[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_id + sequence_indices,
            "offset": piece_bounds[:-1] - cuts[sequence_indices],
            "ids": to_binary_column(ids.astype("<u4", copy=False), piece_bounds),
        }
    )
