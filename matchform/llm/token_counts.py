"""Count tokens without materialising them, using a parallel scan over a finite-state transducer.

Texts are split into fixed-size chunks, and all chunks of a batch run through the transducer in
lockstep. Each chunk maps an entry state to an exit state and a token count. These maps compose
associatively, so a scan of logarithmic depth gives each text's total, and one long text
parallelises as well as many short ones.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
)
from matchform.llm.corpus import select_utf8_content
from matchform.llm.transducer import START_STATE, CountingTransducer
from matchform.llm.vocabularies import broadcast_vocabulary

_MAX_BATCH_BYTES = 4 << 20
# About 300 MB including transitions. Above this limit a worker clears its cache and recompiles.
_MAX_CACHED_STATES = 300_000
# Runs from different states that have not converged after this many bytes indicate periodic text.
_CONVERGENCE_BYTES = 512
_COUNT_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"


class _StateMaps(NamedTuple):
    """Exit states and token counts, with one row per chunk and possible entry state.

    ``successor`` is the index of the row to continue with in the next chunk, or -1 at the end of a
    text. Row ``i`` corresponds to chunk ``i`` entered in the start state.
    """

    exit: np.ndarray
    emitted: np.ndarray
    successor: np.ndarray


def count_tokens(
    documents: DataFrame, model_path: str, chunk_bytes: int = 256
) -> DataFrame:
    """Count each text's tokens as SentencePiece would, excluding BOS and EOS tokens.

    ``model_path`` must point to a BPE model with byte fallback and no normalisation.
    ``chunk_bytes`` does not affect the result.

    Returns ``doc_id``, the UTF-8 length ``n_bytes`` and ``n_tokens`` for every row, without a
    shuffle; null and duplicate ids are passed through. A null or empty text has no tokens, and
    texts are never truncated. Other columns are ignored. Empty input gives an empty result.
    """
    get_transducer = broadcast_vocabulary(
        documents.sparkSession, model_path, CountingTransducer
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            if len(transducer := get_transducer()) > _MAX_CACHED_STATES:
                transducer.forget()
            data, offsets = flatten_binary_column(batch["content"])
            n_tokens = scan_token_counts(transducer, data, offsets, chunk_bytes)
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_tokens": n_tokens,
            }
            yield pa.record_batch(columns)

    return select_utf8_content(documents).mapInArrow(
        count_partition_tokens, _COUNT_SCHEMA
    )


def scan_token_counts(
    transducer: CountingTransducer,
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_bytes: int,
) -> np.ndarray:
    """Return the number of tokens in each text."""
    non_empty = np.diff(offsets) > 0
    # The model prepends a space to every non-empty text.
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    n_chunks = -(-np.diff(offsets) // chunk_bytes)
    starts = np.repeat(offsets[:-1], n_chunks) + chunk_bytes * concat_ranges(
        0, n_chunks
    )
    remaining_bytes = np.repeat(offsets[1:], n_chunks) - starts

    exit_states, emitted, successor = _build_state_maps(
        transducer, data, starts, remaining_bytes, chunk_bytes
    )
    while len(active_rows := np.flatnonzero(successor >= 0)):
        next_rows = successor[active_rows]
        emitted[active_rows] += emitted[next_rows]
        exit_states[active_rows], successor[active_rows] = (
            exit_states[next_rows],
            successor[next_rows],
        )

    counts = np.zeros(len(non_empty), np.int64)
    first_chunks = lengths_to_offsets(n_chunks)[:-1][non_empty]
    counts[non_empty] = emitted[first_chunks] + transducer.final_counts(
        exit_states[first_chunks]
    )
    return counts


def _build_state_maps(
    transducer: CountingTransducer,
    data: np.ndarray,
    starts: np.ndarray,
    remaining_bytes: np.ndarray,
    size: int,
) -> _StateMaps:
    """Evaluate each chunk from the start state and from every exit state of the previous chunk.

    Runs from different states converge quickly, so ordinary text reaches a fixed point in two
    passes. In periodic text they may never converge and would advance only one chunk per pass, so
    such a state is evaluated for all identical chunks at once.
    """
    keys = pending_keys = np.arange(len(starts)) << 32 | START_STATE
    exit_states, emitted = np.zeros((2, 0), np.int64)
    unconverged_bytes = 0
    while len(pending_keys):
        chunk_ids = pending_keys >> 32
        states = pending_keys & 0xFFFFFFFF
        lengths = np.minimum(remaining_bytes[chunk_ids], size)
        states, counts = _run_transducer(
            transducer, data, starts[chunk_ids], lengths, states
        )
        exit_states = np.append(exit_states, states)
        emitted = np.append(emitted, counts)
        pending_keys = np.setdiff1d(
            ((chunk_ids + 1) << 32 | states)[remaining_bytes[chunk_ids] > size], keys
        )
        unconverged_bytes += size
        if unconverged_bytes >= _CONVERGENCE_BYTES and len(pending_keys):
            pending_keys = np.setdiff1d(
                _expand_to_identical_chunks(pending_keys, data, starts), keys
            )
            unconverged_bytes = 0
        keys = np.append(keys, pending_keys)

    successor = np.full(len(keys), -1)
    key_order = np.argsort(keys)
    non_final_rows = np.flatnonzero(remaining_bytes[keys >> 32] > size)
    successor_keys = ((keys[non_final_rows] >> 32) + 1) << 32 | exit_states[
        non_final_rows
    ]
    successor[non_final_rows] = key_order[
        np.searchsorted(keys[key_order], successor_keys)
    ]
    return _StateMaps(exit_states, emitted, successor)


def _expand_to_identical_chunks(
    keys: np.ndarray, data: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Expand (chunk, state) keys to all chunks with the same bytes."""
    chunks = to_binary_column(data, np.append(starts, len(data)))
    content_ids = chunks.dictionary_encode().indices.to_numpy().astype(np.int64)
    pairs = np.unique(content_ids[keys >> 32] << 32 | keys & 0xFFFFFFFF)
    pair_content_ids = pairs >> 32
    counts = np.bincount(content_ids)
    chunk_ids = np.argsort(content_ids)[
        concat_ranges(
            lengths_to_offsets(counts)[pair_content_ids], counts[pair_content_ids]
        )
    ]
    return chunk_ids << 32 | np.repeat(pairs & 0xFFFFFFFF, counts[pair_content_ids])


def _run_transducer(
    transducer: CountingTransducer,
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run chunks in lockstep, sorted longest first so that the active chunks form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    states = states[order]
    emitted = np.zeros(len(order), np.int64)
    for position, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    ):
        states[:n_active], counts = transducer.step(
            states[:n_active], data[position:].take(starts[:n_active])
        )
        emitted[:n_active] += counts
    inverse_order = np.argsort(order)
    return states[inverse_order], emitted[inverse_order]
