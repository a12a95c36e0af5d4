"""Tests for token counting and packing against the reference tokenizer libraries."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchform.llm import jobs
from matchform.llm.arrays import flatten_binary_column
from matchform.llm.byte_bpe import ByteBPE
from matchform.llm.packing import CutCosts, find_optimal_cuts, pack_documents
from matchform.llm.token_counts import scan_token_counts
from matchform.llm.transducer import CountingTransducer
from matchform.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import collect_by_id, make_documents_df, read_texts

FRAGMENTS = [
    *"ab .'\n\r\t\x0b\x1c=<▁é  \u0085日🙂1",
    "the",
    "ing",
    "'s",
    "<|endoftext|>",
    " " * 9,
]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
    | st.text(max_size=30),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def pieces_library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(jobs.COUNTING_MODEL))


@pytest.fixture(scope="module")
def transducer():
    return CountingTransducer(
        Path(get_tokenizer_path(jobs.COUNTING_MODEL)).read_bytes()
    )


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.PACKING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ByteBPE(Path(get_tokenizer_path(jobs.PACKING_TOKENIZER)).read_bytes())


def flatten_texts(texts):
    return flatten_binary_column(
        pa.array([text.encode() for text in texts], pa.binary())
    )


@settings(deadline=None, max_examples=300)
@given(texts=EDGE_CASE_TEXT_LISTS, chunk_bytes=st.integers(1, 20))
def test_scan_counts_match_sentencepiece(
    transducer, pieces_library, texts, chunk_bytes
):
    expected = [len(pieces_library.encode(text)) for text in texts]
    assert (
        scan_token_counts(transducer, *flatten_texts(texts), chunk_bytes).tolist()
        == expected
    )


def test_scan_counts_random_piece_sequences_after_cache_reset(
    transducer, pieces_library
):
    rng = random.Random(4)
    pieces = [
        pieces_library.id_to_piece(i) for i in range(pieces_library.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(1000)]
    transducer.forget()
    expected = [len(pieces_library.encode(text)) for text in texts]
    assert scan_token_counts(transducer, *flatten_texts(texts), 16).tolist() == expected


@pytest.mark.parametrize("chunk_bytes", [7, 256])
@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "─"])
def test_long_periodic_text_is_not_scanned_sequentially(
    transducer, pieces_library, unit, chunk_bytes
):
    texts = [f"x{unit * 100_000}", "", f"The {unit * 5003} end"]
    with mock.patch.object(transducer, "step", wraps=transducer.step) as step_spy:
        counts = scan_token_counts(transducer, *flatten_texts(texts), chunk_bytes)
    assert counts.tolist() == [len(pieces_library.encode(text)) for text in texts]
    assert step_spy.call_count < 5000


def test_token_lengths_match_sentencepiece(spark, data_dir, pieces_library):
    expected = {}
    for i, text in read_texts(data_dir).items():
        n_tokens = len(pieces_library.encode(text or ""))
        expected[i] = len((text or "").encode()), n_tokens, n_tokens > 4096
    lengths = jobs.token_lengths(spark, data_dir)
    assert collect_by_id(lengths, "n_bytes", "n_tokens", "over_limit") == expected


@settings(deadline=None, max_examples=500)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_byte_bpe_ids_match_reference_tokenizer(encoder, encode, texts):
    ids, offsets = encoder.encode(*flatten_texts(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encode(text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBPE(Path(get_tokenizer_path("word_bpe_49k.json")).read_bytes())


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_monotonic_queue_finds_minimum_cost_cuts(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else 10**6
            for a, b in pairwise(cuts)
        )

    inner_positions = positions[1:-1]
    candidates = [
        [0, *subset, positions[-1]]
        for n in range(10)
        for subset in combinations(inner_positions, n)
    ]
    actual = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert actual in candidates and compute_cost(actual) == min(
        map(compute_cost, candidates)
    )


def test_pieces_cover_every_token_once_in_order_with_little_padding(
    spark, data_dir, encode
):
    ids = {i: [*encode(text), 1] for i, text in read_texts(data_dir).items()}
    pieces = (
        jobs.packed_pieces(spark, data_dir).orderBy("sequence_id", "offset").collect()
    )
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert list(doc_offsets.items()) == [(i, len(ids[i])) for i in sorted(ids)]
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)


def test_packing_respects_order_by_regardless_of_partition_count(spark, texts, encode):
    def pack_with_partitions(num_partitions):
        documents = make_documents_df(spark, texts).repartition(num_partitions)
        tokenizer_path = get_tokenizer_path(jobs.PACKING_TOKENIZER)
        options = {"order_by": ["source"], "range_documents": 20, "segment_bytes": 5000}
        pieces = pack_documents(documents, tokenizer_path, 7, 24, **options)
        return sorted(
            pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
        )

    pieces = pack_with_partitions(1)
    expected_ids = [
        t
        for i in sorted(texts, key=lambda i: (i % 3, i))
        for t in [*encode(texts[i]), 7]
    ]
    assert (
        b"".join(piece.ids for piece in pieces)
        == np.array(expected_ids, "<u4").tobytes()
    )
    assert max(piece.offset + piece.length for piece in pieces) == 24
    assert pack_with_partitions(5) == pieces


@pytest.mark.parametrize(("penalty", "lengths"), [(1, [7, 3, 4, 7]), (20, [7, 7, 7])])
def test_splits_at_sentence_boundary_only_when_savings_exceed_penalty(
    spark, penalty, lengths
):
    documents = make_documents_df(
        spark, dict.fromkeys(range(3), "One two. Three four.")
    )
    costs = CutCosts(between_sentences=penalty)
    pieces = pack_documents(
        documents, get_tokenizer_path(jobs.PACKING_TOKENIZER), 1, 11, costs=costs
    )
    assert [
        piece.length for piece in pieces.orderBy("doc_id", "start").collect()
    ] == lengths
