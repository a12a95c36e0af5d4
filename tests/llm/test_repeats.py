"""Tests for byte, passage and line deduplication against brute-force reference implementations."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from matchform.llm import jobs, substring_dedup
from matchform.llm.arrays import lengths_to_offsets
from matchform.llm.corpus import read_documents
from matchform.llm.fm_index import FMIndex, WaveletTree
from matchform.llm.line_dedup import remove_repeated_lines, winnow_fingerprints
from matchform.llm.substring_dedup import remove_repeated_passages
from matchform.llm.suffix_dedup import group_suffixes_by_prefix, remove_repeated_bytes
from matchform.llm.window_shards import ShardSizes, anchored_runs
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_texts,
    split_words,
    write_corpus,
)
from tests.traffic import shuffled

TINY_SHARDS = ShardSizes(shard_bytes=20_000, anchor_pieces=6)
SEQUENCES = st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=8)


def flatten_sequences(sequences):
    return np.array(sum(sequences, []), np.int64), lengths_to_offsets(
        [len(s) for s in sequences]
    )


@settings(deadline=None)
@given(SEQUENCES, st.integers(1, 6), st.integers(0, 5))
def test_each_window_is_in_one_run_and_equal_windows_share_an_anchor(
    sequences, gram_size, extra_size
):
    symbols, offsets = flatten_sequences(sequences)
    window_size = gram_size + extra_size
    anchors = {}
    starts = []
    runs = anchored_runs(symbols, offsets, window_size, gram_size)
    for start, end, anchor, recurs in zip(
        runs.start, runs.end, runs.anchor, runs.recurs
    ):
        windows = brute_force.sliding_windows(tuple(symbols[start:end]), window_size)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert recurs or len(set(windows)) == len(windows)
        starts += range(start, end - window_size + 1)
    assert starts == [
        pos
        for a, b in zip(offsets, offsets[1:])
        for pos in range(a, b - window_size + 1)
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"abcdefghi"]), max_size=40),
    st.integers(1, 30),
)
def test_radix_sort_returns_repeated_windows_in_order(parts, depth):
    data = b"".join(parts)
    windows = brute_force.sliding_windows(data, depth)
    suffixes, group_starts = group_suffixes_by_prefix(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    expected = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[start] for start in suffixes] == expected
    assert [windows[start] for start in suffixes[group_starts]] == sorted(set(expected))


@settings(deadline=None)
@given(st.lists(st.integers(0, 70), min_size=1, max_size=130))
def test_wavelet_tree_ranks_match_stable_sort(symbols):
    symbols = np.array(symbols)
    actual = WaveletTree(symbols).sorted_position(symbols, np.arange(len(symbols)))
    assert actual.tolist() == np.argsort(np.argsort(symbols, kind="stable")).tolist()


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 0, 0, 1, 1, 4, 9]), min_size=1, max_size=130))
def test_wavelet_tree_ranks_any_symbol_at_any_position(symbols):
    queries = [
        (symbol, pos)
        for symbol in range(max(symbols) + 1)
        for pos in range(len(symbols) + 1)
    ]
    expected = [
        sum(s < symbol for s in symbols) + symbols[:pos].count(symbol)
        for symbol, pos in queries
    ]
    assert (
        WaveletTree(np.array(symbols)).sorted_position(*np.array(queries).T).tolist()
        == expected
    )


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    samples = np.random.default_rng(1).zipf(1.3, 100_000)
    _, symbols, counts = np.unique(samples, return_inverse=True, return_counts=True)
    entropy = np.average(np.log2(len(symbols) / counts), weights=counts)
    assert (
        WaveletTree(symbols).bits / len(symbols)
        < entropy + 1
        < 0.6 * np.log2(len(counts))
    )


@settings(deadline=None)
@given(SEQUENCES, st.integers(1, 6))
def test_backward_search_finds_exactly_the_windows_shared_with_lower_owner_ids(
    sequences, size
):
    (symbols, offsets), owners = (
        flatten_sequences(sequences),
        np.arange(len(sequences)) // 2,
    )
    starts, ends = FMIndex(symbols, offsets, owners).long_matches(
        symbols, offsets, owners, size
    )
    expected = {
        offsets[index] + pos
        for index, sequence in enumerate(sequences)
        for pos, window in enumerate(brute_force.sliding_windows(sequence, size))
        if any(
            window in brute_force.sliding_windows(s, size)
            for s in sequences[: 2 * owners[index]]
        )
    }
    assert {
        pos for a, b in zip(starts, ends) for pos in range(a, b - size + 1)
    } == expected


def test_byte_dedup_matches_brute_force(spark, data_dir):
    texts = read_texts(data_dir)
    expected = {
        i: (
            len((texts[i] or "").encode()),
            sum(b - a for a, b in spans),
            len(spans),
            digest(deduped_bytes),
        )
        for i, (deduped_bytes, spans) in brute_force.deduplicate_bytes(
            texts, 400
        ).items()
    }
    result = jobs.repeated_bytes(spark, data_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def digest(data):
    return sha256(data).hexdigest()


def test_byte_dedup_with_salted_anchors_matches_brute_force(strained, texts):
    result = collect_by_id(
        remove_repeated_bytes(make_documents_df(strained, texts), 61, TINY_SHARDS),
        "kept",
        "spans",
    )
    assert result == brute_force.deduplicate_bytes(texts, 61)


def test_byte_dedup_requires_a_full_window_within_one_document(spark):
    texts = {1: "xabcdy", 2: "zabcdw", 3: "12 abc", 4: "d 34", 5: "qqqqq", 6: "rrrr"}
    result = collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, texts), 4), "kept"
    )
    assert result == {1: b"xy", 2: b"zw", 3: b"12 abc", 4: b"d 34", 5: b"", 6: b"rrrr"}


def test_passage_dedup_matches_brute_force(spark, data_dir):
    texts, expected = read_texts(data_dir), {}
    for i, deduped_words in brute_force.deduplicate_passages(texts, 13).items():
        n_words = len(split_words(texts[i]))
        expected[i] = (
            n_words,
            n_words - len(deduped_words),
            digest(" ".join(deduped_words).encode()),
        )
    result = jobs.repeated_passages(spark, data_dir)
    assert collect_by_id(result, "n_words", "n_removed", "kept_sha256") == expected


def test_passage_dedup_with_salted_anchors_matches_brute_force(strained, texts):
    result = collect_by_id(
        remove_repeated_passages(make_documents_df(strained, texts), 7, TINY_SHARDS),
        "kept",
    )
    expected = brute_force.deduplicate_passages(texts, 7)
    assert result == {
        i: " ".join(deduped_words) for i, deduped_words in expected.items()
    }


def test_passage_dedup_is_independent_of_block_and_anchor_partition_sizes(spark, texts):
    sizes = ShardSizes(block_pieces=300, part_anchors=500)
    result = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), 7, sizes), "kept"
    )
    expected = brute_force.deduplicate_passages(texts, 7)
    assert result == {
        i: " ".join(deduped_words) for i, deduped_words in expected.items()
    }


def test_unique_pieces_are_not_shuffled_as_individual_rows(spark):
    texts = {i: " ".join(f"word{i}_{n}" for n in range(5000)) for i in range(20)}
    with shuffled(spark) as shuffle_metrics:
        removed_counts = collect_by_id(
            remove_repeated_passages(make_documents_df(spark, texts)), "n_removed"
        )
    assert removed_counts == dict.fromkeys(texts, 0)
    assert 0 < shuffle_metrics["rows"] < 20 * len(texts)


def test_pieces_without_shared_windows_are_not_indexed(monkeypatch):
    indexed_owners = []

    def spy_fm_index(symbols, offsets, owners):
        indexed_owners.extend(owners)
        return FMIndex(symbols, offsets, owners)

    monkeypatch.setattr(substring_dedup, "FMIndex", spy_fm_index)
    pieces = pa.array([b"a of the b", b"c of the d", b"e of the f", b"g of the d"])
    repeats, _ = substring_dedup._search_shard(pieces, np.arange(4), 3)
    assert list(zip(*repeats)) == [(3, 2, 10)] and len(indexed_owners) == 1


def test_passage_dedup_keeps_all_occurrences_in_first_document(spark):
    texts = {1: "a b c x a b c", 2: "y  a\tb\nc z", 3: "a b", 4: "c A b c"}
    result = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), 3), "kept", "spans"
    )
    assert result == {
        1: (texts[1], []),
        2: ("y z", [(3, 8)]),
        3: ("a b", []),
        4: ("c A b c", []),
    }


def test_line_dedup_matches_brute_force(spark, data_dir):
    result = collect_by_id(
        jobs.deduplicated_lines(spark, data_dir), "text", "n_removed_lines"
    )
    assert result == brute_force.deduplicate_lines(read_texts(data_dir), 1)


def test_line_dedup_with_min_lines_matches_brute_force(spark, data_dir):
    result = remove_repeated_lines(read_documents(spark, data_dir), min_lines=3)
    expected = brute_force.deduplicate_lines(read_texts(data_dir), 3)
    assert collect_by_id(result, "text", "n_removed_lines") == expected


def test_job_and_stage_remove_one_and_two_line_duplicates(spark, tmp_path):
    # The passage and footer are synthetic test data.
    passage = " ".join(f"word{n}" for n in range(50))
    footer = "All rights reserved."
    texts = {
        1: passage,
        2: f"second\n{passage}\nthird\n{footer}",
        3: f"fourth\n{footer}",
        4: f"fifth\nthird\n{footer}\nsixth\nfifth",
        5: passage,
    }
    expected = {
        1: passage,
        2: f"second\nthird\n{footer}",
        3: "fourth",
        4: "fifth\nsixth",
    }
    input_dir = write_corpus(tmp_path, texts)
    assert collect_by_id(
        jobs.deduplicated_lines(spark, input_dir), "text"
    ) == expected | {5: ""}
    stage = dict(corpus_pipeline.STAGES)["line_dedup"]
    assert (
        collect_by_id(stage(spark, read_documents(spark, input_dir), input_dir), "text")
        == expected
    )


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (5, 2), (4, 4)])
def test_line_dedup_is_exact_for_random_low_cardinality_lines(
    strained, min_lines, gram_lines
):
    rng = random.Random(min_lines)
    lines = ["one", "two", "three", "four", "", " \t"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(30))) for i in range(60)}
    result = remove_repeated_lines(
        make_documents_df(strained, texts), min_lines, gram_lines
    )
    expected = brute_force.deduplicate_lines(texts, min_lines)
    assert collect_by_id(result, "text", "n_removed_lines") == expected


def test_winnowing_selects_about_two_hashes_per_window(spark):
    text = generate_prose(random.Random(3), 20_000)
    n_fingerprints = winnow_fingerprints(
        make_documents_df(spark, {1: text}), min_lines=10, gram_lines=2
    ).count()
    assert n_fingerprints / text.count("\n") == pytest.approx(2 / 10, rel=0.15)
