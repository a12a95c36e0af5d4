"""Tests for exact and near-duplicate detection."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchform.llm import jaccard_join, jobs
from matchform.llm.components import find_connected_components
from matchform.llm.exact_dedup import deduplicate_stream
from matchform.llm.jaccard_join import JoinSizes, near_duplicate_classes
from matchform.llm.rings import compute_ring_numbers
from matchform.llm.shingles import pairwise_jaccard, hash_shingles
from matchform.llm.staging import Staging
from matchform.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    to_arrow_table,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    generate_prose,
    read_texts,
)

GROUP_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def group_exact_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[(text or "").encode().lower()].append(doc_id)
    return {
        doc_id: (
            max(doc_ids),
            len(doc_ids),
            doc_id == max(doc_ids),
            sha256(text).hexdigest(),
        )
        for text, doc_ids in groups.items()
        for doc_id in doc_ids
    }


def test_exact_duplicates_match_brute_force(spark, data_dir):
    assert collect_by_id(
        jobs.exact_copies(spark, data_dir), *GROUP_COLUMNS
    ) == group_exact_duplicates(read_texts(data_dir))


def test_hash_collisions_are_resolved_by_comparing_bytes(strained, texts, tmp_path):
    pq.write_table(to_arrow_table(texts), tmp_path / "all 100%.parquet")
    result_df = deduplicate_stream(strained, str(tmp_path), digest_bytes=1)
    assert collect_by_id(result_df, *GROUP_COLUMNS) == group_exact_duplicates(texts)
    assert (
        result_df.select("first_id").distinct().count()
        < result_df.filter("kept").count()
    )


def test_state_persists_across_restart_and_batch_replay(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    source_dir.mkdir()
    batches = [
        {5: "Alpha", 6: "École", 7: None},
        {2: "ALPHA", 8: "école", 9: "", 3: "alpha"},
    ]
    assert deduplicate_stream(spark, str(source_dir), str(output_dir)).count() == 0
    for batch_id, texts in enumerate(batches):
        pq.write_table(to_arrow_table(texts), source_dir / f"{batch_id}.parquet")
        deduplicate_stream(spark, str(source_dir), str(output_dir))
    # Delete the commit marker so the last batch is replayed, simulating a crash just before commit.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "_state" / "commits" / commit_file).unlink(missing_ok=True)

    result_df = deduplicate_stream(spark, str(source_dir), str(output_dir))
    assert collect_by_id(result_df, *GROUP_COLUMNS) == group_exact_duplicates(
        batches[0] | batches[1]
    )
    assert collect_by_id(result_df, "first_id") == {
        5: 5,
        2: 5,
        3: 5,
        6: 6,
        8: 8,
        7: 7,
        9: 7,
    }
    assert "RocksDB" in (output_dir / "_state" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_near_duplicates_match_brute_force(spark, data_dir):
    actual = collect_by_id(jobs.near_copies(spark, data_dir), "class_id", "n_links")
    assert actual == brute_force.cluster_by_similarity(read_texts(data_dir))


def test_skewed_buckets_and_tiles_do_not_drop_or_duplicate_edges(strained):
    rng = random.Random(5)
    original = generate_prose(rng, 120)
    passage = generate_prose(rng, 60)
    texts_with_passage = [f"{passage} {generate_prose(rng, 50)}" for _ in range(60)]
    texts = [
        *(apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(90)),
        *texts_with_passage,
        *(apply_random_edits(rng, text, 1) for text in texts_with_passage[:20]),
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    sizes = JoinSizes(bucket_sets=10, tile_sets=16)
    result_df = near_duplicate_classes(
        make_documents_df(strained, texts), recall=0.9999, sizes=sizes
    )
    assert collect_by_id(
        result_df, "class_id", "n_links"
    ) == brute_force.cluster_by_similarity(texts)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    original = generate_prose(rng, 300)
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 2)) for _ in range(380)
    ]
    documents_df = make_documents_df(spark, dict(enumerate(variants + variants[:20])))
    result_df = near_duplicate_classes(
        documents_df, sizes=JoinSizes(bucket_sets=10, tile_sets=20)
    )
    assert collect_by_id(result_df, "class_id", "n_links") == dict.fromkeys(
        range(400), (0, 399)
    )
    assert tile_row_counts == [0]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
@pytest.mark.parametrize("half", [1, 8])
def test_ring_bounds_produce_no_false_positives(threshold, half):
    rng = random.Random(4)
    original = generate_prose(rng, 104)
    texts = [
        original,
        "",
        *(apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(60)),
    ]
    texts += [original[rng.randrange(90) : -rng.randint(1, 90)] for _ in range(60)]
    contents = pa.array([text.encode() for text in texts])
    all_indices = np.arange(len(texts))
    center_shingles = np.unique(hash_shingles(contents[:1], 5)[0])
    rings = compute_ring_numbers(contents, center_shingles, 5, threshold, half)
    match_mask = rings[:, None] + rings <= 0
    assert (
        pairwise_jaccard(*hash_shingles(contents, 5), all_indices, all_indices)[
            match_mask
        ]
        >= threshold
    ).all()
    assert match_mask.any() == (threshold < 1)
    assert (
        compute_ring_numbers(contents, center_shingles[:0], 5, threshold, half) == half
    ).all()


def test_meets_target_recall_at_threshold_and_rejects_pairs_below_it(spark):
    def make_text(pair_id, num_words):
        return " ".join(f"p{pair_id}w{index}" for index in range(num_words))

    # Keeping 84 of 104 words retains 80 of 100 shingles (Jaccard 0.8); keeping 83 retains 79.
    texts = {2 * pair_id: make_text(pair_id, 104) for pair_id in range(600)}
    texts |= {
        2 * pair_id + 1: make_text(pair_id, 84 if pair_id < 500 else 83)
        for pair_id in range(600)
    }
    link_counts = collect_by_id(
        near_duplicate_classes(make_documents_df(spark, texts), recall=0.95), "n_links"
    )
    assert sum(link_counts[doc_id] for doc_id in range(1000)) >= 0.95 * 1000
    assert not any(link_counts[doc_id] for doc_id in range(1000, 1200))


@pytest.mark.parametrize("shuffled", [False, True])
def test_each_long_chain_forms_one_connected_component(spark, shuffled):
    nodes = random.Random(2).sample(range(60), 60) if shuffled else list(range(60))
    chains = [nodes[:45], nodes[45:]]
    edges = [
        sorted(edge, reverse=True) for chain in chains for edge in zip(chain, chain[1:])
    ]
    with Staging(spark) as staging:
        roots = find_connected_components(
            create_local_df(spark, edges, "node bigint, root bigint"), staging
        ).collect()
    assert sorted(roots) == sorted(
        (n, min(c)) for c in chains for n in c if n != min(c)
    )
