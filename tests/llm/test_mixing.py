"""Tests for source mixing: proportions in every prefix and document selection."""

import heapq
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from matchform.llm.mixing import mix_sources
from matchform.sources.tables import create_local_df


def corpus(spark, counts, text_fn=lambda doc_id: "ten bytes."):
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, text_fn(i), source) for i, source in enumerate(sources)]
    return create_local_df(spark, rows, "doc_id bigint, text string, source string")


@pytest.mark.parametrize(
    "quotas",
    [
        {"a": 5, "b": 3, None: 2},
        # Sorting by deadline alone would put the large source many blocks ahead of its target.
        {"large": 30, **{f"small{n}": 1 for n in range(20)}},
        {"a": 17, "b": 13, "c": 11, "d": 7, "e": 1},
    ],
)
def test_every_prefix_is_within_one_block_of_source_targets(spark, quotas):
    period = sum(quotas.values())
    documents = corpus(spark, {source: 3 * quota for source, quota in quotas.items()})
    rows = mix_sources(documents, quotas, 10, period).orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(3 * period))
    scheduled = Counter()
    for prefix_len, row in enumerate(rows, 1):
        assert row.selected and row.release <= row.slot < row.deadline
        pending_deadlines = (
            r.deadline for r in rows[prefix_len:] if r.release <= row.slot
        )
        assert row.deadline <= min(pending_deadlines, default=row.deadline)
        scheduled[row.source] += 1
        assert all(
            abs(scheduled[s] - Fraction(q, period) * prefix_len) < 1
            for s, q in quotas.items()
        )


def test_simple_weight_ratios_are_normalized_exactly(spark):
    mixed_df = mix_sources(
        corpus(spark, {"a": 1, "b": 1, "c": 1}), {"a": 0.1, "b": 0.2, "c": 0.4}
    )
    assert dict(mixed_df.select("source", "weight").collect()) == {
        "a": 1 / 7,
        "b": 2 / 7,
        "c": 4 / 7,
    }


def test_stays_within_one_block_when_sources_outnumber_slots_per_period(strained):
    counts = {None: 600, **{f"host{n}": 2 if n < 150 else 6 for n in range(200)}}
    rows = (
        mix_sources(corpus(strained, counts), counts, 10, 8).orderBy("slot").collect()
    )
    assert [row.slot for row in rows] == list(range(1200))
    scheduled = Counter()
    for prefix_len, row in enumerate(rows, 1):
        assert row.selected and row.release <= row.slot < row.deadline
        assert row.weight == counts[row.source] / 1200
        scheduled[row.source] += 1
        assert all(
            abs(1200 * scheduled[s] - count * prefix_len) < 1200
            for s, count in counts.items()
        )


def test_default_weights_select_all_sources_smaller_than_a_block(spark):
    documents = spark.range(6000).selectExpr(
        "id AS doc_id", "'a' AS text", "id AS source"
    )
    slots = mix_sources(documents).filter("selected").toArrow()["slot"]
    assert sorted(slots.to_pylist()) == list(range(6000))


def test_skewed_sources_track_targets_across_periods_and_small_sources_are_fully_selected(
    spark,
):
    rng = random.Random(4)
    counts = {f"host{n}": int(8 * rng.paretovariate(1.5)) - 7 for n in range(2000)}
    average = Fraction(sum(counts.values()), len(counts))
    capped_total = sum(min(count, average) for count in counts.values())
    shares = {
        source: min(count, average) / capped_total for source, count in counts.items()
    }
    selected_df = mix_sources(corpus(spark, counts), block_bytes=2).filter("selected")
    rows = selected_df.select("source", "block", "slot", "weight").collect()
    assert max(row.slot for row in rows) > 15 * 4096
    selected_counts = Counter(row.source for row in rows)
    assert (
        sum(
            count - selected_counts[s]
            for s, count in counts.items()
            if count <= average
        )
        == 0
    )
    for source, block, slot, weight in rows:
        # A source lags its target most just before one of its blocks and leads it most just after.
        assert (
            shares[source] * slot - block < 1
            and block + 1 - shares[source] * (slot + 1) < 1
        )
        assert weight == float(shares[source])


def compute_reference_schedule(counts, weights):
    """Return each block's release, deadline and slot using one earliest-deadline-first queue."""
    total_weight = sum(map(Fraction, weights.values()))
    strides = {
        source: total_weight / Fraction(weight) for source, weight in weights.items()
    }
    blocks = [(s, j) for s, count in counts.items() for j in range(count)]
    unreleased = [
        (math.floor(j * strides[s]), math.ceil((j + 1) * strides[s]), s, j)
        for s, j in blocks
    ]
    unreleased.sort(reverse=True)
    slot, queue, result = 0, [], {}
    while unreleased or queue:
        slot = slot if queue else unreleased[-1][0]
        while unreleased and unreleased[-1][0] <= slot:
            release, *rest = unreleased.pop()
            heapq.heappush(queue, (*rest, release))
        deadline, source, block, release = heapq.heappop(queue)
        result[source, block] = release, deadline, slot
        slot += 1
    return result


@pytest.mark.parametrize(
    ("sources", "resolution"), [(4, 1), (15, 7), (60, 1), (60, 4096)]
)
def test_schedule_matches_single_queue_including_surplus_blocks(
    spark, sources, resolution
):
    rng = random.Random(sources)
    weights = {f"host{n}": rng.uniform(0.1, 1) ** 3 for n in range(sources)} | {
        "rare": 2**-40
    }
    counts = {
        s: int(100 * weight) + rng.choice([1, 2, 40]) for s, weight in weights.items()
    }
    rows = mix_sources(corpus(spark, counts), weights, 10, resolution).collect()
    actual = {
        (row.source, row.block): (row.release, row.deadline, row.slot) for row in rows
    }
    assert len(rows) == len(actual) and actual == compute_reference_schedule(
        counts, weights
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_selection_stops_when_a_source_is_exhausted(spark):
    documents = corpus(spark, {"web": 100, "books": 10, "unwanted": 5})
    rows = mix_sources(documents, {"web": 3, "books": 1, "absent": 9}, 10).collect()
    assert len(rows) == 115
    assert Counter(row.source for row in rows if row.selected) == {
        "web": 30,
        "books": 10,
    }
    assert {(row.weight, row.slot) for row in rows if row.source == "unwanted"} == {
        (0, None)
    }


def test_default_weights_downsample_dominant_source_without_stopping_at_tiny_source(
    spark,
):
    mixed_df = mix_sources(
        corpus(spark, {"hot": 299, "a": 50, "b": 50, None: 1}), block_bytes=10
    )
    selected_counts = Counter(
        row.source for row in mixed_df.filter("selected").collect()
    )
    assert selected_counts == pytest.approx(
        {"hot": 100, "a": 50, "b": 50, None: 1}, abs=1
    )


def test_offsets_are_contiguous_and_independent_of_partition_count(spark):
    def mix_with_partitions(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        documents = corpus(
            session, {"a": 200, "b": 90}, lambda i: "é" * (i % 50) or None
        )
        return (
            mix_sources(documents, block_bytes=64)
            .orderBy("slot", "source_offset")
            .collect()
        )

    rows, offsets = mix_with_partitions(1), Counter()
    for row in rows:
        assert (row.source_offset, row.n_bytes) == (
            offsets[row.source],
            2 * (row.doc_id % 50) or 1,
        )
        offsets[row.source] += row.n_bytes
    assert mix_with_partitions(13) == rows


def test_rejects_invalid_settings(spark):
    documents = corpus(spark, {"a": 1, "b": 1, "c": 1})
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents, {"a": -1})
    with pytest.raises(ValueError, match="at least 1"):
        mix_sources(documents, resolution=0)
    with pytest.raises(ValueError, match="too small"):
        mix_sources(documents, {"a": 1, "b": 1e-30})
