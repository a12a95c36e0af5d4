"""Jaccard self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

1. Deduplicate identical shingle sets and represent each by a MinHash sketch of sampled tokens.
2. In each run, bucket all sets by one sampled token and recursively split large buckets by another.
   Two sets stay together at each split with probability equal to their similarity. Repeat until a
   pair at the threshold has shared a leaf bucket with the target probability.
3. Compare the sketches in small buckets by brute force to produce candidate groups.
4. Verify candidates exactly. Runs find largely the same groups, so each candidate is first assigned
   one home group. Every pair of sets then belongs to one tile and is compared and counted once.

No step materializes all pairs of a group. When a home group is too large for one tile, ``rings``
counts the links implied by distance to a common centre in linear time. Only the remaining pairs
are compared, in quadratic time, using matrix products over tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    split_batches,
    label_components,
)
from matchform.llm.components import find_connected_components
from matchform.llm.corpus import deduplicate_by_id, select_utf8_content
from matchform.llm.rings import (
    UNMEASURED_RING,
    assign_rings,
    guaranteed_link_condition,
    compute_guaranteed_links,
)
from matchform.llm.shingles import SKETCH_SIZE, pairwise_jaccard, minhash, hash_shingles
from matchform.llm.staging import Staging, stage_persistent_table
from matchform.operators.rows import summarize, union_batches
from matchform.operators.skew import lookup, lookup_small
from matchform.sources.scratch import broadcast_if_small

_PORTION_BYTES = 1 << 19
_SHARD_SETS = 10_000
# Split depth assumed when planning the initial runs. More runs are added if paths get deeper.
_PLANNED_DEPTH = 4
# A pair is a candidate if its sketch similarity is at most this many std devs below the threshold.
_SKETCH_DEVIATIONS = 4.5

_SKETCHES = "doc_id bigint, digest binary, n_shingles bigint, sketch binary"
_SUSPECTS = "doc_id bigint, path bigint, leader bigint"
_LINKS = "doc_id bigint, n_links bigint, leader bigint"


@dataclass(frozen=True)
class JoinSizes:
    """Size limits that control how the join is partitioned.

    Buckets with at most ``bucket_sets`` sets are not split further. Each side of a tile holds about
    ``tile_sets`` sets or ``tile_shingles`` shingles, whichever limit is reached first.
    """

    bucket_sets: int = 500
    tile_sets: int = 1000
    tile_shingles: int = 500_000


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    seed: int = 0,
    sizes: JoinSizes = JoinSizes(),
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Every link is verified against the full sets of 64-bit shingle hashes. A pair at the threshold
    in the densest part of the corpus is found with a probability of about ``recall``; for other
    pairs the probability is much higher. Exact duplicates are always linked.

    Returns one row per document with ``class_id`` (the minimum id in its connected component) and
    ``n_links`` (the number of other documents similar to it). Words are not normalised. A text
    shorter than one shingle links only to texts with the same words, so null, empty and blank texts
    form one class. Rows with a null id are dropped, and for duplicate ids the text that sorts last
    is used. Extra columns are ignored. Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words >= 1):
        raise ValueError(
            "need 0 < threshold <= 1, 0 < recall < 1 and shingle_words >= 1"
        )
    texts = select_utf8_content(deduplicate_by_id(documents))
    with Staging(documents.sparkSession) as staging:
        sketches = staging.table(
            texts.mapInArrow(partial(_compute_sketches, size=shingle_words), _SKETCHES)
        )
        distinct_sets = staging.table(
            summarize(
                sketches,
                ["digest"],
                doc_id="min(doc_id)",
                copies="count(*)",
                n_shingles="any_value(n_shingles)",
                sketch="any_value(sketch)",
            )
        )
        with Staging(documents.sparkSession) as temp_staging:
            buckets = _build_buckets_for_recall(
                distinct_sets, threshold, recall, seed, sizes, temp_staging
            )
            candidates = staging.table(
                _find_candidate_groups(buckets, threshold, sizes)
            )

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _verify_tile_pairs(tile, shingle_words, threshold)

        home_groups = staging.table(
            _assign_home_groups(candidates, distinct_sets, sizes)
        )
        cell_members = _assign_cells(
            home_groups, texts, shingle_words, threshold, staging
        )
        tiles = _tiles(candidates, cell_members, texts, staging)
        verified_links = tiles.groupBy("tile").applyInArrow(verify_tile, _LINKS)
        links = staging.table(
            verified_links.unionByName(compute_guaranteed_links(cell_members, staging))
        )
        roots = find_connected_components(
            links.selectExpr("doc_id AS node", "leader AS root"), staging
        )
        partial_results = [
            distinct_sets.selectExpr(
                "doc_id", "digest", "copies - 1 AS n_links", "doc_id AS root"
            ),
            links.select("doc_id", "n_links"),
            roots.withColumnRenamed("node", "doc_id"),
        ]
        classes = summarize(
            union_batches(partial_results),
            ["doc_id"],
            digest="max(digest)",
            class_id="min(root)",
            n_links="sum(n_links)",
        )
        classes = staging.table(classes.drop("doc_id"))
        members = sketches.select("doc_id", "digest")
        return stage_persistent_table(
            lookup(members, classes, ["digest"]).drop("digest")
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _PORTION_BYTES):
        hashes, offsets = hash_shingles(batch["content"], size)
        sketches = minhash(hashes, offsets).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": [
                    blake2b(hashes[start:end], digest_size=16).digest()
                    for start, end in pairwise(offsets)
                ],
                "n_shingles": np.diff(offsets),
                "sketch": to_binary_column(
                    sketches, SKETCH_SIZE * np.arange(len(offsets))
                ),
            }
        )


def _sketch_token_at(sketch: str, position: str) -> str:
    return f"substring({sketch}, 1 + 4 * int({position}), 4)"


def _extend_path(path: str) -> str:
    """Build SQL that hashes a path with the sketch token at a position derived from that path."""
    return f"xxhash64({path}, {_sketch_token_at('sketch', f'pmod({path}, {SKETCH_SIZE})')})"


def _min_sketch_matches(threshold: float) -> int:
    """Return the minimum number of matching sketch positions for a candidate pair."""
    stddev = math.sqrt(SKETCH_SIZE * threshold * (1 - threshold))
    return math.floor(SKETCH_SIZE * threshold - _SKETCH_DEVIATIONS * stddev)


def _build_buckets_for_recall(
    sets: DataFrame,
    threshold: float,
    recall: float,
    seed: int,
    sizes: JoinSizes,
    staging: Staging,
) -> DataFrame:
    """Return the leaf buckets from enough runs to reach the target recall.

    A run of depth ``d`` misses a pair at the threshold with probability at most
    ``1 - threshold ** d``, and runs choose their paths independently.
    """
    buckets, depths, miss_prob = [], [], 1.0
    while miss_prob > 1 - recall:
        run_miss_prob = max(1 - threshold ** max(depths, default=_PLANNED_DEPTH), 1e-9)
        extra_runs = math.ceil(math.log((1 - recall) / miss_prob, run_miss_prob))
        runs = range(len(depths), len(depths) + max(extra_runs, 1))
        new_buckets, new_depths = _split_into_buckets(
            sets, runs, seed, _min_sketch_matches(threshold), sizes, staging
        )
        buckets, depths = buckets + new_buckets, depths + new_depths
        miss_prob = math.prod(1 - threshold**depth for depth in depths)
    return union_batches(buckets)


def _split_into_buckets(
    sets: DataFrame,
    runs: range,
    seed: int,
    agreement: int,
    sizes: JoinSizes,
    staging: Staging,
) -> tuple[list[DataFrame], list[int]]:
    """Bucket the sets for several runs at once and return the leaf buckets and each run's depth.

    A large bucket also becomes a leaf if two randomly sampled members have similar sketches.
    Splitting would barely shrink it, and the expected cost of comparing all its pairs is on the
    order of its number of similar pairs.
    """
    keys = ["run", "path"]
    bucket_aggs = {"size": "count(*)", "leader": "min(doc_id)"}
    is_oversized = f"size > {sizes.bucket_sets}"
    samples_match = f"""size(filter(sequence(0, {SKETCH_SIZE - 1}), i ->
        {_sketch_token_at("one", "i")} = {_sketch_token_at("another", "i")})) >= {agreement}"""

    # The first split leaves most sets in singleton buckets, so run it without shuffling sketches.
    assignments = sets.selectExpr(
        "*", f"explode(sequence({runs[0]}, {runs[-1]})) AS run"
    ).selectExpr("doc_id", "run", f"{_extend_path(f'xxhash64({seed}, run)')} AS path")
    buckets = summarize(assignments, keys, **bucket_aggs).filter("size > 1")
    buckets = staging.table(buckets.selectExpr("*", f"{is_oversized} AS split"))
    members = lookup_small(assignments, buckets, keys).join(
        sets.select("doc_id", "sketch"), "doc_id"
    )

    leaf_buckets, depths = [], dict.fromkeys(runs, 1)
    while True:
        members = staging.table(members)
        leaf_buckets.append(members.filter("NOT split"))
        active_runs = buckets.filter("split").selectExpr("collect_set(run)").first()[0]
        if not active_runs:
            return leaf_buckets, list(depths.values())
        depths |= {run: depths[run] + 1 for run in active_runs}
        assignments = members.filter("split").selectExpr(
            "doc_id", "run", f"{_extend_path('path')} AS path", "sketch"
        )
        buckets = summarize(
            assignments,
            keys,
            **bucket_aggs,
            one="min_by(sketch, xxhash64(doc_id, path))",
            another="max_by(sketch, xxhash64(doc_id, path))",
        ).selectExpr(
            *keys, *bucket_aggs, f"{is_oversized} AND NOT {samples_match} AS split"
        )
        buckets = staging.table(buckets.filter("size > 1"))
        members = lookup_small(assignments, buckets, keys)


def _find_candidate_groups(
    buckets: DataFrame, threshold: float, sizes: JoinSizes
) -> DataFrame:
    """Return groups of potentially similar sets, keyed by ``path`` and minimum id (``leader``)."""
    min_matches = _min_sketch_matches(threshold)

    def compare_sketches(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("path", "ascending"), ("doc_id", "ascending")])
        doc_ids = shard["doc_id"].to_numpy()
        paths = shard["path"].to_numpy()
        sketches = (
            flatten_binary_column(shard["sketch"])[0]
            .view(np.uint32)
            .reshape(-1, SKETCH_SIZE)
        )
        bucket_ends = np.searchsorted(paths, paths, "right")
        rows, pairs = np.arange(len(paths)), []
        for offset in range(1, int((bucket_ends - rows).max()) + 1):
            rows = rows[rows + offset < bucket_ends[rows]]
            matched = rows[
                (sketches[rows] == sketches[rows + offset]).sum(axis=1) >= min_matches
            ]
            pairs.append((matched, matched + offset))
        labels = label_components(len(paths), *np.concatenate(pairs, axis=1))
        table = pa.table({"doc_id": doc_ids, "path": paths, "leader": doc_ids[labels]})
        return table.filter(np.bincount(labels)[labels] > 1)

    small_buckets = buckets.filter(f"size <= {sizes.bucket_sets}")
    shard_expr = f"pmod(path, {1 + small_buckets.count() // _SHARD_SETS}) AS shard"
    shards = small_buckets.selectExpr("doc_id", "path", "sketch", shard_expr).groupBy(
        "shard"
    )
    dense_buckets = buckets.filter(f"size > {sizes.bucket_sets}").select(
        "doc_id", "path", "leader"
    )
    return shards.applyInArrow(compare_sketches, _SUSPECTS).unionByName(dense_buckets)


def _assign_home_groups(
    suspects: DataFrame, sets: DataFrame, sizes: JoinSizes
) -> DataFrame:
    """Assign each candidate a ``home`` (its minimum group leader) and ``load`` (tile fraction)."""
    load_expr = (
        f"greatest(1 / {sizes.tile_sets}, n_shingles / {sizes.tile_shingles}) AS load"
    )
    home_groups = summarize(suspects, ["doc_id"], home="min(leader)")
    return home_groups.join(sets.selectExpr("doc_id", "copies", load_expr), "doc_id")


def _partition_members(members: DataFrame, key: str, staging: Staging) -> DataFrame:
    """Hash-partition each key's rows into ``parts`` that fit a tile side, indexed by ``number``."""
    partition_counts = staging.table(summarize(members, [key], parts="ceil(sum(load))"))
    partition_expr = "pmod(xxhash64(doc_id), parts) AS number"
    return lookup_small(members, partition_counts, [key]).selectExpr(
        "*", partition_expr
    )


def _assign_cells(
    home_groups: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    staging: Staging,
) -> DataFrame:
    """Assign each candidate a ``cell``: its home group, plus a ring if the group exceeds a tile."""
    with Staging(home_groups.sparkSession) as temp_staging:
        oversized = temp_staging.table(
            _partition_members(home_groups, "home", temp_staging).filter("parts > 1")
        )
        if oversized.isEmpty():
            with_rings = home_groups.selectExpr("*", "bigint(NULL) AS ring")
        else:
            members = temp_staging.table(
                texts.join(broadcast_if_small(oversized), "doc_id")
            )
            rings = temp_staging.table(assign_rings(members, shingle_words, threshold))
            with_rings = home_groups.join(rings, "doc_id", "left")
        cell_expr = f"struct(home, coalesce(ring, {UNMEASURED_RING}) AS ring) AS cell"
        return staging.table(
            with_rings.selectExpr("doc_id", "copies", "load", cell_expr)
        )


def _tiles(
    suspects: DataFrame, residents: DataFrame, texts: DataFrame, staging: Staging
) -> DataFrame:
    """Replicate each candidate's text to every ``tile`` that has it on the left or right side.

    A tile pairs two cell partitions that share a candidate group. Cell pairs whose rings already
    guarantee all their links are pruned before their partitions are joined.
    """
    partitioned = _partition_members(residents, "cell", staging)
    partitioned = staging.table(
        partitioned.selectExpr("doc_id", "copies", "struct(cell, number) AS part")
    )
    partitioned = broadcast_if_small(partitioned)

    group_keys = ["path", "leader"]
    left_parts = staging.table(
        suspects.join(partitioned, "doc_id").select(*group_keys, "part").distinct()
    )
    right_parts = left_parts.selectExpr(*group_keys, "part.cell", "part AS other")
    tiles = (
        left_parts.join(right_parts.drop("other").distinct(), group_keys)
        .filter(
            f"part.cell <= cell AND NOT {guaranteed_link_condition('part.cell', 'cell')}"
        )
        .join(right_parts, [*group_keys, "cell"])
        .filter("part <= other")
    )
    tile_sides = (
        tiles.selectExpr("struct(part AS one, other) AS tile")
        .distinct()
        .selectExpr(
            "tile", "explode(array_distinct(array(tile.one, tile.other))) AS part"
        )
    )
    return (
        texts.join(partitioned, "doc_id")
        .join(broadcast_if_small(staging.table(tile_sides)), "part")
        .selectExpr("*", "part = tile.one AS on_left", "part = tile.other AS on_right")
        .drop("part")
    )


def _verify_tile_pairs(tile: pa.Table, size: int, threshold: float) -> pa.Table:
    """Return each linked set's document link count and minimum connected id within a tile."""
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    is_similar = (
        pairwise_jaccard(*hash_shingles(tile["content"], size), left, right)
        >= threshold
    )
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if len(left) == len(tile) else is_similar
    )
    src, dst = left[rows], right[columns]
    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    leaders = doc_ids[label_components(len(tile), src, dst)]
    table = pa.table(
        {"doc_id": doc_ids, "n_links": n_links.astype(np.int64), "leader": leaders}
    )
    return table.filter(n_links > 0)
