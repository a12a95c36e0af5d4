"""Find guaranteed links within a cluster of similar sets without pairwise comparisons.

Let any set ``C`` be the cluster centre. Two members that together lack ``m`` of its shingles and
add ``a`` others have an intersection of at least ``|C| - m`` and a union of at most ``|C| + a``.
Their Jaccard similarity therefore meets a threshold ``t`` if ``m + t * a <= (1 - t) * |C|``. A
member's contribution to the left side is its distance, and members are bucketed into rings by
distance. Ring 0 ends at half of the right side, so every pair whose ring numbers sum to 0 or less
is linked, and these links can be counted from the ring sizes.

The centre is a majority vote over a subset of members. A poor centre guarantees fewer links but
never produces false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.llm.arrays import flatten_binary_column
from matchform.llm.shingles import build_incidence_pairs, hash_shingles
from matchform.llm.staging import Staging
from matchform.operators.rows import summarize
from matchform.operators.skew import lookup_small

# Default ring for sets whose distance was not computed. It guarantees no links.
UNMEASURED_RING = 1
_RINGS_PER_HALF = 8


def guaranteed_link_condition(left: str, right: str) -> str:
    """Build the SQL condition that all pairs across two (``home``, ``ring``) cells are linked."""
    return f"({left}.home = {right}.home AND {left}.ring + {right}.ring <= 0)"


def assign_rings(members: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Assign each member a ``ring`` by the distance from its ``content`` to its cluster centre.

    ``home`` is the cluster, ``parts`` its partition count and ``number`` the member's partition,
    which must fit in one task. The centre is computed from the first partition. Rings split up the
    remaining comparisons, so a cluster gets about as many rings as it has partitions.
    """

    def compute_centre(partition: pa.Table) -> pa.Table:
        shingles, shingle_ids, _ = build_incidence_pairs(
            *hash_shingles(partition["content"], shingle_words)
        )
        centre = shingles[2 * np.bincount(shingle_ids) > len(partition)]
        return partition.select(["home", "parts"])[:1].append_column(
            "centre", [[centre.tobytes()]]
        )

    def assign_partition_rings(partition: pa.Table, centre_table: pa.Table) -> pa.Table:
        rings = np.full(len(partition), UNMEASURED_RING)
        if len(partition) and len(centre_table):
            centre = flatten_binary_column(centre_table["centre"])[0].view(np.uint64)
            max_ring = min((centre_table["parts"][0].as_py() + 1) // 2, _RINGS_PER_HALF)
            rings = compute_ring_numbers(
                partition["content"], centre, shingle_words, threshold, max_ring
            )
        return pa.table({"doc_id": partition["doc_id"], "ring": rings})

    centres = (
        members.filter("number = 0")
        .groupBy("home")
        .applyInArrow(compute_centre, "home bigint, parts bigint, centre binary")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS number")
    )
    cogrouped = members.groupBy("home", "number").cogroup(
        centres.groupBy("home", "number")
    )
    return cogrouped.applyInArrow(assign_partition_rings, "doc_id bigint, ring bigint")


def compute_ring_numbers(
    contents: pa.Array,
    centre: np.ndarray,
    shingle_words: int,
    threshold: float,
    max_ring: int,
) -> np.ndarray:
    """Return each text's ring, from ``1 - max_ring`` (innermost) to ``max_ring`` (unbounded)."""
    shingles, shingle_ids, set_ids = build_incidence_pairs(
        *hash_shingles(contents, shingle_words)
    )
    intersections = np.bincount(set_ids, np.isin(shingles, centre)[shingle_ids])
    distances = (
        len(centre) - intersections + threshold * (np.bincount(set_ids) - intersections)
    )
    # Shrink the rings by an epsilon so rounding cannot link a pair just below the threshold.
    ring_width = (1 - threshold - 1e-9) * len(centre) / (2 * max_ring)
    return (
        np.searchsorted(
            max(ring_width, 0) * np.arange(1, 2 * max_ring), distances, "right"
        )
        + 1
        - max_ring
    )


def compute_guaranteed_links(members: DataFrame, staging: Staging) -> DataFrame:
    """Return each set's guaranteed ``n_links`` to documents and its component's minimum id.

    ``members`` must have ``doc_id``, ``copies`` and ``cell`` columns. Any cell with a guaranteed
    link also links to its cluster's innermost ring, so those cells form one connected component.
    """
    cells = staging.table(
        summarize(members, ["cell"], held="sum(copies)", first="min(doc_id)")
    )
    left = cells.selectExpr("cell.home", "cell", "first")
    right = cells.selectExpr("cell.home", "cell AS other", "held")
    # The self-join is bounded: a cluster has at most ``2 * _RINGS_PER_HALF`` cells.
    linked_cells = left.join(right, "home").filter(
        guaranteed_link_condition("cell", "other")
    )
    link_counts = summarize(
        linked_cells, ["cell", "first"], reached="sum(held)"
    ).selectExpr(
        "cell", "reached", "min(first) OVER (PARTITION BY cell.home) AS leader"
    )
    return lookup_small(members, staging.table(link_counts), ["cell"]).selectExpr(
        "doc_id",
        f"reached - if({guaranteed_link_condition('cell', 'cell')}, copies, 0) AS n_links",
        "leader",
    )
