"""Mix sources to target weights with proportionate-fair scheduling, using only built-in functions.

Each source is split into equal-sized blocks, and the mixture has one block per slot. Block ``j`` of
a source with weight ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``
(Baruah, Cohen, Plaxton and Varvel, 1996). Earliest-deadline-first meets all those deadlines, so in
every prefix of the mixture each source is less than one block away from its target share.

Weights are stored as integer ratios, and every release and deadline is computed from the start of
the mixture, so rounding error does not accumulate with mixture length or source count.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.compose import double, over
from matchform.llm.corpus import deduplicate_by_id
from matchform.llm.scheduling import schedule_earliest_deadline_first
from matchform.llm.staging import stage_persistent_table
from matchform.operators.rows import summarize
from matchform.session import get_shuffle_partitions
from matchform.sources.tables import create_local_df

_WIDE_DECIMAL_TYPE = "decimal(38, 0)"
# Leaves 13 of the 38 decimal digits for the block index.
_MAX_INTEGER_WEIGHT = 10**25
_MAX_SLOT = 2**62


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_bytes: int = 4096,
    resolution: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a weighted mixture by interleaving blocks of text.

    ``weights`` are relative, and unlisted sources get zero weight. By default a source's weight is
    its block count capped at the mean, which downsamples large sources and preserves small ones.
    A source's documents are shuffled by ``seed``, and each belongs to the block in which it starts.
    About ``resolution`` blocks are scheduled together, or one per source if that is more. This
    affects performance but not the result.

    Returns each document's ``source``, ``n_bytes``, source ``weight``, ``source_offset`` in bytes,
    ``block`` with its ``release``, ``deadline`` and ``slot``, and a ``selected`` flag. The mixture
    consists of the selected rows ordered by ``slot`` and ``source_offset``. It ends when the first
    source is exhausted, so the unselected rows are a uniform sample of the surplus.

    Deadline ties are broken by source sort order, and null is treated as a regular source. Null or
    empty text counts as one byte. Rows with a null id are dropped, and duplicate ids keep the text
    that sorts last. Other columns are ignored. Empty input produces an empty result.
    """
    if weights is not None and not all(
        0 <= weight < float("inf") for weight in weights.values()
    ):
        raise ValueError("weights must be finite and not negative")
    if min(block_bytes, resolution) < 1:
        raise ValueError("block_bytes and resolution must be at least 1")
    doc_sizes_df = stage_persistent_table(
        deduplicate_by_id(documents).selectExpr(
            "doc_id",
            "struct(string(source) AS name) AS origin",
            "bigint(greatest(octet_length(text), 1)) AS n_bytes",
            f"xxhash64(bigint(doc_id), {seed}) AS draw",
        )
    )
    offsets_df, totals_df = _with_offsets(doc_sizes_df, "origin", "n_bytes", "doc_id")
    block_counts_df = totals_df.selectExpr(
        "origin", f"(total - 1) DIV {block_bytes} + 1 AS blocks"
    )
    targets_df = stage_persistent_table(
        _compute_source_targets(block_counts_df, weights)
    )
    num_sources, total_weight, max_cycles = targets_df.selectExpr(
        "count(*)",
        "coalesce(sum(target), 1)",
        "coalesce(max(blocks / double(target)), 0)",
    ).first()
    if max_cycles * int(total_weight) >= _MAX_SLOT:
        raise ValueError(
            "a weight is too small for its slots to be numbered; make it 0"
        )
    blocks_df, end_slot = _plan_blocks(
        targets_df, int(total_weight), max(resolution, num_sources)
    )
    return (
        offsets_df.selectExpr("*", f"offset DIV {block_bytes} AS block")
        .join(
            schedule_earliest_deadline_first(blocks_df).hint("shuffle_hash"),
            ["origin", "block"],
            "left",
        )
        .selectExpr(
            "doc_id",
            "origin.name AS source",
            "n_bytes",
            "coalesce(weight, 0) AS weight",
            "offset AS source_offset",
            "block",
            "release",
            "deadline",
            "slot",
            f"coalesce(slot < {end_slot}, false) AS selected",
        )
    )


def _with_offsets(
    df: DataFrame, group_col: str, value_col: str, tie_break_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a per-group exclusive prefix sum as ``offset``, and each group's ``total``.

    Rows are ordered by the ``draw`` hash, whose leading bits split a group into evenly sized buckets.
    Running sums are computed within buckets and over their totals, so no task sees a whole group.
    """
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    keys = [group_col, "stratum"]
    bucketed_df = df.selectExpr("*", f"shiftright(draw, {64 - bucket_bits}) AS stratum")
    bucket_totals_df = stage_persistent_table(
        summarize(bucketed_df, keys, held=f"sum({value_col})").selectExpr(
            "*", f"sum(held) {over([group_col], ['stratum'])} - held AS before"
        )
    )
    offset_expr = f"before + sum({value_col}) {over(keys, ['draw', tie_break_col])} - {value_col} AS offset"
    offsets_df = bucketed_df.join(bucket_totals_df, keys).selectExpr(
        *df.columns, offset_expr
    )
    return offsets_df, summarize(bucket_totals_df, [group_col], total="sum(held)")


def _compute_source_targets(
    block_counts_df: DataFrame, weights: Mapping[str | None, float] | None
) -> DataFrame:
    """Return the sources included in the mixture, with relative integer weights in ``target``."""
    if weights is None:
        num_sources, total_blocks = block_counts_df.selectExpr(
            "count(*)", "coalesce(sum(blocks), 0)"
        ).first()
        target_expr = f"least(CAST(blocks AS {_WIDE_DECIMAL_TYPE}) * {num_sources}, {total_blocks})"
        return block_counts_df.selectExpr("*", f"{target_expr} AS target")
    spark = block_counts_df.sparkSession
    positive_weights = [
        (name, float(weight)) for name, weight in weights.items() if weight > 0
    ]
    weights_df = create_local_df(spark, positive_weights, "name string, weight double")
    matched_df = block_counts_df.join(
        F.broadcast(weights_df), F.expr("origin.name <=> name")
    )
    # Safe to collect: at most one row per entry in ``weights``.
    rows = matched_df.select("name", "blocks", "weight").collect()
    int_weights = _to_integer_weights([row.weight for row in rows])
    target_rows = [
        (row.name, row.blocks, str(int_weight))
        for row, int_weight in zip(rows, int_weights)
    ]
    return create_local_df(
        spark, target_rows, "name string, blocks bigint, target string"
    ).selectExpr(
        "struct(name) AS origin",
        "blocks",
        f"CAST(target AS {_WIDE_DECIMAL_TYPE}) AS target",
    )


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale weights to integers, preserving ratios to 25 digits. A float like 0.1 counts as 1/10."""
    approximations = (Fraction(weight).limit_denominator() for weight in weights)
    ratios = [
        approx if float(approx) == w else Fraction(w)
        for approx, w in zip(approximations, weights)
    ]
    total = sum(ratios)
    shares = [ratio / total for ratio in ratios]
    scale = min(math.lcm(*(share.denominator for share in shares)), _MAX_INTEGER_WEIGHT)
    return [math.ceil(share * scale) for share in shares]


def _plan_blocks(
    targets_df: DataFrame, total_weight: int, size: int
) -> tuple[DataFrame, int]:
    """Return all blocks with their scheduling windows and periods, and the mixture's end slot.

    The end slot is the slot by which the first source is exhausted.
    """
    cycle_expr = f"CAST({total_weight} AS {_WIDE_DECIMAL_TYPE})"
    last_slots_df = targets_df.selectExpr(
        "target", f"(blocks * {cycle_expr} - 1) DIV target AS last"
    )
    last_slots_df = last_slots_df.selectExpr("*", "length(bin(last)) AS bits")
    # Safe to collect: at most one row per bit of a slot number.
    last_slot_groups = sorted(
        summarize(
            last_slots_df, ["bits"], target="sum(target)", last="min(last)"
        ).collect()
    )
    exhausted_shares = {
        1 << row.bits: Fraction(int(row.target), total_weight)
        for row in last_slot_groups
    }
    blocks_df = (
        targets_df.selectExpr(
            "*", f"explode(sequence(0L, blocks - 1, {size}L)) AS first"
        )
        .repartition(get_shuffle_partitions(targets_df.sparkSession), "origin", "first")
        .selectExpr(
            "*", f"explode(sequence(first, least(first + {size}, blocks) - 1)) AS block"
        )
        .selectExpr(
            "origin",
            "block",
            f"double(target) / {double(total_weight)} AS weight",
            f"block * {cycle_expr} DIV target AS release",
            f"((block + 1) * {cycle_expr} - 1) DIV target + 1 AS deadline",
        )
        .selectExpr(
            "*",
            f"{_period_expr('release', exhausted_shares, size)} AS period",
            f"{_period_expr('deadline - 1', exhausted_shares, size)} AS last_period",
        )
    )
    return blocks_df, min((row.last + 1 for row in last_slot_groups), default=0)


def _period_expr(slot: str, exhausted_shares: Mapping[int, Fraction], size: int) -> str:
    """Build a SQL expression that maps a slot to its scheduling period.

    Periods lengthen as sources are exhausted, so each holds about ``size`` blocks.
    ``exhausted_shares`` maps ascending slots to the additional share of the mixture exhausted by each.
    """
    cases = []
    start = 0
    first_period = 0
    remaining_share = 1
    for end, share in exhausted_shares.items():
        length = min(size // remaining_share, end)
        cases.append(
            f"WHEN {slot} < {end} THEN {first_period} + ({slot} - {start}) DIV {length}"
        )
        first_period += (end - start - 1) // length + 1
        start = end
        remaining_share = remaining_share - share
    return f"CASE {' '.join(cases)} END" if cases else "0L"
