"""Parallel earliest-deadline-first scheduling of one-slot blocks, using only built-in functions.

The queue length at any time depends only on release times, not on which block is served. Each
period derives its carryover blocks from these lengths, without waiting for the previous period.
The assigned slots match those of a single global queue, regardless of the period boundaries.
"""

from pyspark.sql import DataFrame

from matchform.functions.compose import over
from matchform.llm.staging import Staging, stage_persistent_table
from matchform.operators.rows import summarize
from matchform.session import get_shuffle_partitions

_BLOCK_COLUMNS = ["origin", "block", "weight", "release", "deadline"]
_ARRIVAL_ORDER = ["release", "origin"]
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def schedule_earliest_deadline_first(blocks: DataFrame) -> DataFrame:
    """Assign each block a ``slot``, breaking deadline ties by ascending ``origin``.

    Periods are numbered time intervals. Each block must have the ``period`` of its ``release`` and
    the ``last_period`` that starts before its ``deadline``. A feasible schedule must exist.
    """
    with Staging(blocks.sparkSession) as staging:
        queued = staging.table(_with_queue_lengths(blocks))
        released = queued.select(
            *_BLOCK_COLUMNS, "period", "turns", queued.release.alias("first_slot")
        )
        arrivals = staging.table(
            released.unionByName(
                _get_carryover_blocks(queued), allowMissingColumns=True
            )
        )
        period_sizes = summarize(arrivals, ["period"], held="count(*)")
        max_rank = period_sizes.selectExpr("coalesce(max(held) - 1, 0)").first()[0]
        return stage_persistent_table(
            _match_turns_to_blocks(arrivals, max_rank.bit_length())
        )


def _arrival_window(frame: str = "", reverse: bool = False) -> str:
    return over(["period"], _ARRIVAL_ORDER, frame, reverse)


def _with_queue_lengths(blocks: DataFrame) -> DataFrame:
    """Add the queue length at each arrival (``waiting``) and slots used until the next (``turns``).

    ``shortest`` is the minimum queue length over later arrivals in the same period. The
    single-partition window processes only one row of totals per period.
    """
    numbered = blocks.selectExpr("*", f"row_number() {_arrival_window()} - 1 AS place")
    totals = summarize(
        numbered,
        ["period"],
        held="count(*)",
        opens="min(release)",
        delay="max(release - place)",
    )
    preceding_window = f"OVER (ORDER BY period {_PRECEDING_FRAME})"
    periods = totals.selectExpr(
        "*", f"coalesce(sum(held) {preceding_window}, 0) AS before"
    ).selectExpr(
        "period",
        f"before + max(delay - before) {preceding_window} AS free",
        "lead(opens) OVER (ORDER BY period) AS closes",
    )
    queue_length_expr = f"place + greatest(free, max(release - place) {_arrival_window(_CUMULATIVE_FRAME)}) - release"
    gap_expr = f"coalesce(lead(release) {_arrival_window()}, closes) - release"
    return (
        numbered.join(periods, "period")
        .selectExpr(
            *blocks.columns, f"{queue_length_expr} AS waiting", f"{gap_expr} AS gap"
        )
        .selectExpr(
            "* EXCEPT (gap)",
            "least(waiting + 1, gap) AS turns",
            f"min(waiting) {_arrival_window(_PRECEDING_FRAME, reverse=True)} AS shortest",
        )
    )


def _get_carryover_blocks(queued: DataFrame) -> DataFrame:
    """For each period, return earlier blocks that are not yet due and the ``turns`` already used.

    These blocks have lower priority than all other earlier blocks, so one is served only when the
    queue gets too short to hold them all. Replaying those turns leaves exactly the pending blocks.
    """
    periods = summarize(
        queued,
        ["period"],
        lowest="min(waiting)",
        opening="min_by(waiting, struct(release, origin))",
    )
    intervening_window = over(["origin", "block"], ["period"], _PRECEDING_FRAME)
    served_expr = (
        f"excess > greatest(max(excess) {_arrival_window(_PRECEDING_FRAME)}, 0)"
    )
    return (
        queued.filter("last_period > period")
        .selectExpr(
            *_BLOCK_COLUMNS,
            "shortest",
            "explode(sequence(period + 1, last_period)) AS period",
        )
        .join(periods, "period")
        .selectExpr(
            "*", f"least(shortest, min(lowest) {intervening_window}, opening) AS room"
        )
        .selectExpr("*", f"row_number() {_arrival_window()} - room AS excess")
        .selectExpr(*_BLOCK_COLUMNS, "period", f"bigint({served_expr}) AS turns")
    )


def _match_turns_to_blocks(arrivals: DataFrame, rank_bits: int) -> DataFrame:
    """Match each turn to a block by computing the deadline rank it serves, one bit at a time.

    Within a rank range, a turn goes to the upper half only if no block in the lower half is queued,
    which is tracked with a running balance. Each bit adds a sort per period but no shuffle.
    """
    events = (
        arrivals.repartition(get_shuffle_partitions(arrivals.sparkSession), "period")
        .selectExpr(
            "*",
            f"row_number() {_arrival_window()} AS place",
            f"row_number() {over(['period'], ['deadline', 'origin'])} - 1 AS urgency",
        )
        .selectExpr("*", "explode(sequence(0, turns)) AS turn")
        .selectExpr(
            "period",
            "place",
            "turn",
            "if(turn = 0, urgency, 0) AS rank",
            f"if(turn = 0, struct({', '.join(_BLOCK_COLUMNS)}), NULL) AS arrival",
            "if(turn > 0, first_slot + turn - 1, NULL) AS slot",
        )
    )
    for bit in reversed(range(rank_bits)):
        window = ["period", "ranks"], ["place", "turn"]
        balance_expr = f"sum(if(turn > 0, -1, 1 - getbit(rank, {bit}))) {over(*window, _CUMULATIVE_FRAME)}"
        upper_half_expr = f"turn > 0 AND balance < least(min(balance) {over(*window, _PRECEDING_FRAME)}, 0)"
        events = (
            events.selectExpr("*", f"shiftright(rank, {bit + 1}) AS ranks")
            .selectExpr("*", f"{balance_expr} AS balance")
            .selectExpr(
                "* EXCEPT (rank, ranks, balance)",
                f"rank + if({upper_half_expr}, {1 << bit}, 0) AS rank",
            )
        )
    matched = events.selectExpr(
        "arrival.*", f"max(slot) {over(['period', 'rank'])} AS slot"
    )
    return matched.filter("block IS NOT NULL AND slot IS NOT NULL")
