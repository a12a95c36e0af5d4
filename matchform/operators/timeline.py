"""Exact, skew-resistant window functions over ordered histories of any length.

A standard window processes each entity in one task, so a team with a third of all games, or a
global ordering, would bottleneck the job. This module range-partitions long histories into
consecutive *slices* at sampled boundaries and evaluates the window per slice. Each slice needs
little from earlier slices: a few lookback rows and the running totals. Both are computed from the
key columns with map-side aggregation, so the table itself is still read once and shuffled once.
Without long histories, the plan is a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.compose import (
    alias_columns,
    array,
    with_optimizer_barrier,
    over,
    struct,
)
from matchform.operators.landmarks import RangeBoundaries
from matchform.operators.rows import first_rows, summarize
from matchform.operators.skew import (
    SAMPLE_SEED,
    HotKeys,
    composite_key_expr,
    rows_per_slice,
    get_sample_rate,
)
from matchform.session import get_slice_rows
from matchform.sources.scratch import broadcast_if_small, materialize


@dataclass(frozen=True)
class RollingAggregate:
    """A SQL aggregate over up to ``rows`` preceding rows, excluding the current row."""

    aggregate: str
    rows: int


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a SQL expression over a history, including the current row."""

    value: str


ROW_NUMBER = RunningSum("1")

# A strategy for co-locating the rows of each key in one partition.
Gather = Callable[[DataFrame, Sequence[str]], DataFrame]


def by_shuffle(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``. This is the default ``Gather`` strategy."""
    return rows.repartition(*keys)


class Timeline:
    """Each entity's rows in ascending order, nulls last. An empty ``entity`` orders rows globally.

    ``order_by`` should be unique within an entity, since ties cannot be split across slices.
    ``rows`` must be cheap to re-read: a scan or a materialized DataFrame. Otherwise, pass the table
    it was derived from as ``like``. Long histories are then detected in that table, and ``rows`` is
    materialized only if any are found. ``longest`` is an optional upper bound on the length of a
    history. ``gather`` co-locates rows for ``RollingAggregate`` windows.
    """

    def __init__(
        self,
        rows: DataFrame,
        entity: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
        longest: int | None = None,
        gather: Gather = by_shuffle,
    ):
        self.entity = list(entity)
        self._order_by = list(order_by)
        self._gather = gather
        sort_key_fields = {"entity": composite_key_expr(entity)}
        for index, column in enumerate(order_by):
            sort_key_fields |= {
                f"missing{index}": f"{column} IS NULL",
                f"value{index}": column,
            }
        self._place = struct(sort_key_fields)

        self._cuts = None
        if slice_plan := self._plan_slicing(rows if like is None else like, longest):
            rows = rows if like is None else materialize(rows)
            self._cuts = self._find_cuts(rows, *slice_plan)
        if self._cuts:
            self._sliced = self._assign_slices(rows)
        else:
            self._sliced = rows.selectExpr("*", with_optimizer_barrier({"_slice": "0"}))

    def with_columns(self, **columns: RollingAggregate | RunningSum) -> DataFrame:
        """Return all rows with the given window columns added."""
        lookbacks = [
            spec.rows for spec in columns.values() if isinstance(spec, RollingAggregate)
        ]
        running_sums = {
            name: spec.value
            for name, spec in columns.items()
            if isinstance(spec, RunningSum)
        }

        if self._cuts and lookbacks:
            rows = self._with_lead_ins(max(lookbacks))
        else:
            rows = self._sliced.selectExpr("*", "true AS _own")
        if lookbacks:
            rows = self._in_order(rows)
        window_exprs = {name: self._window(spec) for name, spec in columns.items()}
        rows = rows.selectExpr("*", *alias_columns(window_exprs)).filter("_own")
        if self._cuts and running_sums:
            rows = self._add_sums_before_slices(rows, running_sums)
        return rows.drop("_slice", "_last_slice", "_own")

    def rows_at(self, indexes: Sequence[str]) -> DataFrame:
        """Return the rows at ``indexes`` in each history, with ``row_index`` and ``history_rows``.

        Each index is a zero-based SQL expression that may reference ``history_rows``. All slices
        are counted, but only those containing a requested row are sorted.
        """
        keys = [*self.entity, "_slice"]
        indexes_expr = array(f"bigint({index})" for index in indexes)
        # These windows process one row per entity and slice, so even a global ordering is cheap.
        targets = (
            summarize(self._sliced, keys, _rows="count(*)")
            .selectExpr(
                "*",
                with_optimizer_barrier({"_entity": composite_key_expr(self.entity)}),
            )
            .selectExpr(
                f"{composite_key_expr(keys)} AS _holder",
                "_rows",
                f"sum(_rows) {over(['_entity'])} AS history_rows",
                f"sum(_rows) {over(['_entity'], ['_slice'])} - _rows AS _start",
            )
            .selectExpr("*", f"posexplode({indexes_expr}) AS (_wish, row_index)")
            .filter("row_index >= _start AND row_index < _start + _rows")
        )
        # One row per entity and index.
        targets = (
            broadcast_if_small(materialize(targets))
            if self.entity
            else F.broadcast(targets)
        )
        row_number_expr = f"row_number() {over(['_holder', '_wish'], self._order_by)}"
        return (
            self._sliced.selectExpr("*", f"{composite_key_expr(keys)} AS _holder")
            .join(targets, "_holder")
            .selectExpr("*", f"_start + {row_number_expr} - 1 AS _index")
            .filter("_index = row_index")
            .drop(
                "_holder", "_slice", "_last_slice", "_rows", "_start", "_wish", "_index"
            )
        )

    def _plan_slicing(
        self, rows: DataFrame, longest: int | None
    ) -> tuple[int, DataFrame | None] | None:
        """Return the slice size and the hot keys to split, or ``None`` if no split is needed."""
        spark = rows.sparkSession
        if longest is None and not self.entity:
            longest = rows.count()
        if longest is not None and longest <= get_slice_rows(spark):
            return None
        if not self.entity:
            return rows_per_slice(spark, longest), None
        hot_keys = HotKeys(rows, self.entity)
        return (
            None if hot_keys.ways is None else (hot_keys.rows_per_slice, hot_keys.ways)
        )

    def _find_cuts(
        self, rows: DataFrame, slice_size: int, hot_keys: DataFrame | None
    ) -> RangeBoundaries:
        """Find evenly spaced range boundaries in each long history, numbered from 1 to ``cuts``.

        The sample sorted here contains a fixed number of rows per slice.
        """
        sort_keys = rows.selectExpr(f"{self._place} AS place")
        if hot_keys is not None:
            sort_keys = sort_keys.join(
                hot_keys, F.expr("place.entity = _key"), "left_semi"
            )
        sample_rate = get_sample_rate(slice_size)
        step = round(sample_rate * slice_size)
        return RangeBoundaries(
            sort_keys.sample(sample_rate, SAMPLE_SEED)
            .selectExpr("place", "place.entity")
            .selectExpr(
                "place",
                f"row_number() {over(['entity'], ['place'])} - 1 AS earlier",
                f"count(*) {over(['entity'])} AS sampled",
            )
            .filter(f"earlier > 0 AND earlier % {step} = 0")
            .selectExpr(
                "place",
                f"int(earlier DIV {step}) AS cut_no",
                f"int((sampled - 1) DIV {step}) AS cuts",
            )
        )

    def _assign_slices(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice id and the id of the last slice in its history."""
        next_boundary = RangeBoundaries.AHEAD
        has_next_slice = (
            f"{next_boundary}.place.entity = {composite_key_expr(self.entity)}"
        )
        last_slice = f"{RangeBoundaries.PASSED} + if({has_next_slice}, 1 + {next_boundary}.cuts - {next_boundary}.cut_no, 0)"
        return self._cuts.locate(
            rows, self._place, _slice=RangeBoundaries.PASSED, _last_slice=last_slice
        )

    def _in_order(self, rows: DataFrame) -> DataFrame:
        """Co-locate and sort each slice first, so Spark does not shuffle aggregate arguments."""
        keys = [*self.entity, "_slice"]
        sort_columns = (F.expr(column).asc_nulls_last() for column in self._order_by)
        return self._gather(rows, keys).sortWithinPartitions(*keys, *sort_columns)

    def _window(self, spec: RollingAggregate | RunningSum) -> str:
        if isinstance(spec, RollingAggregate):
            aggregate = spec.aggregate
            frame = f"{spec.rows} PRECEDING AND 1 PRECEDING"
        else:
            aggregate = f"sum(if(_own, coalesce({spec.value}, 0), 0))"
            frame = "UNBOUNDED PRECEDING AND CURRENT ROW"
        window = over([*self.entity, "_slice"], self._order_by, f"ROWS BETWEEN {frame}")
        return f"{aggregate} {window}"

    def _continued_slices(self) -> DataFrame:
        """Return the rows of non-final slices, in which ``_last_slice`` identifies the entity."""
        return self._sliced.filter("_slice < _last_slice")

    def _with_lead_ins(self, lookback: int) -> DataFrame:
        """Pad each slice with copies of the preceding ``lookback`` rows, with ``_own`` false."""
        with_sort_keys = self._continued_slices().selectExpr(
            "*", f"{self._place} AS _place"
        )
        slice_tails = first_rows(
            with_sort_keys, ["_slice"], self._order_by, lookback, True, "_from_end"
        )
        lookback_rows = _replicate_lookback_rows(slice_tails, self._order_by, lookback)
        lookback_starts = summarize(
            lookback_rows, ["_slice"], place="min(_place)"
        ).selectExpr("place", "_slice")
        last_target_slice = f"greatest(_slice, {RangeBoundaries.BEHIND}._slice)"
        return (
            RangeBoundaries(lookback_starts)
            .locate(self._sliced, self._place, _reach=last_target_slice)
            .selectExpr("*", "explode(sequence(_slice, _reach)) AS _to")
            .selectExpr(
                "* EXCEPT (_slice, _reach, _to)",
                "_to = _slice AS _own",
                "_to AS _slice",
            )
        )

    def _add_sums_before_slices(
        self, rows: DataFrame, running_sums: Mapping[str, str]
    ) -> DataFrame:
        slices = self._continued_slices().selectExpr(
            "*", f"{composite_key_expr(self.entity)} AS _entity"
        )
        slice_totals = summarize(
            slices,
            ["_entity", "_slice", "_last_slice"],
            **{name: f"sum({value})" for name, value in running_sums.items()},
        )
        window = over(["_last_slice"], ["_slice"])
        offset_exprs = {
            f"_before_{name}": f"sum({name}) {window}" for name in running_sums
        }
        prefix_sums = slice_totals.selectExpr(
            "_entity", "_slice", "_last_slice", *alias_columns(offset_exprs)
        )
        # One row per range boundary, so the size is bounded by the session configuration.
        offsets = _replicate_lookback_rows(prefix_sums, ["_slice"], 1).selectExpr(
            "_entity", "_slice AS _receiver", *offset_exprs
        )
        join_condition = F.expr(
            f"_entity = {composite_key_expr(self.entity)} AND _receiver = _slice"
        )
        return (
            rows.join(F.broadcast(offsets), join_condition, "left")
            .withColumns(
                {
                    name: F.expr(f"{name} + coalesce(_before_{name}, 0)")
                    for name in running_sums
                }
            )
            .drop("_entity", "_receiver", *offset_exprs)
        )


def _replicate_lookback_rows(
    rows: DataFrame, order_by: Sequence[str], lookback: int
) -> DataFrame:
    """Emit each row once for every later slice whose preceding ``lookback`` rows include it."""
    last_target_slice = f"coalesce(lead(_slice, {lookback}) {over(['_last_slice'], order_by)}, _last_slice)"
    return rows.selectExpr("*", f"{last_target_slice} AS _reach").selectExpr(
        "* EXCEPT (_slice, _reach)", "explode(sequence(_slice + 1, _reach)) AS _slice"
    )
