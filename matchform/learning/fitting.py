"""Distributed logistic regression: batched fits over one table, or one fit per group."""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from matchform.learning import newton
from matchform.learning.newton import Fit
from matchform.operators.matchups import LABEL
from matchform.session import get_task_rows
from matchform.sources.scratch import materialize_table

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of partial sums merged at each node of the tree reduction.
_FAN_IN = 32
# Limits the sums collected to the driver per pass. Remaining fits run in later passes.
_FITS_PER_PASS = 32
_RESULT_ARRAYS = ("center", "spread", "beta")
_DOUBLES = pa.list_(pa.float64())


@dataclass(frozen=True)
class FitRequest:
    """A fit, the exclusive upper bound of its training blocks, and its feature indices."""

    fit: Fit
    before_block: int
    places: Sequence[int]


def run_batched_fits(df: DataFrame, requests: Sequence[FitRequest]) -> None:
    """Run all fits to completion, sharing passes over the training rows without shuffling them."""
    max_block_bound = max((request.before_block for request in requests), default=0)
    df = df.filter(f"block < {max_block_bound}").selectExpr("features", LABEL, "block")
    if uncentered := [request for request in requests if request.fit.center is None]:
        min_block_bound = min(request.before_block for request in uncentered)
        if example := df.filter(f"block < {min_block_bound}").first():
            for request in uncentered:
                request.fit.center = np.array(example.features)[request.places]
    n_partitions = df.rdd.getNumPartitions()
    while active := [request for request in requests if not request.fit.done][
        :_FITS_PER_PASS
    ]:
        sums = _compute_partition_sums(df, active).selectExpr(
            "*", "spark_partition_id() AS part"
        )
        totals = (
            _tree_reduce_sums(sums, "request", n_partitions).toArrow().sort_by("part")
        )
        request_ids = totals["request"].to_numpy()
        for request_id, request in enumerate(active):
            partials = totals.filter(request_ids == request_id)
            request.fit.advance(_sum_partials(partials) if len(partials) else None)


def fit_per_group(df: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Fit one class-balanced model per key. ``size`` gives the group row count in both DataFrames.

    A group that fits in one task's memory is solved in that task, in a single pass over the table.
    Larger groups are sharded and trained together, one pass per iteration, with state in a table.
    The result has the key, ``fit_status``, and the arrays ``center``, ``spread`` and ``beta``.
    """
    shards_expr = f"int(ceil({size} / {get_task_rows(df.sparkSession)})) AS shards"
    df = df.selectExpr(key, shards_expr, "game_id", "features", LABEL)
    array_fields = ", ".join(f"{name} array<double>" for name in _RESULT_ARRAYS)
    schema = f"{key} {dict(df.dtypes)[key]}, fit_status string, {array_fields}"
    fits = (
        df.filter("shards = 1").groupBy(key).applyInArrow(_fit_group_in_memory, schema)
    )

    large_groups = groups.selectExpr(key, shards_expr).filter("shards > 1")
    if max_shards := large_groups.selectExpr("max(shards)").first()[0]:
        states = _fit_sharded_groups(
            df.filter("shards > 1"), large_groups, key, max_shards
        )
        fits = fits.unionByName(
            states.groupBy(key).applyInArrow(_state_to_result_row, schema)
        )
    return fits


def _fit_sharded_groups(
    df: DataFrame, groups: DataFrame, key: str, parts: int
) -> DataFrame:
    """Fit each group and return its final ``state``. Rows are shuffled into shards only once."""
    shard_keys = [key, "part"]
    df = df.selectExpr(
        key, "int(pmod(xxhash64(game_id), shards)) AS part", "features", LABEL
    )
    df = df.repartition(*shard_keys).sortWithinPartitions(*shard_keys).persist()
    sums_schema = df.selectExpr(*shard_keys, "features AS sums").schema
    states = groups.selectExpr("*", "string(NULL) AS state", "false AS done")
    try:
        while not (active := states.filter("NOT done")).isEmpty():
            shard_states = active.selectExpr(
                key, "explode(sequence(0, shards - 1)) AS part", "state"
            )
            # toDF assigns new attribute IDs, since df and groups may share the same lineage.
            cogrouped_shards = df.groupBy(*shard_keys).cogroup(
                shard_states.toDF(*shard_keys, "state").groupBy(*shard_keys)
            )
            totals = _tree_reduce_sums(
                cogrouped_shards.applyInArrow(_compute_shard_sums, sums_schema),
                key,
                parts,
            )
            cogrouped_states = states.groupBy(key).cogroup(totals.groupBy(key))
            states = materialize_table(
                cogrouped_states.applyInArrow(_update_fit_state, states.schema)
            )
        return states
    finally:
        df.unpersist()


def _tree_reduce_sums(sums: DataFrame, key: str, parts: int) -> DataFrame:
    """Tree-reduce partial ``sums``, one per ``part``, to at most ``_FAN_IN`` rows per key."""
    while parts > _FAN_IN:
        sums = sums.selectExpr(key, f"int(part DIV {_FAN_IN}) AS part", "sums")
        sums = sums.groupBy(key, "part").applyInArrow(_merge_group_sums, sums.schema)
        parts = math.ceil(parts / _FAN_IN)
    return sums


def _compute_partition_sums(df: DataFrame, requests: Sequence[FitRequest]) -> DataFrame:
    """Compute one ``sums`` row per partition and ``request``, holding one batch at a time."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            x, y = _to_features_and_labels(batch)
            blocks = batch["block"].to_numpy()
            for block in np.unique(blocks):
                mask = blocks == block
                for request_id, sums in _compute_block_sums(
                    block, x[mask], y[mask], requests
                ):
                    totals[request_id] = totals.get(request_id, 0.0) + sums
        if totals:
            request_ids = pa.array(list(totals), pa.int32())
            yield pa.record_batch(
                {"request": request_ids, "sums": list(totals.values())}
            )

    return df.mapInArrow(aggregate_partition, "request int, sums array<double>")


def _compute_block_sums(
    block: int, x: np.ndarray, y: np.ndarray, requests: Sequence[FitRequest]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a block's sums for each request that trains on it.

    New fits with the same features and center share a cached result.
    """
    sums_cache = {}
    all_indices = tuple(range(x.shape[1]))
    for request_id, request in enumerate(requests):
        if block < request.before_block:
            fit, indices = request.fit, tuple(request.places)
            shareable = fit.status == "new" and fit.center is not None
            cache_key = (indices, fit.center.tobytes()) if shareable else request_id
            if cache_key not in sums_cache:
                sums_cache[cache_key] = fit.measure(
                    x if indices == all_indices else x[:, indices], y
                )
            yield request_id, sums_cache[cache_key]


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_features_and_labels(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    return _to_matrix(batch["features"]), batch[LABEL].to_numpy()


def _sum_partials(parts: pa.Table) -> np.ndarray:
    return _to_matrix(parts["sums"]).sum(axis=0)


def _merge_group_sums(parts: pa.Table) -> pa.Table:
    return (
        parts[:1].drop_columns("sums").append_column("sums", [[_sum_partials(parts)]])
    )


def _build_result_row(group: pa.Table, fit: Fit) -> pa.Table:
    """Build a group's result row. The group key must be the first column."""
    result = group[:1].select([0]).append_column("fit_status", [[fit.status]])
    for name in _RESULT_ARRAYS:
        result = result.append_column(name, pa.array([getattr(fit, name)], _DOUBLES))
    return result


def _fit_group_in_memory(group: pa.Table) -> pa.Table:
    fit, (x, y) = Fit(), _to_features_and_labels(group)
    while not fit.done:
        fit.advance(fit.measure(x, y))
    return _build_result_row(group, fit)


def _deserialize_fit(state: pa.Table) -> Fit:
    state_json = state["state"][0].as_py()
    return Fit() if state_json is None else Fit.from_json(state_json)


def _state_to_result_row(state: pa.Table) -> pa.Table:
    return _build_result_row(state, _deserialize_fit(state))


def _compute_shard_sums(shard: pa.Table, state: pa.Table) -> pa.Table:
    sums = (
        [_deserialize_fit(state).measure(*_to_features_and_labels(shard))]
        if len(shard) and len(state)
        else []
    )
    return (
        state[: len(sums)]
        .drop_columns("state")
        .append_column("sums", pa.array(sums, _DOUBLES))
    )


def _update_fit_state(state: pa.Table, parts: pa.Table) -> pa.Table:
    if not len(parts):
        return state
    fit = _deserialize_fit(state)
    fit.advance(_sum_partials(parts))
    new_state = state.drop_columns(["state", "done"]).append_column(
        "state", [[fit.to_json()]]
    )
    return new_state.append_column("done", [[fit.done]])
