"""Helpers for deduplicating, aggregating and unioning DataFrames.

Keyed operations reduce rows on the map side before the shuffle, so they tolerate any key skew.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from matchform.functions.compose import alias_columns, over, struct
from matchform.functions.values import total


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute one column for each SQL aggregate."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_columns(aggregates)))


def sum_by(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Iterable[str] | None = None,
    **aggregates: str,
) -> DataFrame:
    """Sum measures per key, treating null as 0. Defaults to all numeric non-key columns."""
    if measures is None:
        numeric = (
            field.name
            for field in rows.schema
            if isinstance(field.dataType, NumericType)
        )
        measures = [name for name in numeric if name not in keys]
    return summarize(
        rows, keys, **aggregates, **{name: total(name) for name in measures}
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Deduplicate by key, keeping the first row and adding any aggregates over all the key's rows.

    Null keys are grouped like any other value. The ``order_by`` columns must not be null.
    """
    return _deduplicate_by_key(rows, keys, "min_by", order_by, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like ``keep_first``, but keep the last row for each key."""
    return _deduplicate_by_key(rows, keys, "max_by", order_by, aggregates)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_by: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    columns = [name for name in rows.columns if name not in aggregates]
    value_struct = struct(name for name in columns if name not in keys)
    sort_key = order_by[0] if len(order_by) == 1 else struct(order_by)
    deduped = summarize(
        rows, keys, _kept=f"{agg_func}({value_struct}, {sort_key})", **aggregates
    )
    return deduped.selectExpr(
        *(c if c in keys else f"_kept.{c}" for c in columns), *aggregates
    )


def first_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    reverse: bool = False,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 0. ``reverse`` sorts descending.

    Spark plans a filtered ``row_number`` as a top-k on both sides of the shuffle, so each map task
    emits at most ``limit`` rows per key. This applies to limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    return (
        rows.selectExpr(
            "*", f"row_number() {over(keys, order_by, reverse=reverse)} AS _number"
        )
        .filter(f"_number <= {limit}")
        .selectExpr("* EXCEPT (_number)", f"_number - 1 AS {position_col}")
    )


def sort_nulls_last(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls last. End with a unique column so range partitioning can split hot keys."""
    return rows.orderBy(*map(F.asc_nulls_last, order_by))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def drop_null_rows(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns.

    ``dropna`` builds one predicate over all the columns. Catalyst copies it for every combination of
    later aliases, so planning never finishes when there are dozens of columns.
    """
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values are always null."""
    return rows.selectExpr(
        *(
            (
                f"nanvl({name}, NULL) AS {name}"
                if data_type in ("double", "float")
                else name
            )
            for name, data_type in rows.dtypes
        )
    )
