"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.compose import double, struct
from matchform.operators.landmarks import literal_rows, row_as_json
from matchform.operators.rows import summarize
from matchform.session import get_shuffle_partitions, get_slice_rows
from matchform.sources.scratch import is_broadcastable

# Enough sampled rows to estimate the size of a slice to within about an eighth.
_SAMPLES_PER_SLICE = 64
# Slices are hash-partitioned across tasks; several per task even out hash collisions.
_SLICES_PER_TASK = 4
# Caps the hot key and range boundary lists at about 1 MB. Past this limit, slices grow instead.
_SLICE_LIMIT = 16_384
SAMPLE_SEED = 1
_SALT_COUNT_EXPR = "coalesce(_ways, 1)"


def composite_key_expr(keys: Sequence[str]) -> str:
    """Build a null-safe composite key expression, or a constant key if ``keys`` is empty."""
    return struct({f"key{index}": key for index, key in enumerate(keys or ["0"])})


def get_sample_rate(slice_size: int) -> float:
    """Return the sampling fraction for sizing slices. Results never depend on the sample."""
    return min(1.0, _SAMPLES_PER_SLICE / slice_size)


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices shared by a table's hot keys."""
    return min(_SLICES_PER_TASK * get_shuffle_partitions(spark), _SLICE_LIMIT)


def rows_per_slice(spark: SparkSession, hot_row_count: float) -> int:
    """Return the slice size that distributes the rows of all hot keys across the cluster."""
    return max(get_slice_rows(spark), math.ceil(hot_row_count / get_max_slices(spark)))


class HotKeys:
    """The keys of a table that have enough rows to be split across several tasks.

    Hot keys are detected by sampling the key columns. Slices are sized so that all large keys fit
    in ``get_max_slices`` slices, and a key is hot if it exceeds one slice. The size of ``ways``,
    the table of hot keys and their slice counts, is therefore bounded by the session configuration
    rather than by the data. ``ways`` is ``None`` if no key is hot.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        sample_rate = get_sample_rate(get_slice_rows(spark))
        sample = rows.selectExpr(f"{composite_key_expr(keys)} AS _key").sample(
            sample_rate, SAMPLE_SEED
        )
        key_sizes = summarize(
            sample, ["_key"], _rows=f"count(*) / {double(sample_rate)}"
        )

        def get_keys_larger_than(threshold: int) -> DataFrame:
            return key_sizes.filter(f"_rows > {threshold}").select(
                "_rows", row_as_json()
            )

        large_keys = get_keys_larger_than(get_slice_rows(spark))
        candidates = large_keys.take(get_max_slices(spark) + 1)
        if len(candidates) <= get_max_slices(spark):
            self.rows_per_slice = rows_per_slice(
                spark, sum(size for size, _ in candidates)
            )
        else:
            self.rows_per_slice = rows_per_slice(
                spark, large_keys.selectExpr("sum(_rows)").first()[0]
            )
            candidates = get_keys_larger_than(self.rows_per_slice).collect()

        self.keys = list(keys)
        self.ways: DataFrame | None = None
        if hot_keys_json := [
            row_json for size, row_json in candidates if size > self.rows_per_slice
        ]:
            hot_keys = spark.range(0, 1, 1, 1).select(
                F.inline(literal_rows(hot_keys_json, key_sizes.schema))
            )
            slice_count_expr = f"int(ceil(_rows / {self.rows_per_slice})) AS _ways"
            self.ways = F.broadcast(hot_keys.selectExpr("_key", slice_count_expr))

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including ``_salt`` if any key is hot."""
        return self.keys if self.ways is None else [*self.keys, "_salt"]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt the rows of hot keys with a content hash, which is stable across task retries."""
        return self._salted(
            rows, f"int(pmod(xxhash64({', '.join(rows.columns)}), {_SALT_COUNT_EXPR}))"
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt value."""
        return self._salted(table, f"explode(sequence(0, {_SALT_COUNT_EXPR} - 1))")

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if self.ways is None:
            return rows
        with_salt_counts = rows.join(
            self.ways, F.expr(f"{composite_key_expr(self.keys)} = _key"), "left"
        )
        return with_salt_counts.selectExpr(
            "* EXCEPT (_key, _ways)", f"{salt_expr} AS _salt"
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one to a lookup table with unique keys, salting the hot keys.

    ``how`` is an inner or left join type. The salt is a hash of the row, so ``rows`` should have a
    distinguishing column and no non-deterministic ones. ``like`` is a cheaper DataFrame with a
    similar key distribution, such as the raw table, to sample for hot keys.
    """
    hot_keys = HotKeys(rows if like is None else like, keys)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(table), hot_keys.join_keys, how)
        .drop("_salt")
    )


def lookup_small(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Count ``table`` and broadcast join it if small enough, otherwise fall back to ``lookup``."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return lookup(rows, table, keys, how)
