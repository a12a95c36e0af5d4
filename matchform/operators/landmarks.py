"""Collect small results once and embed them in a query plan as literals.

Values that determine partitioning must be identical across tasks and retries. A literal guarantees
this, even if it came from a sample. Callers must bound the number of rows collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matchform.functions.compose import with_optimizer_barrier

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_as_json() -> Column:
    """Serialize the whole row to JSON that ``literal_rows`` can parse back losslessly."""
    return F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS).alias("json")


def literal_rows(json_rows: Sequence[str], schema: StructType) -> Column:
    """Parse collected JSON rows into one array, which Catalyst constant-folds into a literal."""
    return F.from_json(
        F.lit(f"[{','.join(json_rows)}]"),
        ArrayType(schema),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )


class RangeBoundaries:
    """Sorted boundaries, such as the split points of a history, used to assign rows to ranges.

    The first column of ``boundaries`` is the sort key, ``place``; any others are metadata.
    """

    # Expressions available to the columns passed to ``locate``: the number of boundaries at or before
    # the row, the last of those, and the next boundary. The last two are null if there is none.
    PASSED = "_passed"
    BEHIND = "get(_marks, _passed - 1)"
    AHEAD = "get(_marks, _passed)"

    def __init__(self, boundaries: DataFrame):
        self._rows = [row.json for row in boundaries.select(row_as_json()).collect()]
        self._schema = boundaries.schema

    def __len__(self) -> int:
        return len(self._rows)

    def locate(self, df: DataFrame, key_expr: str, **columns: str) -> DataFrame:
        """Add columns based on the range that the SQL value ``key_expr`` falls in, without a shuffle.

        The binary search is unrolled into one projection per step. That keeps it in generated
        code, which is an order of magnitude faster than a loop in a higher-order function.
        """
        boundaries = F.sort_array(literal_rows(self._rows, self._schema))
        # Cast once, or every step would repeat the cast to match the boundaries' nullable fields.
        search_key = f"CAST({key_expr} AS {self._schema['place'].dataType.simpleString()}) AS _at"
        df = df.withColumn("_marks", boundaries).selectExpr(
            "*", search_key, "0 AS _passed"
        )
        for bit in reversed(range(len(self).bit_length())):
            should_advance = f"get(_marks, _passed + {2**bit - 1}).place <= _at"
            next_index = f"_passed + if({should_advance}, {2**bit}, 0) AS _passed"
            df = df.selectExpr("* EXCEPT (_passed)", next_index)
        return df.selectExpr(
            "* EXCEPT (_marks, _at, _passed)", with_optimizer_barrier(columns)
        )
