"""Batch and streaming readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.schemas import TABLES, to_ddl


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_files: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    # The file source requires a directory unless the path is a glob, which can also match a file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def validate_schema(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise ``SchemaMismatchError`` listing every expected column that is missing or mistyped."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients.

    Passing them as Arrow embeds them in the query plan, so reading them needs no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
