"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchform.sources.scratch import get_checkpoint_dir

# Without this, Spark keeps shuffle files until the JVM garbage-collects the plan that created them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Parquet first checks the page size after 100 rows, and a scan loads up to 4096 rows of a row
# group at once. Write each multi-megabyte row to its own row group to limit memory use.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.size": "1",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20)}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Staging:
    """A unique directory of intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_checkpoint_dir(spark)}/staging-{uuid.uuid4().hex}"

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, rows: DataFrame, large_rows: bool = False) -> DataFrame:
        """Write ``rows`` to Parquet, clean up their shuffle files and read the table back.

        If ``large_rows`` is set, rows are written and read one at a time for any partition size.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        write_options = _SINGLE_ROW_GROUP_OPTIONS if large_rows else {}
        with settings(self._spark, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF):
            rows.write.options(**write_options).parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)


def stage_persistent_table(rows: DataFrame) -> DataFrame:
    """Stage a table without cleaning it up, because an operator's result still reads from it."""
    return Staging(rows.sparkSession).table(rows)
