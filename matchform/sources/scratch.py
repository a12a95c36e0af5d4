"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import math
import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from matchform.session import get_slice_rows, get_task_rows


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if base_dir is not None:
        # Spark uses a subdirectory of the configured path and returns it as a fully qualified URI.
        if (
            current_dir is None
            or f"{urlparse(base_dir).path.strip('./')}/" not in current_dir
        ):
            sc.setCheckpointDir(base_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchform-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it is computed once for reuse and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in the checkpoint directory.

    Unlike a checkpoint, this supports column pruning, partition pruning and predicate pushdown.
    It also has accurate size statistics, whereas a checkpoint inherits an estimate that a loop
    would square on every iteration.
    """
    path = f"{get_checkpoint_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_buckets(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Materialize a bucketed table so windows and aggregations over ``keys`` avoid a shuffle.

    ``size`` is the approximate row count. Compressed columnar data is much smaller than shuffled
    rows. Each bucket is read by a single task, so the keys must not be skewed. Each write task
    creates one file per bucket, so the bucket count scales with the square root of ``size`` to keep
    files from shrinking as the data grows.
    """
    spark = rows.sparkSession
    name = f"buckets_{uuid.uuid4().hex}"
    buckets = max(math.isqrt(size // get_slice_rows(spark)), 1)
    if buckets > (parallelism := spark.sparkContext.defaultParallelism):
        buckets = parallelism * math.ceil(buckets / parallelism)
    path = f"{get_checkpoint_dir(spark)}/{name}"
    rows.write.bucketBy(buckets, *keys).saveAsTable(
        name, "parquet", path=path, compression="zstd"
    )
    bucketed_df = spark.table(name)
    # This drops only the catalog entry. The DataFrame retains the files and bucketing metadata.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    This triggers a count, so the input should be cheap to recompute.
    """
    return rows.count() <= get_task_rows(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the rows fit in one task, to avoid shuffling the other join side."""
    return rows.hint("broadcast") if is_broadcastable(rows) else rows


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a new path in the checkpoint directory for an ad hoc run."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
