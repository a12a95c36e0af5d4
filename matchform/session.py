"""Spark session defaults and accessors for job configuration."""

from pyspark.sql import SparkSession

SLICE_ROWS_KEY = "spark.matchform.sliceRows"
TASK_ROWS_KEY = "spark.matchform.taskRows"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The matchup table has 103 columns; the default of 100 would disable whole-stage codegen.
    "spark.sql.codegen.maxFields": "200",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Plans are wide and can contain long literals, and Spark rebuilds the plan string every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxPlanStringLength": "1000000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. Jobs return the same results on any other session."""
    builder = SparkSession.builder.appName("matchform").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key should be split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "20000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the per-task in-memory row limit for a single group or broadcast table."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
