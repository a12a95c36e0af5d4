"""Streaming accuracy metrics for the probabilities logged by external forecasters."""

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.values import predicted_class, utc_date
from matchform.operators.forecasts import get_valid_forecasts, with_results
from matchform.operators.matchups import LABEL
from matchform.operators.rows import sum_by, summarize
from matchform.sources.store import Store
from matchform.sources.tables import read_table, stream_table
from matchform.streaming.runner import merge_aggregate, run_stream

__all__ = ["stream_forecast_accuracy"]

PERIOD_DAYS = 7
_PERIOD = ("model_name", "period_start")


def _counts_by_period(graded: DataFrame) -> DataFrame:
    """Explode daily counts into sliding windows. Pre-aggregating avoids exploding each forecast."""
    daily_df = summarize(
        graded.selectExpr("*", f"{utc_date('issued_at')} AS day"),
        ["model_name", "day"],
        graded="count(*)",
        correct=f"count_if({predicted_class('probability')} = {LABEL})",
    )
    exploded = daily_df.selectExpr(
        "*", f"explode(sequence(0, {PERIOD_DAYS - 1})) AS days_in"
    )
    return exploded.selectExpr(
        "model_name", "day - days_in AS period_start", "graded", "correct"
    )


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Track each model's accuracy over seven-day sliding windows starting every UTC midnight.

    Counts are stored in ``period_counts``. Processed IDs are stored in ``counted_forecasts`` to
    deduplicate redelivered forecasts.
    """
    schedule = read_table(spark, data_dir, "game_schedule")
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        new_df = store.unseen(
            "counted_forecasts", get_valid_forecasts(batch_df), ["forecast_id"]
        )
        store.append("counted_forecasts", new_df.select("forecast_id"), ["forecast_id"])
        counts = _counts_by_period(with_results(new_df, schedule))
        merge_aggregate(
            store, "period_counts", counts, _PERIOD, lambda df: sum_by(df, _PERIOD)
        )

    forecasts = stream_table(spark, data_dir, "forecasts", batch_files)
    stored_df = run_stream(forecasts, store, "period_counts", process_batch)
    return stored_df.selectExpr("*", "correct / graded AS accuracy")
