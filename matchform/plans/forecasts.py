"""Jobs that evaluate the home-win probabilities logged by external forecasters.

A forecast is evaluated if its probability is in [0, 1] and its game has a result. Repeated
deliveries are deduplicated, but a forecast reissued under a new id counts separately.
"""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import metrics
from matchform.operators.forecasts import get_evaluable_forecasts
from matchform.sources.tables import read_table

__all__ = [
    "forecast_accuracy_auc",
    "forecast_class_report",
    "forecast_confusion_matrix",
    "forecast_season_stability",
    "forecast_roc_curve",
    "forecast_calibration",
    "approx_roc_auc",
]

_MODEL = ("model_name",)
_MODEL_AND_SEASON = ("model_name", "season")


def _load_graded_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "forecasts")
    return get_evaluable_forecasts(
        forecasts, read_table(spark, data_dir, "game_schedule")
    )


def forecast_accuracy_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and exact ROC AUC for each logged model."""
    scores = metrics.evaluate(_load_graded_forecasts(spark, data_dir), _MODEL)
    return scores.selectExpr(*_MODEL, "graded", "positives", "accuracy", "roc_auc")


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with their averages, for each model."""
    return metrics.class_report(
        metrics.count_confusion_cells(_load_graded_forecasts(spark, data_dir), _MODEL),
        _MODEL,
    )


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including cells with a zero count."""
    cells = metrics.count_confusion_cells(
        _load_graded_forecasts(spark, data_dir), _MODEL
    )
    return metrics.unpivot_confusion_cells(cells, _MODEL, "forecast_count")


def forecast_season_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's ROC AUC, using seasons as folds."""
    season_scores = metrics.evaluate(
        _load_graded_forecasts(spark, data_dir), _MODEL_AND_SEASON
    )
    return metrics.summarize_folds(season_scores, _MODEL)


def forecast_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, for choosing a decision threshold other than 0.5."""
    return metrics.roc_curve(_load_graded_forecasts(spark, data_dir), _MODEL)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed home-win rates in ten bins per model."""
    return metrics.compute_calibration(_load_graded_forecasts(spark, data_dir), _MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model and season from histograms, to within 0.005."""
    return metrics.estimate_roc_auc(
        _load_graded_forecasts(spark, data_dir), _MODEL_AND_SEASON
    )
