"""Join the probabilities logged by external forecasters to game results."""

from pyspark.sql import DataFrame

from matchform.functions.values import home_win
from matchform.operators.matchups import LABEL
from matchform.operators.skew import lookup


def get_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return deduplicated forecasts with a probability in [0, 1].

    Rows that share an id are assumed to be exact duplicates.
    """
    valid_forecasts = forecasts.filter("home_win_prob BETWEEN 0 AND 1")
    return valid_forecasts.withColumnRenamed("home_win_prob", "probability").distinct()


def with_results(
    valid_forecasts: DataFrame, schedule: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add each forecast's season and outcome. Forecasts for unknown games are dropped."""
    label_expr = f"{home_win('home_score', 'away_score')} AS {LABEL}"
    return lookup(
        valid_forecasts,
        schedule.selectExpr("game_id", "season", label_expr),
        ["game_id"],
        like=like,
    )


def get_evaluable_forecasts(forecasts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return valid forecasts with their results, as predictions for ``matchform.operators.metrics``."""
    return with_results(get_valid_forecasts(forecasts), schedule, like=forecasts)
