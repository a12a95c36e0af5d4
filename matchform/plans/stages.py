"""Intermediate tables between the raw log and the model, for inspection or downstream tools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.compose import alias_columns, array, double
from matchform.learning.examples import compute_scaling_stats
from matchform.operators.matchups import (
    FEATURES,
    LABEL,
    join_form,
    complete_games,
    with_label,
)
from matchform.operators.rows import first_rows, nan_to_null
from matchform.operators.schedule import (
    SEASON,
    SEASON_END,
    SEASON_START,
    explode_schedule_sides,
)
from matchform.operators.season import merge_collected_games
from matchform.operators.skew import lookup
from matchform.plans.collection import load_season_responses
from matchform.plans.features import build_matchups, form_export
from matchform.plans.training import load_archive_split
from matchform.schemas import SIDES, TEAM_GAME_KEY
from matchform.sources.store import Store
from matchform.sources.tables import read_table

__all__ = [
    "combined_log",
    "sides_by_position",
    "sides_from_schedule",
    "form_join_null_safe",
    "complete_cases",
    "standardize",
    "stored_table",
]


def combined_log(
    spark: SparkSession,
    data_dir: str,
    season: str = SEASON,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """Union the collected season with the archived log, preferring collected games on overlap."""
    collected = load_season_responses(spark, data_dir, start, end).log_rows(season)
    return merge_collected_games(
        nan_to_null(read_table(spark, data_dir, "team_games")), collected
    )


def sides_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each game's first log row as home and its second as away, as in the matchup table."""
    first_two_rows = first_rows(
        read_table(spark, data_dir, "team_games"), ["game_id"], ["row_id"], 2
    )
    side_expr = f"{array(map(repr, SIDES))}[position] AS side"
    return first_two_rows.selectExpr("row_id", *TEAM_GAME_KEY, side_expr)


def sides_from_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each log row's side and opponent in the schedule, dropping unmatched rows."""
    schedule = read_table(spark, data_dir, "game_schedule").filter(
        "home_team_id != away_team_id"
    )
    sides = explode_schedule_sides(schedule).selectExpr(
        *TEAM_GAME_KEY, "side", "opponent_id"
    )
    log = read_table(spark, data_dir, "team_games").selectExpr("row_id", *TEAM_GAME_KEY)
    return lookup(log, sides, TEAM_GAME_KEY).selectExpr("row_id", *sides.columns)


def form_join_null_safe(
    spark: SparkSession, data_dir: str, form: str | None = None
) -> DataFrame:
    """Join the clean form table to the log, using null-safe equality on dates and names.

    ``form`` is a ``build_form`` output directory; if omitted, the form table is computed.
    ``form_rows`` is 0 where the form table is stale, and above 1 where multiple rows match.
    """
    form_df = (
        form_export(spark, data_dir)
        if form is None
        else Store(spark, form).read("form_clean")
    )
    return join_form(nan_to_null(read_table(spark, data_dir, "team_games")), form_df)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and all 74 features for games with no missing features."""
    labelled = with_label(complete_games(build_matchups(spark, data_dir)))
    return labelled.selectExpr("game_id", LABEL, *FEATURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's design matrix, standardized using training set statistics only."""
    split = load_archive_split(spark, data_dir)
    # Collects only one row per feature.
    scaled_exprs = {
        row.feature: f"(features[{row.place}] - {double(row.center)}) / {double(row.spread)}"
        for row in sorted(compute_scaling_stats(split).collect())
    }
    split_name_expr = f"if(block < {split.holdout}, 'train', 'test') AS split_name"
    return split.rows.selectExpr(
        "game_id", split_name_expr, LABEL, *alias_columns(scaled_exprs)
    )


def stored_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from an earlier job's output directory, for inspection or export."""
    return Store(spark, folder).read(table)
