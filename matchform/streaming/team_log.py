"""Streaming jobs for the team log and its correction files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.values import home_win
from matchform.operators.form import (
    FORM_COLUMNS,
    FORM_IDENTITY,
    HISTORY_ORDER,
    find_earliest_required_game,
    recompute_form,
    compute_team_form,
)
from matchform.operators.matchups import LABEL
from matchform.operators.rows import first_rows, keep_last, summarize, nan_to_null
from matchform.operators.team_log import get_first_team_rows
from matchform.schemas import FORM_MEASURES, TEAM_GAME_COLUMNS, TEAM_GAME_KEY
from matchform.sources.gamelog_files import (
    ARRIVAL_ORDER,
    parse_lines,
    filter_valid_records,
    rejected_lines,
)
from matchform.sources.scratch import materialize
from matchform.sources.store import Store, build_pushdown_filter
from matchform.sources.tables import stream_table
from matchform.streaming.runner import merge_aggregate, refresh_games, run_stream

__all__ = ["stream_team_form", "stream_game_results", "stream_correction_files"]


def update_form(store: Store, new_df: DataFrame) -> DataFrame:
    """Merge new log rows into the stored ``form`` table, and return all recomputed rows.

    The table stores raw measures alongside their averages, so it also serves as the history. The
    affected teams' keys determine the lookback range, and measures are read only for that range.
    """
    new_df = materialize(nan_to_null(new_df))
    if "form" not in store.tables:
        return store.append("form", compute_team_form(new_df), HISTORY_ORDER)
    history = store.read("form").filter(build_pushdown_filter(new_df.select("team_id")))
    history = history.filter(
        F.col("game_id") >= find_earliest_required_game(history, new_df)
    )
    updated_df = materialize(recompute_form(history.select(new_df.columns), new_df))
    store.replace_keys("form", updated_df.select(*HISTORY_ORDER), updated_df)
    return updated_df


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain ``form`` as log rows arrive, recomputing subsequent games when a row is late."""
    team_games = stream_table(spark, data_dir, "team_games", batch_files)
    store = Store(spark, output)
    measures = team_games.selectExpr("row_id", *FORM_IDENTITY, *FORM_MEASURES)
    stored_df = run_stream(
        measures, store, "form", lambda batch_df: update_form(store, batch_df)
    )
    return stored_df.selectExpr("row_id", *FORM_IDENTITY, *FORM_COLUMNS)


def _first_two_teams(rows: DataFrame) -> DataFrame:
    teams = get_first_team_rows(rows, "goals_for")
    return first_rows(teams, ["game_id"], ["row_id"], 2).drop("position")


def _build_game_results(teams: DataFrame) -> DataFrame:
    games = summarize(
        teams,
        ["game_id"],
        home_team_id="min_by(team_id, row_id)",
        away_team_id="max_by(team_id, row_id)",
        home_goals="min_by(goals_for, row_id)",
        away_goals="max_by(goals_for, row_id)",
    )
    paired_df = games.filter("home_team_id != away_team_id")
    return paired_df.selectExpr(
        "*", f"{home_win('home_goals', 'away_goals')} AS {LABEL}"
    )


def stream_game_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Pair each game's first two teams as they arrive, and maintain the labelled ``game_results``.

    An unmatched team row is buffered in ``game_teams`` until its opponent arrives, with no timeout.
    """
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        refresh_games(
            store,
            batch_df,
            "game_teams",
            _first_two_teams,
            "game_results",
            _build_game_results,
        )

    team_games = stream_table(spark, data_dir, "team_games", batch_files)
    goals = team_games.selectExpr("row_id", *TEAM_GAME_KEY, "goals_for")
    return run_stream(goals, store, "game_results", process_batch)


def stream_correction_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Upsert the latest full record per game and team into ``corrections`` as CSV files arrive.

    Invalid lines are appended to ``rejected_lines``.
    """
    store = Store(spark, output)

    def get_latest_records(rows: DataFrame) -> DataFrame:
        return keep_last(rows, TEAM_GAME_KEY, ARRIVAL_ORDER, versions="sum(versions)")

    def process_batch(batch_df: DataFrame) -> None:
        lines = materialize(batch_df)
        store.append("rejected_lines", rejected_lines(lines))
        valid_df = filter_valid_records(lines).selectExpr(
            *TEAM_GAME_COLUMNS, *ARRIVAL_ORDER, "1L AS versions"
        )
        merge_aggregate(
            store, "corrections", valid_df, TEAM_GAME_KEY, get_latest_records
        )

    files = stream_table(spark, data_dir, "gamelog_files", batch_files)
    return run_stream(parse_lines(files), store, "corrections", process_batch)
