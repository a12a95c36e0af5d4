"""Export the raw and processed tables as CSV at fixed paths for downstream tools."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.compose import array, struct
from matchform.functions.values import finite_or_null, total
from matchform.operators.form import compute_team_form, to_clean_table, to_full_table
from matchform.operators.matchups import has_skewed_games, build_matchups_by_position
from matchform.operators.rows import summarize, union_batches, nan_to_null
from matchform.operators.schedule import (
    SCHEDULE_COLUMNS,
    SEASON,
    SEASON_END,
    SEASON_START,
)
from matchform.operators.season import team_games
from matchform.plans.collection import load_season_responses
from matchform.sources.scratch import materialize_buckets, materialize_table
from matchform.sources.store import Store
from matchform.sources.tables import read_table

__all__ = ["export_stage_tables"]


def export_stage_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    season: str = SEASON,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """Export a season's four raw tables and the archive's three processed tables as CSV.

    Writes to ``raw/<table>_<season>`` and ``processed/<table>`` under ``output``, committing only
    after all seven tables are complete. Null, NaN and empty strings are written as empty fields.
    Returns per-column control totals of the exported files for downstream reconciliation.
    """
    responses = load_season_responses(spark, data_dir, start, end)
    schedule = materialize_table(responses.schedule().select(*SCHEDULE_COLUMNS))
    summary = responses.team_summary(schedule)
    totals = responses.roster_totals(schedule)
    raw = {
        "schedule": schedule,
        "team_summary": summary,
        "roster_totals": totals,
        "team_game": team_games(summary, totals),
    }
    processed = _build_processed_tables(read_table(spark, data_dir, "team_games"))
    paths = {name: f"raw/{name}_{season}" for name in raw}
    paths |= {name: f"processed/{name}" for name in processed}

    store = Store(spark, output)
    with store.transaction():
        for name, df in (raw | processed).items():
            store.overwrite_csv(paths[name], nan_to_null(df).replace("", None))
    return union_batches(
        compute_control_totals(store.read(path), name) for name, path in paths.items()
    )


def _build_processed_tables(game_log: DataFrame) -> dict[str, DataFrame]:
    """Build both form tables and the matchups, using compressed buckets keyed by team and by game.

    If a skewed game is too large for one task, pairing uses a shuffle instead, which reduces that
    game's rows first.
    """
    bucket_by = partial(materialize_buckets, size=game_log.count())
    is_skewed = has_skewed_games(game_log)
    form = compute_team_form(game_log, bucket_by)
    form = materialize_table(form) if is_skewed else bucket_by(form, ["game_id"])
    return {
        "form_full": to_full_table(form),
        "form_clean": to_clean_table(form),
        "matchups": build_matchups_by_position(form, hot_games=is_skewed),
    }


def compute_control_totals(rows: DataFrame, table: str) -> DataFrame:
    """Return the row count, null count and control total for each column.

    The control total sums finite absolute values, string lengths or epoch days, depending on type.
    """

    def build_stat_exprs(column: str, data_type: str) -> dict[str, str]:
        exprs_by_type = {"string": f"length({column})", "date": f"unix_date({column})"}
        return {
            "column_name": f"'{column}'",
            "row_count": "count(*)",
            "empty_count": f"count(*) - count({column})",
            "control_total": total(
                f"double({exprs_by_type.get(data_type, f'abs({finite_or_null(column)})')})"
            ),
        }

    column_stats_expr = array(struct(build_stat_exprs(*field)) for field in rows.dtypes)
    totals = summarize(rows, [], found=column_stats_expr)
    return totals.selectExpr(f"'{table}' AS table_name", "inline(found)")
