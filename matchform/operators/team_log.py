"""Clean and correct the team log, whose intended grain is one row per game and team."""

from pyspark.sql import DataFrame

from matchform.functions.compose import alias_columns, struct
from matchform.operators.rows import keep_first, keep_last, sum_by, nan_to_null
from matchform.operators.skew import lookup
from matchform.schemas import LINE_TOTALS, TEAM_GAME_KEY
from matchform.sources.gamelog_files import ARRIVAL_ORDER

# Sort order for displaying and exporting the log. Game ids sort as strings.
LOG_ORDER = ("game_id", "team_id", "row_id")


def get_first_team_rows(log: DataFrame, *columns: str) -> DataFrame:
    """Return the first row per game and non-null team, with the given columns (default: all)."""
    if columns:
        log = log.selectExpr("row_id", *TEAM_GAME_KEY, *columns)
    return keep_first(log.filter("team_id IS NOT NULL"), TEAM_GAME_KEY, ["row_id"])


def deduplicate(log: DataFrame) -> DataFrame:
    """Keep the first row per game and team, adding its number of copies and a conflict flag."""
    values_expr = struct(
        name for name in log.columns if name not in ("row_id", *TEAM_GAME_KEY)
    )
    return keep_first(
        nan_to_null(log),
        TEAM_GAME_KEY,
        ["row_id"],
        copies="count(*)",
        conflicting=f"min({values_expr}) != max({values_expr})",
    )


def correctable_log(log: DataFrame) -> DataFrame:
    """Prepare the log as a merge target for corrections, with one row per game and team."""
    deduplicated = get_first_team_rows(nan_to_null(log))
    return deduplicated.selectExpr("* EXCEPT (row_id)", "'unchanged' AS merge_action")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per game and team, by arrival order."""
    return keep_last(corrections, TEAM_GAME_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def apply_corrections(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into ``target``. A null in a correction keeps the existing value.

    ``merge_action`` records the last change made to a row, so reapplying the same corrections is
    idempotent.
    """
    value_columns = [name for name in corrections.columns if name not in TEAM_GAME_KEY]
    existing = target.selectExpr(
        *TEAM_GAME_KEY, "merge_action", f"{struct(value_columns)} AS old"
    )
    incoming = corrections.selectExpr(*TEAM_GAME_KEY, f"{struct(value_columns)} AS new")
    action_expr = f"""CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN old != {struct(value_columns)} THEN 'updated'
        ELSE merge_action
    END AS merge_action"""
    return (
        existing.join(incoming, list(TEAM_GAME_KEY), "full")
        .selectExpr(
            "*",
            *alias_columns(
                {name: f"coalesce(new.{name}, old.{name})" for name in value_columns}
            ),
        )
        .selectExpr(
            *(
                action_expr if name == "merge_action" else name
                for name in target.columns
            )
        )
    )


def aggregate_player_lines(player_lines: DataFrame) -> DataFrame:
    """Count player lines and sum their measures per game and non-null team."""
    valid_lines = player_lines.filter("team_id IS NOT NULL")
    return sum_by(valid_lines, TEAM_GAME_KEY, LINE_TOTALS, line_count="count(*)")


def backfill(log: DataFrame, player_lines: DataFrame) -> DataFrame:
    """Fill null roster totals from player lines, ignoring exact duplicate lines.

    Only rows with a null total are joined; the rest pass through without a shuffle.
    """
    totals = aggregate_player_lines(player_lines.distinct())
    totals_lookup = totals.selectExpr(*TEAM_GAME_KEY, f"{struct(LINE_TOTALS)} AS lines")
    has_null_total = " OR ".join(f"{name} IS NULL" for name in LINE_TOTALS)
    column_exprs = {name: name for name in log.columns}
    column_exprs |= {name: f"coalesce({name}, lines.{name})" for name in LINE_TOTALS}
    filled = lookup(
        log.filter(has_null_total), totals_lookup, TEAM_GAME_KEY, "left"
    ).selectExpr(*alias_columns(column_exprs), "lines IS NOT NULL AS backfilled")
    return filled.unionByName(
        log.filter(f"NOT ({has_null_total})").selectExpr("*", "false AS backfilled")
    )
