"""Parse raw CSV team logs, each with its own header, into a single typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.compose import alias_columns, array, with_optimizer_barrier
from matchform.functions.text import csv_fields, has_open_quote
from matchform.functions.values import (
    iso_date,
    normalized_id,
    real_number,
    whole_number,
)
from matchform.schemas import TEAM_GAME_COLUMNS

# Later records supersede earlier ones.
ARRIVAL_ORDER = ("file_id", "line_no")

# Parsing a line costs far more than shuffling it, so large files are repartitioned in chunks.
_LINES_PER_RUN = 1000
_PARSERS_BY_TYPE = {
    "bigint": whole_number,
    "double": real_number,
    "date": iso_date,
    "string": lambda expr: f"nullif({expr}, '')",
}


def parse_cell_expr(column: str, expr: str) -> str:
    """Build SQL to parse a CSV field as a team log column. Empty or invalid values become null."""
    return (
        normalized_id(expr)
        if column == "game_id"
        else _PARSERS_BY_TYPE[TEAM_GAME_COLUMNS[column]](expr)
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed row, with a ``reason`` if it is rejected.

    The header is matched to the schema once per file. Unknown columns are dropped and missing
    ones are null. Line numbers start at 1 and include the header and empty lines.
    """
    indices = array(
        f"int(array_position(header, '{name}')) - 1" for name in TEAM_GAME_COLUMNS
    )
    column_exprs = {
        name: parse_cell_expr(name, f"get(fields, places[{index}])")
        for index, name in enumerate(TEAM_GAME_COLUMNS)
    }
    reason_expr = f"""CASE
        WHEN {has_open_quote("raw_line")} OR size(fields) != width THEN 'malformed'
        WHEN game_id IS NULL THEN 'no_game_id'
        WHEN team_id IS NULL THEN 'no_team_id'
    END"""
    file_cols = ("file_id", "league_id", "season")
    return (
        files_df.selectExpr(*file_cols, r"split(content, r'\r?\n') AS lines")
        .selectExpr("*", f"{csv_fields('lines[0]')} AS header")
        .selectExpr("*", f"{indices} AS places", "size(header) AS width")
        .selectExpr(
            *file_cols, "places", "width", "posexplode(lines) AS (line_index, raw_line)"
        )
        .filter("line_index > 0 AND raw_line != ''")
        .repartition("file_id", F.expr(f"line_index DIV {_LINES_PER_RUN}"))
        .selectExpr("*", with_optimizer_barrier({"fields": csv_fields("raw_line")}))
        .selectExpr("*", "line_index + 1 AS line_no", *alias_columns(column_exprs))
        .selectExpr(
            "* EXCEPT (places, width, fields, line_index)", f"{reason_expr} AS reason"
        )
    )


def filter_valid_records(lines_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    valid_df = lines_df.filter("reason IS NULL")
    return valid_df.selectExpr(
        *ARRIVAL_ORDER, "league_id", "season", *TEAM_GAME_COLUMNS
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their rejection reason and raw text."""
    return lines_df.filter("reason IS NOT NULL").selectExpr(
        *ARRIVAL_ORDER, "reason", "raw_line"
    )
