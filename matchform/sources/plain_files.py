"""Read external CSV, Parquet and JSON files, such as collector output, as input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.compose import alias_columns
from matchform.functions.values import iso_date, whole_number
from matchform.operators.rows import summarize, nan_to_null
from matchform.operators.skew import lookup_small
from matchform.operators.timeline import RunningSum, Timeline
from matchform.schemas import TEAM_GAME_COLUMNS
from matchform.sources.csv_files import CSV_DIALECT, UNUSED_NULL_SENTINEL
from matchform.sources.filesystem import list_files
from matchform.sources.gamelog_files import parse_cell_expr
from matchform.sources.scratch import materialize, materialize_table
from matchform.sources.tables import SchemaMismatchError

# Sort keys for rows in a directory of CSV files, and for documents in a directory of JSON files.
LINE_ORDER = ("file_path", "file_block_start", "row_in_scan")
DOCUMENT_ORDER = ("fetched_at", "file_path")

# Alternative headers used by some logs, mapped to their canonical column names.
_HEADER_ALIASES = {"powerPlayGoals": "power_play_goals"}


def read_plain_table(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read an external Parquet or CSV table from a file or directory.

    Files named ``*.parquet`` or ``*.pq`` are Parquet. Anything else is read as CSV with a header
    and string columns. Large CSV files are split across tasks unless ``multiline`` is set.
    """
    if list_files(spark, path).filter(r"path RLIKE r'\.(parquet|pq)$'").isEmpty():
        reader = spark.read.options(**CSV_DIALECT, nullValue=UNUSED_NULL_SENTINEL)
        return reader.csv(path, multiLine=multiline, enforceSchema=False)
    return spark.read.parquet(path)


def cast_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``schema`` and cast them to their declared types.

    NaN and unparseable strings become null, and ``3.0`` becomes 3 in integer columns.
    """
    source_types = dict(df.dtypes)
    if missing_cols := [name for name in schema if name not in source_types]:
        raise SchemaMismatchError(f"The table lacks {', '.join(missing_cols)}")

    def build_cast_expr(name: str, data_type: str) -> str:
        parse_as_int = source_types[name] == "string" and data_type in ("int", "bigint")
        return f"try_cast({whole_number(name) if parse_as_int else name} AS {data_type}) AS {name}"

    return nan_to_null(
        df.selectExpr(*(build_cast_expr(*field) for field in schema.items()))
    )


def number_rows_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of unsplit files from 1, by file name and line, without sorting the rows."""
    position_exprs = (
        "_metadata.file_path AS _file",
        "monotonically_increasing_id() AS _row",
    )
    rows_df = materialize_table(df.selectExpr("*", *position_exprs))
    file_stats_df = materialize(
        summarize(rows_df, ["_file"], _first="min(_row)", _rows="count(*)")
    )
    offsets_df = Timeline(file_stats_df, [], ["_file"]).with_columns(
        _end=RunningSum("_rows")
    )
    row_number_expr = f"_end - _rows + 1 + _row - _first AS {output_col}"
    return lookup_small(rows_df, offsets_df, ["_file"]).selectExpr(
        row_number_expr, *df.columns
    )


def read_csv_log(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read team log rows and their ``LINE_ORDER`` columns from CSV files with the same header.

    Columns are matched by name; missing columns and unparseable values are null. Large files are
    split across tasks unless ``multiline`` is set to allow line breaks inside fields.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=multiline, enforceSchema=False)
    raw_df = reader.csv(path).selectExpr(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS row_in_scan",
    )
    raw_df = raw_df.withColumnsRenamed(_HEADER_ALIASES)
    column_exprs = {
        name: parse_cell_expr(name, name if name in raw_df.columns else "string(NULL)")
        for name in TEAM_GAME_COLUMNS
    }
    return raw_df.selectExpr(*LINE_ORDER, *alias_columns(column_exprs))


def read_json_documents(spark: SparkSession, path: str, league_id: int) -> DataFrame:
    """Read each JSON file as one successful response, with its ``DOCUMENT_ORDER`` columns.

    The request key comes from the file name: ``<game id>.json`` or ``<page date>.json``.
    """
    request_key_expr = r"regexp_replace(_metadata.file_name, r'\.json$', '')"
    return (
        spark.read.text(
            path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
        )
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_modification_time AS fetched_at",
            f"{request_key_expr} AS game_id",
            f"{iso_date(request_key_expr)} AS page_date",
            "200 AS status",
            "value AS body",
        )
        .withColumn("league_id", F.lit(league_id).cast("bigint"))
    )
