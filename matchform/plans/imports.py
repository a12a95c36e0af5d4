"""Jobs that initialise a data directory from plain CSV and JSON files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.schedule import SEASON
from matchform.operators.timeline import ROW_NUMBER, Timeline
from matchform.schemas import TABLES
from matchform.sources.plain_files import (
    DOCUMENT_ORDER,
    LINE_ORDER,
    read_csv_log,
    read_json_documents,
)
from matchform.sources.responses import RESPONSE_TABLES
from matchform.sources.scratch import materialize
from matchform.sources.tables import read_table, table_path

__all__ = ["import_csv_log", "import_json_documents"]


def _create_table(
    rows: DataFrame, order_by: Sequence[str], data_dir: str, name: str
) -> DataFrame:
    """Write materialised rows to a new input table, with the row number as its first column.

    Fails if the table already exists.
    """
    id_column, *_ = columns = list(TABLES[name])
    numbered = Timeline(rows, [], order_by).with_columns(**{id_column: ROW_NUMBER})
    numbered.selectExpr(*columns).write.mode("errorifexists").parquet(
        table_path(data_dir, name)
    )
    return read_table(rows.sparkSession, data_dir, name)


def import_csv_log(
    spark: SparkSession,
    data_dir: str,
    source: str,
    season: str = SEASON,
    league_id: int = 1,
    multiline: bool = False,
) -> DataFrame:
    """Create the ``team_games`` table from a CSV team log file or a directory of them.

    Row order determines each game's home side, so it is preserved as ``row_id``.
    """
    rows = materialize(read_csv_log(spark, source, multiline))
    if invalid_row := rows.filter("game_id IS NULL").first():
        raise ValueError(
            f"{invalid_row.file_path} has a row without a readable game_id"
        )
    source_metadata = {
        "season": F.lit(season),
        "league_id": F.lit(league_id).cast("bigint"),
    }
    return _create_table(
        rows.withColumns(source_metadata), LINE_ORDER, data_dir, "team_games"
    )


def import_json_documents(
    spark: SparkSession, data_dir: str, source: str, kind: str, league_id: int = 1
) -> DataFrame:
    """Create a raw response table from a directory of JSON files, ordered oldest first.

    ``kind`` is ``schedule``, ``summary``, ``boxscore`` or ``standings``. Schedule pages are named
    ``<page date>.json``, and summaries and box scores ``<game id>.json``.
    """
    rows = materialize(read_json_documents(spark, source, league_id))
    return _create_table(rows, DOCUMENT_ORDER, data_dir, RESPONSE_TABLES[kind])
