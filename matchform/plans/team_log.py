"""Jobs that load, export, clean and correct the team log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.values import season_label, total
from matchform.operators.rows import keep_first, sort_nulls_last, summarize, nan_to_null
from matchform.operators.skew import lookup_small
from matchform.operators.team_log import (
    LOG_ORDER,
    apply_corrections,
    backfill,
    correctable_log,
    deduplicate,
    get_latest_corrections,
)
from matchform.schemas import LINE_TOTALS, TEAM_GAME_KEY
from matchform.sources.gamelog_files import (
    parse_lines,
    filter_valid_records,
    rejected_lines,
)
from matchform.sources.plain_files import number_rows_in_file_order
from matchform.sources.scratch import materialize
from matchform.sources.store import Store, build_pushdown_filter
from matchform.sources.tables import read_table

__all__ = [
    "read_gamelog_files",
    "quarantine_gamelog_lines",
    "export_sorted_log",
    "preview_log",
    "replace_season",
    "dedupe_team_games",
    "upsert_team_games",
    "backfill_roster_totals",
]


def load_gamelog_records(spark: SparkSession, data_dir: str, store: Store) -> DataFrame:
    """Parse the raw CSV files once, write ``rejected_lines`` and return the valid records."""
    lines = materialize(parse_lines(read_table(spark, data_dir, "gamelog_files")))
    store.overwrite("rejected_lines", rejected_lines(lines))
    return filter_valid_records(lines)


def read_gamelog_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read CSV team logs with differing headers into one typed table.

    Invalid lines are quarantined in ``rejected_lines``; the rest of each file is still loaded.
    """
    return load_gamelog_records(spark, data_dir, Store(spark, output))


def quarantine_gamelog_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid CSV lines to ``rejected_lines`` with their rejection reason and raw text."""
    lines = parse_lines(read_table(spark, data_dir, "gamelog_files"))
    return Store(spark, output).overwrite("rejected_lines", rejected_lines(lines))


def export_sorted_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the log as CSV sorted by game and team, then read it back with row numbers.

    Writes to ``<output>/sorted_log``. Nulls, NaNs and empty strings all become empty fields.
    """
    log = read_table(spark, data_dir, "team_games")
    store = Store(spark, output)
    store.overwrite_csv(
        "sorted_log", sort_nulls_last(nan_to_null(log), LOG_ORDER).replace("", None)
    )
    return number_rows_in_file_order(store.read("sorted_log"), "log_position")


def preview_log(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the log in game and team order, without a full sort."""
    log = read_table(spark, data_dir, "team_games")
    head = nan_to_null(sort_nulls_last(log, LOG_ORDER).limit(rows))
    order_by = ", ".join(f"{name} NULLS LAST" for name in LOG_ORDER)
    return head.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS log_position", "*"
    )


def replace_season(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    season: str = "20242025",
) -> DataFrame:
    """Overwrite one season partition with deduplicated rows, and summarise every season.

    The first run writes the full log to ``team_log``, partitioned by season. A reload leaves other
    partitions untouched, and the old rows stay readable until the write completes.
    """
    log = read_table(spark, data_dir, "team_games")
    store = Store(spark, output)
    if "team_log" not in store.tables:
        store.overwrite("team_log", log, partition_by="season")
    deduplicated = keep_first(
        log.filter(F.col("season") == season), TEAM_GAME_KEY, ["row_id"]
    )
    store.overwrite_partition("team_log", deduplicated, "season", season)
    return summarize(
        store.read("team_log"),
        ["season"],
        season_label=season_label("season"),
        row_count="count(*)",
        game_count="count(DISTINCT game_id)",
        goals=total("goals_for"),
    )


def dedupe_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by game and team, keeping the first row and flagging conflicting duplicates."""
    return deduplicate(read_table(spark, data_dir, "team_games"))


def upsert_team_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Atomically upsert the correction files into the stored log.

    The first run writes the log to ``corrected_log``, one row per game and non-null team. Only the
    latest correction per key is applied. Its non-null values override the original row and its
    nulls fall back to the original values, so the result is independent of earlier runs' timing.
    """
    log = read_table(spark, data_dir, "team_games")
    store = Store(spark, output)
    if "corrected_log" not in store.tables:
        store.overwrite("corrected_log", correctable_log(log), keys=TEAM_GAME_KEY)
    with store.transaction():
        corrections = materialize(
            get_latest_corrections(load_gamelog_records(spark, data_dir, store))
        )
        keys = corrections.select(*TEAM_GAME_KEY)
        matched = lookup_small(
            log.filter(build_pushdown_filter(keys)), keys, TEAM_GAME_KEY, "left_semi"
        )
        originals = correctable_log(matched.select(log.columns))
        store.upsert(
            "corrected_log", apply_corrections(originals, corrections), TEAM_GAME_KEY
        )
    return store.read("corrected_log")


def backfill_roster_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the log's missing roster totals from player lines, preserving existing values.

    Writes the full log to ``backfilled_log``.
    """
    log, lines = (
        read_table(spark, data_dir, name) for name in ("team_games", "player_lines")
    )
    backfilled = Store(spark, output).overwrite("backfilled_log", backfill(log, lines))
    return backfilled.selectExpr("row_id", *TEAM_GAME_KEY, *LINE_TOTALS, "backfilled")
