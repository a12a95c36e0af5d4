"""Jobs that ingest a season's landed responses into raw tables and track collection failures."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.compose import array
from matchform.operators.game_documents import (
    get_nonempty_roster_totals,
    get_earliest_documents,
    parse_boxscores,
    parse_summaries,
)
from matchform.operators.rows import keep_last, sort_nulls_last, union_batches
from matchform.operators.schedule import (
    SEASON,
    SEASON_END,
    SEASON_START,
    filter_completed_listings,
    explode_listings,
    filter_pages_by_date,
    parse_pages,
)
from matchform.operators.season import SeasonResponses, team_games
from matchform.operators.skew import lookup
from matchform.schemas import LINE_TOTALS, SUMMARY_COLUMNS
from matchform.sources.responses import (
    RESPONSE_TABLES,
    parse_responses,
    read_responses,
    raise_on_rejects,
    rejects,
)
from matchform.sources.scratch import materialize
from matchform.sources.store import Store

__all__ = [
    "collect_season",
    "collect_team_log",
    "collect_player_totals",
    "resume_collection",
    "quarantine_responses",
]

logger = logging.getLogger(__name__)

# The collector makes one initial attempt and up to four retries per document.
MAX_ATTEMPTS = 5
_GAME_DOCUMENTS = ("summary", "boxscore")


def load_season_responses(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> SeasonResponses:
    """Load and parse all summaries and box scores, plus schedule pages from ``start`` to ``end``."""
    return SeasonResponses.parse(
        filter_pages_by_date(read_responses(spark, data_dir, "schedule"), start, end),
        read_responses(spark, data_dir, "summary"),
        read_responses(spark, data_dir, "boxscore"),
    )


def _load_completed_listings(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    pages = filter_pages_by_date(
        read_responses(spark, data_dir, "schedule"), start, end
    )
    completed = filter_completed_listings(explode_listings(parse_pages(pages))).filter(
        "game_id IS NOT NULL"
    )
    return completed.selectExpr("game_id", "seq", "listing_no")


def _report_skipped(store: Store, games: DataFrame, document_kind: str) -> None:
    skipped = store.overwrite("skipped_games", games.select("game_id").distinct())
    logger.info("Skipped %d games without a usable %s", skipped.count(), document_kind)


def collect_season(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    season: str = SEASON,
    start: date = SEASON_START,
    end: date = SEASON_END,
    strict: bool = False,
) -> DataFrame:
    """Transform a season's landed responses into one row per game and team.

    Publishes ``schedule``, ``team_summary``, ``roster_totals``, ``team_games`` and the quarantine
    table ``rejected_responses`` in one transaction, overwriting only this season's partition.
    ``season`` only sets the partition value; ``start`` and ``end`` filter the schedule pages. With
    ``strict``, an unusable response fails the job instead of being quarantined.
    """
    responses = load_season_responses(spark, data_dir, start, end)
    if strict:
        raise_on_rejects(responses.rejects())
    store = Store(spark, output)

    def publish_partition(table: str, df: DataFrame) -> DataFrame:
        return store.overwrite_partition(table, df, "season", season)

    with store.transaction():
        publish_partition("rejected_responses", responses.rejects())
        schedule = publish_partition("schedule", responses.schedule())
        summary = publish_partition("team_summary", responses.team_summary(schedule))
        totals = publish_partition("roster_totals", responses.roster_totals(schedule))
        games = publish_partition("team_games", team_games(summary, totals))
    logger.info("Collected %d games and %d team rows", schedule.count(), games.count())
    return games.selectExpr("season", "* EXCEPT (season)")


def collect_team_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """Build the team log from the summary entries of every completed listing, keeping duplicates.

    This is the lenient collector. It publishes ``team_log`` as CSV sorted by game and team, and
    writes games without a usable summary to ``skipped_games``.
    """
    listings = materialize(_load_completed_listings(spark, data_dir, start, end))
    parsed = parse_summaries(read_responses(spark, data_dir, "summary"))
    summaries = get_earliest_documents(parsed, "entries").drop("seq")
    joined = materialize(lookup(listings, summaries, ["game_id"], "left"))
    entries = joined.selectExpr("game_id", "seq", "listing_no", "inline(entries)")
    sorted_entries = sort_nulls_last(
        entries, ["game_id", "team_id", "seq", "listing_no"]
    )

    store = Store(spark, output)
    with store.transaction():
        _report_skipped(store, joined.filter("entries IS NULL"), "summary")
        store.overwrite_csv(
            "team_log", sorted_entries.selectExpr("game_id", *SUMMARY_COLUMNS)
        )
    return store.read("team_log")


def collect_player_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """Sum five player measures per team for each game that ``collect_team_log`` includes.

    Games are deduplicated by ``game_id``. Those without a usable box score are written to
    ``skipped_games``.
    """
    summaries = parse_summaries(read_responses(spark, data_dir, "summary"), ["team_id"])
    boxscores = parse_boxscores(
        read_responses(spark, data_dir, "boxscore"), LINE_TOTALS
    )
    games = materialize(
        _load_completed_listings(spark, data_dir, start, end)
        .select("game_id")
        .distinct()
        .join(
            get_earliest_documents(summaries, "entries").filter("size(entries) > 0"),
            "game_id",
            "semi",
        )
        .join(get_earliest_documents(boxscores, "sides"), "game_id", "left")
    )
    _report_skipped(Store(spark, output), games.filter("sides IS NULL"), "box score")
    return get_nonempty_roster_totals(games)


def resume_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """List the summaries and box scores that still need to be fetched for completed games.

    Publishes the list as ``work_list``. A request is ``exhausted`` after ``MAX_ATTEMPTS`` attempts.
    """
    request_keys = ["game_id", "kind"]
    responses = union_batches(
        parse_responses(read_responses(spark, data_dir, kind), kind)
        for kind in _GAME_DOCUMENTS
    )
    latest_attempts = keep_last(
        responses.selectExpr(*request_keys, "seq", "status", "fetched_at", "reason"),
        request_keys,
        ["seq"],
        attempts="count(*)",
        succeeded="bool_or(reason IS NULL)",
    )
    pending_requests = (
        _load_completed_listings(spark, data_dir, start, end)
        .selectExpr("game_id", f"explode({array(map(repr, _GAME_DOCUMENTS))}) AS kind")
        .distinct()
        .join(latest_attempts, request_keys, "left")
        .filter("succeeded IS NOT TRUE")
        .selectExpr(
            *request_keys,
            "coalesce(attempts, 0) AS attempts",
            "status AS last_status",
            "fetched_at AS last_fetched_at",
            f"coalesce(attempts, 0) >= {MAX_ATTEMPTS} AS exhausted",
        )
    )
    return Store(spark, output).overwrite("work_list", pending_requests)


def quarantine_responses(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Split responses of every kind into accepted and rejected tables, and return the rejects.

    Publishes ``accepted_responses`` and ``rejected_responses``, both with their raw bodies. With
    ``strict``, any reject fails the job and nothing is published.
    """
    parsed = union_batches(
        parse_responses(read_responses(spark, data_dir, kind), kind)
        for kind in RESPONSE_TABLES
    )
    if strict:
        raise_on_rejects(rejects(parsed))
    accepted_table = "accepted_responses"
    rejected_table = "rejected_responses"
    target_table_expr = f"if(reason IS NULL, '{accepted_table}', '{rejected_table}')"
    store = Store(spark, output)
    store.overwrite_each([accepted_table, rejected_table], parsed, target_table_expr)
    return rejects(store.read(rejected_table)).drop("body")
