"""Jobs that flatten each kind of landed response and audit the source feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform.operators.cursors import find_cursor_anomalies, walk_cursors
from matchform.operators.game_documents import (
    get_earliest_documents,
    parse_boxscores,
    parse_summaries,
    profile_player_fields,
    extract_player_rows,
    find_revised_totals,
    extract_team_summaries,
    team_totals,
)
from matchform.operators.schedule import (
    REGULAR_SEASON,
    SCHEDULE_COLUMNS,
    SCORES,
    SEASON_END,
    SEASON_START,
    TEAM_ABBREVS,
    TEAM_IDS,
    filter_completed_listings,
    get_completed_games,
    get_current_teams,
    explode_listings,
    filter_pages_by_date,
    parse_pages,
)
from matchform.sources.responses import read_responses

__all__ = [
    "team_list",
    "completed_schedule",
    "schedule_detail",
    "game_calendar",
    "team_summary",
    "roster_totals",
    "player_game_lines",
    "page_cursor_audit",
    "follow_page_cursors",
    "boxscore_field_profile",
    "boxscore_revisions",
]


def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each league's teams from its latest usable standings, keeping duplicates."""
    return get_current_teams(read_responses(spark, data_dir, "standings"))


def completed_schedule(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    end: date = SEASON_END,
    date_from_day: bool = False,
) -> DataFrame:
    """Flatten schedule pages to one row per completed regular-season game.

    With ``date_from_day``, a missing or unparseable game date falls back to the listing date.
    """
    pages = filter_pages_by_date(
        read_responses(spark, data_dir, "schedule"), start, end
    )
    games = get_completed_games(parse_pages(pages, [*SCHEDULE_COLUMNS, "listed_on"]))
    if date_from_day:
        games = games.selectExpr(
            "* EXCEPT (game_date)", "nvl(game_date, listed_on) AS game_date"
        )
    return games.selectExpr(*SCHEDULE_COLUMNS)


def schedule_detail(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """Return every completed regular-season listing with its state, venue and unparsed date."""
    pages = filter_pages_by_date(
        read_responses(spark, data_dir, "schedule"), start, end
    )
    parsed = parse_pages(pages, ["date_text", *TEAM_ABBREVS, *SCORES, "venue"])
    return filter_completed_listings(explode_listings(parsed)).selectExpr(
        "game_id",
        "date_text AS date",
        f"if(game_type = {REGULAR_SEASON}, 'regular', 'playoff') AS game_type",
        *TEAM_ABBREVS,
        *SCORES,
        "game_state",
        "venue",
    )


def game_calendar(
    spark: SparkSession, data_dir: str, start: date = SEASON_START
) -> DataFrame:
    """Return listings of every game type and state, using the listing date as ``game_date``."""
    pages = filter_pages_by_date(read_responses(spark, data_dir, "schedule"), start)
    listings = explode_listings(
        parse_pages(pages, ["listed_on", *TEAM_IDS, *TEAM_ABBREVS])
    )
    return listings.selectExpr(
        "game_id", "listed_on AS game_date", *TEAM_IDS, *TEAM_ABBREVS
    )


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each game's first usable summary to one row per team, including unscheduled games."""
    parsed = parse_summaries(read_responses(spark, data_dir, "summary"))
    return extract_team_summaries(get_earliest_documents(parsed, "entries"))


def roster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum six player measures per team from each game's first usable box score."""
    parsed = parse_boxscores(read_responses(spark, data_dir, "boxscore"))
    return team_totals(get_earliest_documents(parsed, "sides"))


def player_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten box scores to one row per player and game, with side, identity and ten measures.

    A measure defaults to 0 if its key is missing. Nulls and values of the wrong type yield null.
    """
    return extract_player_rows(read_responses(spark, data_dir, "boxscore"))


def page_cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schedule pages that were fetched more than once or whose cursor points backwards."""
    return find_cursor_anomalies(read_responses(spark, data_dir, "schedule"))


def follow_page_cursors(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """Follow each league's pagination cursors to check whether its crawl was complete.

    Every step but the last has the outcome ``next``. The last is ``end`` or ``past_end`` for a
    complete crawl, ``missing`` if a page has no usable response, or ``loop`` for a cursor cycle.
    """
    return walk_cursors(read_responses(spark, data_dir, "schedule"), start, end)


def boxscore_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each player field is absent, null or of each type, to detect schema drift."""
    return profile_player_fields(read_responses(spark, data_dir, "boxscore"))


def boxscore_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster totals that differ between a game's first and latest usable box scores."""
    return find_revised_totals(read_responses(spark, data_dir, "boxscore"))
