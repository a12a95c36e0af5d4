"""Parse schedule pages, their game listings, and the standings that list a league's teams."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from matchform.functions.compose import explode_records, struct
from matchform.functions.json_fields import (
    Field,
    is_object,
    json_text,
    filter_objects,
    get_field_paths,
    read_fields,
    shape,
)
from matchform.operators.rows import keep_first, keep_last
from matchform.schemas import SIDES
from matchform.sources.responses import document_field, parse_responses, usable

# The season being collected, and the dates of its first and last schedule page.
SEASON = "20252026"
SEASON_START = date(2025, 10, 1)
SEASON_END = date(2026, 4, 30)

# The feed's codes for a regular-season game, a final result and a game not yet played.
REGULAR_SEASON = 2
FINAL_STATE = "OFF"
UPCOMING_STATE = "FUT"

TEAM_IDS = ("home_team_id", "away_team_id")
TEAM_ABBREVS = ("home_team", "away_team")
SCORES = ("home_score", "away_score")
SCHEDULE_COLUMNS = ("game_id", "game_date", *TEAM_IDS, *TEAM_ABBREVS, *SCORES)

# JSON path and type of each listing column.
_LISTING_FIELDS = {
    "game_id": Field("id", "bigint"),
    "game_type": Field("gameType", "bigint"),
    "game_state": Field("gameState", "string"),
    "game_date": Field("gameDate", "date"),
    "date_text": Field("gameDate", "string", if_absent="'Unknown'"),
    "home_team_id": Field("homeTeam.id", "bigint"),
    "away_team_id": Field("awayTeam.id", "bigint"),
    "home_team": Field("homeTeam.abbrev", "string"),
    "away_team": Field("awayTeam.abbrev", "string"),
    "home_score": Field("homeTeam.score", "bigint"),
    "away_score": Field("awayTeam.score", "bigint"),
}
_LISTING_SCHEMA = shape([*get_field_paths(_LISTING_FIELDS), "venue"])
_DAYS = document_field(
    "gameWeek", f"array<struct<date:variant,games:array<{_LISTING_SCHEMA}>>>"
)
_VENUE_NAME = "try_variant_get(game.venue, '$.default')"
_NO_VENUE = (
    f"game.venue IS NULL OR ({is_object('game.venue')} AND {_VENUE_NAME} IS NULL)"
)
_LISTING_COLUMNS = read_fields("game", _LISTING_FIELDS) | {
    "game_id": f"string({_LISTING_FIELDS['game_id'].read('game')})",
    "listed_on": Field("date", "date").read("day"),
    "venue": f"if({_NO_VENUE}, '', {json_text(_VENUE_NAME)})",
}


def filter_pages_by_date(
    pages: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Filter to an inclusive ``page_date`` range. The last page may list games after ``end``."""
    pages = pages.filter(f"page_date >= DATE'{start.isoformat()}'")
    return (
        pages if end is None else pages.filter(f"page_date <= DATE'{end.isoformat()}'")
    )


def parse_pages(pages: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Parse pages into a ``listings`` array with game id, type, state and the requested columns."""
    selected_columns = ("game_id", "game_type", "game_state", *columns)
    listing_expr = struct({name: _LISTING_COLUMNS[name] for name in selected_columns})
    daily_listings = f"transform({filter_objects('day.games')}, game -> {listing_expr})"
    return parse_responses(
        pages,
        "schedule",
        listings=f"flatten(transform({filter_objects(_DAYS)}, day -> {daily_listings}))",
    )


def explode_listings(parsed_pages: DataFrame) -> DataFrame:
    """Explode usable pages to one row per listing. ``seq, listing_no`` gives the arrival order."""
    return (
        usable(parsed_pages)
        .selectExpr("seq", "league_id", "posexplode(listings) AS (listing_no, listing)")
        .selectExpr("seq", "listing_no", "league_id", "listing.*")
    )


def filter_completed_listings(listings: DataFrame) -> DataFrame:
    """Filter listings to regular-season games with a final result."""
    return listings.filter(
        f"game_type = {REGULAR_SEASON} AND game_state = '{FINAL_STATE}'"
    )


def get_completed_games(parsed_pages: DataFrame) -> DataFrame:
    """Deduplicate completed listings by game, keeping the entire earliest listing."""
    completed = filter_completed_listings(explode_listings(parsed_pages)).filter(
        "game_id IS NOT NULL"
    )
    earliest = keep_first(
        completed.drop("game_type", "game_state"), ["game_id"], ["seq", "listing_no"]
    )
    return earliest.drop("seq", "listing_no")


def explode_schedule_sides(schedule: DataFrame) -> DataFrame:
    """Explode each game into two rows, one per team, with its side, opponent, score and margin."""
    side_records = (
        {
            "side": f"'{side}'",
            "position": str(position),
            "team_id": f"{side}_team_id",
            "opponent_id": f"{opponent}_team_id",
            "score": f"{side}_score",
            "margin": f"double({side}_score) - {opponent}_score",
        }
        for position, (side, opponent) in enumerate([SIDES, SIDES[::-1]])
    )
    return schedule.selectExpr("*", explode_records(side_records)).drop(
        *TEAM_IDS, *TEAM_ABBREVS, *SCORES
    )


def get_decided_sides(schedule: DataFrame) -> DataFrame:
    """Apply ``explode_schedule_sides`` to games with two distinct teams and both scores."""
    is_decided = "home_team_id != away_team_id AND home_score IS NOT NULL AND away_score IS NOT NULL"
    return explode_schedule_sides(schedule.filter(is_decided))


def get_current_teams(standings: DataFrame) -> DataFrame:
    """Return the teams in each league's latest usable standings, with their array positions."""
    abbrev = Field("teamAbbrev.default", "string")
    entries = document_field("standings", f"array<{shape([abbrev.path])}>")
    entry = struct(
        {"is_team": "entry IS NOT NULL", "team_abbrev": abbrev.read("entry")}
    )
    parsed = parse_responses(
        standings, "standings", teams=f"transform({entries}, entry -> {entry})"
    )
    return (
        keep_last(
            usable(parsed).selectExpr("league_id", "seq", "teams"),
            ["league_id"],
            ["seq"],
        )
        .selectExpr("league_id", "posexplode(teams) AS (entry_no, entry)")
        .filter("entry.is_team")
        .selectExpr("league_id", "entry_no", "entry.team_abbrev")
    )
