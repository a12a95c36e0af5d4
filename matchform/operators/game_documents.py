"""Parse the two documents fetched for every game: its team summary and its box score."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from matchform.functions.compose import array, explode_records, struct
from matchform.functions.json_fields import (
    Field,
    json_type,
    json_whole,
    filter_objects,
    get_field_paths,
    read_fields,
    shape,
)
from matchform.operators.rows import keep_first, sum_by, summarize
from matchform.schemas import ROSTER_TOTALS, SIDES, SUMMARY_COLUMNS, TEAM_GAME_KEY
from matchform.sources.responses import document_field, parse_responses, usable
from matchform.sources.scratch import materialize

# Maps each summary column to its JSON key in a summary entry.
_SUMMARY_KEYS = {
    "team_id": "teamId",
    "team_name": "teamFullName",
    "goals_for": "goalsFor",
    "goals_against": "goalsAgainst",
    "shots_for": "shotsForPerGame",
    "shots_against": "shotsAgainstPerGame",
    "faceoff_win_pct": "faceoffWinPct",
    "power_play_pct": "powerPlayPct",
    "penalty_kill_pct": "penaltyKillPct",
    "wins": "wins",
    "losses": "losses",
    "points": "points",
    "point_pct": "pointPct",
    "team_shutouts": "teamShutouts",
}
_SUMMARY_FIELDS = {
    name: Field(key, SUMMARY_COLUMNS[name]) for name, key in _SUMMARY_KEYS.items()
}

# The arrays that make up a side's roster, and the JSON path of each column in a player object.
POSITION_GROUPS = ("forwards", "defense", "goalies")
_PLAYER_FIELDS = {
    "player_position": Field("position", "string"),
    "player_id": Field("playerId", "bigint"),
    "player_name": Field("name.default", "string"),
    "goals": Field("goals", "bigint", if_absent="0"),
    "assists": Field("assists", "bigint", if_absent="0"),
    "points": Field("points", "bigint", if_absent="0"),
    "shots": Field("sog", "bigint", if_absent="0"),
    "time_on_ice": Field("toi", "string", if_absent="'0'"),
    "hits": Field("hits", "bigint", if_absent="0"),
    "blocked_shots": Field("blockedShots", "bigint", if_absent="0"),
    "giveaways": Field("giveaways", "bigint", if_absent="0"),
    "takeaways": Field("takeaways", "bigint", if_absent="0"),
    "pims": Field("pim", "bigint", if_absent="0"),
}
_SUMMED_FIELDS = _PLAYER_FIELDS | {
    "power_play_goals": Field("powerPlayGoals", "bigint")
}

_JSON_TYPES = ("null", "number", "text", "other")


def parse_summaries(
    summaries: DataFrame, columns: Iterable[str] = SUMMARY_COLUMNS
) -> DataFrame:
    """Parse summaries into ``entries``, one per team object, with the requested columns."""
    fields = {name: _SUMMARY_FIELDS[name] for name in columns}
    team_objects = filter_objects(
        document_field("data", f"array<{shape(get_field_paths(fields))}>")
    )
    entries = (
        f"transform({team_objects}, entry -> {struct(read_fields('entry', fields))})"
    )
    return parse_responses(summaries, "summary", entries=entries)


def _position_group_expr(side: str, group: str, player_type: str) -> str:
    return filter_objects(
        document_field(f"playerByGameStats.{side}Team.{group}", f"array<{player_type}>")
    )


def _rosters_expr(fields: Mapping[str, Field]) -> str:
    """Build a SQL array of both rosters in a box score, each with its side, team id and players."""
    player_type = shape(get_field_paths(fields))
    rosters = []
    for side in SIDES:
        groups = array(
            _position_group_expr(side, group, player_type) for group in POSITION_GROUPS
        )
        team_id = json_whole(document_field(f"{side}Team.id"))
        rosters.append(
            {"side": f"'{side}'", "team_id": team_id, "players": f"flatten({groups})"}
        )
    return array(map(struct, rosters))


def parse_boxscores(
    boxscores: DataFrame, measures: Sequence[str] = ROSTER_TOTALS
) -> DataFrame:
    """Parse box scores into two ``sides``, each with its player count and summed measures.

    Player stats are summed within each document to avoid shuffling player rows.
    """
    fields = {name: _SUMMED_FIELDS[name] for name in measures}
    sums = {
        name: f"aggregate(roster.players, 0L, (so_far, player) -> so_far + coalesce({value}, 0))"
        for name, value in read_fields("player", fields).items()
    }
    side = struct(
        {"team_id": "roster.team_id", "players": "size(roster.players)", **sums}
    )
    sides = f"transform({_rosters_expr(fields)}, roster -> {side})"
    return parse_responses(boxscores, "boxscore", sides=sides)


def get_usable_documents(parsed: DataFrame, content_col: str) -> DataFrame:
    """Select ``game_id``, ``seq`` and the content column from usable responses with non-null content."""
    return (
        usable(parsed)
        .filter(f"{content_col} IS NOT NULL")
        .selectExpr("game_id", "seq", content_col)
    )


def get_earliest_documents(parsed: DataFrame, content_col: str) -> DataFrame:
    """Deduplicate refetched documents, keeping the earliest usable one for each game."""
    return keep_first(get_usable_documents(parsed, content_col), ["game_id"], ["seq"])


def extract_team_summaries(documents: DataFrame) -> DataFrame:
    """Return the first summary entry for each game and team. Expects one summary per game."""
    entries = documents.selectExpr(
        "game_id", "posexplode(entries) AS (entry_no, entry)"
    )
    flattened = entries.selectExpr("game_id", "entry_no", "entry.*")
    return keep_first(flattened, TEAM_GAME_KEY, ["entry_no"]).drop("entry_no")


def team_totals(documents: DataFrame, by: Sequence[str] = ("game_id",)) -> DataFrame:
    """Compute roster totals per box score and team. An empty roster gives zeros.

    Sides with a null or 0 team id are dropped, and sides with the same id are summed.
    """
    sides = documents.selectExpr(*by, "inline(sides)").filter("team_id != 0")
    return sum_by(sides.drop("players"), [*by, "team_id"])


def get_nonempty_roster_totals(documents: DataFrame) -> DataFrame:
    """Compute totals equivalent to summing player rows: omit empty rosters and keep team id 0."""
    sides = documents.selectExpr("game_id", "inline(sides)")
    nonempty_sides = sides.filter("team_id IS NOT NULL AND players > 0")
    return sum_by(nonempty_sides.drop("players"), TEAM_GAME_KEY)


def with_roster_totals(summaries: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join roster totals to summaries. A team missing from the box score gets nulls, not zeros."""
    return summaries.join(totals, list(TEAM_GAME_KEY), "left")


def extract_player_rows(boxscores: DataFrame) -> DataFrame:
    """Return one row per player in each game's first usable box score."""
    team_columns = {"team_id": "roster.team_id", "home_away": "roster.side"}
    player_struct = struct(team_columns | read_fields("player", _PLAYER_FIELDS))
    roster_players = f"transform(roster.players, player -> {player_struct})"
    all_players = f"flatten(transform({_rosters_expr(_PLAYER_FIELDS)}, roster -> {roster_players}))"
    parsed = parse_responses(boxscores, "boxscore", lines=all_players)
    return get_earliest_documents(parsed, "lines").selectExpr(
        "game_id", "inline(lines)"
    )


def find_revised_totals(boxscores: DataFrame) -> DataFrame:
    """Return the roster totals that differ between a game's first and latest usable box score."""
    first_and_latest = summarize(
        get_usable_documents(parse_boxscores(boxscores), "sides"),
        ["game_id"],
        first="min_by(sides, seq)",
        latest="max_by(sides, seq)",
    )
    versions = first_and_latest.filter("first != latest").selectExpr(
        "game_id", "stack(2, 'first', first, 'latest', latest) AS (version, sides)"
    )
    totals = team_totals(versions, ["game_id", "version"]).unpivot(
        [*TEAM_GAME_KEY, "version"], list(ROSTER_TOTALS), "measure", "total"
    )
    compared = summarize(
        totals,
        [*TEAM_GAME_KEY, "measure"],
        first_total="max(if(version = 'first', total, NULL))",
        latest_total="max(if(version = 'latest', total, NULL))",
    )
    return compared.filter("first_total IS DISTINCT FROM latest_total")


def profile_player_fields(boxscores: DataFrame) -> DataFrame:
    """Count occurrences of each JSON type per position group, for every key seen on any player."""
    player_type = "map<string,variant>"
    groups = array(
        struct(
            {
                "position_group": f"'{group}'",
                "players": _position_group_expr(side, group, player_type),
            }
        )
        for side in SIDES
        for group in POSITION_GROUPS
    )
    # The outer explode keeps players without keys, and each player is counted at its first key.
    values = (
        usable(parse_responses(boxscores, "boxscore", groups=groups))
        .selectExpr("inline(groups)")
        .selectExpr("position_group", "explode(players) AS player")
        .selectExpr(
            "position_group", "posexplode_outer(player) AS (key_no, field, value)"
        )
        .selectExpr(
            "position_group", "field", "key_no", f"{json_type('value')} AS json_type"
        )
    )
    counts = materialize(
        summarize(
            values,
            ["position_group", "field", "json_type"],
            seen="count(*)",
            players="count_if(coalesce(key_no, 0) = 0)",
        )
    )
    dense_counts = counts.filter("field IS NOT NULL").selectExpr(
        "field",
        "json_type",
        explode_records(
            {
                "position_group": f"'{group}'",
                "seen": f"if(position_group = '{group}', seen, 0)",
            }
            for group in POSITION_GROUPS
        ),
    )
    type_counts = {
        f"n_{name}": f"sum(if(json_type = '{name}', seen, 0))" for name in _JSON_TYPES
    }
    # Small enough to broadcast: one row per position group.
    group_sizes = sum_by(counts, ["position_group"], ["players"]).hint("broadcast")
    return (
        summarize(
            dense_counts,
            ["position_group", "field"],
            present="sum(seen)",
            **type_counts,
        )
        .join(group_sizes, "position_group")
        .selectExpr(
            "position_group",
            "field",
            "players",
            "players - present AS n_absent",
            *type_counts,
        )
    )
