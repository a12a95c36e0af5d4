"""Input table schemas and the measures used to compute team form."""

from collections.abc import Mapping

SIDES = ("home", "away")

# A team's form is the rolling mean of each of these measures over its previous 5 and 10 games.
FORM_MEASURES = (
    "goals_for",
    "goals_against",
    "shots_for",
    "shots_against",
    "faceoff_win_pct",
    "power_play_pct",
    "penalty_kill_pct",
    "hits",
    "blocked_shots",
    "giveaways",
    "takeaways",
    "pims",
)
FORM_SIZES = (5, 10)

# Per-team columns in a game summary.
SUMMARY_COLUMNS = {
    "team_id": "bigint",
    "team_name": "string",
    "goals_for": "bigint",
    "goals_against": "bigint",
    "shots_for": "double",
    "shots_against": "double",
    "faceoff_win_pct": "double",
    "power_play_pct": "double",
    "penalty_kill_pct": "double",
    "wins": "bigint",
    "losses": "bigint",
    "points": "bigint",
    "point_pct": "double",
    "team_shutouts": "bigint",
}

# Player stats summed per team. Flat player lines do not include power-play goals.
LINE_TOTALS = ("hits", "blocked_shots", "giveaways", "takeaways", "pims")
ROSTER_TOTALS = (*LINE_TOTALS, "power_play_goals")

TEAM_GAME_KEY = ("game_id", "team_id")
TEAM_GAME_COLUMNS = {
    "game_id": "string",
    "game_date": "date",
    **SUMMARY_COLUMNS,
    **dict.fromkeys(ROSTER_TOTALS, "bigint"),
}

_RESPONSE_COLUMNS = {"fetched_at": "timestamp", "status": "int", "body": "string"}

TABLES = {
    "schedule_pages": {
        "seq": "bigint",
        "league_id": "bigint",
        "page_date": "date",
        **_RESPONSE_COLUMNS,
    },
    "summary_docs": {"seq": "bigint", "game_id": "string", **_RESPONSE_COLUMNS},
    "boxscore_docs": {"seq": "bigint", "game_id": "string", **_RESPONSE_COLUMNS},
    "standings_docs": {"seq": "bigint", "league_id": "bigint", **_RESPONSE_COLUMNS},
    "team_games": {
        "row_id": "bigint",
        "league_id": "bigint",
        "season": "string",
        **TEAM_GAME_COLUMNS,
    },
    "game_schedule": {
        "game_id": "string",
        "league_id": "bigint",
        "season": "string",
        "game_date": "date",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "home_team": "string",
        "away_team": "string",
        "home_score": "bigint",
        "away_score": "bigint",
    },
    "player_lines": {
        "game_id": "string",
        "season": "string",
        "team_id": "bigint",
        "home_away": "string",
        "player_position": "string",
        "player_id": "bigint",
        "player_name": "string",
        "goals": "bigint",
        "assists": "bigint",
        "points": "bigint",
        "shots": "bigint",
        "time_on_ice": "string",
        **dict.fromkeys(LINE_TOTALS, "bigint"),
    },
    "gamelog_files": {
        "file_id": "bigint",
        "league_id": "bigint",
        "season": "string",
        "landed_at": "timestamp",
        "content": "string",
    },
    "forecasts": {
        "forecast_id": "bigint",
        "model_name": "string",
        "game_id": "string",
        "issued_at": "timestamp",
        "home_win_prob": "double",
    },
    "saved_models": {
        "model_name": "string",
        "saved_at": "timestamp",
        "intercept": "double",
        "terms": "array<struct<feature:string,center:double,spread:double,coefficient:double>>",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
