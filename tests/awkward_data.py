"""Small edge-case tables covering every data quality issue the jobs must handle.

All teams, players and responses are synthetic, and the corrupt text is deliberate.
Keys are skewed: team 7 has about a third of the game log rows, and one game, player, model and
user are hot keys in their tables.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchform.operators.matchups import FEATURES
from matchform.schemas import LINE_TOTALS, ROSTER_TOTALS, TABLES, TEAM_GAME_COLUMNS

CROSS_LEAGUE_TEAM_ID = 7
LEAGUES = {1: [11, 12, 13, 14, 15, 16, 17, 18], 2: [21, 22, 23], 3: [0, 31]}
TEAM_NAME_VARIANTS = {
    7: ["Wayfarers", " WAYFARERS ", "Wayfarers ", "Ｗayfarers"],
    11: ['Oakvale, "Élans"', 'Oakvale,  "Élans"'],
    12: ["Two\nLines", "Two\r\nLines", "Two\rLines"],
    13: ["", "  ", None],
    14: ["Back\\slash\\", "#Hash", "x" * 5000],
}
_EVENT_COLUMNS = {
    "event_id": "bigint",
    "ts": "local",
    "user_id": "bigint",
    "value": "double",
}
_TERM_NUMERIC_FIELDS = [
    (name, pa.float64()) for name in ("center", "spread", "coefficient")
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "local": pa.timestamp("us"),
    TABLES["saved_models"]["terms"]: pa.list_(
        pa.struct([("feature", pa.string()), *_TERM_NUMERIC_FIELDS])
    ),
}
_START = datetime(2025, 10, 1, tzinfo=UTC)
_INVALID_VALUES = [None, "--", "3", 2.5, True, [], {}, 4.0, 0]
_FAILED_RESPONSES = [
    (None, None),
    (429, "{}"),
    (404, None),
    (200, None),
    (200, ""),
    (200, " "),
    (200, "<html>"),
    (200, '{"data": ['),
    (200, "{} {}"),
    (200, "{},1]"),
    (200, "[]"),
    (200, "null"),
    (200, '"text"'),
    (200, '{"playerByGameStats": null}'),
    (200, '{"playerByGameStats": [], "note": 1, "note": 2}'),
]


def to_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema; missing columns are null."""
    columns = TABLES.get(table_name, _EVENT_COLUMNS)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write(folder: Path, tables: dict[str, list[dict]], part: int = 0) -> str:
    """Write one Parquet part file per table and return the data directory path."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow(name, rows), folder / f"{name}.parquet" / f"part-{part}.parquet"
        )
    return str(folder)


def build_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate all test tables, with rows shuffled."""
    rng = random.Random(seed)
    game_log, schedule = _make_archive(rng)
    pages, games = _make_schedule_pages(rng, reused_id=int(schedule[-2]["game_id"]))
    tables = {
        "team_games": game_log,
        "game_schedule": schedule,
        "player_lines": _make_player_lines(rng, game_log),
        "gamelog_files": _make_gamelog_files(rng, game_log),
        "schedule_pages": _make_responses(rng, pages),
        "summary_docs": _make_responses(
            rng, _make_game_documents(rng, games, _make_summary)
        ),
        "boxscore_docs": _make_responses(
            rng, _make_game_documents(rng, games, _make_boxscore)
        ),
        "standings_docs": _make_responses(rng, _make_standings(rng)),
        "forecasts": _make_forecasts(rng, schedule),
        "saved_models": _make_saved_models(rng),
        "events": _make_events(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_clean_season(games: int) -> dict[str, list[dict]]:
    """Generate valid responses for a two-team season, with game IDs starting at 100."""
    rng = random.Random(0)
    teams = [7, 11]
    game_ids = range(100, 100 + games)
    final_state = {"gameState": "OFF", "gameType": 2}
    page = {
        "gameWeek": [
            {
                "games": [
                    _make_listing(rng, game_id, teams, None) | final_state
                    for game_id in game_ids
                ]
            }
        ]
    }
    bodies = {
        "schedule_pages": [page],
        "summary_docs": [_make_summary(rng, teams) for _ in game_ids],
        "boxscore_docs": [
            _make_boxscore(rng, teams) | {"homeTeam": {"id": 7}, "awayTeam": {"id": 11}}
            for _ in game_ids
        ],
    }
    response = {
        "league_id": 1,
        "page_date": _START.date(),
        "fetched_at": _START,
        "status": 200,
    }
    return {
        name: [
            response
            | {"seq": game_id, "game_id": str(game_id), "body": json.dumps(body)}
            for game_id, body in zip(game_ids, documents)
        ]
        for name, documents in bodies.items()
    }


def _make_team_row(rng, team_id, goals_for, goals_against):
    won = int(goals_for > goals_against)
    return {
        "team_id": team_id,
        "team_name": rng.choice(TEAM_NAME_VARIANTS.get(team_id, [f"Team {team_id}"])),
        "goals_for": goals_for,
        "goals_against": goals_against,
        "shots_for": float(rng.randint(20, 35) + goals_for),
        "shots_against": float(rng.randint(20, 35) + goals_against),
        "faceoff_win_pct": rng.random(),
        "power_play_pct": rng.choice([-0.0, rng.random()]),
        "penalty_kill_pct": rng.random(),
        "wins": won,
        "losses": 1 - won,
        "points": 2 * won,
        "point_pct": float(won),
        "team_shutouts": int(goals_against == 0),
        **{name: rng.randint(0, 20) for name in ROSTER_TOTALS},
    }


def _pick_opponents(rng, league_id):
    teams = rng.sample(LEAGUES[league_id], 2)
    if rng.random() < 0.66:
        teams[rng.randrange(2)] = CROSS_LEAGUE_TEAM_ID
    return teams


def _make_archive(rng):
    game_log, schedule = [], []
    for year in (2022, 2023, 2024):
        for game_index in range(150):
            league_id = rng.choices([1, 2, 3], [10, 5, 1])[0]
            home, away = _pick_opponents(rng, league_id)
            goals = [rng.randint(0, 3) + team_id % 3 for team_id in (home, away)]
            delay_days = 40 if rng.random() < 0.03 else 0
            game = {
                "game_id": f"{year}{game_index:03d}{rng.choice(['', '9', '10'])}",
                "league_id": league_id,
                "season": f"{year}{year + 1}",
                "game_date": date(year, 10, 1)
                + timedelta(game_index // 3 + delay_days),
            }
            rows = [
                _make_team_row(rng, home, *goals),
                _make_team_row(rng, away, *goals[::-1]),
            ]
            game_log += [
                game | row for row in (rows[::-1] if rng.random() < 0.2 else rows)
            ]
            matchup = {
                "home_team_id": home,
                "away_team_id": away,
                "away_score": goals[1],
            }
            schedule.append(
                game | matchup | {"home_score": goals[0] + (goals[0] == goals[1])}
            )

    invalid_overrides = [
        *(
            {"team_id": None},
            {"team_id": None},
            {"game_date": None},
            {"game_date": None},
        ),
        *(
            {"goals_for": None},
            {"shots_for": nan},
            {"shots_against": inf},
            {"pims": -2},
        ),
        *({"point_pct": 50.0}, {"point_pct": -inf}, {"wins": None}, {"wins": 2}),
        *({"hits": None}, dict.fromkeys(ROSTER_TOTALS)),
    ]
    for override in invalid_overrides:
        rng.choice(game_log[:-200]).update(override)
    for override in 2 * [
        {"home_score": None},
        {"away_team_id": None},
        {"game_date": None},
    ]:
        rng.choice(schedule).update(override)
    rng.choice(schedule).update(home_team_id=7, away_team_id=7, home_score=9)
    for rows in (game_log, game_log, game_log, schedule, schedule):
        rows.pop(rng.randrange(len(rows) - 1))

    duplicate_overrides = [
        {},
        {},
        {"hits": 99},
        {"team_name": "Renamed"},
        {"team_id": 99},
        {"point_pct": nan},
    ]
    game_log += [
        rng.choice(game_log) | override for override in 2 * duplicate_overrides
    ]
    hot_row = game_log[3]
    game_log += [
        hot_row | {"team_id": rng.choice([hot_row["team_id"], None, 900 + n])}
        for n in range(90)
    ]
    game_log.append(hot_row | {"game_id": "9", "game_date": None})
    schedule.append(
        schedule[0] | {"game_id": "10", "league_id": 4, "season": "19992000"}
    )
    return [row | {"row_id": 10 * n} for n, row in enumerate(game_log)], schedule


def _make_player_lines(rng, game_log):
    lines = []
    for row in [row for row in game_log if row["hits"] is None] + rng.sample(
        game_log, 120
    ):
        for player_id in (1, rng.randint(2, 14), rng.choice([None, 1, 15, 16])):
            count_columns = ("goals", "assists", "points", "shots", *LINE_TOTALS)
            lines.append(
                {name: row[name] for name in ("game_id", "season", "team_id")}
                | {
                    name: None if rng.random() < 0.02 else rng.randint(0, 2)
                    for name in count_columns
                }
                | {
                    "home_away": rng.choice(["home", "away"]),
                    "player_id": player_id,
                    "player_name": (
                        None
                        if player_id == 15
                        else rng.choice(["Å. Vik", "a. vik", None])
                    ),
                    "time_on_ice": rng.choice(
                        ["12:05", "105:59", "12:75", "0", "1:00\n", None]
                    ),
                }
            )
    return lines + 60 * lines[:1] + rng.sample(lines, 20)


def _make_gamelog_files(rng, game_log):
    def maybe_corrupt(value):
        if rng.random() < 0.06:
            return rng.choice(
                ["", "NaN", "--", "2.5", "Unknown", "2024-02-30", "1e1", "1d"]
            )
        return f"{value}.0" if str(value).isdigit() and rng.random() < 0.2 else value

    contents = [
        None,
        "",
        "game_id,team_id",
        "team_id,hits\n7,1",
        "Game_Id,team_id\n1,7\n",
    ]
    contents.append(
        'game_id,team_id,team_name\n\n1,7,"open\n1,7\n1,7,a,b\n \n1,7,""\n1,,x\n2,7,"'
    )
    for _ in range(8):
        optional_columns = [
            name for name in TEAM_GAME_COLUMNS if not name.endswith("_id")
        ]
        header = [
            "game_id",
            "team_id",
            "remark",
            *rng.sample(optional_columns, rng.randint(4, 20)),
        ]
        rng.shuffle(header)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for row in [game_log[500], *rng.sample(game_log, 6)]:
            row = row | rng.choice(
                [{}, {"goals_for": 9}, {"game_id": row["game_id"] + "5"}]
            )
            row |= {
                "team_name": rng.choice(
                    TEAM_NAME_VARIANTS[7] + TEAM_NAME_VARIANTS[11] + [None]
                ),
                "remark": "a, b",
            }
            writer.writerow([maybe_corrupt(row[name]) for name in header])
        contents.append(buffer.getvalue())
    file_metadata = {"league_id": 1, "season": "20232024", "landed_at": _START}
    contents.append(contents[-1])
    return [
        file_metadata | {"file_id": n, "content": text}
        for n, text in enumerate(contents)
    ]


def _corrupt_json(rng, value, rate):
    """Recursively corrupt JSON with missing keys, mistyped values and invalid list elements."""
    if isinstance(value, list):
        invalid_elements = (
            [rng.choice([None, 3, "x", []])] if rng.random() < 4 * rate else []
        )
        return invalid_elements + [
            _corrupt_json(rng, element, rate) for element in value
        ]
    if not isinstance(value, dict):
        return value
    return {
        key: (
            rng.choice(_INVALID_VALUES)
            if rng.random() < rate
            else _corrupt_json(rng, member, rate)
        )
        for key, member in value.items()
        if rng.random() >= rate
    }


def _make_responses(rng, documents):
    """Build response rows from (request, body) pairs, mixing in every failure type."""
    attempts = [
        (request, 200, json.dumps(body, indent=rng.choice([None, 1])))
        for request, body in documents
    ]
    attempts += [(rng.choice(documents)[0], *failure) for failure in _FAILED_RESPONSES]
    failing_request = documents[3][0]
    attempts = [a for a in attempts if a[0] != failing_request] + 5 * [
        (failing_request, 503, None)
    ]
    rng.shuffle(attempts)
    return [
        request
        | {"seq": seq, "status": status, "body": body}
        | {"fetched_at": _START + timedelta(minutes=rng.randrange(300))}
        for seq, (request, status, body) in enumerate(attempts)
    ]


def _make_listing(rng, game_id, teams, game_date):
    home, away = (
        {"id": team_id, "abbrev": f"É{team_id}", "score": rng.randint(0, 5)}
        for team_id in teams
    )
    return {
        "id": game_id,
        "gameState": (
            "FUT" if game_id % 4 == 0 else rng.choice(6 * ["OFF"] + ["off", "LIVE"])
        ),
        "gameType": rng.choice([2, 2, 2, 2.0, 3]),
        "gameDate": rng.choice(
            5 * [str(game_date)] + ["TBD", "2025-10-1", "2025-02-30"]
        ),
        "venue": {"default": "The\nRink"},
        "homeTeam": home,
        "awayTeam": away,
    }


def _make_schedule_pages(rng, reused_id):
    """Generate paginated schedules from day offsets relative to the season start.

    The cursor chains cover termination, cycles, missing pages, out-of-range dates and backward links.
    """
    cursor_chains = {
        1: [(day, day + 1) for day in range(40)] + [(40, 40)],
        2: [(0, 7), (7, 14), (14, 7), (7, 21), (-7, 0)],
        3: [(0, 14), (14, -3), (-3, 211), (211, 218), (218, None)],
        4: [(0, 7), (14, None)],
        5: [(7, 14)],
    }
    pages, games = [], {}
    for league_id, chain in cursor_chains.items():
        for offset, next_offset in chain:
            page_date = _START.date() + timedelta(offset)
            listings = []
            for game_id in (
                reused_id,
                *(2025000 + rng.randrange(num_ids) for num_ids in (60, 90)),
            ):
                teams = games.setdefault(
                    game_id, _pick_opponents(rng, rng.choice([1, 2]))
                )
                listings.append(_make_listing(rng, game_id, teams, page_date))
            cursor = (
                None
                if next_offset is None
                else str(_START.date() + timedelta(next_offset))
            )
            week = _corrupt_json(
                rng, {"gameWeek": [{"date": str(page_date), "games": listings}]}, 0.025
            )
            request = {"league_id": league_id, "page_date": page_date}
            pages.append((request, week | {"nextStartDate": cursor}))
    return pages[::-1], games


def _make_game_documents(rng, games, make_body):
    """Generate one document for most games and many for the first, which is also in the archive."""
    (hot_game_id, hot_teams), *other_games = [*games.items(), (404, [7, 11])]
    corruption_rates = 9 * [0] + [0.06, 0.1, 1]
    documents = [
        (
            {"game_id": str(game_id)},
            _corrupt_json(rng, make_body(rng, teams), rng.choice(corruption_rates)),
        )
        for game_id, teams in other_games
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 3]))
    ]
    return documents + [
        ({"game_id": str(hot_game_id)}, make_body(rng, hot_teams)) for _ in range(40)
    ]


def _make_summary(rng, teams):
    count_fields = [
        "goalsFor",
        "goalsAgainst",
        "wins",
        "losses",
        "points",
        "teamShutouts",
    ]
    float_fields = [
        "shotsForPerGame",
        "shotsAgainstPerGame",
        "faceoffWinPct",
        "powerPlayPct",
    ]
    float_fields += ["penaltyKillPct", "pointPct"]
    entries = [
        {
            "teamId": team_id,
            "teamFullName": rng.choice(
                TEAM_NAME_VARIANTS[11] + TEAM_NAME_VARIANTS[12] + TEAM_NAME_VARIANTS[13]
            ),
        }
        | {key: rng.randint(0, 4) for key in count_fields}
        | {key: rng.choice([1, 1e-7, rng.random()]) for key in float_fields}
        for team_id in teams + rng.choice(6 * [[]] + [teams[:1], [None, None]])
    ]
    return {"data": entries}


def _make_boxscore(rng, teams):
    def make_players():
        count_fields = [
            "goals",
            "assists",
            "points",
            "sog",
            "hits",
            "blockedShots",
            "giveaways",
        ]
        return [
            {
                "playerId": rng.randint(1, 9),
                "name": {"default": "Å. Vik"},
                "position": "C",
            }
            | {
                key: rng.randint(0, 3)
                for key in [*count_fields, "takeaways", "pim", "powerPlayGoals"]
            }
            | rng.choice(20 * [{"toi": "12:05"}] + [{"Hits": 1}, {"toi": 0}])
            for _ in range(rng.choice([0, 0, 1, 3]))
        ] + rng.choice(20 * [[]] + [[{}]])

    team_ids = rng.choice(
        20 * [teams] + [[teams[0], 0], [None, teams[1]], 2 * teams[:1]]
    )
    sides = ("homeTeam", "awayTeam")
    rosters = {
        s: {group: make_players() for group in ("forwards", "defense", "goalies")}
        for s in sides
    }
    return {side: {"id": i} for side, i in zip(sides, team_ids)} | {
        "playerByGameStats": rosters
    }


def _make_standings(rng):
    entries = [
        {"teamAbbrev": {"default": abbrev}} for abbrev in ("WAY", "way ", "ÉLA", "WAY")
    ]
    return [
        ({"league_id": league_id}, _corrupt_json(rng, {"standings": entries}, 0.1))
        for league_id in 2 * list(range(12))
    ]


def _make_forecasts(rng, schedule):
    model_specs = {
        "desk": (300, rng.random),
        "Desk": (2, rng.random),
        "coarse": (
            150,
            lambda: rng.choice([0.0, 0.3, 0.5, 0.7, 1.0, None, nan, 1.5, -0.1]),
        ),
        "timid": (150, lambda: 0.5 + rng.random() * 1e-9),
        "broken": (3, lambda: nan),
    }
    game_ids = (
        [game["game_id"] for game in schedule]
        + ["unknown"]
        + 200 * [schedule[9]["game_id"]]
    )
    rows = [
        {
            "model_name": name,
            "game_id": rng.choice(game_ids),
            "issued_at": _START + timedelta(hours=rng.randrange(500)),
            "home_win_prob": sample_probability(),
        }
        for name, (count, sample_probability) in model_specs.items()
        for _ in range(count)
    ]
    rows = [row | {"forecast_id": forecast_id} for forecast_id, row in enumerate(rows)]
    return rows + rng.sample(rows, 50) + 100 * rows[:1]


def _make_saved_models(rng):
    def make_term(feature, **overrides):
        coefficient = rng.gauss(0, 0.05)
        return {
            "feature": feature,
            "center": 2.0,
            "spread": 3.0,
            "coefficient": coefficient,
        } | overrides

    hits_term = make_term("matchup_hits_avg5")
    latest_terms = [
        hits_term,
        make_term("away_rolling_team_row_number", spread=0.0),
        hits_term,
        make_term(FEATURES[0]),
    ]
    models = {
        "full": [make_term(feature) for feature in FEATURES],
        "it's one term": [hits_term],
        "no terms": [],
        "null term": [hits_term, None],
        "retired": [hits_term, make_term("matchup_icings_avg5")],
        "leaky": [make_term("home_goals_for")],
        "not a number": [make_term(FEATURES[0], center=nan)],
        "no spread": [make_term(FEATURES[0], spread=None)],
        "newest a": latest_terms,
        "newest b": [hits_term],
    }
    return [
        {"model_name": name, "intercept": 0.1, "terms": terms}
        | {"saved_at": _START + timedelta(name.startswith("newest"))}
        for name, terms in models.items()
    ]


def _make_events(rng):
    start = datetime(2024, 1, 1)
    rows = [
        {
            "event_id": rng.randrange(150),
            "ts": rng.choice([None, start + timedelta(microseconds=rng.randrange(99))]),
            "user_id": rng.choice([1, 1, 2, 3, None]),
            "value": (
                rng.choice([None, nan, inf]) if rng.random() < 0.04 else rng.random()
            ),
        }
        for _ in range(200)
    ]
    return rows + 100 * [rows[0] | {"user_id": 2, "value": 0.25}]
