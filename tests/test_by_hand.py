"""Check each report against hand-computed rows on small synthetic tables."""

import json
from datetime import date

import pytest

from matchform.cli import get_jobs
from tests import awkward_data

NAN = float("nan")


def day(day_of_month):
    return date(2025, 10, day_of_month)


def table(columns, *rows, **constants):
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_responses(columns, *rows):
    """Build successful responses in arrival order, using each row's last value as the JSON body."""
    indexed_rows = (
        (seq, *keys, json.dumps(body)) for seq, (*keys, body) in enumerate(rows)
    )
    return table(f"seq {columns} body", *indexed_rows, status=200)


def log(columns, *rows):
    indexed_rows = ((row_id, *row) for row_id, row in enumerate(rows))
    return {
        "team_games": table(
            f"row_id game_id team_id {columns}", *indexed_rows, **LEAGUE_SEASON
        )
    }


def schedule(columns, *rows):
    return {"game_schedule": table(f"game_id {columns}", *rows, **LEAGUE_SEASON)}


def lines(columns, *rows):
    return {
        "player_lines": table(f"game_id {columns}", *rows, season="S", home_away="home")
    }


def boxscore(*forwards, team=1):
    return {
        "homeTeam": {"id": team},
        "playerByGameStats": {"homeTeam": {"forwards": forwards}},
    }


LEAGUE_SEASON = {"league_id": 1, "season": "S"}
GOAL_COLUMNS = "goals_for goals_against"
RESULT_COLUMNS = "home_team_id away_team_id home_score away_score"
COMPLETED_GAME = {
    "id": 5,
    "gameType": 2,
    "gameState": "OFF",
    "homeTeam": {"abbrev": "A", "score": 3.0},
}
WEEK = [
    {
        "date": "2025-10-09",
        "games": [COMPLETED_GAME, "stray", {"id": 6, "gameDate": "2025-12-24"}],
    }
]
PAGES = {
    "schedule_pages": make_responses(
        "league_id page_date",
        (1, day(8), {"nextStartDate": "2025-10-01", "gameWeek": WEEK}),
        (1, day(15), {"nextStartDate": "2025-10-15"}),
        (1, day(15), {}),
        (2, day(15), {}),
        (2, date(2025, 9, 30), {"gameWeek": WEEK}),
    )
}
BOXSCORES = {
    "boxscore_docs": make_responses(
        "game_id",
        ("5", boxscore({"hits": 2}, {"hits": None})),
        ("5", boxscore({"hits": "many"})),
        ("5", boxscore({"hits": 3}, {})),
    )
}
FORECASTS = schedule("home_score away_score", ("1", 2, 1), ("2", 1, 1)) | {
    "forecasts": table(
        "forecast_id game_id home_win_prob",
        *[(1, "1", 1.0), (1, "1", 1.0), (2, "2", 0.9), (3, "1", 0.25)],
        *[(4, "1", NAN), (5, "9", 0.5)],
        model_name="m",
    )
}
SIX_MEETINGS = schedule(
    RESULT_COLUMNS, *((str(game), 1, 2, game, 2) for game in range(1, 7))
)

# Job name -> (input tables, columns to compare, expected rows, optional row filter).
CASES = {
    "team_list": (
        {
            "standings_docs": make_responses(
                "league_id",
                (1, {"standings": [{"teamAbbrev": {"default": "OLD"}}]}),
                (1, {"standings": [7, {"teamAbbrev": {"default": " new"}}, {}]}),
                (1, []),
            )
        },
        "entry_no team_abbrev",
        [(1, " new"), (2, None)],
    ),
    "schedule_detail": (
        PAGES,
        "game_id date venue home_team home_score away_score",
        [("5", "Unknown", "", "A", 3, None)],
    ),
    "game_calendar": (
        PAGES,
        "game_id game_date home_team",
        [("5", day(9), "A"), ("6", day(9), None)],
    ),
    "page_cursor_audit": (
        PAGES,
        "league_id page_date fetches back_to",
        [(1, day(8), 1, day(1)), (1, day(15), 2, None)],
    ),
    "boxscore_field_profile": (
        BOXSCORES,
        "position_group field players n_absent n_null n_number n_text n_other",
        [("forwards", "hits", 5, 1, 1, 2, 1, 0)],
    ),
    "boxscore_revisions": (
        BOXSCORES,
        "measure first_total latest_total",
        [("hits", 2, 3)],
    ),
    "roster_totals": (BOXSCORES, "game_id team_id hits pims", [("5", 1, 2, 0)]),
    "preview_log": (
        log("", ("9", 1), ("10", None), ("10", 2)),
        "log_position row_id",
        [(1, 2), (2, 1), (3, 0)],
    ),
    "dedupe_team_games": (
        log(
            "shots_for",
            ("1", 1, NAN),
            ("1", 1, None),
            ("1", None, 5.0),
            ("1", None, 6.0),
        ),
        "row_id shots_for copies conflicting",
        [(0, None, 2, False), (2, 5.0, 2, True)],
    ),
    "backfill_roster_totals": (
        log("hits pims", ("1", 1, None, 9), ("1", 2, None, None))
        | lines(
            "team_id player_id hits pims",
            *[("1", 1, 7, 2, 2)] * 2,
            ("1", 1, 8, 3, None),
        ),
        "team_id hits pims giveaways backfilled",
        [(1, 5, 9, 0, True), (2, None, None, None, False)],
    ),
    "reconcile_log_with_schedule": (
        log(
            GOAL_COLUMNS, ("1", 1, 2, 2), ("1", 2, 2, 2), ("2", 1, 4, 0), ("3", 1, 1, 0)
        )
        | schedule(RESULT_COLUMNS, ("1", 1, 2, 3, 2), ("2", 1, 2, 5, 0)),
        "game_id side finding",
        [
            ("1", "home", "shootout"),
            ("2", "away", "not_in_log"),
            ("2", "home", "score_differs"),
            ("3", "none", "not_in_schedule"),
        ],
    ),
    "side_order_audit": (
        log(
            "",
            ("1", 1),
            ("1", 2),
            ("2", 2),
            ("2", 1),
            ("3", 1),
            ("3", 1),
            ("3", 2),
            ("4", 1),
        )
        | SIX_MEETINGS,
        "games home_first swapped other unpaired",
        [(6, 1, 1, 1, 3)],
    ),
    "order_leakage_audit": (
        log(
            "game_date",
            ("1", 1, day(20)),
            ("2", 1, day(3)),
            ("3", 1, None),
            ("3", 1, day(20)),
        ),
        "row_id later_rows same_game_rows max_days_ahead",
        [(1, 1, 0, 17), (3, 0, 1, None)],
    ),
    "log_column_profile": (
        log("shots_for", ("1", 1, 10.0), ("1", 2, 30.0), ("2", 1, NAN), ("2", 2, None)),
        "row_count null_count non_finite_count min_value max_value mean_value std_value",
        [(4, 1, 1, 10.0, 30.0, 20.0, 10.0)],
        "measure = 'shots_for'",
    ),
    "form_by_date": (
        log(
            "game_date goals_for",
            ("0", 1, None, 9),
            *((n, 1, day(int(n)), 3) for n in "12345"),
        )
        | schedule("game_date", ("0", day(8))),
        "game_id game_no rest_days goals_for_avg5",
        [("0", 6, 3, 3.0), ("5", 5, 1, None)],
        "game_no >= 5",
    ),
    "player_form": (
        lines(
            "player_id goals", ("1", 7, 6), *((str(game), 7, 1) for game in range(1, 8))
        ),
        "appearance_no goals_avg5",
        [(5, None), (6, 2.0), (7, 1.0)],
        "appearance_no >= 5",
    ),
    "head_to_head_form": (
        SIX_MEETINGS,
        "team_id side prior_meetings prior_wins margin_avg5",
        [(1, "home", 5, 3, 1.0), (2, "away", 5, 1, -1.0)],
        "game_id = '6'",
    ),
    "form_size_sweep": (
        log(
            "goals_for goals_against hits",
            *((str(n), 1, n, 0, 9 - n) for n in range(6)),
        ),
        "form_size pairs correlation",
        [(3, 3, -1.0), (5, 1, None), (10, 0, None), (20, 0, None)],
        "measure = 'hits'",
    ),
    "league_prior_baseline": (
        SIX_MEETINGS,
        "n_train n_test home_win_share majority_class baseline_accuracy",
        [(4, 2, 0.5, 0, 0.0)],
    ),
    "approx_holdout_cut": (
        schedule("", *[(game,) for game in ("7", "8", "9", "10", "11")]),
        "season games cut_game_id n_train n_test",
        [("ALL", 5, "8", 4, 1), ("S", 5, "8", 4, 1)],
    ),
    "forecast_roc_curve": (
        FORECASTS,
        "threshold true_positives false_positives tpr fpr",
        [(0.25, 2, 1, 1.0, 1.0), (0.9, 1, 1, 0.5, 1.0), (1.0, 1, 0, 0.5, 0.0)],
    ),
    "forecast_calibration": (
        FORECASTS,
        "band graded mean_prob home_win_share brier",
        [(2, 1, 0.25, 1.0, 0.5625), (9, 2, 0.95, 0.5, 0.405)],
    ),
    "season_standings": (
        log(
            "wins points",
            *[
                ("1", 1, 1, 2),
                ("1", 1, 1, 2),
                ("2", 2, 1, 2),
                ("3", 3, 0, 1),
                ("4", 3, None, 1),
            ],
            ("5", 0, 1, 9),
        ),
        "team_id games wins points standing",
        [(1, 1, 1, 2, 1), (2, 1, 1, 2, 1), (3, 2, 0, 2, 3)],
    ),
    "longest_win_streaks": (
        log(
            "wins",
            *((str(n), 1, won) for n, won in enumerate([1, 1, None, 1, 1])),
            ("0", 2, 0),
        ),
        "team_id games streak_length first_game_id last_game_id",
        [(1, 5, 2, "0", "1"), (2, 1, 0, None, None)],
    ),
    "player_team_rollup": (
        lines("team_id hits", ("1", 0, 2), ("1", 0, 2), ("1", 1, None), ("1", None, 5)),
        "team_id line_count hits",
        [(0, 2, 4), (1, 1, 0)],
    ),
    "player_season_totals": (
        lines(
            "team_id player_id goals time_on_ice",
            *[("1", 1, 7, 1, "10:30")] * 2,
            ("2", 0, 7, 2, "12:75"),
            ("3", 2, 7, None, "100:00"),
        ),
        "games teams goals seconds_on_ice",
        [(3, 2, 3, 6630)],
    ),
    "scoring_leaders": (
        lines(
            "player_id player_name points goals",
            *[
                ("1", 7, "b", 1, 0),
                ("2", 7, "a", 2, 1),
                ("1", 8, None, 3, 2),
                ("99", 9, "c", 9, 9),
            ],
        )
        | SIX_MEETINGS,
        "rank_no player_id player_name games points",
        [(1, 8, None, 1, 3), (2, 7, "a", 2, 3)],
    ),
}


@pytest.fixture(scope="module")
def results(start_cases, spark, tmp_path_factory):
    """Return futures for each selected job's rows, sorted by the compared columns."""
    base_dir = tmp_path_factory.mktemp("by_hand")

    def run(name):
        tables, columns, _, *conditions = CASES[name]
        result_df = get_jobs()[name](spark, awkward_data.write(base_dir / name, tables))
        filtered_df = result_df.filter(" AND ".join(["true", *conditions])).select(
            columns.split()
        )
        return sorted(map(tuple, filtered_df.collect()))

    return start_cases(test_rows_worked_by_hand, run)


@pytest.mark.parametrize("name", CASES)
def test_rows_worked_by_hand(request, results, name):
    assert results[request.node.name].result() == [
        pytest.approx(row) for row in CASES[name][2]
    ]
