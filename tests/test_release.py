"""Tests for promoting a retrained model and simulating seasons with a saved model."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from itertools import product
from math import exp, prod

import numpy as np
import pytest

from matchform.learning.model import load_latest_model
from matchform.operators.matchups import LABEL
from matchform.plans.outlook import simulate_season
from matchform.plans.release import promote_model
from matchform.plans.scoring import read_saved_models
from tests import awkward_data, brute_force


def saved_model(
    name, year, coefficient, feature="matchup_goals_for_avg5", intercept=0.0
):
    term = {
        "feature": feature,
        "center": 0.0,
        "spread": 1.0,
        "coefficient": coefficient,
    }
    saved_at = datetime(year, 1, 1, tzinfo=UTC)
    return {
        "model_name": name,
        "saved_at": saved_at,
        "intercept": intercept,
        "terms": [term],
    }


def test_candidate_is_promoted_once_and_becomes_latest_model(spark, tables, tmp_path):
    models = [
        saved_model("retrained_1", 2020, 0.0, intercept=1000.0),
        saved_model("broken", 2999, 1.0, "no_such_feature"),
    ]
    data = {"team_games": tables["team_games"], "saved_models": models}
    data_dir = awkward_data.write(tmp_path / "data", data)
    output = str(tmp_path / "output")
    train, holdout = brute_force.holdout(brute_force.complete_games(data_dir))
    metrics = brute_force.fit(train).scores(holdout)
    num_games = len(holdout)
    negative_rate = np.mean(holdout[LABEL] == 0)

    rows = sorted(map(tuple, promote_model(spark, data_dir, output).collect()))
    assert rows == [
        pytest.approx(
            (
                "candidate",
                "retrained",
                num_games,
                metrics["roc_auc"],
                metrics["log_loss"],
                True,
            )
        ),
        ("incumbent", "broken", 0, None, None, False),
        pytest.approx(
            ("older", "retrained_1", num_games, 0.5, 1000 * negative_rate, False)
        ),
    ]
    rerun_rows = (
        promote_model(spark, data_dir, output, models=output).filter("chosen").collect()
    )
    assert [row[:2] for row in rerun_rows] == [("incumbent", "retrained_2")]
    published_df = read_saved_models(spark, data_dir, output)
    assert (published_df.count(), load_latest_model(published_df).name) == (
        3,
        "retrained_2",
    )


def test_first_place_probabilities_match_exhaustive_enumeration(spark, tmp_path):
    # Before the day 11 cutoff, teams 1-3 have goals_for equal to their ID. Team 4 has no form data.
    log = [
        {"row_id": 10 * team + n, "game_id": str(n), "team_id": team}
        | {"game_date": date(2024, 1, 6 + n), "goals_for": team if n < 5 else 99}
        for team in (1, 2, 3)
        for n in range(6)
    ]
    played = [(1, 1, 2, 3, 0), (5, 1, 3, 2, 2), (10, 4, 1, 0, 1)]
    remaining = [(11, 1, 2), (12, 2, 3), (13, 3, 1), (14, 3, 4), (15, 4, 2), (22, 2, 1)]
    columns = ("home_team_id", "away_team_id", "home_score", "away_score")
    schedule = [
        dict(zip(columns, game), game_id=f"g{day}", game_date=date(2024, 1, day))
        | {"league_id": 1, "season": "S"}
        for day, *game in [*played, *((*game, 9, 0) for game in remaining), (30, 2, 2)]
    ]
    models = [saved_model("m", 2020, 0.7)]
    tables = {"team_games": log, "game_schedule": schedule, "saved_models": models}
    data_dir = awkward_data.write(tmp_path, tables)

    win_probs = [
        0.5 if 4 in (home, away) else 1 / (1 + exp(0.7 * (away - home)))
        for _, home, away in remaining
    ]
    expected_wins = defaultdict(float)
    first_place_probs = defaultdict(float)
    for outcome in product([True, False], repeat=len(remaining)):
        weight = prod(
            prob if won else 1 - prob for prob, won in zip(win_probs, outcome)
        )
        wins = Counter(
            [1, 1, *(game[1 if won else 2] for game, won in zip(remaining, outcome))]
        )
        leaders = [team for team in wins if wins[team] == max(wins.values())]
        for team in wins:
            expected_wins[team] += weight * wins[team]
            first_place_probs[team] += weight * (team in leaders) / len(leaders)

    rows = sorted(simulate_season(spark, data_dir).collect())
    assert [row[2:5] for row in rows] == [(1, 2, 3), (2, 0, 4), (3, 0, 3), (4, 0, 2)]
    assert {row.team_id: row.expected_wins for row in rows} == pytest.approx(
        expected_wins
    )
    assert {row.team_id: row.first_chance for row in rows} == pytest.approx(
        first_place_probs, abs=0.02
    )
    assert sum(row.first_chance for row in rows) == pytest.approx(1)

    small_task_session = spark.newSession()
    small_task_session.conf.set("spark.matchform.taskRows", "4")
    assert sorted(simulate_season(small_task_session, data_dir).collect()) == rows
