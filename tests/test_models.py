"""Jobs that fit models agree with a brute-force fit, also when their work is cut into pieces."""

import re

import numpy as np
import pandas as pd
import pytest

from matchform.learning.examples import TrainingError
from matchform.learning.model import load_models, load_latest_model
from matchform.operators.matchups import FEATURES, LABEL, MEAN_FEATURES, SIDE_FEATURES
from matchform.plans import (
    collection_sql,
    documents_sql,
    experiments,
    features_sql,
    rebuild,
    reports,
    training,
)
from matchform.schemas import FORM_MEASURES
from matchform.sources.store import Store
from tests import awkward_data, brute_force
from tests.comparison import run_sql

PUBLISHING_JOBS = (
    training.train_and_report,
    training.train_plain_report,
    training.train_true_sides,
    training.model_coefficients,
    training.holdout_predictions,
    training.export_ml_model,
    experiments.league_models,
    rebuild.refresh_season_model,
)
REPORTING_JOBS = (
    training.top_plain_coefficients,
    training.holdout_class_report,
    training.time_series_cv,
    experiments.walk_forward_backtest,
    experiments.penalty_search,
    experiments.feature_set_comparison,
    experiments.measure_importance,
    reports.opponent_adjusted_ratings,
)


def close(expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def rows_of(pool, strained, awkward, outputs):
    """Look up a job's result on the awkward tables, as a list of dictionaries."""

    def run(job):
        options = (
            {"output": str(outputs / job.__name__)} if job in PUBLISHING_JOBS else {}
        )
        return job(strained, awkward, **options).toArrow().to_pylist()

    pending = {
        job: pool.submit(run, job)
        for job in (*REPORTING_JOBS[::-1], *PUBLISHING_JOBS[::-1])
    }
    return lambda job: pending[job].result()


@pytest.fixture(scope="module")
def games(awkward):
    return brute_force.complete_games(awkward)


@pytest.fixture(scope="module")
def train(games):
    return brute_force.holdout(games)[0]


@pytest.fixture(scope="module")
def held_out(games):
    return brute_force.holdout(games)[1]


@pytest.fixture(scope="module")
def balanced(train):
    return brute_force.fit(train)


@pytest.fixture(scope="module")
def plain(train):
    return brute_force.fit(train, SIDE_FEATURES, balanced=False)


def fold_scores(train, c=1.0):
    return [
        brute_force.fit(a, c=c).scores(b)["roc_auc"]
        for a, b in brute_force.folds(train)
    ]


def baseline_accuracy(train, held_out):
    return np.mean(held_out[LABEL] == (train[LABEL].mean() > 0.5))


def assert_predictions_match(rows, model, games, tolerance=1e-6):
    found = pd.DataFrame(rows).sort_values("game_id")
    assert list(found.game_id) == list(games.game_id)
    assert list(found[LABEL]) == list(games[LABEL])
    assert found.probability.to_numpy() == pytest.approx(
        model.probability(games), abs=tolerance
    )
    assert list(found.prediction) == list(found.probability > 0.5)


def test_train_and_report(rows_of, spark, outputs, balanced, train, held_out):
    scores = balanced.scores(held_out)
    by_fold = fold_scores(train)
    expected = {
        "n_features": 74,
        "n_train": len(train),
        "n_test": len(held_out),
        "accuracy": scores["accuracy"],
        "roc_auc": scores["roc_auc"],
        "baseline_accuracy": baseline_accuracy(train, held_out),
        "cv_folds": 5,
        "cv_auc_mean": np.mean(by_fold),
        "cv_auc_std": np.std(by_fold),
    }
    assert rows_of(training.train_and_report) == [close(expected)]

    store = Store(spark, outputs / "train_and_report")
    assert store.tables == ["class_report", "coefficients", "model"]
    saved = load_latest_model(store.read("model"))
    assert saved.intercept == close(balanced.intercept)
    assert [term.center for term in saved.terms] == close(list(balanced.center))
    assert [term.spread for term in saved.terms] == close(list(balanced.spread))


def test_train_plain_report(rows_of, spark, outputs, plain, train, held_out):
    cells = (
        pd.crosstab(held_out[LABEL], plain.probability(held_out) > 0.5)
        .to_numpy()
        .ravel()
    )
    scores = plain.scores(held_out)
    (row,) = rows_of(training.train_plain_report)
    expected = [
        48,
        len(train),
        len(held_out),
        scores["accuracy"],
        scores["roc_auc"],
        *cells,
    ]
    assert list(row.values()) == close(expected)
    store = Store(spark, outputs / "train_plain_report")
    assert (store.read("coefficients").count(), store.read("class_report").count()) == (
        25,
        5,
    )


def test_train_true_sides(rows_of, awkward):
    games = run_sql(features_sql.MATCHUPS_TRUE_SIDES, awkward).to_pandas().dropna()
    train, held_out = brute_force.holdout(games.sort_values(["game_date", "game_id"]))
    scores = brute_force.fit(train, MEAN_FEATURES).scores(held_out)
    (row,) = rows_of(training.train_true_sides)
    assert row.pop("first_test_date") == held_out.game_date.min()
    expected = [
        scores["accuracy"],
        scores["roc_auc"],
        baseline_accuracy(train, held_out),
    ]
    assert list(row.values()) == close([len(train), len(held_out), *expected])


def test_coefficients_are_ranked_and_written_in_order(
    rows_of, spark, outputs, balanced
):
    rows = rows_of(training.model_coefficients)
    assert {r["feature"]: r["coefficient"] for r in rows} == close(
        balanced.coefficients.to_dict()
    )
    assert [r["rank_no"] for r in rows] == list(range(1, 75))
    assert [(r["feature"], r["coefficient"]) for r in rows[-2:]] == [
        ("away_rolling_team_row_number", 0.0),
        ("home_rolling_team_row_number", 0.0),
    ]
    (file,) = Store(spark, outputs / "model_coefficients").files("coefficients")
    written = pd.read_csv(file)
    assert list(written.columns) == ["feature", "coefficient", "abs_coefficient"]
    assert list(written.feature) == [row["feature"] for row in rows]
    assert written.abs_coefficient.is_monotonic_decreasing


def test_top_plain_coefficients(rows_of, plain):
    strongest = plain.coefficients.sort_values(key=abs, ascending=False)[:25]
    rows = rows_of(training.top_plain_coefficients)
    assert [row["feature"] for row in rows] == list(strongest.index)
    assert [row["coefficient"] for row in rows] == close(list(strongest))


def test_reloaded_model_scores_the_holdout(rows_of, balanced, held_out):
    assert_predictions_match(rows_of(training.holdout_predictions), balanced, held_out)


def test_spark_ml_pipeline_is_the_same_model(rows_of, balanced, held_out):
    assert_predictions_match(
        rows_of(training.export_ml_model), balanced, held_out, tolerance=1e-4
    )


def test_holdout_class_report(rows_of, balanced, held_out):
    cells = pd.crosstab(
        held_out[LABEL], balanced.probability(held_out) > 0.5
    ).to_numpy()
    support = cells.sum(axis=1)
    precision = cells.diagonal() / cells.sum(axis=0)
    recall = cells.diagonal() / support
    scores = np.array([precision, recall, 2 / (1 / precision + 1 / recall)])
    found = {
        r.pop("report_row"): list(r.values())
        for r in rows_of(training.holdout_class_report)
    }
    assert found == {
        "0": close([*scores[:, 0], support[0]]),
        "1": close([*scores[:, 1], support[1]]),
        "accuracy": close([None, None, cells.trace() / cells.sum(), cells.sum()]),
        "macro_avg": close([*scores.mean(axis=1), cells.sum()]),
        "weighted_avg": close([*(scores @ support / cells.sum()), cells.sum()]),
    }


def test_time_series_cv(rows_of, train):
    layout = zip(brute_force.folds(train), fold_scores(train))
    expected = [
        close([n, len(a), len(b), score]) for n, ((a, b), score) in enumerate(layout)
    ]
    assert (
        sorted(list(row.values()) for row in rows_of(training.time_series_cv))
        == expected
    )


def test_penalty_search(rows_of, train):
    by_c = {c: fold_scores(train, c) for c in (0.001, 0.01, 0.1, 1.0)}
    best = max(by_c, key=lambda c: np.mean(by_c[c]))
    expected = [
        close([c, 5, np.mean(s), np.std(s), c == best]) for c, s in by_c.items()
    ]
    assert (
        sorted(list(row.values()) for row in rows_of(experiments.penalty_search))
        == expected
    )


def test_walk_forward_backtest(rows_of, games):
    rows = sorted(
        rows_of(experiments.walk_forward_backtest), key=lambda row: row["season"]
    )
    assert [row["season"] for row in rows] == ["20232024", "20242025"]
    for row in rows:
        earlier = games[games.season < row["season"]]
        tested = games[games.season == row["season"]]
        sizes = {
            "season": row["season"],
            "n_train": len(earlier),
            "n_test": len(tested),
        }
        assert row == close(sizes | brute_force.fit(earlier).scores(tested))


def test_feature_set_comparison(rows_of, train, held_out):
    patterns = {"all": "", "sides": "rolling.*avg", "differences": "^matchup"}
    patterns |= {"avg5": "avg5$", "avg10": "avg10$"}
    rows = {
        row.pop("feature_set"): row
        for row in rows_of(experiments.feature_set_comparison)
    }
    assert [rows[name]["n_features"] for name in patterns] == [74, 48, 24, 36, 36]
    for name, pattern in patterns.items():
        features = [f for f in FEATURES if re.search(pattern, f)]
        scores = brute_force.fit(train, features).scores(held_out)
        assert rows[name] == close({"n_features": len(features)} | scores)


def test_measure_importance(rows_of, balanced, held_out):
    rows = {
        row.pop("hidden_measure"): row
        for row in rows_of(experiments.measure_importance)
    }
    assert set(rows) == {"none", *FORM_MEASURES}
    for measure, row in rows.items():
        means = balanced.center.filter(like=f"_{measure}_avg")
        assert len(means) == (0 if measure == "none" else 6)
        scores = balanced.scores(held_out.assign(**means))
        assert row == close({name: scores[name] for name in ("roc_auc", "log_loss")})


def test_league_models_of_every_size(rows_of, spark, outputs, games):
    rows = {row.pop("league_id"): row for row in rows_of(experiments.league_models)}
    saved = Store(spark, outputs / "league_models").read("league_models")
    models = {model.name: model for model in load_models(saved)}
    assert rows[1]["n_train"] > 60, "this league must be fitted in shards"
    assert set(models) == {"league_1", "league_2"}
    for league, own in games.groupby("league_id"):
        train, held_out = brute_force.holdout(own)
        expected = {
            "fit_status": "too_few",
            "roc_auc": None,
            "log_loss": None,
            "accuracy": None,
        }
        if len(own) >= 30:
            model = brute_force.fit(train)
            expected = {"fit_status": "fitted"} | model.scores(held_out)
            stored = [term.coefficient for term in models[f"league_{league}"].terms]
            assert stored == close(list(model.coefficients))
        assert rows[league] == close(
            expected | {"n_train": len(train), "n_test": len(held_out)}
        )


def test_refresh_season_model(rows_of, spark, outputs, tables, awkward, tmp_path):
    collected = run_sql(collection_sql.COLLECT_SEASON, awkward).to_pylist()
    schedule = run_sql(documents_sql.COMPLETED_SCHEDULE, awkward).to_pylist()
    home = {game["game_id"]: game["home_team_id"] for game in schedule}

    def place(row):
        team = row["team_id"]
        return (team is None, team != home[row["game_id"]], team or 0)

    new_games = {row["game_id"] for row in collected}
    log = [row | {"row_id": n} for n, row in enumerate(sorted(collected, key=place))]
    log += [row for row in tables["team_games"] if row["game_id"] not in new_games]
    assert len(log) < len(collected) + len(
        tables["team_games"]
    ), "a game must be replaced"
    games = brute_force.complete_games(
        awkward_data.write(tmp_path, {"team_games": log})
    )
    train, held_out = brute_force.holdout(games)

    rows = rows_of(rebuild.refresh_season_model)
    assert_predictions_match(rows, brute_force.fit(train), held_out)
    flagged = {row["game_id"] for row in rows if row["collected"]}
    assert flagged and flagged == new_games & set(held_out.game_id)
    assert Store(spark, outputs / "refresh_season_model").read(
        "team_log"
    ).count() == len(log)


def test_ratings_solve_the_ridge_problem(rows_of, spark, tables, awkward):
    expected = {
        key: close(v)
        for key, v in brute_force.compute_ratings(tables["game_schedule"]).items()
    }
    in_one_block = (
        reports.opponent_adjusted_ratings(spark, awkward).toArrow().to_pylist()
    )
    for rows in (in_one_block, rows_of(reports.opponent_adjusted_ratings)):
        assert {
            (r["season"], r["team_id"]): (r["games"], r["rating"]) for r in rows
        } == expected


def test_both_learners_beat_chance_on_held_out_games(spark, sample, tmp_path):
    result = experiments.challenger_tree_model(spark, sample, tmp_path)
    rows = {row.model_name: row for row in result.collect()}
    predictions = Store(spark, tmp_path).read("predictions").toPandas()
    won = predictions[LABEL].to_numpy() == 1
    right = {
        name: (predictions[name] > 0.5) == won for name in ("logistic", "random_forest")
    }
    for name, other in (("logistic", "random_forest"), ("random_forest", "logistic")):
        assert rows[name].roc_auc > 0.58
        assert rows[name].roc_auc == close(
            brute_force.roc_auc(won, predictions[name].to_numpy())
        )
        assert rows[name].agreement == close(np.mean(right[name] == right[other]))
        assert rows[name].only_right == np.sum(right[name] & ~right[other])


def two_team_log(folder, outcomes, leagues=None):
    """A log of ten warm-up games and then one complete game per outcome."""
    rng = np.random.default_rng(0)
    rows = []
    for number, won in enumerate([0] * 10 + list(outcomes)):
        league = leagues[max(number - 10, 0)] if leagues else 1
        game = {
            "game_id": f"{number:04d}",
            "league_id": league,
            "season": str(number // 25),
        }
        for team in (1, 2):
            measures = {name: int(rng.integers(9)) for name in FORM_MEASURES}
            own = {"row_id": len(rows), "team_id": team, "goals_for": won * (team == 1)}
            rows.append(game | measures | own)
    return awkward_data.write(folder, {"team_games": rows})


def test_held_out_games_never_reach_the_model(spark, tmp_path):
    coefficients = []
    for result in (0, 1):
        data_dir = two_team_log(tmp_path / str(result), [0, 1, 1, 0] * 8 + [result] * 8)
        rows = training.model_coefficients(spark, data_dir).collect()
        coefficients.append({row.feature: row.coefficient for row in rows})
    assert coefficients[0] == pytest.approx(coefficients[1], abs=1e-12)


def test_thirty_games_are_the_least_to_train_on(spark, tmp_path):
    with pytest.raises(TrainingError, match="found 29"):
        training.train_and_report(
            spark, two_team_log(tmp_path / "few", [0, 1] * 14 + [0])
        )
    folds = training.expanding_folds(
        spark, two_team_log(tmp_path / "enough", [0, 1] * 15)
    )
    assert sorted(folds.select("n_train", "n_test").collect()) == [(8, 8), (16, 8)]


def test_one_class_is_refused_and_publishes_nothing(spark, tmp_path):
    data_dir = two_team_log(tmp_path / "data", [1] * 32 + [0] * 8)
    with pytest.raises(TrainingError, match="both"):
        training.train_and_report(spark, data_dir, tmp_path / "out")
    assert Store(spark, tmp_path / "out").tables == []


def test_a_fold_of_one_class_has_no_score(spark, tmp_path):
    data_dir = two_team_log(tmp_path, [1] * 12 + [0, 1] * 14)
    (report,) = training.train_and_report(spark, data_dir).collect()
    assert (report.cv_folds, report.cv_auc_mean, report.cv_auc_std) == (2, None, None)
    assert report.roc_auc is not None
    seasons = experiments.walk_forward_backtest(spark, data_dir).collect()
    assert seasons == [("1", 15, 25, None, None, None)]


def test_one_league_failing_does_not_stop_the_others(spark, tmp_path):
    outcomes = [1] * 30 + [0, 1] * 15 + [0]
    leagues = [1] * 30 + [2] * 30 + [3]
    data_dir = two_team_log(tmp_path, outcomes, leagues)
    rows = sorted(experiments.league_models(spark, data_dir).collect())
    expected = [("one_class", 24, 6), ("fitted", 24, 6), ("too_few", 0, 1)]
    assert [row[1:4] for row in rows] == expected
    train, held_out = brute_force.holdout(brute_force.complete_games(data_dir)[30:60])
    assert rows[1].log_loss == close(
        brute_force.fit(train).scores(held_out)["log_loss"]
    )


def test_correlations_are_null_for_constants_and_without_games(spark, tmp_path):
    rows = training.feature_correlations(
        spark, two_team_log(tmp_path / "a", [0, 1] * 6)
    ).collect()
    constant = {"away_rolling_goals_for_avg5", "away_rolling_goals_for_avg10"}
    assert all((value is None) == bool({a, b} & constant) for a, b, value in rows)
    rows = training.feature_correlations(
        spark, two_team_log(tmp_path / "b", [])
    ).collect()
    assert [row.correlation for row in rows] == [None] * 2556
