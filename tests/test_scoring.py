"""Tests for validating saved models and scoring with multiple models."""

from datetime import timedelta

import pytest

from matchform.learning.model import load_latest_model
from matchform.plans import features, scoring, scoring_sql, training
from matchform.sources.store import Store
from matchform.sources.tables import SchemaMismatchError
from matchform.streaming.responses import stream_score_listings
from tests import awkward_data, brute_force
from tests.comparison import assert_same_rows, run_sql


def test_scores_multiple_models_and_reports_invalid_models(spark, tables, tmp_path):
    (base_model,) = [
        model for model in tables["saved_models"] if model["model_name"] == "newest b"
    ]
    copies = [
        base_model | {"model_name": f"copy {n}", "intercept": n / 10} for n in range(20)
    ]
    input_tables = tables | {"saved_models": tables["saved_models"] + copies}
    data_dir = awkward_data.write(tmp_path / "data", input_tables)

    scores = scoring.score_saved_models(spark, data_dir, tmp_path / "output")
    assert_same_rows(
        scores.toArrow(), run_sql(scoring_sql.SCORE_SAVED_MODELS, data_dir)
    )
    assert dict(Store(spark, tmp_path / "output").read("invalid_models").collect()) == {
        "no terms": "no terms",
        "null term": "null term",
        "retired": "unknown feature matchup_icings_avg5",
        "leaky": "unknown feature home_goals_for",
        "not a number": "null or non-finite number",
        "no spread": "null or non-finite number",
    }


def test_invalid_latest_model_does_not_fall_back_to_older_model(
    spark, tables, tmp_path
):
    models = [
        model
        | {
            "saved_at": model["saved_at"]
            + timedelta(9 * (model["model_name"] == "retired"))
        }
        for model in tables["saved_models"]
    ]
    data_dir = awkward_data.write(tmp_path, tables | {"saved_models": models})
    assert scoring.explain_scores(spark, data_dir).count() == 0
    for job in (scoring.score_upcoming_games, stream_score_listings):
        scored_df = job(spark, data_dir).select("probability", "prediction")
        assert set(scored_df.collect()) == {(None, None)}


def test_model_trained_from_matchup_table_can_be_loaded_for_scoring(
    spark, tables, tmp_path
):
    data_dir = awkward_data.write(
        tmp_path / "data", {"team_games": tables["team_games"]}
    )
    features.build_matchups(spark, data_dir, tmp_path / "features")
    training.train_and_report(
        spark, "unused", tmp_path / "model", matchups=tmp_path / "features"
    )
    model = Store(spark, tmp_path / "model").read("model")
    assert load_latest_model(model).fault() is None
    model.write.parquet(f"{data_dir}/saved_models.parquet")

    games = brute_force.complete_games(data_dir)
    expected = brute_force.fit(brute_force.holdout(games)[0]).probability(games)
    scores = scoring.score_saved_models(spark, data_dir).orderBy("game_id").collect()
    assert [row.probability for row in scores] == pytest.approx(
        list(expected), abs=1e-6
    )


def test_training_rejects_matchup_schema_mismatch(spark, tmp_path):
    Store(spark, tmp_path).overwrite(
        "matchups", spark.range(1).selectExpr("'1' AS game_id")
    )
    with pytest.raises(SchemaMismatchError, match="home_team_id"):
        training.train_and_report(spark, "unused", matchups=tmp_path)
