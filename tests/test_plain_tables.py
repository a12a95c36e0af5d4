"""Tests for exchanging CSV and Parquet tables with external tools."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyarrow import csv, parquet

from matchform.learning.examples import TrainingError
from matchform.operators.matchups import (
    LABEL,
    MATCHUP_COLUMNS,
    build_matchups_with_form,
)
from matchform.plans import exports, features, features_sql, training
from matchform.sources.store import Store
from matchform.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql


def test_export_overwrites_only_target_season(spark, awkward, tmp_path):
    def count_rows(path):
        return spark.read.csv(
            str(tmp_path / path), header=True, multiLine=True, escape='"'
        ).count()

    exports.export_stage_tables(spark, awkward, tmp_path, season="other")
    full_count = count_rows("raw/team_game_other")
    matchup_count = count_rows("processed/matchups")
    totals = exports.export_stage_tables(
        spark, awkward, tmp_path, end=date(2025, 10, 5)
    ).collect()
    counts = {row.table_name: row.row_count for row in totals}
    assert len(totals) == 234
    assert counts["team_game"] == count_rows("raw/team_game_20252026") < full_count
    assert counts["matchups"] == count_rows("processed/matchups") == matchup_count
    assert count_rows("raw/team_game_other") == full_count


@pytest.mark.parametrize("name", ["form.parquet", "form.csv"])
def test_matchups_from_saved_form_table_match_direct_build(
    strained, awkward, tmp_path, name
):
    write = csv.write_csv if name.endswith("csv") else parquet.write_table
    write(run_sql(features_sql.FORM_EXPORT, awkward), tmp_path / name)
    features.matchups_from_form(
        strained, awkward, str(tmp_path / name), tmp_path / "out", True
    )
    matchups_df = Store(strained, tmp_path / "out").read("matchups")
    assert_same_rows(
        matchups_df.toArrow(), run_sql(features_sql.BUILD_MATCHUPS, awkward)
    )


def test_rolling_means_come_only_from_form_table(spark, awkward, tmp_path):
    query = (
        f"SELECT * REPLACE (9::DOUBLE AS hits_avg5) FROM ({features_sql.FORM_EXPORT})"
    )
    parquet.write_table(
        run_sql(f"{query} WHERE team_id != 7", awkward), tmp_path / "form.parquet"
    )
    matchups_df = features.build_matchups(spark, awkward, form=str(tmp_path))
    actual = (
        matchups_df.selectExpr("home_team_id = 7", "home_rolling_hits_avg5")
        .distinct()
        .collect()
    )
    assert set(actual) - {(None, None)} == {(True, None), (False, 9.0)}


def test_log_and_saved_form_are_each_shuffled_once(spark, awkward, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    parquet.write_table(
        run_sql(features_sql.FORM_EXPORT, awkward), tmp_path / "form.parquet"
    )
    form_df = session.read.parquet(str(tmp_path))
    matchups_df = build_matchups_with_form(
        read_table(session, awkward, "team_games"), form_df
    )
    assert (
        matchups_df._jdf.queryExecution().executedPlan().toString().count("- Exchange ")
        == 2
    )
    expected = run_sql(features_sql.BUILD_MATCHUPS, awkward)
    assert_same_rows(matchups_df.select(*MATCHUP_COLUMNS).toArrow(), expected)


def test_training_from_matchup_table_matches_training_from_log(
    spark, awkward, tmp_path
):
    games = brute_force.complete_games(awkward)
    games[list(MATCHUP_COLUMNS)].to_parquet(tmp_path / "matchups.parquet")
    (report,) = training.train_and_report(
        spark, "unused", matchups=str(tmp_path)
    ).collect()
    train, held_out = brute_force.holdout(games)
    assert report.roc_auc == pytest.approx(
        brute_force.fit(train).scores(held_out)["roc_auc"]
    )


def make_custom_table(n_games):
    """Build a user-supplied table with custom features and a numeric sort column."""
    rng = np.random.default_rng(n_games)
    rest_days, xg = rng.normal(size=(2, n_games))
    table = pd.DataFrame(
        {"matchup_rest (days)": rest_days, "home_rolling_x.g": xg, "notes": None}
    )
    table = table.assign(
        game_id=[f"g{n}" for n in rng.permutation(n_games)], round=range(n_games)
    )
    table = table.assign(
        home_goals_for=rng.poisson(np.exp(1 + xg / 2)), away_goals_for=2.0
    )
    table.loc[:2, "home_rolling_x.g"] = [-np.inf, np.inf, np.nan]
    return table


@pytest.mark.parametrize("name", ["table.csv", "table.parquet"])
def test_train_from_file_supports_custom_features_and_sort_column(
    spark, tmp_path, name
):
    table = make_custom_table(123)
    source = str(tmp_path / name)
    shuffled = table.sample(frac=1, random_state=0)
    (shuffled.to_csv if name.endswith("csv") else shuffled.to_parquet)(
        source, index=False
    )
    actual = training.train_from_file(
        spark, source, "round", tmp_path / "model"
    ).toPandas()

    games = table[3:].assign(**{LABEL: (table.home_goals_for > 2).astype(int)})
    model = brute_force.fit(games[:96], table.columns[:2])
    actual = actual.set_index("game_id").loc[games.game_id]
    assert list(actual.split_name) == ["train"] * 96 + ["test"] * 24
    assert list(actual.probability) == pytest.approx(model.probability(games), abs=1e-6)
    (csv_path,) = (tmp_path / "model" / "coefficients").glob("*.csv")
    assert list(pd.read_csv(csv_path).feature) == [
        "home_rolling_x.g",
        "matchup_rest (days)",
    ]


def test_train_from_file_requires_thirty_complete_games(spark, tmp_path):
    make_custom_table(32).to_csv(tmp_path / "table.csv", index=False)
    with pytest.raises(TrainingError, match="found 29"):
        training.train_from_file(spark, str(tmp_path / "table.csv"))
