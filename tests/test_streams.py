"""Test that streaming results are independent of batching and exactly-once across restarts."""

import numpy as np
import pytest

from matchform.cli import get_jobs
from matchform.learning.model import load_latest_model
from matchform.sources.store import Store
from matchform.streaming.model_updates import stream_model_updates
from tests import awkward_data, brute_force
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.faults import stopped_at_publish

STREAMED_TABLES = {
    "stream_game_states": ["schedule_pages"],
    "stream_roster_totals": ["boxscore_docs"],
    "stream_team_games": ["summary_docs", "boxscore_docs"],
    "stream_score_listings": ["schedule_pages"],
    "stream_fetch_health": ["schedule_pages", "summary_docs", "boxscore_docs"],
    "stream_team_form": ["team_games"],
    "stream_game_results": ["team_games"],
    "stream_correction_files": ["gamelog_files"],
    "stream_forecast_accuracy": ["forecasts"],
}


@pytest.fixture(scope="module")
def interrupted_runs(start_cases, strained, tables, tmp_path_factory):
    """Run each stream on three out-of-order batches, stopping just after and just before a publish."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run(name):
        job = get_jobs()[name]
        streamed_tables = STREAMED_TABLES[name]
        input_path = base_dir / name / "data"
        output_path = base_dir / name / "output"
        data_dir = awkward_data.write(
            input_path, {t: tables[t] for t in tables if t not in streamed_tables}
        )

        def write_batch(part):
            awkward_data.write(
                input_path,
                {table: tables[table][part::3] for table in streamed_tables},
                part,
            )

        write_batch(0)
        write_batch(1)
        with stopped_at_publish(output_path, just_after=True):
            job(strained, data_dir, output_path, batch_files=1)
        with stopped_at_publish(output_path):
            job(strained, data_dir, output_path, batch_files=1)
        write_batch(2)
        return (
            job(strained, data_dir, output_path, batch_files=1),
            data_dir,
            Store(strained, output_path),
        )

    return start_cases(test_shuffled_batches_and_stops_change_nothing, run)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_shuffled_batches_and_stops_change_nothing(request, interrupted_runs, name):
    result_df, data_dir, store = interrupted_runs[request.node.name].result()
    assert store.notes["batch_no"] == 2
    assert_same_rows(
        result_df.toArrow(), run_sql(get_reference_sql(get_jobs()[name]), data_dir)
    )


@pytest.mark.parametrize(
    ("name", "table", "batch_job"),
    [
        ("stream_roster_totals", "rejected_responses", "quarantine_responses"),
        ("stream_correction_files", "rejected_lines", "quarantine_gamelog_lines"),
    ],
)
def test_rejected_records_are_quarantined_exactly_once(
    spark, awkward, tmp_path, name, table, batch_job
):
    with stopped_at_publish(tmp_path, just_after=True):
        get_jobs()[name](spark, awkward, tmp_path)
    get_jobs()[name](spark, awkward, tmp_path)
    reference_sql = get_reference_sql(get_jobs()[batch_job])
    if table == "rejected_responses":
        reference_sql = f"FROM ({reference_sql}) WHERE kind = 'boxscore'"
    quarantined_df = Store(spark, tmp_path).read(table).drop("body")
    assert_same_rows(quarantined_df.toArrow(), run_sql(reference_sql, awkward))


@pytest.fixture(scope="module")
def early_runs(start_cases, spark, tables, tmp_path_factory):
    """Run each stream on an empty source, then again after all input files have arrived."""
    base_dir = tmp_path_factory.mktemp("early")

    def run(name):
        job = get_jobs()[name]
        streamed_tables = STREAMED_TABLES.get(name, ["team_games"])
        input_path = base_dir / name / "data"
        output_path = base_dir / name / "output"
        data_dir = awkward_data.write(
            input_path, {t: tables[t] for t in tables if t not in streamed_tables}
        )
        for table in streamed_tables:
            (input_path / f"{table}.parquet").mkdir()
        initial_result = job(spark, data_dir, output_path).toArrow()
        awkward_data.write(
            input_path, {table: tables[table] for table in streamed_tables}
        )
        return initial_result, job(spark, data_dir, output_path).toArrow(), data_dir

    return start_cases(test_a_stream_may_start_before_its_first_file, run)


@pytest.mark.parametrize("name", [*STREAMED_TABLES, "stream_model_updates"])
def test_a_stream_may_start_before_its_first_file(request, early_runs, name):
    initial_result, final_result, data_dir = early_runs[request.node.name].result()
    assert_same_rows(initial_result, final_result[:0])
    assert len(final_result) > 0
    if reference_sql := get_reference_sql(get_jobs()[name]):
        assert_same_rows(final_result, run_sql(reference_sql, data_dir))


def test_online_model_trains_on_late_arriving_games_once(
    spark, tables, awkward, tmp_path
):
    game_log = sorted(tables["team_games"], key=lambda row: row["game_id"])
    cutoff_game_id = game_log[len(game_log) // 2]["game_id"]
    for part, is_late in enumerate([False, True]):
        rows = [row for row in game_log if (row["game_id"] < cutoff_game_id) == is_late]
        data_dir = awkward_data.write(tmp_path / "data", {"team_games": rows}, part)
        versions = stream_model_updates(spark, data_dir, tmp_path / "output").collect()
    trained_games = Store(spark, tmp_path / "output").read("learned_games").collect()
    assert sorted(game_id for (game_id,) in trained_games) == list(
        brute_force.complete_games(awkward).game_id
    )
    assert max(row.total_games for row in versions) == len(trained_games)


def test_two_streams_cannot_share_an_output(spark, awkward, tmp_path):
    get_jobs()["stream_game_results"](spark, awkward, tmp_path)
    with pytest.raises(ValueError, match="keeps game_results"):
        get_jobs()["stream_team_form"](spark, awkward, tmp_path)


def test_online_model_trains_on_each_game_once_and_approximates_batch_fit(
    spark, sample, tmp_path
):
    game_log = run_sql("FROM team_games ORDER BY game_id, row_id", sample).to_pylist()
    output_path = tmp_path / "output"

    def write_batch(part, rows):
        return awkward_data.write(tmp_path / "data", {"team_games": rows}, part)

    assert (
        stream_model_updates(spark, write_batch(0, game_log[:41]), output_path).count()
        == 0
    )
    with stopped_at_publish(output_path, just_after=True):
        stream_model_updates(spark, write_batch(1, game_log[41:7001]), output_path)
    versions = sorted(
        stream_model_updates(
            spark, write_batch(2, game_log[7001:]), output_path
        ).collect()
    )

    games = brute_force.complete_games(sample)
    assert [row.version for row in versions] == list(range(1, 8))
    assert (
        sum(row.new_games for row in versions) == versions[-1].total_games == len(games)
    )
    assert versions[0].roc_auc is None and versions[-1].roc_auc > 0.58

    models_df = Store(spark, output_path).read("models")
    latest_model = load_latest_model(models_df)
    assert (models_df.count(), latest_model.name) == (7, "online_000007")
    features = [term.feature for term in latest_model.terms]
    intercept, weights = latest_model.weights(features)
    online_probs = 1 / (
        1 + np.exp(-intercept - games[features].to_numpy(float) @ weights)
    )
    assert (
        np.abs(online_probs - brute_force.fit(games).probability(games)).mean() < 0.01
    )
