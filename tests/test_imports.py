"""Tests that imported CSV and JSON files produce the same results as their source tables."""

import json

import pytest
from pyspark.errors import AnalysisException

from matchform.plans import documents, features, features_sql, imports
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_import_preserves_row_order_across_files_and_splits(
    spark, sample, tmp_path, line_end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    query = (
        "SELECT * EXCLUDE (row_id, league_id, season) FROM team_games ORDER BY row_id"
    )
    log = run_sql(query, sample).to_pandas()
    csv_log = log.rename(columns={"power_play_goals": "powerPlayGoals"}).assign(
        remark="x"
    )
    (tmp_path / "csv").mkdir()
    for name, part in (("a", csv_log[:3001]), ("b", csv_log[3001:])):
        path = tmp_path / "csv" / f"{name}.csv"
        part.iloc[:, ::-1].to_csv(path, index=False, lineterminator=line_end)

    imported_df = imports.import_csv_log(session, tmp_path, str(tmp_path / "csv"))
    assert (
        imported_df.groupBy().sum("power_play_goals").first()[0]
        == log.power_play_goals.sum()
    )
    matchups = features.build_matchups(session, tmp_path).toArrow()
    assert_same_rows(matchups, run_sql(features_sql.BUILD_MATCHUPS, sample))


def test_csv_import_rejects_missing_game_id_and_existing_table(spark, tmp_path):
    source = tmp_path / "log.csv"
    source.write_text("game_id,team_id\n,1\n")
    with pytest.raises(ValueError, match="log.csv has a row without"):
        imports.import_csv_log(spark, tmp_path, str(source))
    source.write_text('game_id,team_name\n5.0,"Two\nLines"\n')
    (row,) = imports.import_csv_log(
        spark, tmp_path, str(source), multiline=True
    ).collect()
    assert (row.game_id, row.team_name, row.hits) == ("5", "Two\nLines", None)
    with pytest.raises(AnalysisException, match="already exists"):
        imports.import_csv_log(spark, tmp_path, str(source), multiline=True)


def test_json_files_are_imported_as_raw_responses(spark, tmp_path):
    page = {"gameWeek": [{"games": [{"id": 12, "gameType": 2, "gameState": "OFF"}]}]}
    files = {
        "schedule/2025-10-01.json": page,
        "summary/12.json": {"data": [{"teamId": 3}]},
    }
    for name, document in files.items():
        path = tmp_path / name
        path.parent.mkdir()
        path.write_text(json.dumps(document, indent=2))
        imports.import_json_documents(
            spark, tmp_path, str(path.parent), kind=path.parent.name
        )
    assert [
        row[0] for row in documents.completed_schedule(spark, tmp_path).collect()
    ] == ["12"]
    assert [row[:2] for row in documents.team_summary(spark, tmp_path).collect()] == [
        ("12", 3)
    ]
