"""Tests for the shuffle volume and correctness of stage table exports."""

import pytest

from matchform.operators.form import compute_team_form
from matchform.operators.matchups import build_matchups_by_position
from matchform.plans import exports, exports_sql
from matchform.schemas import TABLES, to_ddl
from matchform.session import SLICE_ROWS_KEY
from tests import awkward_data
from tests.comparison import assert_same_rows, run_sql
from tests.traffic import shuffled


def test_export_does_not_shuffle_full_log(spark, tables, tmp_path):
    log = [
        row
        | {
            "game_id": f"{copy_index}{row['game_id']}",
            "row_id": 12 * row["row_id"] + copy_index,
        }
        for row in tables["team_games"]
        for copy_index in range(12)
    ]
    data_dir = awkward_data.write(tmp_path, tables | {"team_games": log})
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_KEY, len(log) // 9)
    tables_before = session.catalog.listTables()
    with shuffled(session) as shuffle_metrics:
        totals = exports.export_stage_tables(
            session, data_dir, tmp_path / "out"
        ).toArrow()
    assert_same_rows(totals, run_sql(exports_sql.EXPORT_STAGE_TABLES, data_dir))
    assert shuffle_metrics["rows"] < len(log)
    assert session.catalog.listTables() == tables_before


@pytest.mark.parametrize("hot_games", [True, False])
def test_duplicates_drop_game_only_for_home_or_away_team(spark, hot_games):
    games = {
        "plain": [1, 2],
        "alone": [1],
        "twins": [1, 1, 2],
        "home_again": [1, 2, 3, 1],
        "away_again": [1, None, None],
        "other_again": [2, None, 3, 3],
    }
    game_teams = [(game, team) for game, teams in games.items() for team in teams]
    rows = [
        {"row_id": n, "game_id": g, "team_id": team}
        for n, (g, team) in enumerate(game_teams)
    ]
    form_df = compute_team_form(
        spark.createDataFrame(rows, to_ddl(TABLES["team_games"]))
    )
    matchups_df = build_matchups_by_position(form_df, hot_games=hot_games)
    actual = sorted(
        matchups_df.select("game_id", "home_team_id", "away_team_id").collect()
    )
    assert actual == [("other_again", 2, None), ("plain", 1, 2)]
