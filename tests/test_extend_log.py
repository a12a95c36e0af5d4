"""Tests for merging a collected season into the archived game log."""

import pytest

from matchform.operators.season import merge_collected_games
from matchform.session import TASK_ROWS_KEY
from tests.traffic import shuffled


@pytest.mark.parametrize("games", [0, 3, 300])
def test_merge_shuffles_only_archived_rows_in_collected_id_range(spark, games):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    old_ids = range(10_000, 30_000)
    new_ids = range(20_000, 20_000 + 2 * games, 2)
    exprs = ("id AS row_id", "string(nullif(id, 10000)) AS game_id")
    archive_df, collected_df = (
        session.range(ids.start, ids.stop, ids.step).selectExpr(*exprs)
        for ids in (old_ids, new_ids)
    )
    with shuffled(session) as shuffle_metrics:
        log = (
            merge_collected_games(archive_df, collected_df)
            .select("row_id", "collected")
            .collect()
        )
    assert sorted(log) == [(row_id, row_id in new_ids) for row_id in old_ids]
    assert shuffle_metrics["rows"] < len(old_ids) / 4
