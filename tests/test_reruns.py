"""Check that batch jobs that publish tables are idempotent and recover from interruptions."""

import csv
from datetime import date
from unittest import mock

import pytest

from matchform.plans import (
    audits,
    collection,
    features,
    features_sql,
    rebuild,
    team_log,
    team_log_sql,
)
from matchform.sources.responses import RESPONSE_TABLES, UnusableResponseError
from matchform.sources.store import Store
from matchform.sources.tables import SchemaMismatchError, read_table
from tests import awkward_data, brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.faults import stopped_at_publish


def files_by_table(spark, root):
    store = Store(spark, root)
    return {table: store.files(table) for table in store.tables}


def test_collection_rerun_overwrites_only_target_season(spark, awkward, tmp_path):
    collection.collect_season(spark, awkward, tmp_path, season="other")
    full_count = collection.collect_season(spark, awkward, tmp_path).count()
    files_before = files_by_table(spark, tmp_path)
    assert len(files_before) == 5
    with stopped_at_publish(tmp_path):
        collection.collect_season(spark, awkward, tmp_path, end=date(2025, 10, 5))
    assert files_by_table(spark, tmp_path) == files_before

    partial_count = collection.collect_season(
        spark, awkward, tmp_path, end=date(2025, 10, 5)
    ).count()
    counts_df = Store(spark, tmp_path).read("team_games").groupBy("season").count()
    assert (
        dict(counts_df.collect()) == {"other": full_count, "20252026": partial_count}
        and 0 < partial_count < full_count
    )


@pytest.mark.parametrize(
    "job", [collection.collect_season, collection.quarantine_responses]
)
def test_strict_mode_failure_publishes_nothing(spark, awkward, tmp_path, job):
    with pytest.raises(UnusableResponseError):
        job(spark, awkward, tmp_path, strict=True)
    assert list(tmp_path.iterdir()) == []


def test_quarantine_preserves_all_responses_and_bodies(
    spark, tables, awkward, tmp_path
):
    collection.quarantine_responses(spark, awkward, tmp_path)
    store = Store(spark, tmp_path)
    actual = [
        (r.kind, r.seq, r.body) for t in store.tables for r in store.read(t).collect()
    ]
    expected = [
        (kind, r["seq"], r["body"])
        for kind, t in RESPONSE_TABLES.items()
        for r in tables[t]
    ]
    assert sorted(actual) == sorted(expected)


def test_skipped_games_have_pending_requests(spark, awkward, tmp_path):
    pending = {
        row[:2] for row in collection.resume_collection(spark, awkward).collect()
    }
    collection.collect_team_log(spark, awkward, tmp_path / "summary")
    collection.collect_player_totals(spark, awkward, tmp_path / "boxscore")
    summaries, boxscores = (
        {
            (game, kind)
            for (game,) in Store(spark, tmp_path / kind).read("skipped_games").collect()
        }
        for kind in ("summary", "boxscore")
    )
    assert summaries == {request for request in pending if request[1] == "summary"}
    assert boxscores and boxscores <= pending


def test_exported_files_are_sorted_and_each_has_a_header(
    spark, tables, awkward, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for _ in range(2):
        team_log.export_sorted_log(session, awkward, tmp_path)
    files = Store(spark, tmp_path).files("sorted_log")
    exported_ids = []
    for file in files:
        with open(file, newline="", encoding="utf-8") as csv_file:
            exported_ids += [
                int(record["row_id"]) for record in csv.DictReader(csv_file)
            ]

    def sort_key(row):
        return (
            row["game_id"],
            row["team_id"] is None,
            row["team_id"] or 0,
            row["row_id"],
        )

    assert len(files) > 1
    assert exported_ids == [
        row["row_id"] for row in sorted(tables["team_games"], key=sort_key)
    ]


def test_season_reload_leaves_other_seasons_unchanged(spark, tables, awkward, tmp_path):
    def reload_season():
        return sorted(
            team_log.replace_season(spark, awkward, tmp_path, "20222023").collect()
        )

    with stopped_at_publish(tmp_path, earlier=1):
        reload_season()
    assert Store(spark, tmp_path).read("team_log").count() == len(tables["team_games"])
    files_before = set(Store(spark, tmp_path).files("team_log"))

    first_result = reload_season()
    keys = {
        (r["game_id"], r["team_id"])
        for r in tables["team_games"]
        if r["season"] == "20222023"
    }
    assert first_result[0].row_count == len(keys) and reload_season() == first_result
    retained_files = files_before & set(Store(spark, tmp_path).files("team_log"))
    assert retained_files == {file for file in files_before if "20222023" not in file}


def test_upserting_corrections_is_idempotent(spark, awkward, tmp_path):
    with stopped_at_publish(tmp_path, earlier=1):
        team_log.upsert_team_games(spark, awkward, tmp_path)
    stored_df = Store(spark, tmp_path).read("corrected_log")
    assert stored_df.select("merge_action").distinct().collect() == [("unchanged",)]
    for _ in range(2):
        merged = team_log.upsert_team_games(spark, awkward, tmp_path).toArrow()
        assert_same_rows(merged, run_sql(team_log_sql.UPSERT_TEAM_GAMES, awkward))


def test_incremental_form_refresh_matches_full_rebuild(spark, awkward, tmp_path):
    output = tmp_path / "output"
    with stopped_at_publish(output, earlier=1):
        features.refresh_changed_form(spark, awkward, output)
    with stopped_at_publish(output, just_after=True):
        features.refresh_changed_form(spark, awkward, output)
    changed = features.refresh_changed_form(spark, awkward, output).toArrow()
    assert_same_rows(changed, run_sql(features_sql.REFRESH_CHANGED_FORM, awkward))

    corrected = run_sql(team_log_sql.UPSERT_TEAM_GAMES, awkward).to_pylist()
    data_dir = awkward_data.write(tmp_path / "corrected", {"team_games": corrected})
    stored = Store(spark, output).read("form").toArrow()
    rebuilt = run_sql(features_sql.FORM_EXPORT, data_dir)
    assert_same_rows(stored, rebuilt.select(stored.column_names))


def test_initial_refresh_cleans_log_once(spark, awkward):
    with mock.patch.object(
        features, "correctable_log", wraps=features.correctable_log
    ) as spy:
        changed = features.refresh_changed_form(spark, awkward).toArrow()
    assert spy.call_count == 1
    assert_same_rows(changed, run_sql(features_sql.REFRESH_CHANGED_FORM, awkward))


def test_incremental_corrections_match_single_run(spark, tmp_path):
    log = [
        {"row_id": n, "game_id": f"{n}", "team_id": 1, "hits": 10}
        for n in range(10, 30)
    ]
    data_dir = awkward_data.write(tmp_path / "data", {"team_games": log})
    contents = ["game_id,team_id,hits\n12,1,50\n25,1,20", "game_id,team_id,pims\n12,1,"]
    for file_id, content in enumerate(contents):
        file = {"file_id": file_id, "content": content}
        awkward_data.write(tmp_path / "data", {"gamelog_files": [file]}, part=file_id)
        merged_df = team_log.upsert_team_games(spark, data_dir, tmp_path / "log")
        changed_df = features.refresh_changed_form(spark, data_dir, tmp_path / "form")

    assert_same_rows(
        merged_df.toArrow(), run_sql(team_log_sql.UPSERT_TEAM_GAMES, data_dir)
    )
    assert_same_rows(
        changed_df.toArrow(), run_sql(features_sql.REFRESH_CHANGED_FORM, data_dir)
    )
    form = Store(spark, tmp_path / "form").read("form").orderBy("game_id").collect()
    assert [row.hits_avg5 for row in form] == [None] * 5 + [10] * 11 + [12] * 4


def test_rebuild_resumes_after_last_completed_stage(spark, tables, tmp_path):
    log = tables["team_games"]
    output = tmp_path / "output"
    data_dir = awkward_data.write(tmp_path / "data", {"team_games": log})
    with pytest.raises(FileNotFoundError):
        rebuild.rebuild_stage(spark, data_dir, output, "matchups")
    for expected_tables in (
        ["form_clean", "form_full"],
        ["form_clean", "form_full", "matchups"],
    ):
        with stopped_at_publish(output, earlier=1):
            rebuild.rebuild_datasets(spark, data_dir, output)
        assert Store(spark, output / "processed").tables == expected_tables
    assert Store(spark, output / "models").tables == []
    files_before = files_by_table(spark, output / "processed")

    resumed_df = rebuild.rebuild_datasets(spark, data_dir, output)
    counts = {row.stage: row[1:] for row in resumed_df.collect()}
    assert files_by_table(spark, output / "processed") == files_before
    games = brute_force.complete_games(data_dir)
    train, holdout = brute_force.holdout(games)
    row_counts = {"matchups": len(run_sql(features_sql.BUILD_MATCHUPS, data_dir))}
    row_counts |= {
        "complete_games": len(games),
        "train": len(train),
        "test": len(holdout),
    }
    log_counts = (len(log), len({row["game_id"] for row in log}))
    assert counts == {
        **dict.fromkeys(["raw_log", "form_full", "form_clean"], log_counts),
        **{stage: (count, count) for stage, count in row_counts.items()},
        "coefficients": (74, None),
    }

    awkward_data.write(
        tmp_path / "data", {"team_games": [log[0] | {"row_id": -1}]}, part=1
    )
    assert (
        rebuild.rebuild_stage(spark, data_dir, output, "form").count() == len(log) + 1
    )


def test_season_refresh_rerun_adds_no_rows(spark, awkward, tmp_path):
    row_counts = []
    for _ in range(2):
        rebuild.refresh_season_model(spark, awkward, tmp_path)
        store = Store(spark, tmp_path)
        row_counts.append({table: store.read(table).count() for table in store.tables})
    assert row_counts[0] == row_counts[1] and len(row_counts[0]) == 7


def test_first_season_does_not_require_archive(spark, tmp_path):
    data_dir = awkward_data.write(tmp_path, awkward_data.make_clean_season(games=60))
    predictions = rebuild.refresh_season_model(
        spark, data_dir, no_archive=True
    ).collect()
    assert sorted(row.game_id for row in predictions) == [
        str(game) for game in range(150, 160)
    ]
    assert all(row.collected and 0 < row.probability < 1 for row in predictions)


def test_validation_rejects_log_schema_mismatch(spark, awkward, tmp_path):
    log_df = read_table(spark, awkward, "team_games")
    invalid_df = log_df.selectExpr(
        "* EXCEPT (hits, game_id)", "bigint(game_id) AS game_id"
    )
    invalid_df.write.parquet(str(tmp_path / "team_games.parquet"))
    message = "game_id should be string but is bigint; hits .* missing"
    with pytest.raises(SchemaMismatchError, match=message):
        audits.validate_team_games(spark, tmp_path)
