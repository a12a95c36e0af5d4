"""Check physical plans for the properties that jobs need to scale."""

import re

import pytest

from matchform.operators.schedule import SEASON_END, SEASON_START
from matchform.plans import (
    collection,
    documents,
    features,
    forecasts,
    reports,
    scoring,
    team_log,
    training,
)

LAZY_JOBS = (
    documents.completed_schedule,
    documents.player_game_lines,
    documents.page_cursor_audit,
    documents.boxscore_revisions,
    team_log.dedupe_team_games,
    features.build_matchups,
    features.matchups_true_sides,
    features.current_form,
    features.head_to_head_form,
    scoring.explain_scores,
    forecasts.forecast_class_report,
    reports.player_season_totals,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"- {operator} ", plan))


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_avoids_cross_joins_single_partitions_and_non_fallback_udfs(
    strained, awkward, job
):
    fallback_udf = (
        r"ArrowEvalPython \[rescue\(if \(.*NOT .*\) body#\d+ else null\).*|pythonUDF"
    )
    plan = re.sub(fallback_udf, "", get_executed_plan(job(strained, awkward)))
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_cursors_are_deduplicated_per_page_before_traversal(spark, sample):
    plan = get_executed_plan(documents.follow_page_cursors(spark, sample))
    assert re.search("FlatMapGroupsInArrow.*partial_min_by.*parseJson", plan, re.DOTALL)
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_rolling_means_share_one_shuffle_sort_and_window(spark, sample):
    plan = get_executed_plan(features.form_export(spark, sample))
    assert [count(operator, plan) for operator in ("Exchange", "Sort", "Window")] == [
        1,
        1,
        1,
    ]
    assert "team_shutouts" not in plan


def test_matchups_avoid_joins_and_limit_rows_per_game_before_shuffle(spark, sample):
    plan = get_executed_plan(features.build_matchups(spark, sample))
    assert "Join" not in plan and count("Exchange", plan) == 3
    assert re.search(r"WindowGroupLimit \[game_id.*2, Partial", plan)


def test_sliced_history_is_scanned_and_shuffled_once(strained, awkward):
    plan = get_executed_plan(features.form_export(strained, awkward))
    assert "_passed" in plan, "the history must have been cut"
    assert [
        count(operator, plan) for operator in ("FileScan", "Exchange", "Window")
    ] == [1, 1, 1]
    assert (
        "from_json" not in plan
    ), "the cuts must be a constant, not parsed for every row"


def test_body_is_parsed_once_and_date_filter_is_pushed_down(spark, sample):
    plan = get_executed_plan(documents.completed_schedule(spark, sample))
    parsed_columns = re.findall(r"parseJson\(concat\(\[, ([a-zA-Z]+)", plan)
    assert (
        sorted(parsed_columns) == ["body", "rescued"] and count("Exchange", plan) == 1
    )
    assert "GreaterThanOrEqual(page_date,2025-10-01)" in plan


def get_formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_raw_table_scan_prunes_partitions_and_columns(spark, sample):
    plan = get_formatted_plan(
        collection.load_season_responses(
            spark, sample, SEASON_START, SEASON_END
        ).schedule()
    )
    assert re.search(r"PartitionFilters: .*usable.*kind#\d+ = schedule", plan)
    assert not re.search("body|entries|sides", plan)


def test_train_and_holdout_filters_are_pushed_down(spark, sample):
    split = training.load_archive_split(spark, sample)
    assert f"LessThanOrEqual(game_id,{split.openers[-1]})" in get_formatted_plan(
        split.train
    )
    assert f"GreaterThanOrEqual(game_id,{split.openers[-1]})" in get_formatted_plan(
        split.test
    )
    assert "features" not in get_formatted_plan(split.test.select("game_id"))
