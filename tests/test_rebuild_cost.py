"""Check that rebuild stages avoid redundant shuffles and interpreted expressions."""

import pytest

from matchform.learning.scoring import score_with_weights
from matchform.plans import features_sql, rebuild
from tests.comparison import assert_same_rows, run_sql
from tests.traffic import shuffled


def test_matchups_stage_shuffles_stored_form_once(spark, tables, awkward, tmp_path):
    rebuild.rebuild_stage(spark, awkward, tmp_path, "form")
    with shuffled(spark) as shuffle_metrics:
        matchups = rebuild.rebuild_stage(spark, awkward, tmp_path, "matchups")
    assert_same_rows(matchups.toArrow(), run_sql(features_sql.BUILD_MATCHUPS, awkward))
    assert shuffle_metrics["rows"] < 1.1 * len(tables["team_games"])


@pytest.mark.parametrize("width", [1, 15, 74])
def test_known_feature_count_gives_same_scores_without_higher_order_functions(
    spark, width
):
    df = spark.range(20).selectExpr(
        f"transform(sequence(1, {width}), n -> sin(n * id)) AS features",
        f"transform(sequence(1, {width}), n -> cos(n + id)) AS weights",
        "0.25D AS intercept",
    )
    scored_df = score_with_weights(df.checkpoint(), width)
    assert "lambda" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert scored_df.collect() == score_with_weights(df).collect()
