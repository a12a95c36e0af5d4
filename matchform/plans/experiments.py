"""Jobs for backtesting, per-league models, tuning, feature ablation and model comparison."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.values import home_win
from matchform.learning.examples import (
    MIN_GAMES,
    build_examples,
    compute_group_splits,
    split_by_season,
    train_size_sql,
)
from matchform.learning.fitting import fit_per_group
from matchform.learning.model import build_group_models_table, with_group_weights
from matchform.learning.scoring import score_with_weights
from matchform.learning.spark_ml import fit_forest_pipeline, pipeline_predictions
from matchform.learning.trials import (
    Trial,
    evaluate_trials,
    predict_test_blocks,
    run_trials,
)
from matchform.operators.matchups import (
    FEATURE_PREFIXES,
    FEATURES,
    LABEL,
    SIDE_FEATURES,
    build_matchups_by_position,
    select_features,
)
from matchform.operators.metrics import compare_model_pair, evaluate, summarize_folds
from matchform.operators.rows import summarize
from matchform.operators.skew import lookup_small
from matchform.operators.timeline import Timeline
from matchform.plans.training import BALANCED, load_archive_split, fit_balanced
from matchform.schemas import FORM_MEASURES, FORM_SIZES
from matchform.sources.scratch import materialize
from matchform.sources.store import Store
from matchform.sources.tables import read_table, create_local_df

__all__ = [
    "walk_forward_backtest",
    "league_models",
    "penalty_search",
    "feature_set_comparison",
    "measure_importance",
    "challenger_tree_model",
    "league_prior_baseline",
    "approx_holdout_cut",
]

C_VALUES = (0.001, 0.01, 0.1, 1.0)
FEATURE_SETS = {
    "all": FEATURES,
    "sides": SIDE_FEATURES,
    "differences": select_features(FEATURES, ["matchup_"]),
    **{
        f"avg{size}": select_features(FEATURES, suffixes=[f"_avg{size}"])
        for size in FORM_SIZES
    },
}
_SCORES = ("accuracy", "roc_auc", "log_loss")


def _load_examples_with_column(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    game_log = read_table(spark, data_dir, "team_games")
    return build_examples(build_matchups_by_position(game_log, [column]), keep=[column])


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining by predicting each season with a model fitted on all earlier ones.

    A season's metrics are null if its training set is too small or contains only one class.
    """
    seasons, split = split_by_season(
        _load_examples_with_column(spark, data_dir, "season")
    )
    folds = [
        (season, block, split.games_before(block), split.block_sizes[block])
        for block, season in enumerate(seasons[1:], start=1)
    ]
    trials = [
        Trial(BALANCED, block) for _, block, n_train, _ in folds if n_train >= MIN_GAMES
    ]
    metrics = evaluate_trials(split, run_trials(split, trials)).selectExpr(
        "block", *_SCORES
    )
    fold_sizes = create_local_df(
        spark, folds, "season string, block int, n_train bigint, n_test bigint"
    )
    return fold_sizes.join(metrics, "block", "left").drop("block")


def league_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate one balanced model per league in a single run.

    ``fit_status`` is ``fitted`` or the reason a league has no model: ``too_few`` games,
    ``one_class``, or ``failed`` on numeric overflow. The models are published as
    ``league_models``, a saved-models table.
    """
    games = _load_examples_with_column(spark, data_dir, "league_id")
    league_splits = materialize(compute_group_splits(games, "league_id"))
    trainable = league_splits.filter(f"n_train + n_test >= {MIN_GAMES}")
    train = lookup_small(games, trainable, ["league_id"]).filter(
        "game_id < first_test_game"
    )
    fit_results = materialize(fit_per_group(train, trainable, "league_id", "n_train"))
    fitted = fit_results.filter("fit_status = 'fitted'")
    Store(spark, output).overwrite(
        "league_models", build_group_models_table(fitted, "league_id", "league")
    )

    models = with_group_weights(fitted).join(league_splits, "league_id")
    holdout = lookup_small(games, models, ["league_id"]).filter(
        "game_id >= first_test_game"
    )
    metrics = evaluate(score_with_weights(holdout), ["league_id"])
    status_expr = "coalesce(fit_status, 'too_few') AS fit_status"
    return (
        league_splits.join(fit_results, "league_id", "left")
        .join(metrics, "league_id", "left")
        .selectExpr(
            "league_id",
            status_expr,
            "n_train",
            "n_test",
            "roc_auc",
            "log_loss",
            "accuracy",
        )
    )


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune regularization strength with time-series cross-validation, excluding the holdout.

    A smaller ``c_value`` means stronger regularization. Ties go to the smallest ``c_value``.
    """
    split = load_archive_split(spark, data_dir)
    trials = [
        Trial(str(c), block, c=c) for c in C_VALUES for block in split.fold_blocks
    ]
    cv_results = summarize_folds(
        evaluate_trials(split, run_trials(split, trials)), ["trial"]
    ).selectExpr(
        "double(trial) AS c_value",
        "valid_folds",
        "auc_mean AS cv_auc_mean",
        "auc_std AS cv_auc_std",
    )
    # The unpartitioned window is safe because there is only one row per C value.
    is_top_ranked = (
        "row_number() OVER (ORDER BY cv_auc_mean DESC NULLS LAST, c_value) = 1"
    )
    return cv_results.selectExpr(
        "*", f"{is_top_ranked} AND cv_auc_mean IS NOT NULL AS is_best"
    )


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on feature subsets to test whether difference features and both window sizes help."""
    split = load_archive_split(spark, data_dir)
    trials = [
        Trial(name, split.holdout, features) for name, features in FEATURE_SETS.items()
    ]
    feature_counts_sql = ", ".join(
        f"'{name}', {len(features)}" for name, features in FEATURE_SETS.items()
    )
    return evaluate_trials(split, run_trials(split, trials)).selectExpr(
        "trial AS feature_set",
        f"map({feature_counts_sql})[trial] AS n_features",
        *_SCORES,
    )


def measure_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's importance by masking its features and evaluating on the holdout.

    A measure's six features are correlated, so individual coefficients are misleading. Masking sets
    all six to their training means without refitting. The ``none`` row is the unmasked baseline.
    """
    split = load_archive_split(spark, data_dir)
    baseline = fit_balanced(split)
    results = [replace(baseline, name="none")]
    for measure in FORM_MEASURES:
        prefixes = [f"{prefix}{measure}_avg" for prefix in FEATURE_PREFIXES]
        masked_features = select_features(FEATURES, prefixes)
        results.append(
            replace(
                baseline, name=measure, model=baseline.model.without(masked_features)
            )
        )
    return evaluate_trials(split, results).selectExpr(
        "trial AS hidden_measure", "roc_auc", "log_loss"
    )


def challenger_tree_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: int = 40,
    depth: int = 6,
) -> DataFrame:
    """Compare a random forest with the logistic model on the same features and holdout.

    Returns one row per model with its metrics, the agreement rate, and the number of games that
    only it predicted correctly. Publishes the ``forest`` and both models' ``predictions``.
    """
    split = load_archive_split(spark, data_dir)
    champion = fit_balanced(split)
    forest = fit_forest_pipeline(split, trees, depth)
    forest_predictions = pipeline_predictions(forest, split.test).selectExpr(
        *split.rows.columns, "probability AS random_forest"
    )
    combined_predictions = predict_test_blocks(
        replace(split, rows=forest_predictions), [champion]
    ).selectExpr("game_id", LABEL, "probability AS logistic", "random_forest")
    store = Store(spark, output)
    with store.transaction():
        store.publish_folder("forest", forest.save)
        predictions = store.overwrite("predictions", combined_predictions)
    return compare_model_pair(
        predictions, "logistic", "random_forest", split.n_test
    ).selectExpr(
        "model_name",
        f"{split.n_train}L AS n_train",
        "graded AS n_test",
        *_SCORES,
        "agreement",
        "only_right",
    )


def league_prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's baseline accuracy from always predicting its training majority class."""
    label_expr = f"{home_win('home_score', 'away_score')} AS won"
    games = read_table(spark, data_dir, "game_schedule").selectExpr(
        "league_id", "game_id", label_expr
    )
    league_counts = summarize(
        lookup_small(
            games, materialize(compute_group_splits(games, "league_id")), ["league_id"]
        ),
        ["league_id", "n_train", "n_test"],
        train_wins="count_if(won = 1 AND game_id < first_test_game)",
        test_wins="count_if(won = 1 AND game_id >= first_test_game)",
    )
    is_home_majority = "2 * train_wins > n_train"
    return league_counts.selectExpr(
        "league_id",
        "n_train",
        "n_test",
        "try_divide(train_wins, n_train) AS home_win_share",
        f"int({is_home_majority}) AS majority_class",
        f"if({is_home_majority}, test_wins, n_test - test_wins) / n_test AS baseline_accuracy",
    )


def approx_holdout_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last game id in the first 80% of each season and of the whole archive (``ALL``).

    Quantile sketches do not support strings, so sampled ids serve as range boundaries. Games are
    counted per range and only the range containing the cutoff is sorted, giving an exact result.
    """
    schedule = read_table(spark, data_dir, "game_schedule")
    games = schedule.selectExpr("explode(array(season, NULL)) AS season", "game_id")
    last_train_index = f"greatest({train_size_sql('history_rows')} - 1, 0)"
    return (
        Timeline(games, ["season"], ["game_id"])
        .rows_at([last_train_index])
        .selectExpr(
            "coalesce(season, 'ALL') AS season",
            "history_rows AS games",
            "game_id AS cut_game_id",
            "row_index + 1 AS n_train",
            "history_rows - row_index - 1 AS n_test",
        )
    )
