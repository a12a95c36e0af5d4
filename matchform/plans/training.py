"""Jobs that prepare training data, and train and evaluate the home-win model in game order."""

from dataclasses import replace
from itertools import combinations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.compose import with_optimizer_barrier
from matchform.functions.values import finite_or_null
from matchform.learning.examples import (
    Split,
    TrainingError,
    compute_class_weights,
    block_sizes,
    require_min_games,
    compute_scaling_stats,
    build_ordered_split,
)
from matchform.learning.model import OutcomeModel, build_models_table, load_latest_model
from matchform.learning.scoring import score_with_weights
from matchform.learning.spark_ml import fit_logistic_pipeline, pipeline_predictions
from matchform.learning.trials import (
    Outcome,
    Trial,
    evaluate_trials,
    predict_test_blocks,
    run_trials,
)
from matchform.operators.matchups import (
    FEATURE_PREFIXES,
    LABEL,
    MATCHUP_COLUMNS,
    MEAN_FEATURES,
    SIDE_FEATURES,
    complete_games,
    select_features,
    with_label,
)
from matchform.operators.metrics import (
    CONFUSION_CELLS,
    class_report,
    count_confusion_cells,
    summarize_folds,
)
from matchform.operators.rows import summarize, nan_to_null
from matchform.operators.timeline import ROW_NUMBER, Timeline
from matchform.plans.features import build_matchups, matchups_true_sides
from matchform.schemas import SIDES
from matchform.sources.plain_files import read_plain_table, cast_to_schema
from matchform.sources.scratch import materialize
from matchform.sources.store import Store
from matchform.sources.tables import validate_schema, create_local_df

__all__ = [
    "training_split",
    "feature_scaling",
    "expanding_folds",
    "feature_correlations",
    "train_and_report",
    "train_from_file",
    "train_plain_report",
    "train_true_sides",
    "model_coefficients",
    "top_plain_coefficients",
    "holdout_predictions",
    "holdout_class_report",
    "time_series_cv",
    "export_ml_model",
]

BALANCED, PLAIN = "balanced", "plain"
TOP_COEFFICIENTS = 25
PREDICTION_COLUMNS = (LABEL, "probability", "prediction")
_SIZES = ("n_train", "n_test")


def load_archive_split(spark: SparkSession, data_dir: str) -> Split:
    """Build an ordered train/test split from the complete games in the archived log."""
    return build_ordered_split(build_matchups(spark, data_dir))


def read_matchups(store: Store) -> DataFrame:
    """Read a published matchup table and validate its schema."""
    matchups = store.read("matchups")
    validate_schema(matchups, MATCHUP_COLUMNS)
    return matchups


def fit_balanced(split: Split) -> Outcome:
    """Fit the class-balanced model on all games before the holdout."""
    (outcome,) = run_trials(split, [Trial(BALANCED, split.holdout)])
    outcome.require_model()
    return outcome


def publish_coefficients(
    store: Store, model: OutcomeModel, top: int | None = None
) -> DataFrame:
    """Publish a model's ``coefficients`` as CSV in rank order, and return them with their ranks."""
    ranked_df = model.ranked_coefficients(store.spark, top)
    store.overwrite_csv("coefficients", ranked_df.drop("rank_no"))
    return ranked_df


def publish_model(store: Store, model: OutcomeModel) -> None:
    """Publish the scaler and classifier together as ``model``, a single-row saved-models table."""
    store.overwrite("model", build_models_table(store.spark, [model]))


def train_balanced(split: Split, store: Store) -> DataFrame:
    """Fit, cross-validate and evaluate the balanced model, then publish it with its reports."""
    blocks = [split.holdout, *split.fold_blocks]
    outcomes = run_trials(split, [Trial(BALANCED, block) for block in blocks])
    model = outcomes[0].require_model()
    metrics_df = materialize(evaluate_trials(split, outcomes))
    holdout_df = metrics_df.filter(f"block = {split.holdout}")
    cv_summary_df = summarize_folds(
        metrics_df.filter(f"block < {split.holdout}"), ["trial"]
    )
    with store.transaction():
        publish_model(store, model)
        publish_coefficients(store, model)
        store.overwrite("class_report", class_report(holdout_df))
    return holdout_df.join(cv_summary_df, "trial").selectExpr(
        f"{len(split.features)} AS n_features",
        *_SIZES,
        "accuracy",
        "roc_auc",
        "baseline_accuracy",
        "folds AS cv_folds",
        "auc_mean AS cv_auc_mean",
        "auc_std AS cv_auc_std",
    )


def _load_matchup_table(
    spark: SparkSession, data_dir: str, matchups: str | None
) -> DataFrame:
    if matchups is None:
        return build_matchups(spark, data_dir)
    if (store := Store(spark, matchups)).tables:
        return read_matchups(store)
    return cast_to_schema(read_plain_table(spark, matchups), MATCHUP_COLUMNS)


def train_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    matchups: str | None = None,
) -> DataFrame:
    """Train the class-balanced model and report holdout, baseline and cross-validation scores.

    ``matchups`` is a ``build_matchups`` output directory, or a CSV or Parquet table with the same
    columns. If omitted, the table is built from the log. Publishes ``model``, fitted on the
    training games only, with its ``coefficients`` and ``class_report``.
    """
    split = build_ordered_split(_load_matchup_table(spark, data_dir, matchups))
    return train_balanced(split, Store(spark, output))


def train_from_file(
    spark: SparkSession,
    source: str,
    order_by: str = "game_id",
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Train the balanced model on any CSV or Parquet matchup table, and score all its games.

    The table requires ``game_id``, ``home_goals_for`` and ``away_goals_for``. Features are the
    columns prefixed with ``home_rolling_``, ``away_rolling_`` or ``matchup_``; games with a missing
    or non-finite feature are dropped. Game IDs sort as strings. Any other ``order_by`` column sorts
    numbers first, then strings, then nulls. Publishes the same outputs as ``train_and_report``,
    plus that job's metrics as ``report``.
    """
    source_df = read_plain_table(spark, source, multiline)
    features = tuple(sorted(select_features(source_df.columns, FEATURE_PREFIXES)))
    if not features:
        raise TrainingError(f"{source} has no feature column")
    # User-supplied column names may contain any character, so use aliases in SQL expressions.
    aliases = [f"input{index}" for index in range(len(features))]
    goal_cols = [f"{side}_goals_for" for side in SIDES]
    required_cols = ("game_id", order_by, *goal_cols, *features)
    source_df = source_df.select(
        *(f"`{name.replace('`', '``')}`" for name in required_cols)
    )
    numeric_sort_expr = (
        "NULL" if order_by == "game_id" else "try_cast(string(place) AS double)"
    )
    sort_keys = {
        "place_number": f"coalesce({finite_or_null(numeric_sort_expr)}, double('inf'))",
        "place_missing": "place IS NULL",
        "place_text": "coalesce(string(place), '')",
        "place_game": "coalesce(string(game_id), '')",
    }
    casts = {
        name: finite_or_null(f"try_cast({name} AS double)")
        for name in (*goal_cols, *aliases)
    }
    games_df = source_df.toDF("game_id", "place", *goal_cols, *aliases).selectExpr(
        "string(game_id) AS game_id", with_optimizer_barrier(sort_keys | casts)
    )
    split = replace(
        build_ordered_split(games_df, aliases, list(sort_keys)), features=features
    )

    store = Store(spark, output)
    with store.transaction():
        store.overwrite("report", train_balanced(split, store))
    intercept, weights = load_latest_model(store.read("model")).weights(features)
    scored_df = score_with_weights(
        split.rows.withColumns(
            {"intercept": F.lit(intercept), "weights": F.lit(weights)}
        )
    )
    split_name_expr = f"if(block < {split.holdout}, 'train', 'test') AS split_name"
    return scored_df.selectExpr("game_id", split_name_expr, *PREDICTION_COLUMNS)


def _fit_plain(matchups: DataFrame) -> tuple[Split, Outcome]:
    split = build_ordered_split(matchups, SIDE_FEATURES, allow_few=True)
    (outcome,) = run_trials(split, [Trial(PLAIN, split.holdout, balanced=False)])
    return split, outcome


def train_plain_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    matchups: str | None = None,
) -> DataFrame:
    """Train the unweighted model on the 48 per-side means and report its holdout confusion matrix.

    See ``train_and_report`` for ``matchups``. Publishes the top 25 ``coefficients`` by magnitude
    and the ``class_report``.
    """
    split, outcome = _fit_plain(_load_matchup_table(spark, data_dir, matchups))
    model = outcome.require_model()
    metrics_df = materialize(evaluate_trials(split, [outcome]))
    store = Store(spark, output)
    with store.transaction():
        publish_coefficients(store, model, TOP_COEFFICIENTS)
        store.overwrite("class_report", class_report(metrics_df))
    n_features = f"{len(split.features)} AS n_features"
    return metrics_df.selectExpr(
        n_features, *_SIZES, "accuracy", "roc_auc", *CONFUSION_CELLS.values()
    )


def train_true_sides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the balanced model using the actual home and away teams.

    Holds out the most recent games and publishes the fitted ``model``.
    """
    dated_df = matchups_true_sides(spark, data_dir).filter("game_date IS NOT NULL")
    split = build_ordered_split(
        dated_df, MEAN_FEATURES, order_by=["game_date", "game_id"]
    )
    outcome = fit_balanced(split)
    publish_model(Store(spark, output), outcome.model)
    test_start_df = summarize(split.test, ["block"], first_test_date="min(game_date)")
    return (
        evaluate_trials(split, [outcome])
        .join(test_start_df, "block")
        .selectExpr(
            *_SIZES, "first_test_date", "accuracy", "roc_auc", "baseline_accuracy"
        )
    )


def model_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the balanced model and publish all its ``coefficients``, ranked by magnitude."""
    model = fit_balanced(load_archive_split(spark, data_dir)).model
    return publish_coefficients(Store(spark, output), model)


def top_plain_coefficients(
    spark: SparkSession, data_dir: str, top: int = TOP_COEFFICIENTS
) -> DataFrame:
    """Return the unweighted model's top coefficients by magnitude."""
    _, outcome = _fit_plain(build_matchups(spark, data_dir))
    return outcome.require_model().ranked_coefficients(spark, top)


def holdout_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and publish the balanced ``model``, reload it, and score every holdout game."""
    split = load_archive_split(spark, data_dir)
    outcome = fit_balanced(split)
    store = Store(spark, output)
    publish_model(store, outcome.model)
    reloaded_outcome = replace(outcome, model=load_latest_model(store.read("model")))
    return predict_test_blocks(split, [reloaded_outcome]).selectExpr(
        "game_id", *PREDICTION_COLUMNS
    )


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the balanced model's holdout precision, recall and F1, per class and averaged."""
    split = load_archive_split(spark, data_dir)
    return class_report(
        count_confusion_cells(predict_test_blocks(split, [fit_balanced(split)]))
    )


def time_series_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run expanding-window cross-validation of the balanced model on the training games.

    Each fold fits its scaling, weights and coefficients on the games before its test block.
    """
    split = load_archive_split(spark, data_dir)
    outcomes = run_trials(
        split, [Trial(BALANCED, block) for block in split.fold_blocks]
    )
    return evaluate_trials(split, outcomes).selectExpr(
        "block - 1 AS fold", *_SIZES, "roc_auc"
    )


def export_ml_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the balanced model as a Spark ML ``PipelineModel``, and score the holdout with it.

    The pipeline is published as ``ml_model``; use ``Store.folder`` to get its path.
    """
    split = load_archive_split(spark, data_dir)
    store = Store(spark, output)
    model_dir = store.publish_folder("ml_model", fit_logistic_pipeline(split).save)
    scored_df = pipeline_predictions(PipelineModel.load(model_dir), split.test)
    return scored_df.selectExpr("game_id", *PREDICTION_COLUMNS)


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index complete games, assign them to train or test, and add training class weights."""
    labelled_df = with_label(complete_games(build_matchups(spark, data_dir)))
    games_df = materialize(labelled_df.selectExpr("game_id", LABEL))
    n_games = games_df.count()
    require_min_games(n_games)
    n_train = sum(block_sizes(n_games)[:-1])
    timeline = Timeline(games_df, [], ["game_id"], longest=n_games)
    numbered_df = materialize(timeline.with_columns(game_no=ROW_NUMBER))
    is_train = f"game_no <= {n_train}"
    # Safe to broadcast: one row per label.
    weights_df = F.broadcast(
        compute_class_weights(numbered_df.filter(is_train), n_train)
    )
    return numbered_df.join(weights_df, LABEL, "left").selectExpr(
        "game_id",
        "game_no - 1 AS row_index",
        f"if({is_train}, 'train', 'test') AS split_name",
        LABEL,
        f"if({is_train}, class_weight, NULL) AS class_weight",
    )


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's standardization statistics and its drift in the holdout set."""
    return compute_scaling_stats(load_archive_split(spark, data_dir)).drop("place")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cross-validation folds; each trains on all games before its test block."""
    split = load_archive_split(spark, data_dir)
    block_stats_df = summarize(
        split.train,
        ["block"],
        games="count(*)",
        home_wins=f"sum({LABEL})",
        first_game="min(game_id)",
        last_game="max(game_id)",
    )
    fold_ids_expr = f"sequence(greatest(block - 1, 0), {len(split.fold_blocks) - 1})"
    return summarize(
        block_stats_df.selectExpr("*", f"explode({fold_ids_expr}) AS fold"),
        ["fold"],
        n_train="sum(games) FILTER (WHERE block <= fold)",
        n_test="max_by(games, block)",
        train_home_wins="sum(home_wins) FILTER (WHERE block <= fold)",
        test_home_wins="max_by(home_wins, block)",
        first_test_game_id="max(first_game)",
        last_test_game_id="max(last_game)",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of mean features on the training set to detect collinearity."""
    features = sorted(MEAN_FEATURES)
    split = build_ordered_split(
        build_matchups(spark, data_dir), features, allow_few=True
    )
    corr_matrix = np.full((len(features), len(features)), np.nan)
    if split.n_train >= 2:
        vectors_df = split.train.select(array_to_vector("features").alias("vector"))
        corr_matrix = Correlation.corr(vectors_df, "vector").first()[0].toArray()
    pairs = [
        (a, b, corr_matrix[i, j])
        for (i, a), (j, b) in combinations(enumerate(features), 2)
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return nan_to_null(create_local_df(spark, pairs, schema))
