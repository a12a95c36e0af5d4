"""Trials: models trained on the earlier blocks of a split and evaluated on a later one."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.learning.examples import Split, TrainingError
from matchform.learning.fitting import FitRequest, run_batched_fits
from matchform.learning.model import OutcomeModel
from matchform.learning.newton import Fit
from matchform.learning.scoring import score_with_weights
from matchform.operators.metrics import evaluate
from matchform.sources.tables import create_local_df


@dataclass(frozen=True)
class Trial:
    """Configuration for a model trained on all blocks before ``block`` and tested on that block.

    ``features`` defaults to all of the split's features. ``c`` is the inverse regularisation
    strength.
    """

    name: str
    block: int
    features: Sequence[str] | None = None
    c: float = 1.0
    balanced: bool = True


@dataclass(frozen=True)
class Outcome:
    """A fitted trial. ``model`` is ``None`` if its training games lacked one of the classes."""

    name: str
    block: int
    model: OutcomeModel | None
    majority_class: int

    @classmethod
    def from_fit(
        cls, name: str, block: int, features: Sequence[str], fit: Fit
    ) -> "Outcome":
        """Build an outcome from a finished fit. The majority class is 0 on a tie."""
        if fit.status == "failed":
            raise TrainingError(
                f"The fit of {name} overflowed; look for extreme values"
            )
        model = (
            OutcomeModel.from_fit(name, features, fit)
            if fit.status == "fitted"
            else None
        )
        majority_class = (
            0 if fit.class_counts is None else int(fit.class_counts.argmax())
        )
        return cls(name, block, model, majority_class)

    def require_model(self) -> OutcomeModel:
        """Return the model, or raise ``TrainingError`` if there is none."""
        if self.model is None:
            raise TrainingError("Training needs both home wins and other results")
        return self.model


def run_trials(split: Split, trials: Sequence[Trial]) -> list[Outcome]:
    """Fit all trials in shared passes. Each learns its own scaling and class weights."""
    feature_sets = [trial.features or split.features for trial in trials]
    requests = [
        FitRequest(
            Fit(trial.c, trial.balanced),
            trial.block,
            [*map(split.features.index, names)],
        )
        for trial, names in zip(trials, feature_sets, strict=True)
    ]
    run_batched_fits(
        split.blocks(0, max((trial.block for trial in trials), default=0) - 1), requests
    )
    return [
        Outcome.from_fit(trial.name, trial.block, names, request.fit)
        for trial, names, request in zip(trials, feature_sets, requests, strict=True)
    ]


def predict_test_blocks(split: Split, outcomes: Sequence[Outcome]) -> DataFrame:
    """Return each model's ``probability`` and ``prediction`` for the games in its test block."""
    model_rows = [
        (outcome.name, outcome.block, *outcome.model.weights(split.features))
        for outcome in outcomes
        if outcome.model is not None
    ]
    schema = "trial string, block int, intercept double, weights array<double>"
    # Small enough to broadcast: one row per trial.
    models_df = F.broadcast(
        create_local_df(split.rows.sparkSession, model_rows, schema)
    )
    test_blocks = [outcome.block for outcome in outcomes] or [0]
    games = split.blocks(min(test_blocks), max(test_blocks)).join(models_df, "block")
    return score_with_weights(games, len(split.features))


def evaluate_trials(split: Split, outcomes: Sequence[Outcome]) -> DataFrame:
    """Return train and test sizes, metrics and baseline accuracy per ``trial`` and ``block``.

    The baseline always predicts the training majority class. Metrics are null without a model.
    """
    sizes = split.block_sizes
    trial_metadata = create_local_df(
        split.rows.sparkSession,
        [
            (
                o.name,
                o.block,
                split.games_before(o.block),
                sizes[o.block],
                o.majority_class,
            )
            for o in outcomes
        ],
        "trial string, block int, n_train bigint, n_test bigint, majority_class int",
    )
    max_test_size = max((sizes[outcome.block] for outcome in outcomes), default=0)
    metrics = evaluate(
        predict_test_blocks(split, outcomes), ["trial", "block"], max_test_size
    )
    baseline = "if(majority_class = 1, positives, graded - positives) / graded"
    return trial_metadata.join(metrics, ["trial", "block"], "left").selectExpr(
        "*", f"{baseline} AS baseline_accuracy"
    )
