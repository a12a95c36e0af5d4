"""Model promotion: decide whether a retrained candidate replaces the incumbent model."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched, count

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.compose import alias_columns, explode_records
from matchform.functions.values import logistic
from matchform.learning.examples import Split
from matchform.learning.model import (
    OutcomeModel,
    load_models,
    build_models_table,
    load_latest_model,
)
from matchform.operators.matchups import LABEL
from matchform.operators.metrics import evaluate
from matchform.operators.rows import summarize
from matchform.plans.scoring import MODELS_PER_PASS, read_saved_models
from matchform.plans.training import load_archive_split, fit_balanced
from matchform.sources.scratch import materialize
from matchform.sources.store import Store
from matchform.sources.tables import create_local_df

__all__ = ["promote_model"]

CANDIDATE = "retrained"
_COMPARISON = """model_role string, model_name string, n_test bigint, roc_auc double,
    log_loss double, chosen boolean"""


def promote_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Train a candidate, evaluate it and all saved models on one holdout, and promote it if better.

    The latest saved model is the incumbent. The candidate is promoted only if its ROC AUC is
    higher, or the incumbent is missing or invalid. Writes ``comparison`` and ``saved_models`` in
    one transaction; the latter holds all saved models, plus the candidate as the latest if it was
    promoted. Pass ``output`` to a scoring job as its ``models`` argument.
    """
    saved_models = read_saved_models(spark, data_dir, models)
    split = load_archive_split(spark, data_dir)
    candidate = replace(fit_balanced(split).model, name=CANDIDATE)
    incumbent = load_latest_model(saved_models)
    model_metrics = {}
    for batch in batched(load_models(saved_models), MODELS_PER_PASS):
        model_metrics |= zip(
            (model.name for model in batch), _evaluate_models(split, batch), strict=True
        )
    (candidate_metrics,) = _evaluate_models(split, [candidate])

    promoted = incumbent is None or incumbent.fault() is not None
    if not promoted:
        incumbent_auc = model_metrics[incumbent.name][1]
        candidate_auc = candidate_metrics[1]
        promoted = (
            None not in (incumbent_auc, candidate_auc) and incumbent_auc < candidate_auc
        )
    rows = [("candidate", CANDIDATE, *candidate_metrics, promoted)]
    for name, metrics in model_metrics.items():
        is_incumbent = name == incumbent.name
        rows.append(
            (
                "incumbent" if is_incumbent else "older",
                name,
                *metrics,
                is_incumbent and not promoted,
            )
        )

    if promoted:
        name = next(
            name for n in count(1) if (name := f"{CANDIDATE}_{n}") not in model_metrics
        )
        latest_micros = saved_models.selectExpr(
            "coalesce(max(unix_micros(saved_at)), 0)"
        ).first()[0]
        saved_at_expr = (
            f"greatest(saved_at, timestamp_micros({latest_micros + 1})) AS saved_at"
        )
        promoted_df = build_models_table(spark, [replace(candidate, name=name)])
        saved_models = saved_models.unionByName(
            promoted_df.selectExpr("* EXCEPT (saved_at)", saved_at_expr)
        )
    store = Store(spark, output)
    with store.transaction():
        store.overwrite("saved_models", saved_models)
        return store.overwrite(
            "comparison", create_local_df(spark, rows, _COMPARISON).coalesce(1)
        )


def _evaluate_models(split: Split, models: Sequence[OutcomeModel]) -> list[tuple]:
    """Return ``(n_test, roc_auc, log_loss)`` per model, or ``(0, None, None)`` if it is invalid."""
    model_metrics = [(0, None, None)] * len(models)
    valid_model_records = [
        {"model_no": str(model_index), "log_odds": model.log_odds()}
        for model_index, model in enumerate(models)
        if model.fault() is None
    ]
    if not valid_model_records:
        return model_metrics
    feature_exprs = {
        name: f"features[{index}]" for index, name in enumerate(split.features)
    }
    test_games = split.test.selectExpr(LABEL, *alias_columns(feature_exprs))
    predictions = materialize(
        test_games.selectExpr(LABEL, explode_records(valid_model_records)).selectExpr(
            "*", f"{logistic('log_odds')} AS probability"
        )
    )
    # Compute log loss from the log odds so it stays finite for confidently wrong predictions.
    negative_margin = f"if({LABEL} = 1, -log_odds, log_odds)"
    log_loss_expr = f"avg(greatest({negative_margin}, 0) + log1p(exp(-abs(log_odds))))"
    auc_scores = evaluate(predictions, ["model_no"], split.n_test).select(
        "model_no", "graded", "roc_auc"
    )
    losses = summarize(predictions, ["model_no"], log_loss=log_loss_expr)
    for model_index, *metrics in auc_scores.join(losses, "model_no").collect():
        model_metrics[model_index] = tuple(metrics)
    return model_metrics
