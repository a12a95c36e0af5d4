"""Binary classification metrics. Every function evaluates all ``group_by`` groups in one pass.

Predictions have a 0/1 ``home_team_win`` label and the ``probability`` of the positive class.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.functions.compose import alias_columns, explode_records, over
from matchform.functions.values import predicted_class
from matchform.operators.matchups import LABEL
from matchform.operators.rows import summarize
from matchform.operators.skew import lookup_small
from matchform.operators.timeline import RunningSum, Timeline
from matchform.session import get_slice_rows
from matchform.sources.scratch import materialize

# Column name for each confusion matrix cell, keyed by (actual, predicted) class.
CONFUSION_CELLS = {
    (0, 0): "true_negatives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (1, 1): "true_positives",
}
_PREDICTED_CLASS = predicted_class("probability")
_CLASS_COUNTS = {"wins": f"count_if({LABEL} = 1)", "losses": f"count_if({LABEL} = 0)"}
_WIN_LOSS_PAIR_COUNT = "(double(sum(wins)) * sum(losses))"
# The fraction of (win, loss) pairs in which the win has the higher score. Ties count as half.
_ROC_AUC = (
    f"try_divide(sum(wins * (losses_so_far - losses / 2)), {_WIN_LOSS_PAIR_COUNT})"
)


def _counts_by_score(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return summarize(predictions, [*group_by, "probability"], **_CLASS_COUNTS)


def evaluate(
    predictions: DataFrame,
    group_by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute counts, accuracy, exact ROC AUC, mean log loss and the confusion matrix per group.

    Tied scores are aggregated before ranking, and large groups are ranked in slices.
    ROC AUC is null if a group has only one class. ``max_group_rows`` is an optional upper bound on
    the rows per group; a small bound skips the check for large groups.
    """
    counts = _counts_by_score(predictions, group_by)
    if max_group_rows is None or max_group_rows > get_slice_rows(counts.sparkSession):
        counts = materialize(counts)
    timeline = Timeline(counts, group_by, ["probability"], longest=max_group_rows)

    def log_loss_expr(probability: str) -> str:
        return f"-ln(greatest({probability}, {sys.float_info.epsilon}))"

    loss = f"wins * {log_loss_expr('probability')} + losses * {log_loss_expr('1 - probability')}"
    return summarize(
        timeline.with_columns(losses_so_far=RunningSum("losses")),
        group_by,
        graded="sum(wins + losses)",
        positives="sum(wins)",
        accuracy=f"sum(if({_PREDICTED_CLASS} = 1, wins, losses)) / sum(wins + losses)",
        roc_auc=_ROC_AUC,
        log_loss=f"sum({loss}) / sum(wins + losses)",
        **{
            cell: f"sum(if({_PREDICTED_CLASS} = {predicted}, {'wins' if actual else 'losses'}, 0))"
            for (actual, predicted), cell in CONFUSION_CELLS.items()
        },
    )


def compare_model_pair(
    games: DataFrame, first: str, second: str, num_games: int | None = None
) -> DataFrame:
    """Evaluate two probability columns on the same ``num_games`` games, one row per ``model_name``.

    Adds the agreement rate between the models, and the number of games only this model got right.
    """
    model_records = (
        {
            "model_name": f"'{model}'",
            "probability": model,
            "rival": predicted_class(other_model),
        }
        for model, other_model in ((first, second), (second, first))
    )
    stacked = games.selectExpr(LABEL, explode_records(model_records))
    comparison = summarize(
        stacked,
        ["model_name"],
        agreement=f"avg(int({_PREDICTED_CLASS} = rival))",
        only_right=f"count_if({_PREDICTED_CLASS} = {LABEL} AND rival != {LABEL})",
    )
    return evaluate(stacked, ["model_name"], num_games).join(comparison, "model_name")


def estimate_roc_auc(
    predictions: DataFrame,
    group_by: Sequence[str],
    tolerance: float = 0.005,
    bins: int = 4096,
) -> DataFrame:
    """Estimate ROC AUC per group, to within ``tolerance``, from a histogram of the probabilities.

    Only the histograms are shuffled. Pairs in the same bin count as ties, so each is off by at most
    0.5, which bounds a group's error. Groups whose scores are concentrated in too few bins to meet
    the tolerance fall back to the exact calculation.
    """
    histogram = summarize(
        predictions.selectExpr("*", f"floor(probability * {bins}) AS bin"),
        [*group_by, "bin"],
        **_CLASS_COUNTS,
        mixed="min(probability) < max(probability)",
    )
    estimates = materialize(
        summarize(
            histogram.selectExpr(
                "*", f"sum(losses) {over(group_by, ['bin'])} AS losses_so_far"
            ),
            group_by,
            graded="sum(wins + losses)",
            positives="sum(wins)",
            roc_auc=_ROC_AUC,
            too_coarse=f"sum(if(mixed, wins * (losses / 2), 0)) > {tolerance}D * {_WIN_LOSS_PAIR_COUNT}",
        )
    )
    within_tolerance = estimates.filter("NOT too_coarse").drop("too_coarse")
    fallback_groups = estimates.filter("too_coarse").selectExpr(*group_by)
    if fallback_groups.isEmpty():
        return within_tolerance
    exact = evaluate(
        lookup_small(predictions, fallback_groups, group_by, "left_semi"), group_by
    )
    return within_tolerance.unionByName(exact.selectExpr(*within_tolerance.columns))


def roc_curve(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts and rates at every distinct probability threshold."""
    counts = materialize(_counts_by_score(predictions, group_by))
    timeline = Timeline(
        counts.selectExpr("*", "-probability AS falling"), group_by, ["falling"]
    )
    points = timeline.with_columns(
        true_positives=RunningSum("wins"), false_positives=RunningSum("losses")
    )
    totals = summarize(counts, group_by, all_wins="sum(wins)", all_losses="sum(losses)")
    return lookup_small(points, totals, group_by).selectExpr(
        *group_by,
        "probability AS threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, all_wins) AS tpr",
        "try_divide(false_positives, all_losses) AS fpr",
    )


def count_confusion_cells(
    predictions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the four confusion matrix counts as columns, one row per group."""
    cells = {
        cell: f"count_if({LABEL} = {actual} AND {_PREDICTED_CLASS} = {predicted})"
        for (actual, predicted), cell in CONFUSION_CELLS.items()
    }
    return summarize(predictions, group_by, **cells)


def unpivot_confusion_cells(
    cells: DataFrame, group_by: Sequence[str] = (), count_col: str = "games"
) -> DataFrame:
    """Unpivot the confusion matrix into four rows per group, including zero counts."""
    rows = (
        {"actual": str(actual), "predicted": str(predicted), count_col: cell}
        for (actual, predicted), cell in CONFUSION_CELLS.items()
    )
    return cells.selectExpr(*group_by, explode_records(rows))


def class_report(cells: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    per_class = {}
    for label in (0, 1):
        correct = CONFUSION_CELLS[label, label]
        actual = f"({CONFUSION_CELLS[label, 0]} + {CONFUSION_CELLS[label, 1]})"
        predicted = f"({CONFUSION_CELLS[0, label]} + {CONFUSION_CELLS[1, label]})"
        per_class |= {
            f"precision_score{label}": safe_divide(correct, predicted),
            f"recall_score{label}": safe_divide(correct, actual),
            f"f1_score{label}": safe_divide(
                f"2 * {correct}", f"{actual} + {predicted}"
            ),
            f"support{label}": actual,
        }

    def build_row(
        name: str, template: str, support: str = "support0 + support1"
    ) -> dict[str, str]:
        scores = {
            s: template.format(s=s)
            for s in ("precision_score", "recall_score", "f1_score")
        }
        return {"report_row": f"'{name}'", **scores, "support": support}

    accuracy = safe_divide("true_negatives + true_positives", "support0 + support1")
    rows = [
        build_row("0", "{s}0", "support0"),
        build_row("1", "{s}1", "support1"),
        build_row("accuracy", "double(NULL)") | {"f1_score": accuracy},
        build_row("macro_avg", "({s}0 + {s}1) / 2"),
        build_row(
            "weighted_avg",
            safe_divide("{s}0 * support0 + {s}1 * support1", "support0 + support1"),
        ),
    ]
    return cells.selectExpr("*", *alias_columns(per_class)).selectExpr(
        *group_by, explode_records(rows)
    )


def compute_calibration(
    predictions: DataFrame, group_by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute mean probability, observed win rate and Brier score per equal-width probability bin."""
    bin_expr = f"int(least(floor({bins} * probability), {bins - 1})) AS band"
    return summarize(
        predictions.selectExpr("*", bin_expr),
        [*group_by, "band"],
        graded="count(*)",
        mean_prob="avg(probability)",
        home_win_share=f"avg({LABEL})",
        brier=f"avg(power(probability - {LABEL}, 2))",
    )


def summarize_folds(fold_scores: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and population stddev of ``roc_auc`` over folds; null if any fold's is null."""
    all_valid = "count(roc_auc) = count(*)"
    # Decimal addition is exact, so the mean is deterministic regardless of row order.
    mean = "double(avg(CAST(roc_auc AS decimal(20, 18))))"
    return summarize(
        fold_scores,
        group_by,
        folds="int(count(*))",
        valid_folds="int(count(roc_auc))",
        auc_mean=f"if({all_valid}, {mean}, NULL)",
        auc_std=f"if({all_valid}, stddev_pop(roc_auc), NULL)",
    )
