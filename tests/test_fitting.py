"""Tests that the Newton solver converges on ill-conditioned data, regardless of partitioning."""

import numpy as np
import pandas as pd
import pytest

from matchform.learning.examples import build_ordered_split
from matchform.learning.fitting import FitRequest, fit_per_group, run_batched_fits
from matchform.learning.newton import Fit
from matchform.operators.matchups import LABEL
from matchform.sources.tables import create_local_df
from tests import brute_force


def random_games(n_games, signal=1.0):
    """Generate labels and mixed-scale features, including a constant and a collinear feature."""
    rng = np.random.default_rng(n_games)
    a, b = rng.normal(size=(2, n_games))
    heavy_tailed = rng.standard_cauchy(n_games)
    x = np.column_stack(
        [1000 + a, b / 1000, np.full(n_games, 0.1), a - b, heavy_tailed]
    )
    return x, (signal * a + rng.logistic(size=n_games) > 1).astype(int)


def run_solver(fit, x, y):
    while not fit.done:
        fit.advance(fit.measure(x[::2], y[::2]) + fit.measure(x[1::2], y[1::2]))
        fit = Fit.from_json(fit.to_json())
    return fit


def expected_optimum(x, y, **options):
    model = brute_force.fit(
        pd.DataFrame(x).assign(**{LABEL: y}), range(x.shape[1]), **options
    )
    return pytest.approx([*model.coefficients, model.intercept], abs=1e-6)


@pytest.mark.parametrize("signal", [0.0, 1.0, 1000.0])
@pytest.mark.parametrize(
    "options", [{}, {"balanced": False}, {"c": 0.001}, {"c": 50.0}]
)
def test_fit_converges_to_optimum(signal, options):
    x, y = random_games(200, signal)
    fit = run_solver(Fit(**options), x, y)
    assert fit.beta == expected_optimum(x, y, **options)
    assert fit.beta[2] == 0.0 and fit.spread[2] == 1.0 and fit.passes < 20


def test_overflow_marks_fit_failed_without_raising():
    x, y = random_games(50)
    with np.errstate(over="ignore", invalid="ignore"):
        assert run_solver(Fit(), x * 1e200, y).status == "failed"


def test_incremental_fit_approximates_full_fit():
    x, y = random_games(4000)
    x = x[:, :2]
    incremental = run_solver(
        run_solver(Fit(), x[:2000], y[:2000]).continued(), x[2000:], y[2000:]
    )
    full = run_solver(Fit(), x, y)
    assert incremental.class_counts.sum() == 4000
    assert incremental.beta[0] / incremental.spread[0] == pytest.approx(
        full.beta[0], abs=0.02
    )


def test_incremental_fit_learns_initially_constant_feature():
    x, y = random_games(4000)
    x = x[:, :2].copy()
    x[:40, 0] = 1000.0
    initial = run_solver(Fit(), x[:40], y[:40])
    incremental = run_solver(initial.continued(), x[40:], y[40:])
    full = run_solver(Fit(), x, y)
    assert initial.beta[0] == 0.0 and incremental.spread[0] == pytest.approx(
        full.spread[0]
    )
    assert incremental.beta[0] == pytest.approx(full.beta[0], abs=0.02)


def test_tree_aggregation_across_partitions_and_shards(strained):
    x, y = random_games(2500)
    df = create_local_df(
        strained,
        [(str(n), 1, 2500, 0, x[n], y[n]) for n in range(2500)],
        f"game_id string, league int, n int, block int, features array<double>, {LABEL} int",
    )
    fit = Fit()
    run_batched_fits(df.repartition(40, "game_id"), [FitRequest(fit, 1, range(5))])
    (sharded,) = fit_per_group(
        df, df.select("league", "n").distinct(), "league", "n"
    ).collect()
    assert fit.beta == expected_optimum(x, y) and sharded.beta == expected_optimum(x, y)


def test_all_fits_converge_when_requests_exceed_batch_size(spark):
    x, y = random_games(100)
    schema = f"block int, features array<double>, {LABEL} int"
    df = create_local_df(spark, [(0, *game) for game in zip(x, y)], schema)
    fits = [Fit(c=1 / n) for n in range(1, 41)]
    run_batched_fits(df, [FitRequest(fit, 1, range(5)) for fit in fits])
    assert all(fit.beta == expected_optimum(x, y, c=fit.c) for fit in fits)


@pytest.mark.parametrize(
    ("games", "blocks"), [(1, [3]), (3, [0, 0, 3]), (5, [0, 0, 1, 2, 3])]
)
def test_small_datasets_allow_empty_folds(spark, games, blocks):
    matchups_df = spark.range(games).selectExpr(
        "string(id) AS game_id", f"1 AS {LABEL}", "id AS x"
    )
    split = build_ordered_split(matchups_df, ["x"], allow_few=True)
    assert [row.block for row in split.rows.orderBy("game_id").collect()] == blocks
