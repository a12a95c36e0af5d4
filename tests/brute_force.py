"""Naive single-node reference implementations of the models and metrics."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from matchform.operators.matchups import FEATURES, LABEL
from matchform.plans.shared_sql import GAMES_CTE
from tests.comparison import run_sql


def complete_games(data_dir: str) -> pd.DataFrame:
    """Load complete games ordered by ID, with the season and league of their first log row."""
    query = f"""
        WITH {GAMES_CTE} SELECT * FROM games
        JOIN (SELECT game_id, season, league_id FROM placed WHERE place = 1) USING (game_id)
        ORDER BY game_id"""
    return run_sql(query, data_dir).to_pandas()


def holdout(games: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split games into a training set (first 80%) and a holdout set (last 20%)."""
    split_index = int(np.floor(0.8 * len(games)))
    return games[:split_index], games[split_index:]


def folds(train: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the (train, test) splits for expanding-window cross-validation."""
    num_folds = int(np.clip(len(train) // 30, 2, 5))
    test_size = len(train) // (num_folds + 1)
    starts = range(len(train) - num_folds * test_size, len(train), test_size)
    return [(train[:start], train[start : start + test_size]) for start in starts]


@dataclass
class Model:
    """A logistic regression model on standardised features."""

    center: pd.Series
    spread: pd.Series
    coefficients: pd.Series
    intercept: float

    def probability(self, games: pd.DataFrame) -> np.ndarray:
        """Predict the home win probability for each game."""
        standardised = (games[self.center.index] - self.center) / self.spread
        return 1 / (
            1 + np.exp(-self.intercept - (standardised @ self.coefficients).to_numpy())
        )

    def scores(self, games: pd.DataFrame) -> dict:
        """Compute accuracy, ROC AUC and log loss."""
        y_prob = self.probability(games)
        y_true = games[LABEL].to_numpy() == 1
        return {
            "accuracy": np.mean((y_prob > 0.5) == y_true),
            "roc_auc": roc_auc(y_true, y_prob),
            "log_loss": -np.mean(np.log(np.where(y_true, y_prob, 1 - y_prob))),
        }


def fit(
    train: pd.DataFrame, features=FEATURES, c: float = 1.0, balanced: bool = True
) -> Model:
    """Fit L2-regularised logistic regression by accelerated gradient descent until convergence."""
    x = train[list(features)].astype(float)
    y = train[LABEL].to_numpy()
    mean = x.mean()
    std = x.std(ddof=0).where(x.nunique() > 1, 1.0)
    design = np.column_stack([(x - mean) / std, np.ones(len(x))])
    sample_weight = c * (
        len(y) / (2 * np.bincount(y)[y]) if balanced else np.ones(len(y))
    )
    penalty_mask = np.append(np.ones(len(features)), 0.0)
    step_size = 1 / (1 + sample_weight.max() * np.linalg.norm(design, 2) ** 2 / 4)
    beta = lookahead = np.zeros(design.shape[1])
    for _ in range(200_000):
        gradient = (
            design.T @ (sample_weight * (1 / (1 + np.exp(-design @ lookahead)) - y))
            + penalty_mask * lookahead
        )
        if np.abs(gradient).max() < 1e-10:
            return Model(
                mean, std, pd.Series(lookahead[:-1], mean.index), lookahead[-1]
            )
        beta, prev_beta = lookahead - step_size * gradient, beta
        lookahead = beta + 0.95 * (beta - prev_beta)
    raise AssertionError("gradient descent did not converge")


def roc_auc(y_true: np.ndarray, y_prob: np.ndarray) -> float | None:
    """Compute ROC AUC as the fraction of correctly ranked win/loss pairs; ties count as half."""
    if y_true.all() or not y_true.any():
        return None
    return float(np.mean((np.sign(y_prob[y_true][:, None] - y_prob[~y_true]) + 1) / 2))


def compute_ratings(
    schedule: list[dict], penalty: float = 10.0
) -> dict[tuple, tuple[int, float]]:
    """Return (game count, rating) per season and team by solving the dense normal equations."""
    required_columns = ("home_team_id", "away_team_id", "home_score", "away_score")
    complete_rows = [
        game
        for game in schedule
        if None not in [game[name] for name in required_columns]
    ]
    games = pd.DataFrame(complete_rows).query("home_team_id != away_team_id")
    result = {}
    for season, season_games in games.groupby("season"):
        teams = np.unique(season_games[["home_team_id", "away_team_id"]])
        is_home, is_away = (
            season_games[[name]].to_numpy() == teams for name in required_columns[:2]
        )
        design = is_home.astype(float) - is_away
        margin = (season_games.home_score - season_games.away_score).to_numpy()
        normal_matrix = design.T @ design + penalty * np.eye(len(teams))
        ratings = np.linalg.solve(normal_matrix, design.T @ margin)
        for team, count, rating in zip(teams, (is_home | is_away).sum(axis=0), ratings):
            result[season, team] = (count, rating)
    return result
