"""Team ratings by ridge regression of goal margins on the two teams of each game.

The ratings solve a sparse linear system with one equation per team and season::

    (games + penalty) * rating - sum of the opponents' ratings = summed goal margin

It is solved by conjugate gradients over DataFrames. Teams mostly play within their league, so the
preconditioner solves size-limited blocks of whole leagues inside tasks. The outer iterations only
have to propagate ratings across blocks, and converge regardless of the schedule's structure.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from matchform.functions.compose import double
from matchform.operators.rows import summarize
from matchform.operators.schedule import get_decided_sides
from matchform.operators.skew import HotKeys, lookup
from matchform.session import get_task_rows
from matchform.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEAM_KEYS = ["season", "team_id"]
_LEAGUE_KEYS = ["season", "league_id"]
_BLOCK_KEYS = ["season", "block"]
_MAX_ITERATIONS = 1000


def rate_teams(
    schedule: DataFrame, penalty: float = 10.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return ``games`` and ``rating`` per team and season, within ``tolerance`` of the optimum."""
    pairings = materialize(
        summarize(
            get_decided_sides(schedule),
            [*_LEAGUE_KEYS, "team_id", "opponent_id"],
            games="count(*)",
            margin="sum(margin)",
        )
    )
    pairings = _with_blocks(pairings)
    teams = summarize(
        pairings,
        _TEAM_KEYS,
        block="min(block)",
        games="sum(games)",
        residual="sum(margin)",
    ).selectExpr(
        "*", f"games + {double(penalty)} AS diagonal", "0D AS rating", "0D AS direction"
    )
    hot_keys = HotKeys(pairings, ["season", "opponent_id"])
    links = hot_keys.scatter(pairings.selectExpr(*_TEAM_KEYS, "opponent_id", "games"))

    # In standard CG notation: rating is x, residual r, solution z, direction p and response A p.
    prev_r_dot_z = math.inf
    for _ in range(_MAX_ITERATIONS):
        teams = materialize(_with_block_solution(teams, pairings))
        r_dot_z = teams.selectExpr("sum(residual * solution)").first()[0]
        if not r_dot_z:
            break
        direction_expr = (
            f"solution + {double(r_dot_z / prev_r_dot_z)} * direction AS direction"
        )
        teams = teams.selectExpr("* EXCEPT (solution, direction)", direction_expr)
        teams = materialize(_with_matvec_product(teams, links, hot_keys))
        step = double(
            r_dot_z / teams.selectExpr("sum(direction * response)").first()[0]
        )
        teams = teams.selectExpr(
            "* EXCEPT (rating, residual, response)",
            f"rating + {step} * direction AS rating",
            f"residual - {step} * response AS residual",
        )
        # The matrix is diagonally dominant by a margin of the penalty, which bounds the error.
        if teams.selectExpr("max(abs(residual))").first()[0] <= tolerance * penalty:
            break
        prev_r_dot_z = r_dot_z
    else:
        raise ArithmeticError("The ratings did not converge")
    return teams.selectExpr(*_TEAM_KEYS, "games", "rating")


def _with_blocks(pairings: DataFrame) -> DataFrame:
    """Hash leagues into task-sized blocks, splitting oversized leagues by team pair."""
    max_rows = get_task_rows(pairings.sparkSession)
    leagues = summarize(pairings, _LEAGUE_KEYS, size="count(*)")
    seasons = summarize(leagues, ["season"], size="sum(size)", largest="max(size)")
    max_season_size, max_league_size = seasons.selectExpr(
        "max(size)", "max(largest)"
    ).first()
    n_blocks = math.ceil((max_season_size or 1) / max_rows)
    hash_expr = "xxhash64(league_id)"
    if (max_league_size or 0) > max_rows:
        pairings = materialize(lookup(pairings, leagues, _LEAGUE_KEYS))
        pair_key = "least(team_id, opponent_id), greatest(team_id, opponent_id)"
        hash_expr = f"if(size > {max_rows}, xxhash64({pair_key}), {hash_expr})"
    return pairings.selectExpr("*", f"pmod({hash_expr}, {n_blocks}) AS block")


def _with_matvec_product(
    teams: DataFrame, links: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``response``, the product of the system matrix and the ``direction`` vector."""
    opponents = teams.selectExpr("season", "team_id AS opponent_id", "direction")
    joined = links.join(hot_keys.replicate(opponents), hot_keys.join_keys)
    opponent_sums = summarize(joined, _TEAM_KEYS, pull="sum(games * direction)")
    return teams.join(opponent_sums, _TEAM_KEYS).selectExpr(
        "* EXCEPT (pull)", "diagonal * direction - pull AS response"
    )


def _with_block_solution(teams: DataFrame, pairings: DataFrame) -> DataFrame:
    """Add ``solution``, the preconditioned residual, using only the pairings within each block."""
    links = pairings.selectExpr(*_BLOCK_KEYS, "team_id", "opponent_id", "games")
    return (
        teams.groupBy(*_BLOCK_KEYS)
        .cogroup(links.groupBy(*_BLOCK_KEYS))
        .applyInPandas(_solve_block, teams.selectExpr("*", "0D AS solution").schema)
    )


def _solve_block(teams: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Solve one block's equations to machine precision with in-memory conjugate gradients."""
    team_ids = pd.Index(teams["team_id"])
    team_idx, opp_idx = (
        team_ids.get_indexer(links[col]) for col in ("team_id", "opponent_id")
    )
    in_block = (team_idx >= 0) & (opp_idx >= 0)
    team_idx = team_idx[in_block]
    opp_idx = opp_idx[in_block]
    games = links["games"].to_numpy()[in_block]
    diagonal = teams["diagonal"].to_numpy()
    residual = teams["residual"].to_numpy()

    solution = np.zeros(len(teams))
    direction = residual / diagonal
    r_dot_z = residual @ direction
    threshold = r_dot_z * 1e-26
    for _ in range(_MAX_ITERATIONS):
        if r_dot_z <= threshold:
            break
        opponent_sums = np.bincount(team_idx, games * direction[opp_idx], len(teams))
        matvec = diagonal * direction - opponent_sums
        step = r_dot_z / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
        prev_r_dot_z = r_dot_z
        r_dot_z = residual @ (residual / diagonal)
        direction = residual / diagonal + r_dot_z / prev_r_dot_z * direction
    return teams.assign(solution=solution)
