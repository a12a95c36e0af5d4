"""Monte Carlo simulation of each league's remaining games to estimate first-place probabilities."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from matchform.operators.rows import summarize
from matchform.operators.skew import lookup_small
from matchform.session import get_task_rows
from matchform.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAGUE_SEASON_KEY = ("league_id", "season")
_SHARD_KEY = (*LEAGUE_SEASON_KEY, "shard")
_LEADERS_SCHEMA = "league_id bigint, season string, shards int, best array<bigint>, tied array<bigint>"
_OUTLOOK_SCHEMA = """league_id bigint, season string, team_id bigint, wins_so_far bigint,
    games_left bigint, expected_wins double, first_chance double"""


def simulate_first_place_probabilities(
    sides: DataFrame, num_trials: int, seed: int
) -> DataFrame:
    """Return each team's current wins, expected wins and simulated first-place probability.

    ``sides`` must be cheap to re-read. It has one row per game and team, with ``is_home``, ``won``
    and, for unplayed games, ``home_chance``. Random draws are seeded by game id, so both sides of a
    game get the same outcome without being co-located. Large leagues are therefore sharded by team:
    one pass merges the shards' maximum win totals, and a second replays the same trials against
    them. Tied teams share first place equally.
    """
    shard_count_expr = f"int(ceil(count(*) / {get_task_rows(sides.sparkSession)}))"
    shard_counts = materialize(
        summarize(sides, LEAGUE_SEASON_KEY, shards=shard_count_expr)
    )
    sides = lookup_small(sides, shard_counts, LEAGUE_SEASON_KEY).selectExpr(
        "* EXCEPT (game_id)",
        "int(pmod(xxhash64(team_id), shards)) AS shard",
        f"shiftrightunsigned(xxhash64(game_id, {seed}), 1) AS game_seed",
    )

    def compute_shard_leaders(shard: pa.Table) -> pa.Table:
        return _serialize_leaders(
            shard,
            *_merge_leaders(
                (wins, 1) for _, wins in _simulate_shard(shard, num_trials)
            ),
        )

    def merge_shard_leaders(shard_leaders: pa.Table) -> pa.Table:
        return _serialize_leaders(
            shard_leaders, *_merge_leaders(_deserialize_leaders(shard_leaders))
        )

    def compute_outlook(shard: pa.Table, leaders: pa.Table) -> pa.Table:
        if not len(shard):
            return pa.table({})
        local_results = ((wins, 1) for _, wins in _simulate_shard(shard, num_trials))
        max_wins, tie_counts = _merge_leaders(
            _deserialize_leaders(leaders) if len(leaders) else local_results
        )
        rows = [
            team_stats | {"first_chance": ((wins == max_wins) / tie_counts).mean()}
            for team_stats, wins in _simulate_shard(shard, num_trials)
        ]
        return pa.Table.from_pylist(rows)

    leaders = (
        sides.filter("shards > 1")
        .groupBy(*_SHARD_KEY)
        .applyInArrow(compute_shard_leaders, _LEADERS_SCHEMA)
        .groupBy(*LEAGUE_SEASON_KEY)
        .applyInArrow(merge_shard_leaders, _LEADERS_SCHEMA)
        .selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    )
    return (
        sides.groupBy(*_SHARD_KEY)
        .cogroup(leaders.groupBy(*_SHARD_KEY))
        .applyInArrow(compute_outlook, _OUTLOOK_SCHEMA)
    )


def _simulate_shard(
    shard: pa.Table, num_trials: int
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each team's summary statistics and its final win total in every trial."""
    games = shard.sort_by(
        [("team_id", "ascending"), ("game_seed", "ascending")]
    ).to_pandas()
    for key, team_games in games.groupby([*LEAGUE_SEASON_KEY, "team_id"]):
        current_wins = int(team_games.won.sum())
        remaining = team_games[team_games.home_chance.notna()]
        wins = np.full(num_trials, current_wins)
        for game_seed, home_win_prob, is_home in zip(
            remaining.game_seed, remaining.home_chance, remaining.is_home
        ):
            wins += (
                np.random.default_rng(game_seed).random(num_trials) < home_win_prob
            ) == is_home
        expected_wins = (
            current_wins
            + np.where(
                remaining.is_home, remaining.home_chance, 1 - remaining.home_chance
            ).sum()
        )
        stats = {
            "wins_so_far": current_wins,
            "games_left": len(remaining),
            "expected_wins": float(expected_wins),
        }
        yield dict(zip([*LEAGUE_SEASON_KEY, "team_id"], key, strict=True)) | stats, wins


def _merge_leaders(partial_results: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Reduce ``(wins, team_counts)`` pairs to each trial's maximum wins and teams tied at it."""
    max_wins, tie_counts = -1, 0
    for wins, team_counts in partial_results:
        max_wins, tie_counts = np.maximum(max_wins, wins), tie_counts * (
            max_wins >= wins
        ) + team_counts * (wins >= max_wins)
    return max_wins, tie_counts


def _deserialize_leaders(leaders: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for max_wins, tie_counts in zip(leaders["best"], leaders["tied"], strict=True):
        yield max_wins.values.to_numpy(), tie_counts.values.to_numpy()


def _serialize_leaders(
    group: pa.Table, max_wins: np.ndarray, tie_counts: np.ndarray
) -> pa.Table:
    key = group[:1].select([*LEAGUE_SEASON_KEY, "shards"])
    return key.append_column("best", [[max_wins]]).append_column("tied", [[tie_counts]])
