"""Season reports on teams and players."""

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.values import clock_seconds, total
from matchform.learning.ratings import rate_teams
from matchform.operators.rows import first_rows, keep_first, sum_by, summarize
from matchform.operators.skew import lookup
from matchform.operators.team_log import get_first_team_rows, aggregate_player_lines
from matchform.operators.timeline import RunningSum, Timeline
from matchform.schemas import LINE_TOTALS
from matchform.session import get_shuffle_partitions
from matchform.sources.scratch import materialize
from matchform.sources.tables import read_table

__all__ = [
    "season_standings",
    "longest_win_streaks",
    "opponent_adjusted_ratings",
    "player_team_rollup",
    "player_season_totals",
    "scoring_leaders",
    "approx_distinct_players",
]

STANDINGS_MEASURES = ("wins", "losses", "points", "goals_for", "goals_against")
PLAYER_TOTALS = ("goals", "assists", "points", "shots", *LINE_TOTALS)
_LEAGUE_SEASON = ("league_id", "season")
# A sketch retains 2 ** 14 hashes: exact below that cardinality, and within about 1% above it.
_SKETCH_BITS = 14


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standings per league and season, ranked by points and then wins. Ties share a rank."""
    team_log = read_table(spark, data_dir, "team_games").filter("team_id != 0")
    games = get_first_team_rows(team_log, *_LEAGUE_SEASON, *STANDINGS_MEASURES)
    team_totals = materialize(
        sum_by(
            games, [*_LEAGUE_SEASON, "team_id"], STANDINGS_MEASURES, games="count(*)"
        )
    )
    # Rank distinct (points, wins) pairs rather than teams, so tied teams collapse to one row.
    rank_keys = [*_LEAGUE_SEASON, "points", "wins"]
    tie_counts = summarize(team_totals, rank_keys, tied="count(*)")
    ranked = Timeline(tie_counts, _LEAGUE_SEASON, ["-points", "-wins"]).with_columns(
        at_least_as_good=RunningSum("tied")
    )
    standing_expr = "int(at_least_as_good - tied + 1) AS standing"
    return lookup(team_totals, ranked, rank_keys).selectExpr(
        *team_totals.columns, standing_expr
    )


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest win streak per season, keeping the earliest on ties."""
    team_log = read_table(spark, data_dir, "team_games")
    group_keys = ["team_id", "season"]
    games = get_first_team_rows(team_log, "season", "wins").selectExpr(
        "*", "wins <=> 1 AS won"
    )
    # Gaps and islands: wins in the same streak share the same running count of non-wins.
    games_with_streak_id = Timeline(
        games, group_keys, ["game_id"], like=team_log
    ).with_columns(run=RunningSum("int(NOT won)"))
    streaks = summarize(
        games_with_streak_id,
        [*group_keys, "run"],
        games="count(*)",
        streak_length="count_if(won)",
        first_game_id="min(if(won, game_id, NULL))",
        last_game_id="max(if(won, game_id, NULL))",
    )
    longest_streaks = keep_first(
        streaks, group_keys, ["-streak_length", "run"], games="sum(games)"
    )
    return longest_streaks.selectExpr(*streaks.drop("run").columns)


def opponent_adjusted_ratings(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Rate each team per season by goal margin, adjusted for opponent strength.

    The difference between two ratings is the expected margin between those teams. ``penalty`` is
    the regularisation strength, which shrinks the ratings of teams with few games towards 0.
    """
    return rate_teams(read_table(spark, data_dir, "game_schedule"), penalty)


def player_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum five measures from flat player lines per game and team, without deduplicating."""
    return aggregate_player_lines(read_table(spark, data_dir, "player_lines"))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each player's measures and time on ice per season, after dropping exact duplicates."""
    lines = (
        read_table(spark, data_dir, "player_lines")
        .filter("player_id IS NOT NULL")
        .distinct()
    )
    return summarize(
        lines,
        ["season", "player_id"],
        games="count(DISTINCT game_id)",
        teams="count(DISTINCT nullif(team_id, 0))",
        **{measure: total(measure) for measure in PLAYER_TOTALS},
        seconds_on_ice=total(clock_seconds("time_on_ice")),
    )


def scoring_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the top scorers per league and season, using each player's most frequent name."""
    lines = read_table(spark, data_dir, "player_lines").filter("player_id IS NOT NULL")
    schedule = read_table(spark, data_dir, "game_schedule").selectExpr(
        "game_id", *_LEAGUE_SEASON
    )
    deduped_lines = lines.distinct().selectExpr(
        "game_id", "player_id", "player_name", "points", "goals"
    )
    player_keys = [*_LEAGUE_SEASON, "player_id"]
    season_lines = materialize(lookup(deduped_lines, schedule, ["game_id"], like=lines))

    totals = sum_by(
        season_lines, player_keys, ["points", "goals"], games="count(DISTINCT game_id)"
    )
    leaders = first_rows(
        totals, _LEAGUE_SEASON, ["-points", "-goals", "player_id"], top
    )
    named_lines = season_lines.filter("player_name IS NOT NULL")
    name_counts = summarize(named_lines, [*player_keys, "player_name"], uses="count(*)")
    most_frequent_names = keep_first(name_counts, player_keys, ["-uses", "player_name"])
    rank_expr = "position + 1 AS rank_no"
    return leaders.join(most_frequent_names, player_keys, "left").selectExpr(
        *_LEAGUE_SEASON,
        rank_expr,
        "player_id",
        "player_name",
        "games",
        "points",
        "goals",
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players, teams and games in the player lines, per season and for ``ALL``.

    Sketches are built in one pass and merged into both the per-season and overall estimates.
    A theta sketch retains the smallest hashes, so duplicates and row order do not affect it.
    """
    id_columns = {"players": "player_id", "teams": "team_id", "games": "game_id"}
    sketch_exprs = {
        name: f"theta_sketch_agg(nvl2({key}, xxhash64({key}), NULL), {_SKETCH_BITS})"
        for name, key in id_columns.items()
    }
    lines = read_table(spark, data_dir, "player_lines")
    # Use two-stage aggregation so that no single task receives a sketch from every scan task.
    salt_expr = f"spark_partition_id() % {get_shuffle_partitions(spark)} AS merger"
    partial_sketches = summarize(
        lines.selectExpr("*", salt_expr),
        ["season", "merger"],
        line_count="count(*)",
        **sketch_exprs,
    )
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
        for name in id_columns
    }
    rollup_sketches = partial_sketches.selectExpr(
        "* EXCEPT (season)", "explode(array(season, 'ALL')) AS season"
    )
    return summarize(
        rollup_sketches, ["season"], line_count="sum(line_count)", **estimate_exprs
    )
