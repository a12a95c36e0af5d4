"""Form: the rolling mean of a measure over an entity's previous rows, excluding the current row.

A mean over ``n`` rows is null unless the window has ``n`` rows and every value is finite. Missing
values are not skipped, so one missing value makes that measure's mean null for the next ``n`` rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.functions.compose import alias_columns, struct
from matchform.functions.values import finite_or_null
from matchform.operators.rows import first_rows, summarize, union_batches, nan_to_null
from matchform.operators.skew import lookup, lookup_small
from matchform.operators.timeline import (
    Gather,
    RollingAggregate,
    RunningSum,
    Timeline,
    by_shuffle,
)
from matchform.schemas import FORM_MEASURES, FORM_SIZES
from matchform.sources.scratch import materialize, materialize_table

# Sort order of a team's history. Game ids sort as strings, which matches scheduled date order.
HISTORY_ORDER = ("game_id", "row_id")
LOOKBACK = max(FORM_SIZES)
FORM_IDENTITY = ("game_id", "game_date", "team_id", "team_name")


def mean_columns(
    measures: Sequence[str] = FORM_MEASURES, sizes: Sequence[int] = FORM_SIZES
) -> dict[str, tuple[str, int]]:
    """Map each rolling mean column to its measure and window size, in table order."""
    return {
        f"{measure}_avg{size}": (measure, size)
        for size in sizes
        for measure in measures
    }


FORM_COLUMNS = tuple(mean_columns())
_FULL_TABLE_NAMES = {
    name: "{}_rolling_{}".format(*spec) for name, spec in mean_columns().items()
}


def _sum_or_nan(measure: str, condition: str = "true") -> str:
    # Missing values become NaN and propagate through the sum, which avoids a count per measure.
    return (
        f"sum(if({condition}, coalesce({finite_or_null(measure)}, double('nan')), 0D))"
    )


def _mean(total: str, size: int, is_full: str) -> str:
    return f"if({is_full}, nanvl({total} / {size}D, NULL), NULL)"


def with_rolling_means(
    timeline: Timeline,
    measures: Sequence[str] = FORM_MEASURES,
    sizes: Sequence[int] = FORM_SIZES,
    **extra_columns: RollingAggregate | RunningSum,
) -> DataFrame:
    """Add ``{measure}_avg{size}`` columns, and any extra window columns, in one shuffle and sort.

    Rows with a null entity key get null means.
    """
    columns = mean_columns(measures, sizes)
    sums = {
        f"_{name}": RollingAggregate(_sum_or_nan(measure), size)
        for name, (measure, size) in columns.items()
    }
    df = timeline.with_columns(
        **extra_columns, **sums, _earlier=RollingAggregate("count(*)", max(sizes))
    )
    keys_not_null = "".join(f" AND {key} IS NOT NULL" for key in timeline.entity)
    means = {
        name: _mean(f"_{name}", size, f"_earlier >= {size}{keys_not_null}")
        for name, (_, size) in columns.items()
    }
    return df.selectExpr(
        f"* EXCEPT (_earlier, {', '.join(sums)})", *alias_columns(means)
    )


def build_team_timeline(log: DataFrame, gather: Gather = by_shuffle) -> Timeline:
    """Order each team's log rows by game, across seasons and leagues. Duplicates count as games."""
    return Timeline(log, ["team_id"], HISTORY_ORDER, gather=gather)


def compute_team_form(log: DataFrame, gather: Gather = by_shuffle) -> DataFrame:
    """Replace NaN with null and add the team's pre-game form to every log row."""
    return with_rolling_means(build_team_timeline(nan_to_null(log), gather))


def to_full_table(form: DataFrame) -> DataFrame:
    """Rename the means to ``{measure}_rolling_{size}`` to match the published full form table."""
    return form.withColumnsRenamed(_FULL_TABLE_NAMES)


def from_full_table(full_form: DataFrame) -> DataFrame:
    """Reverse the column renames of ``to_full_table``."""
    return full_form.withColumnsRenamed(
        {long: short for short, long in _FULL_TABLE_NAMES.items()}
    )


def to_clean_table(form: DataFrame) -> DataFrame:
    """Select only the key columns and rolling means, excluding stats from the game itself."""
    return form.selectExpr(*FORM_IDENTITY, *FORM_COLUMNS)


def _aggregate_recent_games(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute form per key from its latest rows, where ``games_ago`` is 0 for the most recent."""
    means = {
        name: _mean(
            _sum_or_nan(measure, f"games_ago < {size}"), size, f"count(*) >= {size}"
        )
        for name, (measure, size) in mean_columns().items()
    }
    return summarize(df, keys, **means)


def compute_latest_form(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's form after its last row. Only the most recent rows are shuffled."""
    return _aggregate_recent_games(
        first_rows(log, keys, HISTORY_ORDER, LOOKBACK, True, "games_ago"), keys
    )


def closing_form(log: DataFrame) -> DataFrame:
    """Return each team's row count, last game id, and form after that game."""
    teams = log.filter("team_id IS NOT NULL")
    log_stats = summarize(
        teams, ["team_id"], log_rows="count(*)", last_game_id="max(game_id)"
    )
    return log_stats.join(compute_latest_form(teams, ["team_id"]), "team_id")


def _get_surrounding_history(
    log: DataFrame, games: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each given team's log rows from its earliest given game onward, plus the lookback."""
    first_games = summarize(games, ["team_id"], _since="min(game_id)")
    team_rows = lookup_small(log, first_games, ["team_id"])
    # Earlier rows form one group per team, limited to the lookback. Each later row is its own group.
    group_keys = ["team_id", f"if(game_id >= _since, {struct(order_by)}, NULL)"]
    return first_rows(team_rows, group_keys, order_by, LOOKBACK, reverse=True).drop(
        "_since", "position"
    )


def find_earliest_required_game(log: DataFrame, changed: DataFrame) -> str | None:
    """Return the earliest game in the log that ``recompute_form`` needs, reading only key columns."""
    history = _get_surrounding_history(
        log.select("team_id", *HISTORY_ORDER), changed, HISTORY_ORDER
    )
    return history.selectExpr("min(game_id)").first()[0]


def recompute_form(
    unchanged: DataFrame, changed: DataFrame, order_by: Sequence[str] = HISTORY_ORDER
) -> DataFrame:
    """Recompute form for new or corrected log rows, and for rows whose lookback includes them.

    Only affected teams are recomputed, starting ``LOOKBACK`` rows before their earliest change.
    """
    history = _get_surrounding_history(unchanged, changed, order_by).selectExpr(
        "*", "false AS _changed"
    )
    df = materialize_table(
        changed.selectExpr("*", "true AS _changed").unionByName(history)
    )
    form = with_rolling_means(
        Timeline(df, ["team_id"], order_by),
        _follows=RollingAggregate("bool_or(_changed)", LOOKBACK),
    )
    return form.filter("_changed OR _follows").drop("_changed", "_follows")


def get_form_as_of(log: DataFrame, fixtures: DataFrame) -> DataFrame:
    """For each ``game_id, team_id`` of the fixtures, the form over log rows of earlier games.

    This as-of join counts the games a team has played before each fixture, then fetches its last
    rows by their number. Fixtures never count as games for each other.
    """
    fixtures = (
        fixtures.selectExpr("game_id", "team_id")
        .filter("team_id IS NOT NULL")
        .distinct()
    )
    history = log.selectExpr("team_id", *HISTORY_ORDER, *FORM_MEASURES)
    played = _get_surrounding_history(history, fixtures, HISTORY_ORDER).selectExpr(
        "*", "1 AS played"
    )
    combined = materialize(
        union_batches([played, fixtures.selectExpr("*", "0 AS played")])
    )
    timeline = Timeline(combined, ["team_id"], ["game_id", "played", "row_id"])
    numbered = materialize(timeline.with_columns(games=RunningSum("played")))

    join_keys = ["team_id", "games"]
    fixture_rows = numbered.filter("played = 0").selectExpr("game_id", *join_keys)
    recent_games = (
        fixture_rows.selectExpr(*join_keys)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {LOOKBACK - 1})) AS games_ago")
        .selectExpr("*", "games - games_ago AS game_no")
        .join(
            numbered.filter("played = 1").withColumnRenamed("games", "game_no"),
            ["team_id", "game_no"],
        )
    )
    form = lookup(
        fixture_rows,
        _aggregate_recent_games(recent_games, join_keys),
        join_keys,
        "left",
    )
    return form.selectExpr("game_id", "team_id", *FORM_COLUMNS)
