"""Matchups: one row per game with both teams' columns and their home-minus-away differences."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.compose import alias_columns, over, struct
from matchform.functions.values import home_win
from matchform.operators.form import FORM_COLUMNS, FORM_IDENTITY, compute_team_form
from matchform.operators.rows import (
    first_rows,
    summarize,
    union_batches,
    drop_null_rows,
    nan_to_null,
)
from matchform.operators.schedule import explode_schedule_sides
from matchform.operators.skew import HotKeys, lookup, composite_key_expr
from matchform.operators.team_log import get_first_team_rows
from matchform.schemas import (
    FORM_MEASURES,
    FORM_SIZES,
    SIDES,
    SUMMARY_COLUMNS,
    TEAM_GAME_KEY,
)

LABEL = "home_team_win"

_DIFFERENCE_EXPRS = {
    f"matchup_{mean}": f"home_rolling_{mean} - away_rolling_{mean}"
    for mean in (
        f"{measure}_avg{size}" for measure in FORM_MEASURES for size in FORM_SIZES
    )
}
# Within a game, a duplicate marker sorts just before the first occurrence of the duplicated row.
_SIDE_ORDER = ("row_id", "is_row")
_GAME_KEY = composite_key_expr(["game_id"])
_ROW_IN_GAME_KEY = composite_key_expr(
    [name for name in FORM_IDENTITY if name != "game_id"]
)
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _side_columns(side: str) -> dict[str, str]:
    return {
        **{f"{side}_{name}": data_type for name, data_type in SUMMARY_COLUMNS.items()},
        **{f"{side}_rolling_{name}": "double" for name in FORM_COLUMNS},
        f"{side}_rolling_team_row_number": "int",
    }


MATCHUP_COLUMNS = {
    "game_id": "string",
    **_side_columns("home"),
    **_side_columns("away"),
    **dict.fromkeys(_DIFFERENCE_EXPRS, "double"),
}


def select_features(
    columns: Iterable[str],
    prefixes: Sequence[str] = ("",),
    suffixes: Sequence[str] = ("",),
) -> tuple[str, ...]:
    """Return the columns that start with one of the prefixes and end with one of the suffixes."""
    starts, ends = tuple(prefixes), tuple(suffixes)
    return tuple(
        name for name in columns if name.startswith(starts) and name.endswith(ends)
    )


# Features are known before a game starts; all other matchup columns describe the game itself.
FEATURE_PREFIXES = ("home_rolling_", "away_rolling_", "matchup_")
FEATURES = select_features(MATCHUP_COLUMNS, FEATURE_PREFIXES)
MEAN_FEATURES = select_features(
    FEATURES, suffixes=[f"_avg{size}" for size in FORM_SIZES]
)
SIDE_FEATURES = select_features(MEAN_FEATURES, SIDES)


def to_side_features(form: DataFrame, side: str, *extra_columns: str) -> DataFrame:
    """Select a form table's team id and rolling means, prefixed for one side of a matchup."""
    means = {f"{side}_rolling_{name}": name for name in FORM_COLUMNS}
    return form.selectExpr(
        *extra_columns, f"team_id AS {side}_team_id", *alias_columns(means)
    )


def with_derived_features(matchups: DataFrame) -> DataFrame:
    """Add row number and difference features to rows that have both sides' rolling means."""
    positions = {
        f"{side}_rolling_team_row_number": str(index)
        for index, side in enumerate(SIDES)
    }
    return matchups.selectExpr("*", *alias_columns(positions | _DIFFERENCE_EXPRS))


def with_label(matchups: DataFrame) -> DataFrame:
    """Add the training label: whether the home team won."""
    return matchups.selectExpr(
        "*", f"{home_win('home_goals_for', 'away_goals_for')} AS {LABEL}"
    )


def complete_games(
    matchups: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the matchups with no null features."""
    return drop_null_rows(matchups, features)


def get_first_two_rows_per_game(df: DataFrame, log: DataFrame) -> DataFrame:
    """Return each game's first two rows of an enriched log, at ``position`` 0 (home) and 1 (away).

    Rows with the same game, date, team and name have ambiguous form, so they cannot be used as a
    side. Each set of duplicates gets one marker row, with ``is_row`` false, that sorts just before
    the first occurrence. A game therefore has two valid sides if and only if neither position
    holds a marker, which can be checked without a join.
    """
    return first_rows(_with_markers(df, log), ["game_id"], _SIDE_ORDER, 2)


def _with_markers(df: DataFrame, log: DataFrame) -> DataFrame:
    key_counts = summarize(log, FORM_IDENTITY, row_id="min(row_id)", copies="count(*)")
    markers = key_counts.filter("copies > 1").selectExpr(
        "game_id", "row_id", "false AS is_row"
    )
    return union_batches([df.selectExpr("*", "true AS is_row"), markers])


def _pair_sides(
    sides: DataFrame,
    order_by: Sequence[str],
    side_columns: Iterable[str],
    game_columns: Sequence[str],
    game_key: str = "game_id",
) -> DataFrame:
    """Pivot each game's ordered rows (at most two) into one row. Single-row games are dropped."""
    columns = {name: name for name in side_columns} | {
        f"rolling_{name}": name for name in FORM_COLUMNS
    }
    window = over([game_key], order_by)
    paired = sides.selectExpr(
        "game_id",
        *game_columns,
        *alias_columns({f"home_{name}": column for name, column in columns.items()}),
        *alias_columns(
            {
                f"away_{name}": f"lead({column}) {window}"
                for name, column in columns.items()
            }
        ),
        f"lead(position) {window} AS _partner",
    )
    return with_derived_features(paired.filter("_partner = 1").drop("_partner"))


def build_matchups_by_position(
    log: DataFrame, game_columns: Sequence[str] = (), hot_games: bool = True
) -> DataFrame:
    """Build the matchup table, treating a game's first log row as home and its second as away.

    Form is computed unless the log already has the form columns. ``game_columns`` lists extra
    columns, such as the season, to take from the home row.

    As in ``get_first_two_rows_per_game``, games are limited to two rows before the shuffle, which
    costs a sort and a second shuffle. If no game is skewed, pass ``hot_games=False`` to skip both:
    all of a game's rows then go to one task, which detects the duplicates. The result is the same.
    """
    form = log if set(FORM_COLUMNS) <= set(log.columns) else compute_team_form(log)
    # Pack the means into a struct so they are copied in a single step, not field by field.
    df = form.selectExpr("*", f"{struct(FORM_COLUMNS)} AS _means")
    if hot_games:
        df, window = _with_markers(df, log), over(
            ["game_id"], _SIDE_ORDER, _CUMULATIVE_FRAME
        )
        is_valid = f"is_row AND first(is_row) {window}"
    else:
        window = over(["game_id"], ["row_id"], _CUMULATIVE_FRAME)
        df = df.selectExpr("*", f"{_ROW_IN_GAME_KEY} AS _own").selectExpr(
            "*",
            f"first(_own) {window} AS _home",
            f"nth_value(_own, 2) {window} AS _away",
        )
        unbounded_window = over(["game_id"], ["row_id"], _UNBOUNDED_FRAME)
        is_valid = f"_home != _away AND count_if(_own = _home OR _own = _away) {unbounded_window} = 2"
    home_columns = dict.fromkeys(("_means", *SUMMARY_COLUMNS, *game_columns))
    second_rows = df.selectExpr(
        "*",
        f"row_number() {window} AS _number",
        f"{is_valid} AS _usable",
        *alias_columns(
            {f"_first_{name}": f"first({name}) {window}" for name in home_columns}
        ),
    ).filter("_number = 2 AND _usable")
    columns = {name: f"_first_{name}" for name in game_columns}
    for side, prefix in zip(SIDES, ("_first_", ""), strict=True):
        columns |= {f"{side}_{name}": f"{prefix}{name}" for name in SUMMARY_COLUMNS}
        columns |= {
            f"{side}_rolling_{name}": f"{prefix}_means.{name}" for name in FORM_COLUMNS
        }
    paired = with_derived_features(
        second_rows.selectExpr("game_id", *alias_columns(columns))
    )
    return paired.selectExpr(*MATCHUP_COLUMNS, *game_columns)


def has_skewed_games(log: DataFrame) -> bool:
    """Check whether any game has too many rows for one task. The log must be cheap to rescan."""
    return HotKeys(log, ["game_id"]).ways is not None


def build_matchups_by_schedule(form: DataFrame, schedule: DataFrame) -> DataFrame:
    """Build complete, labelled matchups using the schedule's home team, away team and date.

    Each side uses the first-seen log row for its game and team.
    """
    teams = drop_null_rows(
        get_first_team_rows(form, "goals_for", *FORM_COLUMNS), FORM_COLUMNS
    )
    sides = explode_schedule_sides(schedule.filter("home_team_id != away_team_id"))
    joined = sides.join(teams, list(TEAM_GAME_KEY))
    paired = _pair_sides(joined, ["position"], ["team_id", "goals_for"], ["game_date"])
    return with_label(paired).selectExpr(
        "game_id", "game_date", "home_team_id", "away_team_id", LABEL, *MEAN_FEATURES
    )


def join_form(
    log: DataFrame, clean_form: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Join rolling means from a separately stored clean form table onto log rows.

    The join is null-safe on game, date, team and name. A row that matches several form rows is
    ambiguous and gets null means; ``form_rows`` holds the match count.
    If given, ``key_source`` replaces the log as the source of keys that ``lookup`` checks for skew.
    """
    means = {name: f"if(count(*) = 1, max({name}), NULL)" for name in FORM_COLUMNS}
    join_key = f"{composite_key_expr(FORM_IDENTITY)} AS _identity"
    form = summarize(
        clean_form.selectExpr("*", join_key), ["_identity"], _n="count(*)", **means
    )
    keys = (log if key_source is None else key_source).selectExpr(join_key)
    joined = lookup(log.selectExpr("*", join_key), form, ["_identity"], "left", keys)
    return joined.selectExpr("* EXCEPT (_identity, _n)", "coalesce(_n, 0) AS form_rows")


def _join_form_by_game(sides: DataFrame, clean_form: DataFrame) -> DataFrame:
    """Like ``join_form``, but avoids reshuffling sides that are already partitioned by ``_game``.

    A side appears once per matching form row (counted in ``form_rows``), or once if unmatched.
    """
    key_columns = [name for name in FORM_IDENTITY if name != "game_id"]
    form_keys = {f"_form_{name}": name for name in key_columns}
    form = clean_form.selectExpr(
        f"{_GAME_KEY} AS _form_game", *alias_columns(form_keys), *FORM_COLUMNS
    )
    # Use BETWEEN: an equality would become part of the join key and shuffle both inputs by that key.
    side_key = composite_key_expr(key_columns)
    condition = f"_game = _form_game AND {composite_key_expr(list(form_keys))} BETWEEN {side_key} AND {side_key}"
    return sides.join(form, F.expr(condition), "left").selectExpr(
        "*", f"count(_form_game) {over(['_game', 'position'])} AS form_rows"
    )


def build_matchups_with_form(log: DataFrame, clean_form: DataFrame) -> DataFrame:
    """Like ``build_matchups_by_position``, with means from a separately stored clean form table.

    ``{side}_form_found`` indicates whether a side has a form row; if not, its means are null. A
    game is dropped if a side has several. Log and form are each shuffled once, by game, unless some
    game has too many form rows for one task.
    """
    games = nan_to_null(log).selectExpr("*", f"{_GAME_KEY} AS _game")
    sides = first_rows(games, ["_game"], ["row_id"], 2)
    if HotKeys(clean_form, ["game_id"]).ways is None:
        sides = _join_form_by_game(sides, clean_form)
    else:
        sides = join_form(sides, clean_form, log)
    sides = sides.filter("form_rows <= 1").selectExpr(
        "*", "form_rows = 1 AS form_found"
    )
    paired = _pair_sides(
        sides, ["position"], [*SUMMARY_COLUMNS, "form_found"], [], "_game"
    )
    return paired.selectExpr(
        *MATCHUP_COLUMNS, *(f"{side}_form_found" for side in SIDES)
    )
