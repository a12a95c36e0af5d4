"""Jobs that build form and matchup features, for teams and for other entities."""

import logging

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.compose import alias_columns, array, explode_records
from matchform.functions.values import stddev_or_null, finite_or_null
from matchform.operators.form import (
    FORM_COLUMNS,
    FORM_IDENTITY,
    closing_form,
    from_full_table,
    mean_columns,
    with_rolling_means,
    recompute_form,
    compute_team_form,
    build_team_timeline,
    to_clean_table,
    to_full_table,
)
from matchform.operators.matchups import (
    MATCHUP_COLUMNS,
    build_matchups_by_position,
    build_matchups_by_schedule,
    build_matchups_with_form,
)
from matchform.operators.rows import summarize
from matchform.operators.schedule import get_decided_sides
from matchform.operators.skew import lookup, lookup_small
from matchform.operators.team_log import (
    apply_corrections,
    correctable_log,
    get_first_team_rows,
    get_latest_corrections,
)
from matchform.operators.timeline import (
    ROW_NUMBER,
    RollingAggregate,
    RunningSum,
    Timeline,
)
from matchform.plans.team_log import load_gamelog_records
from matchform.schemas import FORM_MEASURES, TEAM_GAME_KEY
from matchform.sources.plain_files import read_plain_table, cast_to_schema
from matchform.sources.scratch import materialize, materialize_table
from matchform.sources.store import Store
from matchform.sources.tables import read_table, create_local_df, table_path

__all__ = [
    "build_form",
    "form_export",
    "build_matchups",
    "matchups_from_form",
    "matchups_true_sides",
    "refresh_changed_form",
    "form_by_date",
    "current_form",
    "player_form",
    "head_to_head_form",
    "event_prior_means",
    "form_size_sweep",
    "approx_form_quantiles",
]

logger = logging.getLogger(__name__)

PLAYER_MEASURES = ("goals", "assists", "points", "shots", "hits")
SWEEP_SIZES = (3, 5, 10, 20)
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# Absolute tolerance within which a rolling mean is considered unchanged.
FORM_TOLERANCE = 1e-9


def publish_form(team_log: DataFrame, store: Store) -> DataFrame:
    """Write ``form_full`` and ``form_clean`` in one transaction and return ``form_full``."""
    with store.transaction():
        full_form = store.overwrite(
            "form_full", to_full_table(compute_team_form(team_log))
        )
        store.overwrite("form_clean", to_clean_table(from_full_table(full_form)))
    logger.info("Wrote the form of %d log rows", full_form.count())
    return full_form


def build_form(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the team's rolling means over its previous 5 and 10 games to each log row.

    Writes all log columns plus means to ``form_full``, and identifiers plus means to
    ``form_clean``.
    """
    return publish_form(read_table(spark, data_dir, "team_games"), Store(spark, output))


def form_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clean form table, which contains only values known before each game."""
    return to_clean_table(compute_team_form(read_table(spark, data_dir, "team_games")))


def build_matchups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    form: str | None = None,
) -> DataFrame:
    """Combine each game's first two log rows into one row of per-side form and form differences.

    If ``output`` is set, writes the result there as the ``matchups`` training table. Form is
    computed unless ``form`` points to a precomputed table (see ``matchups_from_form``).
    """
    if form is not None:
        return matchups_from_form(spark, data_dir, form, output).select(
            *MATCHUP_COLUMNS
        )
    matchups = build_matchups_by_position(read_table(spark, data_dir, "team_games"))
    return (
        matchups
        if output is None
        else Store(spark, output).overwrite("matchups", matchups)
    )


def matchups_from_form(
    spark: SparkSession,
    data_dir: str,
    form: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write ``matchups`` from the team log and the clean form table (CSV or Parquet) at ``form``.

    Rolling means are not recomputed. The result also flags whether each side matched a form row,
    which helps detect a stale form table. ``multiline`` allows line breaks in CSV fields.
    """
    team_log = read_table(spark, data_dir, "team_games")
    schema = dict(team_log.select(*FORM_IDENTITY).dtypes) | dict.fromkeys(
        FORM_COLUMNS, "double"
    )
    clean_form = cast_to_schema(read_plain_table(spark, form, multiline), schema)
    matchups = materialize_table(build_matchups_with_form(team_log, clean_form))
    written = Store(spark, output).overwrite(
        "matchups", matchups.select(*MATCHUP_COLUMNS)
    )
    logger.info(
        "Wrote %d matchups with %d columns", written.count(), len(written.columns)
    )
    return matchups


def matchups_true_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build matchups from the actual home and away teams' pre-game form, labelled by outcome.

    Sides come from the schedule, not from log order. Games with incomplete form are excluded.
    """
    form = compute_team_form(read_table(spark, data_dir, "team_games"))
    return build_matchups_by_schedule(
        form, read_table(spark, data_dir, "game_schedule")
    )


def refresh_changed_form(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update stored form from the correction files and return the changed rows.

    The first run writes the form of the uncorrected log to ``form``. Changes are always computed
    against that baseline, so reruns return the same rows. They are written to ``changed_form`` in
    the same transaction that updates ``form``. Only corrected teams are recomputed, and only the
    ten rows after a correction are compared.
    """
    team_log = read_table(spark, data_dir, "team_games")
    store = Store(spark, output)
    input_columns = (*TEAM_GAME_KEY, *FORM_MEASURES)
    rows = team_log.select("row_id", *input_columns)
    is_first_run = "form" not in store.tables
    if is_first_run:
        rows = materialize_table(correctable_log(rows))
        form = with_rolling_means(Timeline(rows, ["team_id"], ["game_id"]))
        store.overwrite(
            "form", form.select(*TEAM_GAME_KEY, *FORM_COLUMNS), keys=TEAM_GAME_KEY
        )

    with store.transaction():
        records = load_gamelog_records(spark, data_dir, store)
        corrections = materialize(
            get_latest_corrections(records).select(*input_columns)
        )
        affected_teams = corrections.select("team_id").distinct()
        affected_rows = lookup_small(rows, affected_teams, ["team_id"], "left_semi")
        original_rows = (
            affected_rows if is_first_run else correctable_log(affected_rows)
        )
        merged = materialize_table(apply_corrections(original_rows, corrections))
        recomputed = recompute_form(
            merged.filter("merge_action = 'unchanged'"),
            merged.filter("merge_action != 'unchanged'"),
            order_by=["game_id"],
        ).select(*TEAM_GAME_KEY, *FORM_COLUMNS)
        changes = _publish_changes(store, materialize_table(recomputed))
    return changes.selectExpr(*TEAM_GAME_KEY, "before IS NULL AS is_new", *FORM_COLUMNS)


def _publish_changes(store: Store, recomputed: DataFrame) -> DataFrame:
    """Upsert recomputed rows that differ from the uncorrected baseline and revert stale changes.

    The ``before`` column of ``changed_form`` holds each row's baseline means, or null for new rows.
    """
    keys = list(TEAM_GAME_KEY)
    means = array(FORM_COLUMNS)
    stored = store.matching("form", recomputed.select(keys)).selectExpr(
        *keys, f"{means} AS before"
    )
    prior_changes = (
        store.read("changed_form")
        if "changed_form" in store.tables
        else stored.limit(0)
    )
    prior_changes = prior_changes.select(stored.columns)
    baseline = prior_changes.unionByName(stored.join(prior_changes, keys, "left_anti"))

    value_changed = (
        f"coalesce(abs(old - new) > {FORM_TOLERANCE}, old IS DISTINCT FROM new)"
    )
    row_changed = f"array_contains(zip_with(before, {means}, (old, new) -> {value_changed}), true)"
    diff = recomputed.join(baseline, keys, "left").filter(
        f"before IS NULL OR {row_changed}"
    )
    changes = store.overwrite("changed_form", diff)

    revert_exprs = {name: f"before[{index}]" for index, name in enumerate(FORM_COLUMNS)}
    reverted = prior_changes.join(changes, keys, "left_anti").selectExpr(
        "*", *alias_columns(revert_exprs)
    )
    upserts = changes.unionByName(reverted.filter("before IS NOT NULL")).drop("before")
    store.replace_keys(
        "form", changes.select(keys).union(prior_changes.select(keys)), upserts
    )
    return changes


def form_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form ordered by game date and partitioned by team and season.

    A postponed game keeps its original id, so ordering by id can leak future results; ordering by
    date avoids this. Missing dates fall back to the schedule, and rows with neither are dropped.
    """
    team_log = read_table(spark, data_dir, "team_games")
    schedule = read_table(spark, data_dir, "game_schedule")
    scheduled_dates = schedule.selectExpr("game_id", "game_date AS scheduled_on")
    games = get_first_team_rows(team_log, "season", "game_date", *FORM_MEASURES)
    dated_games = (
        lookup(games, scheduled_dates, ["game_id"], "left", like=team_log)
        .selectExpr("*", "coalesce(game_date, scheduled_on) AS played_on")
        .filter("played_on IS NOT NULL")
    )
    timeline = Timeline(
        dated_games, ["team_id", "season"], ["played_on", "game_id"], like=team_log
    )
    form = with_rolling_means(
        timeline, game_no=ROW_NUMBER, last_played=RollingAggregate("max(played_on)", 1)
    )
    rest_days_expr = "datediff(played_on, last_played) AS rest_days"
    return form.selectExpr(
        *TEAM_GAME_KEY, "season", "played_on", "game_no", rest_days_expr, *FORM_COLUMNS
    )


def current_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form going into its next game."""
    return closing_form(read_table(spark, data_dir, "team_games"))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling means over their previous 5 and 10 games.

    Lines are deduplicated per player and game by taking the maximum of each measure.
    """
    lines = read_table(spark, data_dir, "player_lines").filter("player_id IS NOT NULL")
    max_exprs = {measure: f"max({measure})" for measure in PLAYER_MEASURES}
    appearances = summarize(lines, ["player_id", "game_id"], **max_exprs)
    timeline = Timeline(appearances, ["player_id"], ["game_id"], like=lines)
    form = with_rolling_means(timeline, PLAYER_MEASURES, appearance_no=ROW_NUMBER)
    return form.selectExpr(
        "player_id", "game_id", "appearance_no", *mean_columns(PLAYER_MEASURES)
    )


def head_to_head_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior head-to-head statistics for both sides of each game."""
    sides = get_decided_sides(read_table(spark, data_dir, "game_schedule"))
    timeline = Timeline(sides, ["team_id", "opponent_id"], ["game_id"])
    win_expr = "int(margin > 0)"
    form = with_rolling_means(
        timeline, ["margin"], [5], meetings=ROW_NUMBER, wins=RunningSum(win_expr)
    )
    return form.selectExpr(
        *TEAM_GAME_KEY,
        "opponent_id",
        "side",
        "meetings - 1 AS prior_meetings",
        f"wins - {win_expr} AS prior_wins",
        "margin_avg5",
    )


def event_prior_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means over each user's previous 5 and 10 event values."""
    events = spark.read.parquet(table_path(data_dir, "events"))
    # Add a unique id as a tiebreaker so that even large runs of duplicate events can be split
    # across slices. Materialise it because the id is non-deterministic.
    events_with_id = materialize(
        events.selectExpr(
            "event_id",
            "user_id",
            "ts",
            f"{finite_or_null('value')} AS value",
            "monotonically_increasing_id() AS copy_id",
        )
    )
    timeline = Timeline(
        events_with_id, ["user_id"], ["ts", "event_id", "value", "copy_id"]
    )
    form = with_rolling_means(timeline, ["value"])
    return form.selectExpr("event_id", "user_id", "value", *mean_columns(["value"]))


def form_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each measure's form over 3, 5, 10 and 20 games with the next goal margin."""
    team_log = read_table(spark, data_dir, "team_games").filter("team_id IS NOT NULL")
    mean_specs = mean_columns(sizes=SWEEP_SIZES)
    pairs = (
        with_rolling_means(build_team_timeline(team_log), sizes=SWEEP_SIZES)
        .selectExpr(
            "double(goals_for) - goals_against AS margin",
            f"posexplode({array(mean_specs)}) AS (mean_no, mean)",
        )
        .dropna()
    )
    stddev_product = f"{stddev_or_null('mean')} * {stddev_or_null('margin')}"
    correlations = summarize(
        pairs,
        ["mean_no"],
        pairs="count(*)",
        correlation=f"covar_pop(mean, margin) / ({stddev_product})",
    )
    grid = create_local_df(
        spark,
        [(index, *spec) for index, spec in enumerate(mean_specs.values())],
        "mean_no int, measure string, form_size int",
    )
    return grid.join(correlations, "mean_no", "left").selectExpr(
        "measure", "form_size", "coalesce(pairs, 0) AS pairs", "correlation"
    )


def approx_form_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ten-game form per season and measure, for benchmarking teams.

    Estimates come from a mergeable sketch with a relative rank error of at most 0.01%.
    """
    team_log = read_table(spark, data_dir, "team_games").filter("team_id IS NOT NULL")
    measure_records = (
        {"measure": f"'{name}'", "mean": f"{name}_avg10"} for name in FORM_MEASURES
    )
    form = with_rolling_means(build_team_timeline(team_log), sizes=[10])
    means = form.selectExpr("season", explode_records(measure_records))
    quantiles_expr = array(f"{percentile / 100}D" for percentile in PERCENTILES)
    estimates = summarize(
        means.filter("mean IS NOT NULL"),
        ["season", "measure"],
        size="count(*)",
        estimates=f"percentile_approx(mean, {quantiles_expr}, 10000)",
    )
    percentile_records = (
        {
            "percentile": str(percentile),
            "value_count": "size",
            "estimate": f"estimates[{index}]",
        }
        for index, percentile in enumerate(PERCENTILES)
    )
    return estimates.selectExpr(
        "season", "measure", explode_records(percentile_records)
    )
