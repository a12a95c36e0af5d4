"""Data quality audits of the raw team log against the assumptions of form, pairing and training."""

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.compose import alias_columns, array, explode_records
from matchform.functions.text import name_key
from matchform.functions.values import finite_or_null, is_finite
from matchform.operators.form import FORM_IDENTITY, LOOKBACK, build_team_timeline
from matchform.operators.matchups import get_first_two_rows_per_game
from matchform.operators.rows import first_rows, summarize
from matchform.operators.schedule import explode_schedule_sides
from matchform.operators.skew import lookup, composite_key_expr
from matchform.operators.team_log import get_first_team_rows
from matchform.operators.timeline import RollingAggregate
from matchform.schemas import FORM_MEASURES, TABLES, TEAM_GAME_COLUMNS, TEAM_GAME_KEY
from matchform.sources.store import Store
from matchform.sources.tables import validate_schema, read_table, table_path

__all__ = [
    "validate_team_games",
    "reconcile_log_with_schedule",
    "side_order_audit",
    "order_leakage_audit",
    "dropped_games",
    "log_column_profile",
    "team_name_variants",
]

_HAS_GAP = f"NOT ({' AND '.join(map(is_finite, FORM_MEASURES))})"
_SIDE_ORDERS = ("home_first", "swapped", "unpaired", "other")


def _out_of_range(column: str) -> str:
    value = finite_or_null(column)
    return f"{value} NOT BETWEEN 0 AND 1" if column.endswith("_pct") else f"{value} < 0"


def validate_team_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per log row and violated rule, and publish the result as ``breaches``.

    Raises ``SchemaMismatchError`` if the log's columns or types differ from the declared schema.
    """
    log = spark.read.parquet(table_path(data_dir, "team_games"))
    validate_schema(log, TABLES["team_games"])
    measures = [name for name in TEAM_GAME_COLUMNS if name not in FORM_IDENTITY]
    row_rules = {
        "no_team": "coalesce(team_id, 0) = 0",
        "no_date": "game_date IS NULL",
        "missing_measure": _HAS_GAP,
        "out_of_range": " OR ".join(map(_out_of_range, measures)),
    }
    key_expr = f"{composite_key_expr(TEAM_GAME_KEY)} AS key"
    flagged = log.selectExpr("row_id", "game_id", key_expr, *alias_columns(row_rules))

    # Join back only duplicate keys and unpaired games, which are rare in a clean log.
    key_counts = summarize(
        flagged, ["game_id", "key"], first_row="min(row_id)", copies="count(*)"
    )
    duplicate_keys = key_counts.filter("copies > 1").selectExpr("key", "first_row")
    unpaired = summarize(key_counts, ["game_id"], log_rows="sum(copies)").filter(
        "log_rows != 2"
    )
    joined = lookup(
        lookup(flagged, duplicate_keys, ["key"], "left"),
        unpaired,
        ["game_id"],
        "left",
        log,
    )

    rules = {name: name for name in row_rules}
    rules |= {
        "repeated_key": "row_id > first_row",
        "not_a_pair": "log_rows IS NOT NULL",
    }
    failed_rules = array(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    violations = joined.selectExpr(
        "row_id", "game_id", f"explode({failed_rules}) AS rule_name"
    )
    return Store(spark, output).overwrite(
        "breaches", violations.filter("rule_name IS NOT NULL")
    )


def reconcile_log_with_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams missing from the log or the schedule, and goals that differ from the score.

    The extra goal credited to a shootout winner is reported separately from real mismatches.
    """
    log = get_first_team_rows(
        read_table(spark, data_dir, "team_games"), "goals_for", "goals_against"
    )
    sides = explode_schedule_sides(read_table(spark, data_dir, "game_schedule"))
    finding_expr = """CASE
        WHEN row_id IS NULL THEN 'not_in_log'
        WHEN side IS NULL THEN 'not_in_schedule'
        WHEN score IS NULL OR goals_for IS NULL THEN 'unknown_goals'
        WHEN try_subtract(score, goals_for) = 1 AND goals_for = goals_against THEN 'shootout'
        WHEN score != goals_for THEN 'score_differs'
    END AS finding"""
    return (
        sides.filter("team_id IS NOT NULL")
        .join(log, list(TEAM_GAME_KEY), "full")
        .selectExpr(
            *TEAM_GAME_KEY,
            "coalesce(side, 'none') AS side",
            finding_expr,
            "score",
            "goals_for",
        )
        .filter("finding IS NOT NULL")
    )


def side_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per league and season, how often a game's first log row is the scheduled home team."""
    log = read_table(spark, data_dir, "team_games")
    logged_pairs = summarize(
        first_rows(log, ["game_id"], ["row_id"], 2),
        ["game_id"],
        paired="count(*) = 2",
        first_team="max(if(position = 0, team_id, NULL))",
        second_team="max(if(position = 1, team_id, NULL))",
    )
    side_order_expr = """CASE
        WHEN paired IS NOT TRUE THEN 'unpaired'
        WHEN first_team = home_team_id AND second_team = away_team_id THEN 'home_first'
        WHEN first_team = away_team_id AND second_team = home_team_id THEN 'swapped'
        ELSE 'other'
    END AS side_order"""
    games = read_table(spark, data_dir, "game_schedule").join(
        logged_pairs, "game_id", "left"
    )
    count_exprs = {name: f"count_if(side_order = '{name}')" for name in _SIDE_ORDERS}
    classified = games.selectExpr("league_id", "season", side_order_expr)
    return summarize(
        classified, ["league_id", "season"], games="count(*)", **count_exprs
    )


def order_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows whose form window, ordered by game id, leaks the same game or a later one."""
    log = read_table(spark, data_dir, "team_games").filter("team_id IS NOT NULL")
    histories = build_team_timeline(log).with_columns(
        dates=RollingAggregate("collect_list(game_date)", LOOKBACK),
        games=RollingAggregate("collect_list(game_id)", LOOKBACK),
    )
    return histories.filter(
        "array_max(dates) > game_date OR array_contains(games, game_id)"
    ).selectExpr(
        "row_id",
        *TEAM_GAME_KEY,
        "size(filter(dates, day -> day > game_date)) AS later_rows",
        "size(filter(games, game -> game = game_id)) AS same_game_rows",
        "if(array_max(dates) > game_date, datediff(array_max(dates), game_date), NULL)"
        " AS max_days_ahead",
    )


def dropped_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game excluded from the model input, with the reason.

    The first matching reason is reported: ``single_row``, ``ambiguous_form`` (a side's row is
    duplicated), ``no_team``, ``warm_up`` (fewer than ten prior games) or ``history_gap``.
    """
    log = read_table(spark, data_dir, "team_games")
    timeline = build_team_timeline(
        log.selectExpr("row_id", *FORM_IDENTITY, f"{_HAS_GAP} AS has_gap")
    )
    histories = timeline.with_columns(
        earlier=RollingAggregate("count(*)", LOOKBACK),
        after_gap=RollingAggregate("bool_or(has_gap)", LOOKBACK),
    )
    reasons = summarize(
        get_first_two_rows_per_game(histories, log),
        ["game_id"],
        reason=f"""CASE
            WHEN count(*) = 1 THEN 'single_row'
            WHEN NOT every(is_row) THEN 'ambiguous_form'
            WHEN count(team_id) < 2 THEN 'no_team'
            WHEN min(earlier) < {LOOKBACK} THEN 'warm_up'
            WHEN bool_or(after_gap) THEN 'history_gap'
        END""",
    )
    row_counts = summarize(log, ["game_id"], log_rows="count(*)")
    return reasons.filter("reason IS NOT NULL").join(row_counts, "game_id")


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile form measures by season to show missing values and drift before building features."""
    measure_records = (
        {"measure": f"'{name}'", "raw": f"double({name})"} for name in FORM_MEASURES
    )
    log = read_table(spark, data_dir, "team_games")
    unpivoted = log.selectExpr("season", explode_records(measure_records))
    return summarize(
        unpivoted.selectExpr("*", f"{finite_or_null('raw')} AS value"),
        ["season", "measure"],
        row_count="count(*)",
        null_count="count(*) - count(raw)",
        non_finite_count="count(raw) - count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        std_value="stddev_pop(value)",
    )


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each team's names by normalized key, merging spelling variants but not renames."""
    log = read_table(spark, data_dir, "team_games").dropna(
        subset=["team_id", "team_name"]
    )
    spellings = summarize(
        log,
        ["team_id", "team_name"],
        uses="count(*)",
        since="min(game_id)",
        until="max(game_id)",
    )
    return summarize(
        spellings.withColumn("name_key", name_key("team_name")).filter(
            "name_key != ''"
        ),
        ["team_id", "name_key"],
        usual_name="min_by(team_name, struct(-uses, team_name))",
        row_count="sum(uses)",
        spellings="count(*)",
        first_game_id="min(since)",
        last_game_id="max(until)",
    )
