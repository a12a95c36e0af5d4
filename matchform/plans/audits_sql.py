"""DuckDB reference queries for the jobs in ``audits``."""

from matchform.plans.shared_sql import LOG_CTE, format_each
from matchform.schemas import FORM_MEASURES, TEAM_GAME_COLUMNS

_HAS_GAP = (
    f"({format_each('isfinite({0}::DOUBLE)', FORM_MEASURES, ' AND ')}) IS NOT TRUE"
)
_MEASURE_COLUMNS = list(TEAM_GAME_COLUMNS)[4:]
_PCT_COLUMNS = [name for name in _MEASURE_COLUMNS if name.endswith("_pct")]

VALIDATE_TEAM_GAMES = f"""
WITH checked AS (
    SELECT row_id, game_id, team_id IS NULL OR team_id = 0 AS no_team, game_date IS NULL AS no_date,
        {_HAS_GAP} AS missing_measure,
        {format_each("isfinite({0}::DOUBLE) AND {0} < 0", _MEASURE_COLUMNS, " OR ")}
            OR {format_each("isfinite({0}) AND {0} > 1", _PCT_COLUMNS, " OR ")} AS out_of_range,
        row_number() OVER (PARTITION BY game_id, team_id ORDER BY row_id) > 1 AS repeated_key,
        count(*) OVER (PARTITION BY game_id) != 2 AS not_a_pair
    FROM team_games)
SELECT row_id, game_id, rule_name FROM checked UNPIVOT (broken FOR rule_name
    IN (no_team, no_date, missing_measure, out_of_range, repeated_key, not_a_pair))
WHERE broken"""

RECONCILE_LOG_WITH_SCHEDULE = f"""
WITH {LOG_CTE},
sides AS (
    SELECT game_id, home_team_id AS team_id, 'home' AS side, home_score AS score FROM game_schedule
    UNION ALL SELECT game_id, away_team_id, 'away', away_score FROM game_schedule)
SELECT game_id, team_id, coalesce(sides.side, 'none') AS side,
    CASE WHEN row_id IS NULL THEN 'not_in_log'
        WHEN sides.side IS NULL THEN 'not_in_schedule'
        WHEN score + goals_for IS NULL THEN 'unknown_goals'
        WHEN score = goals_for + 1 AND goals_for = goals_against THEN 'shootout'
        ELSE 'score_differs' END AS finding,
    score, goals_for
FROM sides FULL JOIN first_rows USING (game_id, team_id)
WHERE team_id IS NOT NULL AND (score = goals_for) IS NOT TRUE"""

SIDE_ORDER_AUDIT = """
WITH logged AS (SELECT game_id, list(team_id ORDER BY row_id) AS ids FROM team_games GROUP BY ALL),
classed AS (
    SELECT league_id, season,
        CASE WHEN coalesce(len(ids), 0) < 2 THEN 'unpaired'
            WHEN ids[1] = home_team_id AND ids[2] = away_team_id THEN 'home_first'
            WHEN ids[2] = home_team_id AND ids[1] = away_team_id THEN 'swapped' END AS class
    FROM game_schedule LEFT JOIN logged USING (game_id))
SELECT league_id, season, count(*) AS games, count(*) FILTER (class = 'home_first') AS home_first,
    count(*) FILTER (class = 'swapped') AS swapped,
    count(*) FILTER (class = 'unpaired') AS unpaired, count(*) FILTER (class IS NULL) AS other
FROM classed GROUP BY ALL"""

ORDER_LEAKAGE_AUDIT = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_id, row_id) AS n
    FROM team_games)
SELECT r.row_id, r.game_id, r.team_id,
    (count(*) FILTER (h.game_date > r.game_date))::INT AS later_rows,
    (count(*) FILTER (h.game_id = r.game_id))::INT AS same_game_rows,
    (max(h.game_date - r.game_date) FILTER (h.game_date > r.game_date))::INT AS max_days_ahead
FROM numbered r JOIN numbered h ON h.team_id = r.team_id AND r.n - h.n BETWEEN 1 AND 10
GROUP BY ALL HAVING later_rows + same_game_rows > 0"""

DROPPED_GAMES = f"""
WITH sides AS (
    SELECT game_id, team_id, count(*) OVER (PARTITION BY game_id) AS log_rows,
        count(*) OVER (PARTITION BY game_id, team_id, team_name, game_date) AS copies,
        count(*) OVER history AS earlier, bool_or({_HAS_GAP}) OVER history AS gap
    FROM team_games
    WINDOW history AS (
        PARTITION BY team_id ORDER BY game_id, row_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY row_id) <= 2)
SELECT game_id,
    CASE WHEN log_rows = 1 THEN 'single_row'
        WHEN max(copies) > 1 THEN 'ambiguous_form'
        WHEN bool_or(team_id IS NULL) THEN 'no_team'
        WHEN min(earlier) < 10 THEN 'warm_up'
        WHEN bool_or(gap) THEN 'history_gap' END AS reason,
    log_rows
FROM sides GROUP BY game_id, log_rows HAVING reason IS NOT NULL"""

LOG_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (SELECT season, {format_each("{0}::DOUBLE AS {0}", FORM_MEASURES)} FROM team_games)
    UNPIVOT INCLUDE NULLS (raw FOR measure IN ({format_each("{0}", FORM_MEASURES)})))
SELECT season, measure, count(*) AS row_count, count(*) FILTER (raw IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(raw)) AS non_finite_count, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM cells GROUP BY ALL"""
