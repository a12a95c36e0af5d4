"""DuckDB reference queries for the jobs in ``team_log``."""

from matchform.plans.shared_sql import (
    CORRECTED_CTE,
    CSV_LINES_CTE,
    LOG_CTE,
    format_each,
)
from matchform.schemas import LINE_TOTALS, TABLES

_POSITION = "row_number() OVER (ORDER BY game_id, team_id NULLS LAST, row_id)"
_CONTENT_COLUMNS = [name for name in TABLES["team_games"] if name != "row_id"]

READ_GAMELOG_FILES = f"WITH {CSV_LINES_CTE} SELECT * FROM records"

QUARANTINE_GAMELOG_LINES = f"""
WITH {CSV_LINES_CTE}
SELECT file_id, line_no, reason, raw_line FROM csv_lines WHERE reason IS NOT NULL"""

EXPORT_SORTED_LOG = f"""
WITH {LOG_CTE}
SELECT {_POSITION} AS log_position, * REPLACE (nullif(team_name, '') AS team_name) FROM log"""

PREVIEW_LOG = f"""
WITH {LOG_CTE} SELECT {_POSITION}::INT AS log_position, * FROM log QUALIFY log_position <= 10"""

REPLACE_SEASON = """
SELECT season, left(season, 4) || '_' || right(season, 2) AS season_label, count(*) AS row_count,
    count(DISTINCT game_id) AS game_count, coalesce(sum(goals_for), 0)::BIGINT AS goals
FROM (
    SELECT * FROM team_games QUALIFY season != '20242025'
        OR row_number() OVER (PARTITION BY season, game_id, team_id ORDER BY row_id) = 1)
GROUP BY season"""

DEDUPE_TEAM_GAMES = f"""
WITH {LOG_CTE},
kept AS (
    SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY row_id) = 1)
SELECT k.*, count(*) AS copies,
    bool_or({format_each("k.{0} IS DISTINCT FROM l.{0}", _CONTENT_COLUMNS, " OR ")}) AS conflicting
FROM kept k JOIN log l ON k.game_id = l.game_id AND k.team_id IS NOT DISTINCT FROM l.team_id
GROUP BY ALL"""

UPSERT_TEAM_GAMES = f"WITH {CORRECTED_CTE} SELECT * FROM corrected"

BACKFILL_ROSTER_TOTALS = f"""
WITH totals AS (
    SELECT game_id, team_id, {format_each("sum(coalesce({0}, 0))::BIGINT AS {0}", LINE_TOTALS)}
    FROM (SELECT DISTINCT * FROM player_lines) GROUP BY ALL)
SELECT row_id, game_id, team_id, {format_each("coalesce(g.{0}, t.{0}) AS {0}", LINE_TOTALS)},
    {format_each("g.{0} IS NULL AND t.{0} IS NOT NULL", LINE_TOTALS, " OR ")} AS backfilled
FROM team_games g LEFT JOIN totals t USING (game_id, team_id)"""
