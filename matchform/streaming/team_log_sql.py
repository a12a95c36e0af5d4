"""DuckDB reference queries for the streaming jobs in ``team_log``."""

from matchform.plans.shared_sql import CSV_LINES_CTE, FORM_CTE, LOG_CTE

STREAM_TEAM_FORM = f"""
WITH {FORM_CTE} SELECT row_id, game_id, game_date, team_id, team_name, COLUMNS('_avg') FROM form"""

STREAM_GAME_RESULTS = f"""
WITH {LOG_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY row_id) AS place FROM first_rows)
SELECT game_id, h.team_id AS home_team_id, a.team_id AS away_team_id, h.goals_for AS home_goals,
    a.goals_for AS away_goals, coalesce(h.goals_for > a.goals_for, false)::INT AS home_team_win
FROM placed h JOIN placed a USING (game_id) WHERE h.place = 1 AND a.place = 2"""

STREAM_CORRECTION_FILES = (
    f"WITH {CSV_LINES_CTE} SELECT * EXCLUDE (league_id, season) FROM last_records"
)
