"""DuckDB reference queries for the streaming jobs in ``responses``."""

from matchform.plans.shared_sql import (
    CLOSING_FORM_CTE,
    FEATURE_COLUMNS,
    LISTINGS_CTE,
    PLAYERS_CTE,
    scores,
    summaries_cte,
)

STREAM_GAME_STATES = f"""
WITH {LISTINGS_CTE}
SELECT game_id, listed_on AS game_date, game_state, home_team_id, away_team_id, home_score,
    away_score, count(*) OVER (PARTITION BY game_id) AS listings
FROM listings WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY -seq, -day_no, -game_no) = 1"""

STREAM_ROSTER_TOTALS = f"WITH {PLAYERS_CTE} SELECT * FROM first_totals"

STREAM_TEAM_GAMES = f"""
WITH {summaries_cte("seq DESC")}, {PLAYERS_CTE}
SELECT * FROM summary_rows LEFT JOIN latest_totals USING (game_id, team_id)"""

_PAIRING_COLUMNS = "game_id, home_team_id, away_team_id"
STREAM_SCORE_LISTINGS = f"""
WITH {LISTINGS_CTE}, {CLOSING_FORM_CTE},
pairings AS (FROM (SELECT DISTINCT {_PAIRING_COLUMNS} FROM listings) WHERE COLUMNS(*) IS NOT NULL),
featured AS (
    SELECT {_PAIRING_COLUMNS}, {FEATURE_COLUMNS} FROM pairings
    LEFT JOIN closing_form h ON h.team_id = home_team_id
    LEFT JOIN closing_form a ON a.team_id = away_team_id),
{scores("featured", _PAIRING_COLUMNS)}
SELECT {_PAIRING_COLUMNS}, probability, prediction
FROM pairings LEFT JOIN (FROM scores WHERE is_newest) USING ({_PAIRING_COLUMNS})"""

STREAM_FETCH_HEALTH = """
SELECT kind, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS responses, count(*) FILTER (status = 200) AS ok,
    count(*) FILTER (status IN (429, 500, 502, 503, 504)) AS retryable,
    count(*) FILTER (status IS NULL) AS no_response,
    responses - ok - retryable - no_response AS other_status
FROM (
    SELECT 'schedule' AS kind, fetched_at, status FROM schedule_pages
    UNION ALL SELECT 'summary', fetched_at, status FROM summary_docs
    UNION ALL SELECT 'boxscore', fetched_at, status FROM boxscore_docs)
GROUP BY kind, hour_start"""
