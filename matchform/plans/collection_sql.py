"""DuckDB reference queries for the jobs in ``collection``."""

from matchform.plans.shared_sql import (
    COLLECTED_CTE,
    LISTINGS_CTE,
    PLAYERS_CTE,
    summaries_cte,
)

COLLECT_SEASON = f"WITH {COLLECTED_CTE} SELECT '20252026' AS season, * FROM collected"

COLLECT_TEAM_LOG = f"""
WITH {LISTINGS_CTE}, {summaries_cte()}
SELECT entries.* EXCLUDE (entry_no) FROM completed JOIN entries USING (game_id)"""

COLLECT_PLAYER_TOTALS = f"""
WITH {LISTINGS_CTE}, {summaries_cte()}, {PLAYERS_CTE}
SELECT game_id, team_id, hits, blocked_shots, giveaways, takeaways, pims
FROM document_totals SEMI JOIN completed USING (game_id) SEMI JOIN entries USING (game_id)
WHERE is_first AND team_id IS NOT NULL AND fielded > 0"""

RESUME_COLLECTION = f"""
WITH {LISTINGS_CTE}, {summaries_cte()}, {PLAYERS_CTE},
missing AS (
    SELECT game_id, 'summary' AS kind FROM schedule ANTI JOIN usable_summaries USING (game_id)
    UNION ALL SELECT game_id, 'boxscore' FROM schedule ANTI JOIN usable_boxscores USING (game_id)),
tries AS (
    SELECT 'summary' AS kind, * FROM summary_docs UNION ALL SELECT 'boxscore', * FROM boxscore_docs)
SELECT game_id, kind, count(seq) AS attempts, last(status ORDER BY seq) AS last_status,
    last(fetched_at ORDER BY seq) AS last_fetched_at, count(seq) >= 5 AS exhausted
FROM missing LEFT JOIN tries USING (game_id, kind) GROUP BY game_id, kind"""

QUARANTINE_RESPONSES = """
WITH responses AS (
    SELECT 'schedule' AS kind, seq, page_date::VARCHAR AS request_key, status, body
    FROM schedule_pages
    UNION ALL SELECT 'summary', seq, game_id, status, body FROM summary_docs
    UNION ALL SELECT 'boxscore', seq, game_id, status, body FROM boxscore_docs
    UNION ALL SELECT 'standings', seq, NULL, status, body FROM standings_docs)
SELECT kind, seq, request_key, status,
    CASE WHEN status IS NULL THEN 'no_response'
        WHEN status != 200 THEN 'bad_status'
        WHEN body IS NULL OR body = '' THEN 'empty_body'
        WHEN NOT json_valid(body) THEN 'bad_json'
        WHEN json_type(body) != 'OBJECT' THEN 'not_object'
        WHEN kind = 'boxscore' AND json_type(body, '$.playerByGameStats') != 'OBJECT'
            THEN 'bad_player_stats' END AS reason
FROM responses WHERE reason IS NOT NULL"""
