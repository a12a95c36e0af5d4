"""DuckDB reference queries for the jobs in ``documents``."""

from matchform.plans.shared_sql import (
    LISTINGS_CTE,
    PLAYERS_CTE,
    day,
    json_array_elements,
    summaries_cte,
    text,
    json_integer,
)

_CURSOR = day(text("doc", "nextStartDate"))

TEAM_LIST = f"""
WITH parsed AS (
    SELECT league_id, seq, TRY_CAST(body AS JSON) AS doc FROM standings_docs WHERE status = 200),
latest AS (
    SELECT DISTINCT ON (league_id) * FROM parsed WHERE json_type(doc) = 'OBJECT' ORDER BY seq DESC)
SELECT league_id, (place - 1)::INT AS entry_no, {text("entry", "teamAbbrev.default")} AS team_abbrev
FROM latest, {json_array_elements("doc", "standings")} AS e(entry, place) WHERE json_type(entry) = 'OBJECT'"""

COMPLETED_SCHEDULE = f"""
WITH {LISTINGS_CTE}
SELECT game_id, game_date, home_team_id, away_team_id, home_team, away_team, home_score, away_score
FROM schedule"""

SCHEDULE_DETAIL = f"""
WITH {LISTINGS_CTE}
SELECT game_id,
    if(json_exists(game, '$.gameDate'), {text("game", "gameDate")}, 'Unknown') AS date,
    'regular' AS game_type, home_team, away_team, home_score, away_score, game_state,
    CASE WHEN json_exists(game, '$.venue.default') THEN {text("game", "venue.default")}
        WHEN coalesce(json_type(game, '$.venue'), 'OBJECT') = 'OBJECT' THEN '' END AS venue
FROM completed"""

GAME_CALENDAR = f"""
WITH {LISTINGS_CTE}
SELECT game_id, listed_on AS game_date, home_team_id, away_team_id, home_team, away_team
FROM listings WHERE page_date >= DATE '2025-10-01'"""

TEAM_SUMMARY = f"WITH {summaries_cte()} SELECT * FROM summary_rows"

ROSTER_TOTALS = f"WITH {PLAYERS_CTE} SELECT * FROM first_totals"


def _player_stat_expr(key: str) -> str:
    return f"if(json_exists(player, '$.{key}'), {json_integer('player', key)}, 0)"


PLAYER_GAME_LINES = f"""
WITH {PLAYERS_CTE}
SELECT game_id, team_id, side AS home_away, {text("player", "position")} AS player_position,
    {json_integer("player", "playerId")} AS player_id, {text("player", "name.default")} AS player_name,
    {_player_stat_expr("goals")} AS goals, {_player_stat_expr("assists")} AS assists, {_player_stat_expr("points")} AS points,
    {_player_stat_expr("sog")} AS shots,
    if(json_exists(player, '$.toi'), {text("player", "toi")}, '0') AS time_on_ice,
    {_player_stat_expr("hits")} AS hits, {_player_stat_expr("blockedShots")} AS blocked_shots,
    {_player_stat_expr("giveaways")} AS giveaways, {_player_stat_expr("takeaways")} AS takeaways, {_player_stat_expr("pim")} AS pims
FROM players WHERE is_first"""

PAGE_CURSOR_AUDIT = f"""
WITH {LISTINGS_CTE}
SELECT league_id, page_date, count(*) AS fetches, min(target) FILTER (target < page_date) AS back_to
FROM (SELECT *, {_CURSOR} AS target FROM usable_pages)
GROUP BY league_id, page_date HAVING fetches > 1 OR back_to IS NOT NULL"""

FOLLOW_PAGE_CURSORS = f"""
WITH RECURSIVE {LISTINGS_CTE},
links AS (
    SELECT DISTINCT ON (league_id, page_date) league_id, page_date, seq, {_CURSOR} AS target
    FROM usable_pages ORDER BY seq),
walk AS (
    SELECT DISTINCT league_id, 0 AS step, NULL::DATE AS page_date, NULL::BIGINT AS seq,
        'next' AS outcome, DATE '2025-10-01' AS target, []::DATE[] AS visited
    FROM schedule_pages
    UNION ALL
    SELECT w.league_id, step + 1, w.target, l.seq,
        CASE WHEN l.seq IS NULL THEN 'missing'
            WHEN l.target IS NULL OR l.target = l.page_date THEN 'end'
            WHEN l.target > DATE '2026-04-30' THEN 'past_end'
            WHEN list_contains(visited, l.target) THEN 'loop' ELSE 'next' END,
        l.target, list_append(visited, w.target)
    FROM walk w LEFT JOIN links l ON l.league_id = w.league_id AND l.page_date = w.target
    WHERE w.outcome = 'next')
SELECT league_id, step, page_date, seq, outcome FROM walk WHERE step > 0"""

BOXSCORE_FIELD_PROFILE = f"""
WITH {PLAYERS_CTE},
typed AS (
    SELECT position_group, field, json_type(player, '$."' || field || '"') AS found
    FROM players, (SELECT DISTINCT unnest(json_keys(player)) AS field FROM players))
SELECT position_group, field, count(*) AS players, count(*) FILTER (found IS NULL) AS n_absent,
    count(*) FILTER (found = 'NULL') AS n_null,
    count(*) FILTER (found IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (found = 'VARCHAR') AS n_text,
    count(*) FILTER (found IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM typed GROUP BY ALL"""

_BY_MEASURE = (
    "FOR measure IN (hits, blocked_shots, giveaways, takeaways, pims, power_play_goals)"
)
BOXSCORE_REVISIONS = f"""
WITH {PLAYERS_CTE}
SELECT game_id, team_id, measure, first_total, latest_total
FROM (FROM first_totals UNPIVOT (first_total {_BY_MEASURE}))
FULL JOIN (FROM latest_totals UNPIVOT (latest_total {_BY_MEASURE}))
    USING (game_id, team_id, measure)
WHERE first_total IS DISTINCT FROM latest_total"""
