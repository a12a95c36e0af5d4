"""DuckDB reference queries for the jobs in ``reports``."""

from matchform.plans.shared_sql import LOG_CTE, format_each
from matchform.schemas import LINE_TOTALS

_TOTAL_TEMPLATE = "coalesce(sum({0}), 0)::BIGINT AS {0}"

SEASON_STANDINGS = f"""
WITH {LOG_CTE}
SELECT *, rank() OVER (PARTITION BY league_id, season ORDER BY -points, -wins)::INT AS standing
FROM (
    SELECT league_id, season, team_id, count(*) AS games,
        {format_each(_TOTAL_TEMPLATE, ["wins", "losses", "points", "goals_for", "goals_against"])}
    FROM first_rows WHERE team_id != 0 GROUP BY ALL)"""

LONGEST_WIN_STREAKS = f"""
WITH {LOG_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY game_id)
        - row_number() OVER (PARTITION BY team_id, season, wins ORDER BY game_id) AS island
    FROM first_rows),
streaks AS (
    SELECT team_id, season, count(*) AS length, min(game_id) AS first_game_id,
        max(game_id) AS last_game_id
    FROM numbered WHERE wins = 1 GROUP BY team_id, season, island
    QUALIFY row_number() OVER (PARTITION BY team_id, season ORDER BY -length, first_game_id) = 1)
SELECT team_id, season, games, coalesce(length, 0) AS streak_length, first_game_id, last_game_id
FROM (SELECT team_id, season, count(*) AS games FROM first_rows GROUP BY ALL)
LEFT JOIN streaks USING (team_id, season)"""

PLAYER_TEAM_ROLLUP = f"""
SELECT game_id, team_id, count(*) AS line_count, {format_each(_TOTAL_TEMPLATE, LINE_TOTALS)}
FROM player_lines WHERE team_id IS NOT NULL GROUP BY ALL"""

PLAYER_SEASON_TOTALS = f"""
SELECT season, player_id, count(DISTINCT game_id) AS games,
    count(DISTINCT team_id) FILTER (team_id != 0) AS teams,
    {format_each(_TOTAL_TEMPLATE, ["goals", "assists", "points", "shots", *LINE_TOTALS])},
    sum(CASE WHEN regexp_full_match(time_on_ice, '[0-9][0-9]?[0-9]?:[0-5][0-9]')
        THEN 60 * time_on_ice[:-4]::INT + time_on_ice[-2:]::INT ELSE 0 END)::BIGINT
        AS seconds_on_ice
FROM (SELECT DISTINCT * FROM player_lines) WHERE player_id IS NOT NULL GROUP BY ALL"""

SCORING_LEADERS = f"""
WITH lines AS (
    SELECT s.league_id, s.season, l.* EXCLUDE (season),
        count(player_name) OVER (PARTITION BY s.league_id, s.season, player_id, player_name) AS uses
    FROM (SELECT DISTINCT * FROM player_lines) l JOIN game_schedule s USING (game_id)
    WHERE player_id IS NOT NULL),
totals AS (
    SELECT league_id, season, player_id, first(player_name ORDER BY -uses, player_name) AS name,
        count(DISTINCT game_id) AS games, {format_each(_TOTAL_TEMPLATE, ["points", "goals"])}
    FROM lines GROUP BY ALL)
SELECT league_id, season,
    row_number() OVER (PARTITION BY league_id, season ORDER BY -points, -goals, player_id)::INT
        AS rank_no,
    player_id, name AS player_name, games, points, goals
FROM totals QUALIFY rank_no <= 10"""
