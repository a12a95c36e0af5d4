"""DuckDB reference queries for the jobs in ``scoring``."""

from matchform.plans.shared_sql import (
    COLLECTED_CTE,
    FEATURE_COLUMNS,
    LATEST_MEANS,
    MATCHUPS_CTE,
    scores,
)

SCORE_SAVED_MODELS = f"""
WITH {MATCHUPS_CTE}, {scores("matchups", "game_id")}
SELECT model_name, game_id, probability, prediction FROM scores"""

EXPLAIN_SCORES = f"""
WITH {MATCHUPS_CTE}, {scores("matchups", "game_id")}
SELECT game_id,
    row_number() OVER (PARTITION BY game_id ORDER BY abs(contribution) DESC, term_no)::INT
        AS rank_no,
    feature, contribution
FROM contributions WHERE is_newest QUALIFY rank_no <= 3"""

SCORE_UPCOMING_GAMES = f"""
WITH {COLLECTED_CTE},
upcoming AS (
    SELECT game_id, home_team_id, away_team_id FROM listings WHERE game_id IS NOT NULL
    QUALIFY game_state = 'FUT'
        AND row_number() OVER (PARTITION BY game_id ORDER BY -seq, -day_no, -game_no) = 1),
history AS (
    FROM collected UNION ALL BY NAME FROM team_games ANTI JOIN collected USING (game_id)),
sides AS (SELECT DISTINCT game_id, unnest([home_team_id, away_team_id]) AS team_id FROM upcoming),
earlier AS (
    SELECT s.game_id AS fixture, p.*,
        row_number()
            OVER (PARTITION BY s.game_id, s.team_id ORDER BY p.game_id DESC, row_id DESC) AS ago
    FROM sides s JOIN history p ON p.team_id = s.team_id AND p.game_id < s.game_id),
form AS (SELECT fixture, team_id, {LATEST_MEANS} FROM earlier GROUP BY fixture, team_id),
featured AS (
    SELECT game_id, {FEATURE_COLUMNS} FROM upcoming
    LEFT JOIN form h ON h.fixture = game_id AND h.team_id = home_team_id
    LEFT JOIN form a ON a.fixture = game_id AND a.team_id = away_team_id),
{scores("featured", "game_id")}
SELECT upcoming.*, probability, prediction
FROM upcoming LEFT JOIN (FROM scores WHERE is_newest) USING (game_id)"""
