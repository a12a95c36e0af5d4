"""DuckDB reference queries for the jobs in ``experiments`` that do not fit a model."""

LEAGUE_PRIOR_BASELINE = """
WITH games AS (
    SELECT league_id, coalesce(home_score > away_score, false)::INT AS won,
        row_number() OVER (PARTITION BY league_id ORDER BY game_id)
            <= count(*) OVER (PARTITION BY league_id) * 4 // 5 AS is_train
    FROM game_schedule),
priors AS (
    SELECT league_id, count(*) FILTER (is_train) AS n_train,
        avg(won) FILTER (is_train) AS home_win_share,
        coalesce(home_win_share > 0.5, false)::INT AS majority_class
    FROM games GROUP BY league_id)
SELECT league_id, n_train, count(*) AS n_test, home_win_share, majority_class,
    avg((won = majority_class)::INT) AS baseline_accuracy
FROM games JOIN priors USING (league_id) WHERE NOT is_train GROUP BY ALL"""

APPROX_HOLDOUT_CUT = """
WITH grouped AS (
    SELECT coalesce(season, 'ALL') AS season, count(*) AS games,
        list(game_id ORDER BY game_id) AS ids, greatest(games * 4 // 5, 1) AS n_train
    FROM game_schedule GROUP BY ROLLUP (game_schedule.season) HAVING games > 0)
SELECT season, games, ids[n_train] AS cut_game_id, n_train, games - n_train AS n_test
FROM grouped"""
