"""DuckDB SQL equivalents of the ``training`` jobs that do not fit a model."""

from matchform.operators.matchups import MEAN_FEATURES
from matchform.plans.shared_sql import GAMES_CTE

_CELLS_CTE = """
cells AS (
    FROM (
        SELECT game_id, row_index < train_games AS is_train,
            COLUMNS('^(home_rolling|away_rolling|matchup)_')::DOUBLE FROM games)
    UNPIVOT (value FOR feature IN (COLUMNS('^(home_rolling|away_rolling|matchup)_'))))"""

TRAINING_SPLIT = f"""
WITH {GAMES_CTE}
SELECT game_id, row_index, if(row_index < train_games, 'train', 'test') AS split_name,
    home_team_win,
    CASE WHEN row_index < train_games THEN train_games
        / (2 * count(*) OVER (PARTITION BY row_index < train_games, home_team_win))
    END AS class_weight
FROM games"""

FEATURE_SCALING = f"""
WITH {GAMES_CTE}, {_CELLS_CTE},
scaling AS (
    SELECT feature, avg(value) AS center,
        if(max(value) - min(value) < 1e-12, 1, stddev_pop(value)) AS spread
    FROM cells WHERE is_train GROUP BY feature)
SELECT feature, center, spread, avg((value - center) / spread) AS test_mean,
    stddev_pop((value - center) / spread) AS test_std
FROM cells JOIN scaling USING (feature) WHERE NOT is_train GROUP BY ALL"""

EXPANDING_FOLDS = f"""
WITH {GAMES_CTE},
sized AS (
    SELECT game_id, home_team_win, row_index, train_games AS m,
        least(5, greatest(2, m // 30)) AS k, m // (k + 1) AS t FROM games),
members AS (
    SELECT *, row_index >= m - (k - fold) * t AS tested
    FROM sized, unnest(range(k)) AS f(fold) WHERE row_index < m - (k - fold - 1) * t)
SELECT fold::INT AS fold, count(*) FILTER (NOT tested) AS n_train,
    count(*) FILTER (tested) AS n_test,
    count(*) FILTER (NOT tested AND home_team_win = 1) AS train_home_wins,
    count(*) FILTER (tested AND home_team_win = 1) AS test_home_wins,
    min(game_id) FILTER (tested) AS first_test_game_id,
    max(game_id) FILTER (tested) AS last_test_game_id
FROM members GROUP BY fold"""

FEATURE_CORRELATIONS = f"""
WITH {GAMES_CTE}, {_CELLS_CTE},
trained AS (
    SELECT game_id, feature, value FROM cells WHERE is_train AND contains(feature, '_avg')
    UNION ALL SELECT 'no game', unnest({list(MEAN_FEATURES)}), NULL)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM trained a JOIN trained b ON a.game_id = b.game_id AND a.feature < b.feature GROUP BY ALL"""
