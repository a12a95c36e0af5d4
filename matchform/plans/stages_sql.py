"""DuckDB reference queries for the jobs in ``stages``."""

from matchform.operators.matchups import FEATURES
from matchform.plans.shared_sql import (
    COLLECTED_CTE,
    GAMES_CTE,
    LOG_CTE,
    MATCHUPS_CTE,
    MEAN_NAMES,
    format_each,
)

COMBINED_LOG = f"""
WITH {COLLECTED_CTE}, {LOG_CTE}
SELECT c.*, league_id, '20252026' AS season, true AS collected,
    row_number() OVER (
        PARTITION BY game_id ORDER BY (team_id = home_team_id) IS NOT TRUE, team_id) AS row_id
FROM collected c JOIN schedule USING (game_id)
UNION ALL BY NAME SELECT *, false AS collected FROM log ANTI JOIN collected USING (game_id)"""

SIDES_BY_POSITION = """
SELECT row_id, game_id, team_id,
    ['home', 'away'][row_number() OVER (PARTITION BY game_id ORDER BY row_id)] AS side
FROM team_games QUALIFY side IS NOT NULL"""

SIDES_FROM_SCHEDULE = """
SELECT row_id, game_id, team_id, if(team_id = home_team_id, 'home', 'away') AS side,
    if(team_id = home_team_id, away_team_id, home_team_id) AS opponent_id
FROM team_games JOIN game_schedule USING (game_id)
WHERE home_team_id != away_team_id AND team_id IN (home_team_id, away_team_id)"""

FORM_JOIN_NULL_SAFE = f"""
WITH {MATCHUPS_CTE}
SELECT * EXCLUDE (place, copies) REPLACE ({format_each("if(copies = 1, {0}, NULL) AS {0}", MEAN_NAMES)}),
    copies AS form_rows
FROM placed"""

COMPLETE_CASES = f"WITH {GAMES_CTE} SELECT game_id, home_team_win, {format_each('{0}', FEATURES)} FROM games"

_STANDARDIZE_TEMPLATE = "(g.{0} - m.{0}) / if(s.{0} < 1e-12, 1, s.{0}) AS {0}"
STANDARDIZE = f"""
WITH {GAMES_CTE}, train AS (SELECT * FROM games WHERE row_index < train_games)
SELECT game_id, if(row_index < train_games, 'train', 'test') AS split_name, home_team_win,
    {format_each(_STANDARDIZE_TEMPLATE, FEATURES)}
FROM games g, (SELECT {format_each("avg({0}) AS {0}", FEATURES)} FROM train) m,
    (SELECT {format_each("stddev_pop({0}) AS {0}", FEATURES)} FROM train) s"""
