"""DuckDB reference queries for the jobs in ``features``."""

from matchform.plans.shared_sql import (
    CLOSING_FORM_CTE,
    CORRECTED_CTE,
    FEATURE_COLUMNS,
    FORM_CTE,
    LOG_CTE,
    MATCHUPS_CTE,
    MEAN_NAMES,
    format_each,
    rolling_means_sql,
)
from matchform.schemas import FORM_MEASURES

_PLAYER_MEASURES = ("goals", "assists", "points", "shots", "hits")
_FULL_NAMES = ", ".join(
    f"{name} AS {name.replace('_avg', '_rolling_')}" for name in MEAN_NAMES
)

BUILD_FORM = f"WITH {FORM_CTE} SELECT * RENAME ({_FULL_NAMES}) FROM form"

FORM_EXPORT = f"""
WITH {FORM_CTE} SELECT game_id, game_date, team_id, team_name, COLUMNS('_avg') FROM form"""

BUILD_MATCHUPS = f"WITH {MATCHUPS_CTE} SELECT * FROM matchups"

MATCHUPS_TRUE_SIDES = f"""
WITH {FORM_CTE},
teams AS (SELECT DISTINCT ON (game_id, team_id) * FROM form ORDER BY row_id),
paired AS (
    SELECT s.game_id, s.game_date, home_team_id, away_team_id,
        coalesce(h.goals_for > a.goals_for, false)::INT AS home_team_win, {FEATURE_COLUMNS}
    FROM game_schedule s
    JOIN teams h ON h.game_id = s.game_id AND h.team_id = home_team_id
    JOIN teams a ON a.game_id = s.game_id AND a.team_id = away_team_id
    WHERE home_team_id != away_team_id)
SELECT * EXCLUDE (home_rolling_team_row_number, away_rolling_team_row_number) FROM paired
WHERE {format_each("matchup_{0} IS NOT NULL", MEAN_NAMES, " AND ")}"""

_VALUE_CHANGED_TEMPLATE = (
    "abs(n.{0} - o.{0}) > 1e-9 OR (n.{0} IS NULL) != (o.{0} IS NULL)"
)
REFRESH_CHANGED_FORM = f"""
WITH {CORRECTED_CTE},
old_form AS (
    SELECT game_id, team_id, {rolling_means_sql("history", FORM_MEASURES)} FROM first_rows
    WINDOW history AS (PARTITION BY team_id ORDER BY game_id)),
new_form AS (
    SELECT game_id, team_id, {rolling_means_sql("revised", FORM_MEASURES)} FROM corrected
    WINDOW revised AS (PARTITION BY team_id ORDER BY game_id))
SELECT n.game_id, n.team_id, o.game_id IS NULL AS is_new, {format_each("n.{0}", MEAN_NAMES)}
FROM new_form n LEFT JOIN old_form o ON n.game_id = o.game_id AND n.team_id = o.team_id
WHERE o.game_id IS NULL OR {format_each(_VALUE_CHANGED_TEMPLATE, MEAN_NAMES, " OR ")}"""

FORM_BY_DATE = f"""
WITH {LOG_CTE},
played AS (
    SELECT l.*, coalesce(l.game_date, s.game_date) AS played_on
    FROM first_rows l LEFT JOIN game_schedule s USING (game_id))
SELECT game_id, team_id, season, played_on, row_number() OVER history AS game_no,
    (played_on - lag(played_on) OVER history)::INT AS rest_days, {rolling_means_sql("history", FORM_MEASURES)}
FROM played WHERE played_on IS NOT NULL
WINDOW history AS (PARTITION BY team_id, season ORDER BY played_on, game_id)"""

CURRENT_FORM = f"WITH {CLOSING_FORM_CTE} SELECT * FROM closing_form"

PLAYER_FORM = f"""
SELECT player_id, game_id, row_number() OVER history AS appearance_no,
    {rolling_means_sql("history", _PLAYER_MEASURES)}
FROM (
    SELECT player_id, game_id, {format_each("max({0}) AS {0}", _PLAYER_MEASURES)} FROM player_lines
    WHERE player_id IS NOT NULL GROUP BY ALL)
WINDOW history AS (PARTITION BY player_id ORDER BY game_id)"""

HEAD_TO_HEAD_FORM = f"""
WITH meetings AS (
    SELECT game_id, home_team_id AS team_id, away_team_id AS opponent_id, 'home' AS side,
        home_score - away_score AS margin FROM game_schedule
    UNION ALL
    SELECT game_id, away_team_id, home_team_id, 'away', away_score - home_score FROM game_schedule)
SELECT game_id, team_id, opponent_id, side, row_number() OVER history - 1 AS prior_meetings,
    count(*) FILTER (margin > 0)
        OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_wins,
    {rolling_means_sql("history", ["margin"], [5])}
FROM meetings WHERE team_id != opponent_id AND margin IS NOT NULL
WINDOW history AS (PARTITION BY team_id, opponent_id ORDER BY game_id)"""

EVENT_PRIOR_MEANS = f"""
WITH cleaned AS (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM events)
SELECT event_id, user_id, value, {rolling_means_sql("history", ["value"])} FROM cleaned
WHERE user_id IS NOT NULL WINDOW history AS (PARTITION BY user_id ORDER BY ts, event_id, value)
UNION ALL SELECT event_id, user_id, value, NULL, NULL FROM cleaned WHERE user_id IS NULL"""

FORM_SIZE_SWEEP = f"""
WITH form AS (
    SELECT goals_for - goals_against AS margin, {rolling_means_sql("history", FORM_MEASURES, [3, 5, 10, 20])}
    FROM team_games WHERE team_id IS NOT NULL
    WINDOW history AS (PARTITION BY team_id ORDER BY game_id, row_id)
    UNION ALL BY NAME SELECT NULL AS margin)
SELECT split_part(name, '_avg', 1) AS measure, split_part(name, '_avg', 2)::INT AS form_size,
    count(mean + margin) AS pairs, nullif(corr(mean, margin), 'NaN') AS correlation
FROM form UNPIVOT INCLUDE NULLS (mean FOR name IN (COLUMNS('_avg'))) GROUP BY name"""
