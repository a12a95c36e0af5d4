"""Building blocks of the DuckDB statements that say what each job returns.

The statements use the most direct form there is, such as unbounded windows and self-joins, and
share no logic with the jobs. Upper-case names here are lists of common table expressions.
"""

from collections.abc import Iterable

from matchform.schemas import (
    FORM_MEASURES,
    FORM_SIZES,
    SUMMARY_COLUMNS,
    TABLES,
    TEAM_GAME_COLUMNS,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Repeat a template, with ``{0}`` standing for each name in turn."""
    return separator.join(template.format(name) for name in names)


def text(document: str, path: str) -> str:
    """The JSON string at a path."""
    value = f"{document}, '$.{path}'"
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}) END"


def json_double(document: str, path: str) -> str:
    """The JSON number at a path."""
    value = f"{document}, '$.{path}'"
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(json_extract_string({value}) AS DOUBLE) END"""


def json_integer(document: str, path: str) -> str:
    """The whole JSON number at a path."""
    return f"""CASE WHEN {json_double(document, path)} % 1 = 0
        THEN TRY_CAST(json_extract_string({document}, '$.{path}') AS BIGINT) END"""


def day(value: str) -> str:
    """Text as a date, if it has the form of one."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST({value} AS DATE) END"


def json_array_elements(document: str, path: str) -> str:
    """A table of the elements of the JSON list at a path, with their places from 1."""
    return f"unnest(json_extract({document}, '$.{path}[*]')) WITH ORDINALITY"


def rolling_means_sql(
    window: str, measures: Iterable[str], sizes: Iterable[int] = FORM_SIZES
) -> str:
    """The ``{measure}_avg{size}`` columns over a named window."""
    columns = []
    for size in sizes:
        frame = f"OVER ({window} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
        for name in measures:
            value = f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
            mean = f"CASE WHEN count({value}) {frame} = {size} THEN avg({value}) {frame} END"
            columns.append(f"{mean} AS {name}_avg{size}")
    return ", ".join(columns)


def _usable_responses_sql(table: str) -> str:
    document = (
        "CASE WHEN status = 200 AND json_valid(body) THEN body ELSE 'null' END::JSON"
    )
    return f"SELECT *, {document} AS doc FROM {table} WHERE json_type({document}) = 'OBJECT'"


MEAN_NAMES = [
    f"{measure}_avg{size}" for size in FORM_SIZES for measure in FORM_MEASURES
]
IN_SEASON = "page_date BETWEEN DATE '2025-10-01' AND DATE '2026-04-30'"

LISTINGS_CTE = f"""
usable_pages AS ({_usable_responses_sql("schedule_pages")}),
listings AS (
    SELECT seq, league_id, page_date, day_no, game_no, game,
        {json_integer("game", "id")}::VARCHAR AS game_id,
        {json_integer("game", "gameType")} AS game_type,
        {text("game", "gameState")} AS game_state,
        {day(text("game", "gameDate"))} AS game_date,
        {day(text("one_day", "date"))} AS listed_on,
        {json_integer("game", "homeTeam.id")} AS home_team_id,
        {json_integer("game", "awayTeam.id")} AS away_team_id,
        {text("game", "homeTeam.abbrev")} AS home_team,
        {text("game", "awayTeam.abbrev")} AS away_team,
        {json_integer("game", "homeTeam.score")} AS home_score,
        {json_integer("game", "awayTeam.score")} AS away_score
    FROM usable_pages, {json_array_elements("doc", "gameWeek")} AS d(one_day, day_no),
        {json_array_elements("one_day", "games")} AS g(game, game_no)
    WHERE json_type(game) = 'OBJECT'),
completed AS (SELECT * FROM listings WHERE game_type = 2 AND game_state = 'OFF' AND {IN_SEASON}),
schedule AS (
    SELECT * FROM completed WHERE game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY seq, day_no, game_no) = 1)"""


def summaries_cte(order: str = "seq") -> str:
    """Entries and team rows of each game's first usable summary in the given order."""
    return f"""
usable_summaries AS ({_usable_responses_sql("summary_docs")}),
entries AS (
    SELECT game_id, entry_no,
        {json_integer("entry", "teamId")} AS team_id,
        {text("entry", "teamFullName")} AS team_name,
        {json_integer("entry", "goalsFor")} AS goals_for,
        {json_integer("entry", "goalsAgainst")} AS goals_against,
        {json_double("entry", "shotsForPerGame")} AS shots_for,
        {json_double("entry", "shotsAgainstPerGame")} AS shots_against,
        {json_double("entry", "faceoffWinPct")} AS faceoff_win_pct,
        {json_double("entry", "powerPlayPct")} AS power_play_pct,
        {json_double("entry", "penaltyKillPct")} AS penalty_kill_pct,
        {json_integer("entry", "wins")} AS wins,
        {json_integer("entry", "losses")} AS losses,
        {json_integer("entry", "points")} AS points,
        {json_double("entry", "pointPct")} AS point_pct,
        {json_integer("entry", "teamShutouts")} AS team_shutouts
    FROM (SELECT DISTINCT ON (game_id) * FROM usable_summaries ORDER BY {order}),
        {json_array_elements("doc", "data")} AS e(entry, entry_no)
    WHERE json_type(entry) = 'OBJECT'),
summary_rows AS (
    SELECT * EXCLUDE (entry_no) FROM entries
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY entry_no) = 1)"""


PLAYERS_CTE = f"""
usable_boxscores AS (
    SELECT *,
        seq = min(seq) OVER (PARTITION BY game_id) AS is_first,
        seq = max(seq) OVER (PARTITION BY game_id) AS is_latest
    FROM ({_usable_responses_sql("boxscore_docs")})
    WHERE coalesce(json_type(doc, '$.playerByGameStats'), 'OBJECT') = 'OBJECT'),
rosters AS (
    SELECT game_id, seq, is_first, is_latest, side,
        {json_integer("json_extract(doc, '$.' || side || 'Team')", "id")} AS team_id,
        json_extract(doc, '$.playerByGameStats.' || side || 'Team') AS roster
    FROM usable_boxscores, unnest(['home', 'away']) AS s(side)),
players AS (
    SELECT * EXCLUDE (roster)
    FROM rosters, unnest(['forwards', 'defense', 'goalies']) AS g(position_group),
        unnest(json_extract(json_extract(roster, '$.' || position_group), '$[*]')) AS p(player)
    WHERE json_type(player) = 'OBJECT'),
document_totals AS (
    SELECT r.game_id, r.team_id, r.is_first, r.is_latest, count(player) AS fielded,
        coalesce(sum({json_integer("player", "hits")}), 0)::BIGINT AS hits,
        coalesce(sum({json_integer("player", "blockedShots")}), 0)::BIGINT AS blocked_shots,
        coalesce(sum({json_integer("player", "giveaways")}), 0)::BIGINT AS giveaways,
        coalesce(sum({json_integer("player", "takeaways")}), 0)::BIGINT AS takeaways,
        coalesce(sum({json_integer("player", "pim")}), 0)::BIGINT AS pims,
        coalesce(sum({json_integer("player", "powerPlayGoals")}), 0)::BIGINT AS power_play_goals
    FROM rosters r LEFT JOIN players USING (seq, side)
    WHERE r.is_first OR r.is_latest GROUP BY ALL),
first_totals AS (
    SELECT * EXCLUDE (is_first, is_latest, fielded) FROM document_totals
    WHERE is_first AND team_id != 0),
latest_totals AS (
    SELECT * EXCLUDE (is_first, is_latest, fielded) FROM document_totals
    WHERE is_latest AND team_id != 0)"""

COLLECTED_CTE = f"""{LISTINGS_CTE}, {summaries_cte()}, {PLAYERS_CTE},
collected AS (
    SELECT game_id, game_date, s.* EXCLUDE (game_id), t.* EXCLUDE (game_id, team_id)
    FROM schedule JOIN summary_rows s USING (game_id)
    LEFT JOIN first_totals t USING (game_id, team_id))"""

_DOUBLE_COLUMNS = [
    name for name, data_type in TABLES["team_games"].items() if data_type == "double"
]
# Parquet statistics leave NaN out, from which DuckDB concludes that isnan is never true.
_NAN_TO_NULL = "if({0}::VARCHAR LIKE '%nan', NULL, {0}) AS {0}"
LOG_CTE = f"""
log AS (SELECT * REPLACE ({format_each(_NAN_TO_NULL, _DOUBLE_COLUMNS)}) FROM team_games),
first_rows AS (
    SELECT * FROM log WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY row_id) = 1)"""

FORM_CTE = f"""{LOG_CTE},
form AS (
    SELECT *, {rolling_means_sql("history", FORM_MEASURES)} FROM log WHERE team_id IS NOT NULL
    WINDOW history AS (PARTITION BY team_id ORDER BY game_id, row_id)
    UNION ALL BY NAME SELECT * FROM log WHERE team_id IS NULL)"""

# The features of a game whose home and away form are the rows h and a.
FEATURE_COLUMNS = f"""
    {format_each("h.{0} AS home_rolling_{0}", MEAN_NAMES)}, 0 AS home_rolling_team_row_number,
    {format_each("a.{0} AS away_rolling_{0}", MEAN_NAMES)}, 1 AS away_rolling_team_row_number,
    {format_each("h.{0} - a.{0} AS matchup_{0}", MEAN_NAMES)}"""

MATCHUPS_CTE = f"""{FORM_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY row_id) AS place,
        count(*) OVER (PARTITION BY game_id, team_id, team_name, game_date) AS copies
    FROM form),
matchups AS (
    SELECT game_id, {format_each("h.{0} AS home_{0}, a.{0} AS away_{0}", SUMMARY_COLUMNS)},
        {FEATURE_COLUMNS}
    FROM placed h JOIN placed a USING (game_id)
    WHERE h.place = 1 AND a.place = 2 AND h.copies = 1 AND a.copies = 1)"""

GAMES_CTE = f"""{MATCHUPS_CTE},
games AS (
    SELECT *, coalesce(home_goals_for > away_goals_for, false)::INT AS home_team_win,
        row_number() OVER (ORDER BY game_id) - 1 AS row_index,
        count(*) OVER () * 4 // 5 AS train_games
    FROM matchups WHERE {format_each("matchup_{0} IS NOT NULL", MEAN_NAMES, " AND ")})"""

# Aggregates: form from a team's latest rows, which are numbered backwards from 1 as ago.
LATEST_MEANS = ", ".join(
    f"""CASE WHEN count(*) FILTER (ago <= {size} AND isfinite({name}::DOUBLE)) = {size}
        THEN avg({name}) FILTER (ago <= {size} AND isfinite({name}::DOUBLE)) END
        AS {name}_avg{size}""" for size in FORM_SIZES for name in FORM_MEASURES
)

CLOSING_FORM_CTE = f"""
closing_form AS (
    SELECT team_id, count(*) AS log_rows, max(game_id) AS last_game_id, {LATEST_MEANS}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_id DESC, row_id DESC) AS ago
        FROM team_games WHERE team_id IS NOT NULL)
    GROUP BY team_id)"""


def _csv_value(name: str, data_type: str) -> str:
    field = f"nullif(fields[list_position(header, '{name}')], '')"
    number = f"TRY_CAST({field} AS DOUBLE)"
    integer = f"CASE WHEN {number} % 1 = 0 THEN TRY_CAST({field} AS BIGINT) END"
    by_type = {
        "string": f"{integer}::VARCHAR" if name == "game_id" else field,
        "date": day(field),
        "double": f"CASE WHEN isfinite({number}) THEN {number} END",
        "bigint": integer,
    }
    return f"{by_type[data_type]} AS {name}"


CSV_LINES_CTE = f"""
split_lines AS (
    SELECT file_id, line_no::INT AS line_no, league_id, season, raw_line,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(raw_line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM gamelog_files,
        unnest(regexp_split_to_array(content, '\\r?\\n')) WITH ORDINALITY AS l(raw_line, line_no)),
csv_lines AS (
    SELECT file_id, line_no, league_id, season, raw_line,
        {", ".join(_csv_value(*column) for column in TEAM_GAME_COLUMNS.items())},
        CASE WHEN len(string_split(raw_line, '"')) % 2 = 0 OR len(fields) != len(header)
                THEN 'malformed'
            WHEN game_id IS NULL THEN 'no_game_id'
            WHEN team_id IS NULL THEN 'no_team_id' END AS reason
    FROM split_lines
    JOIN (SELECT file_id, fields AS header FROM split_lines WHERE line_no = 1) USING (file_id)
    WHERE line_no > 1 AND raw_line != ''),
records AS (SELECT * EXCLUDE (raw_line, reason) FROM csv_lines WHERE reason IS NULL),
last_records AS (
    SELECT *, count(*) OVER (PARTITION BY game_id, team_id) AS versions FROM records
    QUALIFY row_number()
        OVER (PARTITION BY game_id, team_id ORDER BY file_id DESC, line_no DESC) = 1)"""

_CORRECTABLE_COLUMNS = [
    n for n in TABLES["team_games"] if n not in ("row_id", "game_id", "team_id")
]
CORRECTED_CTE = f"""{LOG_CTE}, {CSV_LINES_CTE},
corrected AS (
    SELECT game_id, team_id, {format_each("coalesce(c.{0}, t.{0}) AS {0}", _CORRECTABLE_COLUMNS)},
        CASE WHEN t.row_id IS NULL THEN 'inserted'
            WHEN {format_each("coalesce(c.{0}, t.{0}) IS DISTINCT FROM t.{0}", _CORRECTABLE_COLUMNS, " OR ")}
                THEN 'updated'
            ELSE 'unchanged' END AS merge_action
    FROM first_rows t FULL JOIN last_records c USING (game_id, team_id))"""


def scores(table: str, keys: str) -> str:
    """Contributions and scores of every valid saved model for a table of keys and features."""
    return f"""
cells AS (
    SELECT {keys}, feature, value
    FROM (SELECT {keys}, COLUMNS('^(home_rolling|away_rolling|matchup)_')::DOUBLE FROM {table})
    UNPIVOT (value FOR feature IN (COLUMNS('^(home_rolling|away_rolling|matchup)_')))),
model_terms AS (
    SELECT model_name, intercept, len(terms) AS term_count, term_no, term,
        rank() OVER (ORDER BY saved_at DESC, model_name) = 1 AS is_newest
    FROM saved_models, unnest(list_resize(terms, greatest(len(terms), 1)))
        WITH ORDINALITY AS t(term, term_no)),
contributions AS (
    SELECT model_name, is_newest, intercept, {keys}, term_no, feature,
        term.coefficient * (value - term.center) / if(term.spread = 0, 1, term.spread)
            AS contribution
    FROM model_terms JOIN cells ON feature = term.feature
    WHERE isfinite(intercept + term.center + term.spread + term.coefficient)
    QUALIFY count(*) OVER (PARTITION BY model_name, {keys}) = term_count),
scores AS (
    SELECT model_name, is_newest, {keys},
        1 / (1 + exp(-(intercept + sum(contribution)))) AS probability,
        (probability > 0.5)::INT AS prediction
    FROM contributions GROUP BY model_name, is_newest, intercept, {keys})"""


GRADED_CTE = """
graded AS (
    SELECT model_name, season, issued_at, home_win_prob AS probability,
        coalesce(home_score > away_score, false)::INT AS actual,
        (home_win_prob > 0.5)::INT AS predicted
    FROM (SELECT DISTINCT ON (forecast_id) * FROM forecasts) JOIN game_schedule USING (game_id)
    WHERE home_win_prob BETWEEN 0 AND 1)"""
