"""DuckDB reference query for the job in ``exports``."""

from matchform.operators.form import FORM_IDENTITY
from matchform.operators.matchups import MATCHUP_COLUMNS
from matchform.plans.shared_sql import COLLECTED_CTE, MATCHUPS_CTE, MEAN_NAMES
from matchform.schemas import ROSTER_TOTALS, TABLES, TEAM_GAME_COLUMNS, TEAM_GAME_KEY

_LOG_COLUMNS = TABLES["team_games"]
_MEAN_COLUMNS = dict.fromkeys(MEAN_NAMES, "double")
_EXPORTED_TABLES = {
    "schedule": (
        "schedule",
        {
            n: t
            for n, t in TABLES["game_schedule"].items()
            if n not in ("league_id", "season")
        },
    ),
    "team_game": ("collected", TEAM_GAME_COLUMNS),
    "team_summary": (
        "collected",
        {n: t for n, t in TEAM_GAME_COLUMNS.items() if n not in ROSTER_TOTALS},
    ),
    "roster_totals": (
        "first_totals SEMI JOIN schedule USING (game_id)",
        {name: _LOG_COLUMNS[name] for name in (*TEAM_GAME_KEY, *ROSTER_TOTALS)},
    ),
    "form_full": ("form", _LOG_COLUMNS | _MEAN_COLUMNS),
    "form_clean": (
        "form",
        {name: _LOG_COLUMNS[name] for name in FORM_IDENTITY} | _MEAN_COLUMNS,
    ),
    "matchups": ("matchups", MATCHUP_COLUMNS),
}
_AMOUNT_TEMPLATES = {
    "string": "nullif(length({0}), 0)",
    "date": "{0} - DATE '1970-01-01'",
}
_MAGNITUDE_TEMPLATE = """CASE WHEN isfinite({0}::DOUBLE) THEN abs({0}::DOUBLE)
    WHEN isinf({0}::DOUBLE) THEN 0 END"""


def _control_totals_sql(table: str, source: str, columns: dict[str, str]) -> str:
    stat_exprs = []
    for name, data_type in columns.items():
        amount_expr = _AMOUNT_TEMPLATES.get(data_type, _MAGNITUDE_TEMPLATE).format(name)
        output_name = (
            name.replace("_avg", "_rolling_") if table == "form_full" else name
        )
        stat_exprs.append(
            f"""struct_pack(column_name := '{output_name}', row_count := count(*),
                empty_count := count(*) - count({amount_expr}),
                control_total := coalesce(sum({amount_expr}), 0)::DOUBLE)"""
        )
    return f"""SELECT '{table}' AS table_name, unnest(figures, recursive := true)
        FROM (SELECT [{", ".join(stat_exprs)}] AS figures FROM {source})"""


EXPORT_STAGE_TABLES = f"""
WITH {COLLECTED_CTE}, {MATCHUPS_CTE}
{" UNION ALL ".join(_control_totals_sql(table, *spec) for table, spec in _EXPORTED_TABLES.items())}"""
