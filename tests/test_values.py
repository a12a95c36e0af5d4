"""Table-driven tests for scalar parsing, JSON type handling and CSV field splitting."""

from datetime import date

import pytest

from matchform.functions import json_fields, text, values
from matchform.sources.tables import create_local_df


def from_json(extract_fn):
    return lambda column: extract_fn(f"parse_json({column})")


CASES = {
    "whole_number": (
        values.whole_number,
        {
            "3": 3,
            "3.0": 3,
            "-4.": -4,
            "1e2": 100,
            "9007199254740993.0": 9007199254740993,
        }
        | dict.fromkeys(
            ["2.5", "", "NaN", "--", "1d", "0x1", "1e-999999999", "9" * 19, None]
        ),
    ),
    "real_number": (
        values.real_number,
        {"2.5": 2.5, ".5": 0.5, "-1E-3": -0.001}
        | dict.fromkeys(["NaN", "inf", "1f", ".", ""]),
    ),
    "normalized_id": (
        values.normalized_id,
        {"103.0": "103", "0": "0", "0100": "100", "9" * 45: "9" * 45, "1.5e1": "15"}
        | dict.fromkeys(["10.5", "", "abc", None]),
    ),
    "iso_date": (
        values.iso_date,
        {"2024-02-29": date(2024, 2, 29), "0000-01-01": None}
        | dict.fromkeys(
            ["2025-02-29", "2025-1-1", "2025", "2025-01-01T10:00", "2025-01-01\n"]
        ),
    ),
    "clock_seconds": (
        values.clock_seconds,
        {"0:00": 0, "12:05": 725, "100:59": 6059}
        | dict.fromkeys(["12:75", "1000:00", "--:--", "0"]),
    ),
    "season_label": (values.season_label, {"20242025": "2024_25"}),
    "json_whole": (
        from_json(json_fields.json_whole),
        {"3": 3, "3.0": 3, "3e2": 300, "-0.0": 0, "9007199254740993": 9007199254740993}
        | dict.fromkeys(["2.5", '"3"', "true", "null", "[3]", "1e30", "9" * 30]),
    ),
    "json_real": (
        from_json(json_fields.json_real),
        {"1": 1.0, "0.1": 0.1, "1e-7": 1e-7}
        | dict.fromkeys(['"0.5"', '"NaN"', "false", "{}"]),
    ),
    "json_text": (
        from_json(json_fields.json_text),
        {'" a\\u00e9\\n"': " aé\n", '""': "", "7": None}
        | dict.fromkeys(["1e400", "true", "null", '["a"]']),
    ),
    "json_type": (
        from_json(json_fields.json_type),
        {
            "null": "null",
            "-1.5": "number",
            '"null"': "text",
            "true": "other",
            "[]": "other",
        },
    ),
    "csv_fields": (
        text.csv_fields,
        {
            'a,"b, ""c""",': ["a", 'b, "c"', ""],
            ' a ,"",\\': [" a ", "", "\\"],
            '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        },
    ),
    "has_open_quote": (
        text.has_open_quote,
        {'a,"b': True, 'a,"b"""': False, "a": False},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    build_expr, expected = CASES[name]
    input_df = create_local_df(
        spark, [(value,) for value in expected], "value string"
    ).repartition(1)
    assert dict(input_df.selectExpr("value", build_expr("value")).collect()) == expected
