"""Tests that no responses or features are dropped on extreme but valid input."""

import json

import pytest

from matchform.functions.json_rescue import reduced_json
from matchform.learning.examples import compute_scaling_stats
from matchform.operators.game_documents import parse_summaries
from matchform.plans.training import load_archive_split, fit_balanced
from matchform.sources.tables import create_local_df
from tests import awkward_data, brute_force

DEEPLY_NESTED_JSON = "[" * 50_000 + "{}" + "]" * 50_000


def test_parses_valid_json_exceeding_spark_parser_limits(spark):
    # Synthetic response bodies, intentionally oversized or malformed.
    valid = [
        f'"x": "{"a" * 21_000_000}"',
        f'"{"k" * 60_000}": 1',
        f'"x": {"9" * 5000}',
        f'"x": {DEEPLY_NESTED_JSON}',
        '"data": [{"teamId": 2}]',
    ]
    malformed = [
        f'"x": {DEEPLY_NESTED_JSON.replace("{}", "{,}")}',
        f'"x": [{DEEPLY_NESTED_JSON}',
        '"x": NaN',
    ]
    rows = [
        ("1", 200, f'{{{field}, "data": [{{"teamId": 1}}]}}')
        for field in valid + malformed
    ]
    session = spark.newSession()
    parsed_df = parse_summaries(
        create_local_df(session, rows, "game_id string, status int, body string")
    )
    actual = parsed_df.select("reason", "entries.team_id").collect()
    assert actual[: len(valid)] == [(None, [1])] * len(valid)
    assert [row.reason for row in actual[len(valid) :]] == ["bad_json"] * len(malformed)
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


@pytest.mark.parametrize(
    "text", ['{"a": "[\\"{", "b": [1.5, null, true, -3]}', "[]", "7", '"]"']
)
def test_fallback_parser_preserves_valid_json_and_rejects_malformed_json(text):
    assert json.loads(reduced_json(text)) == json.loads(text)
    assert [reduced_json(text[:end]) for end in range(len(text))] == [None] * len(text)
    assert reduced_json(f"{text} {text}") is None


def test_coefficients_are_invariant_to_measure_offset(spark, tables, awkward, tmp_path):
    def add_offset(value):
        return None if value is None else value + 1e7

    log = [
        row | {"shots_for": add_offset(row["shots_for"])}
        for row in tables["team_games"]
    ]
    split = load_archive_split(spark, awkward_data.write(tmp_path, {"team_games": log}))
    terms = fit_balanced(split).model.terms

    expected = brute_force.fit(
        brute_force.holdout(brute_force.complete_games(awkward))[0]
    )
    actual = {term.feature: term.coefficient for term in terms}
    assert actual == pytest.approx(expected.coefficients.to_dict(), abs=1e-5)
    scales = {row.feature: row.spread for row in compute_scaling_stats(split).collect()}
    assert {term.feature: term.spread for term in terms} == pytest.approx(scales)
