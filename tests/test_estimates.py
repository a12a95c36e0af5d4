"""Check approximation error bounds and compare name normalization with a Python reference."""

import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchform.plans import (
    audits,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    reports,
)
from tests import awkward_data
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_approx_roc_auc_is_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = run_sql(forecasts_sql.SEASON_ROC_AUC, data_dir)
    assert_same_rows(
        forecasts.approx_roc_auc(spark, data_dir).toArrow(), exact, tolerance=0.005
    )


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_approx_form_quantiles_are_within_rank_error(request, spark, data):
    data_dir = request.getfixturevalue(data)
    form = run_sql(features_sql.BUILD_FORM, data_dir).to_pandas()
    rows = features.approx_form_quantiles(spark, data_dir).collect()
    assert len(rows) == form.season.nunique() * 12 * 7
    for season, measure, percentile, count, estimate in rows:
        values = form[form.season == season][f"{measure}_rolling_10"].dropna()
        min_rank = sum(values < estimate - 1e-9) + 1
        max_rank = sum(values < estimate + 1e-9)
        assert count == len(values) and min_rank <= max_rank
        target_rank = count * percentile / 100
        assert (
            abs(np.clip(target_rank, min_rank, max_rank) - target_rank)
            <= 0.001 * count + 1
        )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    lines = [
        {
            "season": str(n % 2),
            "player_id": n // 3,
            "team_id": n % 5 or None,
            "game_id": str(n),
        }
        for n in range(120_000)
    ]
    lines.append({"season": "odd", "game_id": "", "team_id": 0})
    data_dir = awkward_data.write(tmp_path, {"player_lines": lines})
    before = sorted(reports.approx_distinct_players(spark, data_dir).collect())
    id_columns = ("player_id", "team_id", "game_id")
    for season, line_count, *estimates in before:
        season_lines = [line for line in lines if season in (line["season"], "ALL")]
        exact = [
            len({line.get(column) for line in season_lines} - {None})
            for column in id_columns
        ]
        assert line_count == len(season_lines) and estimates == pytest.approx(
            exact, rel=0.05
        )

    data_dir = awkward_data.write(tmp_path, {"player_lines": lines[::-7]}, part=1)
    after = sorted(reports.approx_distinct_players(spark, data_dir).collect())
    assert [row[2:] for row in after] == [row[2:] for row in before] and len(
        before
    ) == 4


def test_team_name_variants_match_reference(spark, tables, awkward):
    groups = defaultdict(list)
    for row in tables["team_games"]:
        normalized = unicodedata.normalize("NFKC", row["team_name"] or "").lower()
        if (key := re.sub(r"\s+", " ", normalized).strip()) and row[
            "team_id"
        ] is not None:
            groups[row["team_id"], key].append(row)
    expected = []
    for key, rows in groups.items():
        counts, game_ids = Counter(r["team_name"] for r in rows), [
            r["game_id"] for r in rows
        ]
        most_common = min(counts, key=lambda name: (-counts[name], name))
        expected.append(
            (*key, most_common, len(rows), len(counts), min(game_ids), max(game_ids))
        )

    actual = sorted(audits.team_name_variants(spark, awkward).collect())
    assert actual == sorted(expected)
    spellings = {(row.team_id, row.name_key): row.spellings for row in actual}
    assert spellings[7, "wayfarers"] == 4 and spellings[11, 'oakvale, "élans"'] == 2
