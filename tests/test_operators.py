"""Unit tests for operators, using handwritten rows and manually computed expected results."""

import json
from datetime import date, timedelta
from math import inf, nan

import pytest

from matchform.learning.examples import compute_class_weights, block_sizes
from matchform.operators import form, matchups, metrics, rows
from matchform.operators.cursors import walk_cursors
from matchform.operators.game_documents import extract_player_rows
from matchform.operators.timeline import Timeline
from matchform.plans import audits, documents, training
from matchform.schemas import FORM_MEASURES
from matchform.sources.responses import parse_responses
from matchform.sources.tables import read_table, create_local_df
from tests import awkward_data
from tests.comparison import assert_same_rows


def table(spark, name, records):
    return spark.createDataFrame(awkward_data.to_arrow(name, records))


def make_log(spark, *games):
    """A log from (game_id, team_id, goals) triples, in that row order."""
    records = [
        {"row_id": n, "game_id": game, "team_id": team}
        | dict.fromkeys(FORM_MEASURES, goals)
        for n, (game, team, goals) in enumerate(games)
    ]
    return table(spark, "team_games", records)


@pytest.mark.parametrize("gap", [None, nan, inf])
def test_null_or_non_finite_value_nulls_only_windows_containing_it(spark, gap):
    games = [(1, game, gap if game == 7 else float(game)) for game in range(1, 15)]
    log = create_local_df(spark, games, "team int, game int, x double")
    timeline = Timeline(log, ["team"], ["game"])
    means = [
        row.x_avg5
        for row in form.with_rolling_means(timeline, ["x"], [5])
        .orderBy("game")
        .collect()
    ]
    assert means == [None] * 5 + [3.0, 4.0] + [None] * 5 + [10.0, 11.0]


def test_game_update_affects_only_next_ten_rows_of_same_team(strained):
    games = [(f"{n:02d}", team, n % 4) for n in range(40) for team in (1, 2)]
    updated_games = [
        (game, team, 99 if (game, team) == ("15", 1) else x) for game, team, x in games
    ]
    before, after = (
        set(
            form.to_clean_table(
                form.compute_team_form(make_log(strained, *log))
            ).collect()
        )
        for log in (games, updated_games)
    )
    changed_keys = sorted((row.game_id, row.team_id) for row in after - before)
    assert changed_keys == [(str(game), 1) for game in range(16, 26)]


def test_game_ids_are_sorted_lexicographically(spark):
    log = make_log(spark, *[(str(game), 1, game) for game in range(9, 15)])
    means = dict(form.compute_team_form(log).select("game_id", "hits_avg5").collect())
    assert means == dict.fromkeys(["10", "11", "12", "13", "14"]) | {"9": 12.0}


def test_closing_form_matches_form_for_next_game(spark, awkward):
    log = read_table(spark, awkward, "team_games")
    next_games = log.selectExpr("team_id", "'z' AS game_id").distinct()
    columns = ["team_id", *form.FORM_COLUMNS]
    expected = form.compute_team_form(rows.union_batches([log, next_games])).filter(
        "game_id = 'z'"
    )
    expected = expected.filter("team_id IS NOT NULL").selectExpr(*columns).toArrow()
    for actual in (form.closing_form(log), form.get_form_as_of(log, next_games)):
        assert_same_rows(actual.selectExpr(*columns).toArrow(), expected)


def test_build_matchups_by_position(spark):
    log = make_log(
        spark,
        *[("one row", 1, 0)],
        *[("win", 20, 4), ("win", 3, 1)],
        *[
            ("third row", 1, 2),
            ("third row", 2, 2),
            ("third row", 3, 9),
            ("third row", 3, 9),
        ],
        *[("repeat", 1, 1), ("repeat", 2, 0), ("repeat", 2, 5)],
        *[("no goals", None, None), ("no goals", 2, 1)],
    )
    matchups_df = matchups.build_matchups_by_position(form.compute_team_form(log))
    assert (
        dict(matchups_df.dtypes) == matchups.MATCHUP_COLUMNS
        and len(matchups_df.columns) == 103
    )
    columns = ("game_id", "home_team_id", "away_team_id", "home_team_win")
    actual = sorted(matchups.with_label(matchups_df).select(*columns).collect())
    assert actual == [
        ("no goals", None, 2, 0),
        ("third row", 1, 2, 0),
        ("win", 20, 3, 1),
    ]


def test_schedule_matchups_negate_differences_when_sides_are_swapped(spark):
    log = make_log(
        spark, *[(f"{n:02d}", team, team) for n in range(11) for team in (3, 20)]
    )
    game = {"game_id": "10", "home_team_id": 20, "away_team_id": 3}
    schedule = table(spark, "game_schedule", [game])
    columns = ("home_team_id", "home_team_win", "matchup_hits_avg10")
    by_position = matchups.complete_games(
        matchups.build_matchups_by_position(form.compute_team_form(log))
    )
    by_schedule = matchups.build_matchups_by_schedule(
        form.compute_team_form(log), schedule
    )
    assert matchups.with_label(by_position).select(*columns).collect() == [
        (3, 0, -17.0)
    ]
    assert by_schedule.select(*columns).collect() == [(20, 1, 17.0)]


def test_form_join_is_null_safe_for_dates_and_names(spark):
    log = make_log(spark, *[(str(n), 1, n) for n in range(7)], ("6", 1, 0))
    joined_df = matchups.join_form(
        log, form.to_clean_table(form.compute_team_form(log))
    )
    actual = sorted(joined_df.select("row_id", "hits_avg5", "form_rows").collect())
    assert actual[4:] == [(4, None, 1), (5, 2.0, 1), (6, None, 2), (7, None, 2)]


def test_feature_sets_exclude_current_game_stats():
    feature_sets = (matchups.FEATURES, matchups.MEAN_FEATURES, matchups.SIDE_FEATURES)
    assert [len(features) for features in feature_sets] == [74, 72, 48]
    assert all(
        "_avg" in name or name.endswith("row_number") for name in matchups.FEATURES
    )


def test_every_game_is_in_training_split_or_dropped_games_audit(spark, tables, awkward):
    jobs = (training.training_split, audits.dropped_games)
    game_ids = [row.game_id for job in jobs for row in job(spark, awkward).collect()]
    assert sorted(game_ids) == sorted({row["game_id"] for row in tables["team_games"]})


def test_block_sizes():
    assert block_sizes(30) == (8, 8, 8, 6)
    assert block_sizes(1001) == (135, 133, 133, 133, 133, 133, 201)


def test_balanced_class_weights(spark):
    labels = create_local_df(spark, [(1,), (1,), (1,), (0,)], "home_team_win int")
    assert dict(compute_class_weights(labels, 4).collect()) == {1: 2 / 3, 0: 2.0}


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    records = [
        ("a", 0, 0.1),
        ("a", 0, 0.5),
        ("a", 1, 0.5),
        ("a", 1, 0.9),
        ("b", 1, 1.0),
    ]
    predictions = create_local_df(
        spark, records, "model string, home_team_win int, probability double"
    )
    columns = ("model", "roc_auc", "accuracy", *metrics.CONFUSION_CELLS.values())
    actual = metrics.evaluate(predictions, ["model"]).select(*columns)
    assert sorted(actual.collect()) == [
        ("a", 0.875, 0.75, 2, 0, 1, 1),
        ("b", None, 1.0, 0, 0, 0, 1),
    ]
    assert metrics.evaluate(predictions).first().roc_auc == 5.5 / 6


def test_fold_summary_uses_population_stddev(spark):
    scores = create_local_df(spark, [(0.5,), (0.7,)], "roc_auc double")
    (summary,) = metrics.summarize_folds(scores).collect()
    assert tuple(summary) == pytest.approx((2, 2, 0.6, 0.1))


def test_sum_by_aggregates_all_numeric_columns(spark):
    schema = "k int, a int, b double, c string"
    df = create_local_df(spark, [(1, 2, None, "x"), (1, 3, None, "y")], schema)
    assert rows.sum_by(df, ["k"]).collect() == [(1, 5, 0.0)]


def test_missing_measure_defaults_to_zero_and_explicit_null_is_preserved(spark):
    body = '{"playerByGameStats": {"homeTeam": {"forwards": [{"hits": 2}, {"hits": null}, 5, {}]}}}'
    boxscores = table(spark, "boxscore_docs", [{"seq": 1, "status": 200, "body": body}])
    assert [row.hits for row in extract_player_rows(boxscores).collect()] == [
        2,
        None,
        0,
    ]


def test_response_body_must_be_single_json_object(spark):
    # Synthetic response bodies, including intentionally malformed ones.
    reasons = {
        '{"a": 1, "a": 2}': None,
        " {}\n": None,
        "[]": "not_object",
        "": "empty_body",
    }
    reasons |= dict.fromkeys(["{", "{} x", "{}]", "{},{}", "{},0] ", " "], "bad_json")
    responses = table(
        spark, "summary_docs", [{"status": 200, "body": body} for body in reasons]
    )
    assert (
        dict(parse_responses(responses, "summary").select("body", "reason").collect())
        == reasons
    )


def test_cursor_pagination_has_no_page_limit(spark):
    days = [date(2025, 10, 1) - timedelta(offset) for offset in range(20_000)]
    pages = [
        {"seq": seq, "league_id": 1, "page_date": day, "status": 200}
        | {"body": json.dumps({"nextStartDate": str(cursor)})}
        for seq, (day, cursor) in enumerate(zip(days, days[1:] + days[5:6]))
    ]
    pages.append({"seq": -1, "league_id": 2, "page_date": days[0], "status": 500})
    visits = sorted(
        walk_cursors(table(spark, "schedule_pages", pages), days[0], days[0]).collect()
    )
    assert visits.pop() == (2, 1, days[0], None, "missing")
    assert [visit.page_date for visit in visits] == days
    assert [visit.outcome for visit in visits] == ["next"] * 19_999 + ["loop"]


def test_missing_game_date_can_fall_back_to_schedule_day(spark, awkward):
    def get_game_dates(**options):
        games = documents.completed_schedule(spark, awkward, **options)
        return dict(games.select("game_id", "game_date").collect())

    original = get_game_dates()
    filled = get_game_dates(date_from_day=True)
    assert all(filled[game] == day for game, day in original.items() if day)
    assert list(filled.values()).count(None) < list(original.values()).count(None)
