"""Check that sliced windows and salted joins exactly match standard windows and joins."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchform.operators.skew import HotKeys, lookup, lookup_small, get_max_slices
from matchform.operators.timeline import (
    ROW_NUMBER,
    RollingAggregate,
    RunningSum,
    Timeline,
)
from matchform.session import SLICE_ROWS_KEY
from matchform.sources.tables import create_local_df

SCHEMA = "entity int, step string, id int, value int"


def group_rows_by_entity(rows):
    ordered = sorted(
        rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "", r[2])
    )
    return [list(history) for _, history in groupby(ordered, key=lambda row: row[0])]


def assert_matches_reference(spark, rows, sample_rows=None):
    sample_df = (
        None if sample_rows is None else create_local_df(spark, sample_rows, SCHEMA)
    )
    timeline = Timeline(
        create_local_df(spark, rows, SCHEMA), ["entity"], ["step", "id"], like=sample_df
    )
    actual_df = timeline.with_columns(
        recent=RollingAggregate("collect_list(id)", 10),
        number=ROW_NUMBER,
        so_far=RunningSum("value"),
    )
    expected = [
        (
            row[2],
            [prior_row[2] for prior_row in history[max(index - 10, 0) : index]],
            index + 1,
            sum(prior_row[3] or 0 for prior_row in history[: index + 1]),
        )
        for history in group_rows_by_entity(rows)
        for index, row in enumerate(history)
    ]
    assert sorted(
        actual_df.select("id", "recent", "number", "so_far").collect()
    ) == sorted(expected)

    middle_rows = (
        timeline.rows_at(["history_rows DIV 2"]).select("id", "history_rows").collect()
    )
    assert sorted(middle_rows) == sorted(
        (h[len(h) // 2][2], len(h)) for h in group_rows_by_entity(rows)
    )


def session_with_slice_size(spark, slice_rows):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_KEY, str(slice_rows))
    return session


def generate_random_rows(rng, num_rows):
    steps = [None, *map(str, range(30))]
    return [
        (
            rng.choice([7, 7, 7, None, 1, 9]),
            rng.choice(steps),
            row_id,
            rng.choice([None, -2, 1, 5]),
        )
        for row_id in range(num_rows)
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 99), st.integers(0, 250), st.sampled_from([1, 3, 12, 70]))
def test_sliced_window_matches_reference_for_any_slice_size(
    spark, seed, num_rows, slice_rows
):
    assert_matches_reference(
        session_with_slice_size(spark, slice_rows),
        generate_random_rows(random.Random(seed), num_rows),
    )


def test_unrepresentative_sample_does_not_affect_results(spark):
    duplicate_rows = [
        (7, step, 0, 0) for step in ("", "15", "15x", "15y", "zzz") for _ in range(20)
    ]
    unmatched_rows = [(4, str(step), 0, 0) for step in range(30)]
    assert_matches_reference(
        session_with_slice_size(spark, 2),
        generate_random_rows(random.Random(1), 150),
        duplicate_rows + unmatched_rows,
    )


def test_window_handles_duplicate_boundaries_and_empty_slices(spark):
    steps = [step for step in range(8) for _ in range(1 if step % 3 else 25)]
    df = create_local_df(
        session_with_slice_size(spark, 2), [(step,) for step in steps], "step int"
    )
    actual_df = Timeline(df, [], ["step"]).with_columns(
        n=ROW_NUMBER, recent=RollingAggregate("sum(step)", 4)
    )
    assert sorted(actual_df.select("n", "step", "recent").collect()) == [
        (index + 1, step, sum(steps[max(index - 4, 0) : index]) if index else None)
        for index, step in enumerate(steps)
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame of 300,000 rows, a third of which have key 7."""
    key_expr = "if(id % 3 = 0, 7, 10 + id % 1000) AS key"
    return spark.range(0, 300_000, 1, 8).selectExpr(key_expr, "id")


@pytest.fixture
def fixed_tasks(spark):
    """Disable AQE and auto-broadcast so Spark neither coalesces partitions nor skips the shuffle."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SLICE_ROWS_KEY: "1000",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


def count_hot_key_rows_per_task(df):
    hot_key_df = df.selectExpr("*", "spark_partition_id() AS task").filter(
        "key = 7 AND result > 0"
    )
    return [count for _, count in hot_key_df.groupBy("task").count().collect()]


def test_hot_window_key_is_distributed_across_tasks(skewed, fixed_tasks):
    counts = count_hot_key_rows_per_task(
        Timeline(skewed, ["key"], ["id"]).with_columns(result=ROW_NUMBER)
    )
    assert sum(counts) == 100_000 and max(counts) < 50_000


def test_hot_join_key_is_distributed_across_tasks(spark, skewed, fixed_tasks):
    lookup_df = spark.range(2000).selectExpr("id AS key", "id AS result")
    counts = count_hot_key_rows_per_task(lookup(skewed, lookup_df, ["key"]))
    assert sum(counts) == 100_000 and max(counts) < 50_000


def test_hot_key_broadcast_size_is_bounded(spark):
    session = session_with_slice_size(spark, 1)
    df = session.range(100_000).selectExpr("if(id % 3 = 0, 7, int(sqrt(id))) AS key")
    salt_counts = [row._ways for row in HotKeys(df, ["key"]).ways.collect()]
    assert 0 < len(salt_counts) <= get_max_slices(session) and sum(
        salt_counts
    ) <= 2 * get_max_slices(session)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookups_match_standard_join(strained, how):
    df = create_local_df(strained, generate_random_rows(random.Random(2), 200), SCHEMA)
    names = [(7, "a"), (1, "b"), (None, "c"), (5, "d")]
    lookup_df = create_local_df(strained, names, "entity int, name string")
    padded_df = lookup_df.union(
        strained.range(100, 200).selectExpr("int(id)", "'unmatched'")
    )
    expected_df = df.join(lookup_df, ["entity"], how)
    for join_fn, right_df in (
        (lookup, lookup_df),
        (lookup_small, lookup_df),
        (lookup_small, padded_df),
    ):
        actual_df = join_fn(df, right_df, ["entity"], how)
        assert actual_df.columns == expected_df.columns
        assert Counter(actual_df.collect()) == Counter(expected_df.collect())
