"""Check that the store publishes tables atomically and rewrites only affected files."""

from unittest import mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from matchform.plans.team_log import upsert_team_games
from matchform.sources.csv_files import read_csv
from matchform.sources.scratch import get_checkpoint_dir
from matchform.sources.store import Store
from matchform.sources.tables import create_local_df
from tests import awkward_data
from tests.comparison import run_sql
from tests.traffic import shuffled


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key int, value string").coalesce(1)


def content(spark, root, table="t"):
    return sorted(Store(spark, root).read(table).collect())


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.overwrite("t", make_key_value_df(spark, (1, "old")))
    with pytest.raises(KeyError), store.transaction():
        store.overwrite("t", make_key_value_df(spark, (1, "new")))
        store.overwrite("other", make_key_value_df(spark))
        store.notes["done"] = True
        assert content(spark, tmp_path) == [(1, "old")]
        raise KeyError
    for reader in (store, Store(spark, tmp_path)):
        assert (reader.tables, reader.notes) == (["t"], {})
        assert reader.read("t").collect() == [(1, "old")]
    store.append("t", make_key_value_df(spark, (2, "later")))
    assert len(store.unused_files()) == 2


def test_unused_files_excludes_unmanaged_files_and_in_progress_writes(spark, tmp_path):
    store = Store(spark, tmp_path)
    (tmp_path / "notes.txt").write_text("someone else's file")
    Store(spark, tmp_path / "nested").overwrite("t", make_key_value_df(spark, (1, "a")))
    store.publish_folder("model", make_key_value_df(spark, (1, "a")).write.json)
    with store.transaction():
        store.overwrite("t", make_key_value_df(spark, (1, "a")))
        assert Store(spark, tmp_path).unused_files() == []


def test_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    first_writer.overwrite("t", make_key_value_df(spark, (1, "first")))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite("t", make_key_value_df(spark, (1, "second")))
    assert content(spark, tmp_path) == [(1, "first")]


def test_upsert_rewrites_only_affected_files(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append("t", make_key_value_df(spark, (1, "a"), (2, "b")))
    store.append("t", make_key_value_df(spark, (3, "c")))
    affected_file, unaffected_file = store.files("t")
    store.upsert("t", make_key_value_df(spark, (2, "B"), (4, "D")), ["key"])
    assert content(spark, tmp_path) == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]
    assert unaffected_file in store.files("t") and store.unused_files() == [
        affected_file
    ]

    store.replace_keys(
        "t",
        make_key_value_df(spark, (1, ""), (3, "")).select("key"),
        make_key_value_df(spark, (3, "C")),
    )
    assert content(spark, tmp_path) == [(2, "B"), (3, "C"), (4, "D")]


def test_upsert_shuffles_rewritten_rows_once(spark, tmp_path):
    session, num_rows = spark.newSession(), 2000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, tmp_path)
    store.append(
        "t",
        make_key_value_df(
            session, (None, "old"), *((key, "old") for key in range(num_rows))
        ),
    )
    with shuffled(session) as shuffle_metrics:
        store.upsert(
            "t",
            make_key_value_df(session, (None, "new"), (5, "new"), (5, "twin")),
            ["key"],
        )
    assert num_rows < shuffle_metrics["rows"] < 1.1 * num_rows
    assert store.read("t").count() == num_rows + 3
    changed = store.read("t").filter("key IS NULL OR key = 5").collect()
    assert set(changed) == {(None, "old"), (None, "new"), (5, "new"), (5, "twin")}


def test_partition_overwrite_handles_special_characters_and_empty_input(
    spark, tmp_path
):
    root = tmp_path / "with space"
    special_value = "a/b=c *%"
    store = Store(spark, root)
    store.overwrite(
        "t",
        make_key_value_df(spark, (1, special_value), (2, "plain")),
        partition_by="value",
    )
    store.overwrite_partition(
        "t", make_key_value_df(spark, (3, None)), "value", special_value
    )
    assert content(spark, root) == [(2, "plain"), (3, special_value)]
    for value in (special_value, "plain"):
        store.overwrite_partition("t", make_key_value_df(spark), "value", value)
    assert content(spark, root) == []


def test_compaction_preserves_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    for key in range(3):
        store.append("t", make_key_value_df(spark, (key, "x")))
        store.compact("t", tolerated=2)
    assert len(store.files("t")) == 1 and content(spark, tmp_path) == [
        (k, "x") for k in range(3)
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text(' ,"\\\r\n\t#\x00aé '), max_size=200))
@example(["", None, '"', '""', " x ", "a\r\nb", "x" * 100_000, "NULL", "\\", '\\"'])
def test_csv_round_trip_preserves_strings(spark, values):
    rows = list(enumerate(values))
    store = Store(spark)
    store.overwrite_csv("t", make_key_value_df(spark, *rows))
    assert sorted(store.read("t").collect()) == rows


def test_csv_overwrite_removes_stale_parts_and_preserves_unmanaged_files(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    unmanaged_file = tmp_path / "t" / "_notes.txt"
    store.overwrite_csv("t", spark.range(0, 30, 1, 3))
    unmanaged_file.write_text("someone else's file")
    with pytest.raises(KeyError), store.transaction():
        store.overwrite_csv("t", spark.range(5))
        raise KeyError
    assert spark.read.csv(str(tmp_path / "t"), header=True).count() == 30

    store.overwrite_csv("t", spark.range(7, 9, 1, 1))
    assert spark.read.csv(str(tmp_path / "t"), header=True).collect() == [
        ("7",),
        ("8",),
    ]
    assert unmanaged_file.exists() and {path.name for path in tmp_path.iterdir()} == {
        "t",
        "_versions",
    }


def test_publishing_avoids_per_file_jvm_calls(spark, tmp_path):
    client = spark.sparkContext._gateway._gateway_client

    def count_jvm_calls(num_files):
        store = Store(spark, tmp_path / str(num_files))
        with mock.patch.object(
            client, "send_command", wraps=client.send_command
        ) as spy:
            store.overwrite("t", spark.range(0, num_files, 1, num_files))
            store.append("t", spark.range(0, num_files, 1, num_files))
        assert len(store.files("t")) == 2 * num_files and len(store.version("t")) < 300
        return sum(call.args[0].startswith("c\n") for call in spy.call_args_list)

    assert count_jvm_calls(2) + 50 > count_jvm_calls(150)


def test_recent_corrections_read_and_rewrite_few_files(spark, sample, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log = run_sql(
        "FROM team_games WHERE team_id > 0 ORDER BY game_id", sample
    ).to_pylist()
    data_dir = awkward_data.write(
        tmp_path / "data", {"team_games": log, "gamelog_files": []}
    )
    upsert_team_games(session, data_dir, tmp_path)
    files_before = set(Store(spark, tmp_path).files("corrected_log"))

    lines = [f"{row['game_id']},{row['team_id']},999" for row in log[-100:]]
    file = {"file_id": 1, "content": "\n".join(["game_id,team_id,hits", *lines])}
    awkward_data.write(tmp_path / "data", {"gamelog_files": [file]}, part=1)
    corrected_df = upsert_team_games(session, data_dir, tmp_path).filter("hits = 999")
    store = Store(spark, tmp_path)
    assert corrected_df.count() == len(set(lines))
    assert (
        len(files_before) >= 32
        and len(files_before - set(store.files("corrected_log"))) == 1
    )
    matched_df = store.matching(
        "corrected_log", create_local_df(spark, [("12",)], "game_id string")
    )
    assert (
        "EqualTo(game_id,12)"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "log.csv").write_text("game_id,share,name\n1,0.5,\n2,,x\n")
    assert read_csv(spark, str(tmp_path)).collect() == [(1, 0.5, None), (2, None, "x")]


def mock_cluster_session(configured_dir, current_dir):
    context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": current_dir})
    return mock.Mock(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None, None))


@pytest.mark.parametrize(
    ("current", "switches"),
    [(None, True), ("file:/local/1f", True), ("hdfs://host/shared/1f", False)],
)
def test_uses_configured_checkpoint_dir(current, switches):
    session = mock_cluster_session("hdfs:///shared/", current)
    get_checkpoint_dir(session)
    assert session.sparkContext.setCheckpointDir.called == switches
