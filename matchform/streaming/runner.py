"""Exactly-once delivery of micro-batches into a store."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from matchform.sources.scratch import materialize
from matchform.sources.store import Store

# PySpark initialises its callbacks on first use, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def run_stream(
    stream_df: DataFrame,
    store: Store,
    table: str,
    process_batch: Callable[[DataFrame], object],
    mode: str = "append",
) -> DataFrame:
    """Process each available micro-batch in its own store transaction, then return ``table``.

    The batch ID is committed with the batch's tables, so a batch that Spark replays after a restart
    is skipped if already committed. The streaming checkpoint is stored alongside the tables so that
    the two cannot be reset independently. The tables are empty until the first file arrives.
    """
    if store.notes.get("stream", table) != table:
        raise ValueError(
            f"{store.root} belongs to the stream that keeps {store.notes['stream']}"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_no", -1):
            # Stateful operators only commit their state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction():
            process_batch(batch_df)
            for name in store.tables:
                store.compact(name)
            store.notes.update(stream=table, batch_no=batch_id)

    with _CALLBACK_SETUP_LOCK:
        writer = stream_df.writeStream.foreachBatch(process_batch_once)
    query = (
        writer.outputMode(mode)
        .option("checkpointLocation", f"{store.root}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table not in store.tables:
        with store.transaction():
            process_batch(store.spark.createDataFrame([], stream_df.schema).limit(0))
            store.notes["stream"] = table
    return store.read(table)


def merge_aggregate(
    store: Store,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    fold: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally aggregate rows into a table, rewriting only files with matching keys.

    ``fold`` must aggregate by key and give the same result on raw or partially aggregated rows.
    """
    return store.merge(
        table, fold(df), keys, lambda stored, new: fold(stored.unionByName(new))
    )


def refresh_games(
    store: Store,
    df: DataFrame,
    state: str,
    fold: Callable[[DataFrame], DataFrame],
    result: str,
    derive: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge rows into a per-game ``state`` table and recompute ``result`` for affected games."""
    changes_df = materialize(fold(df))
    game_ids = changes_df.select("game_id")
    merged_df = store.merge(
        state,
        changes_df,
        ["game_id"],
        lambda stored, new: fold(stored.unionByName(new)),
    )
    store.replace_keys(
        result, game_ids, derive(merged_df.join(game_ids, "game_id", "left_semi"))
    )
