"""Exact deduplication with stateful streaming, using only built-in Spark functions.

Spark's RocksDB state store keeps one entry per digest indefinitely: the id and location of the
first document with that digest. Text is never stored in state. A later document with the same
digest is a candidate, and counts as a duplicate only after both full texts are fetched and compared.
"""

import re
import string
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from matchform.llm.staging import Staging, settings, stage_persistent_table
from matchform.operators.rows import keep_first, summarize
from matchform.operators.skew import lookup
from matchform.sources.scratch import broadcast_if_small, resolve_output_dir

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition preallocates 4 MB of disk, regardless of its size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_INPUT_SCHEMA = "doc_id bigint, text string"
_MEMBER_SCHEMA = (
    "doc_id bigint, text_sha256 string, first_id bigint, collision string, batch bigint"
)
# ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
_NORMALISED_TEXT = f"""coalesce(if(
    octet_length(text) = length(text),
    lower(text),
    translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')), '')"""
_LOCATOR_COLUMNS = ("_metadata.file_path AS file", "_metadata.row_index AS row")


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    digest_bytes: int = 16,
) -> DataFrame:
    """Ingest new Parquet files from a directory or glob and report duplicates across all runs.

    Texts are duplicates if they are identical after ASCII lowercasing. State and results are stored
    in ``output``; a later call with the same directory reads only new files, plus the older files
    that its digest matches refer to. Source files must therefore not be moved. A smaller
    ``digest_bytes`` shrinks the state and produces more candidates, without changing the result.

    Returns one row per document with ``keep_id`` (the largest id in its duplicate group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``first_id`` (the stable
    id stored in state for its digest). Null text is treated as empty. Rows with a null id are
    dropped. For duplicate ids the earliest batch wins, with ties broken by the smallest hash.
    Extra columns are ignored. The result is empty if there are no input files or rows.
    """
    output_dir = resolve_output_dir(spark, output)
    reader = spark.readStream.schema(_INPUT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hashed_docs = (
        reader.parquet(source)
        .filter("doc_id IS NOT NULL")
        .selectExpr(
            "doc_id", f"sha2({_NORMALISED_TEXT}, 256) AS text_sha256", *_LOCATOR_COLUMNS
        )
        .selectExpr("*", f"unhex(left(text_sha256, {2 * digest_bytes})) AS digest")
    )
    # The stateful query reads its input twice, so hash the texts once into a narrow ledger table.
    ledger_path = f"{output_dir}/ledger"
    _run_stream_to_completion(
        hashed_docs.writeStream.format("parquet").option("path", ledger_path),
        f"{output_dir}/_hashing",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with Staging(batch.sparkSession) as staging:
            verified = _detect_hash_collisions(staging.table(batch), staging)
            verified.selectExpr("*", f"{batch_id}L AS batch").write.parquet(
                members_path, "append"
            )

    members_path = f"{output_dir}/members"
    spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{_MEMBER_SCHEMA}>>))"
    ).write.parquet(members_path, "ignore")
    updates = _with_state(
        spark.readStream.schema(hashed_docs.schema).parquet(ledger_path)
    )
    with settings(spark, _ROCKSDB_STATE_CONF):
        _run_stream_to_completion(
            updates.writeStream.outputMode("update").foreachBatch(write_batch),
            f"{output_dir}/_state",
        )
    return _resolve_duplicate_groups(
        spark.read.schema(_MEMBER_SCHEMA).parquet(members_path)
    )


def _run_stream_to_completion(writer, checkpoint_dir: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _with_state(hashed_docs: DataFrame) -> DataFrame:
    """Union each micro-batch's rows with the state ``entry`` for each of their digests.

    There is no watermark, so entries never expire. Entries are ordered by batch timestamp first,
    so a later batch never overwrites one.
    """
    timestamped = hashed_docs.selectExpr("*", "current_timestamp() AS seen_at")
    entries = summarize(
        timestamped, ["digest"], entry="min(struct(seen_at, doc_id, file, row))"
    )
    return hashed_docs.unionByName(entries, allowMissingColumns=True)


def _detect_hash_collisions(batch: DataFrame, staging: Staging) -> DataFrame:
    """Return new rows with ``first_id``, and their text as ``collision`` on a digest collision."""
    entries = batch.filter("entry IS NOT NULL").selectExpr(
        "digest",
        "entry.doc_id AS first_id",
        "entry.file AS first_file",
        "entry.row AS first_row",
    )
    new_docs = batch.filter("entry IS NULL").drop("entry")
    new_docs = staging.table(lookup(new_docs, entries, ["digest"]))
    candidates = new_docs.filter("file != first_file OR row != first_row")
    first_seen = candidates.selectExpr(
        "digest", "first_file AS file", "first_row AS row"
    ).distinct()
    locators = staging.table(
        candidates.selectExpr("digest", "file", "row", "true AS hit").unionByName(
            first_seen.selectExpr("*", "false AS hit")
        )
    )
    texts = staging.table(_fetch_texts(locators))
    originals = texts.filter("NOT hit").selectExpr("digest", "text AS original")
    collisions = (
        lookup(texts.filter("hit"), originals, ["digest"])
        .filter("text != original")
        .selectExpr("file", "row", "text AS collision")
    )
    verified = new_docs.join(collisions, ["file", "row"], "left")
    return verified.select("doc_id", "text_sha256", "first_id", "collision")


def _fetch_texts(locators: DataFrame) -> DataFrame:
    """Add the normalised ``text`` for each locator, scanning only the referenced files."""
    files = [row.file for row in locators.select("file").distinct().collect()]
    if not files:
        return locators.selectExpr("*", "'' AS text")
    documents = locators.sparkSession.read.schema(_INPUT_SCHEMA).parquet(
        *map(_uri_to_escaped_path, files)
    )
    matched = documents.selectExpr("text", *_LOCATOR_COLUMNS).join(
        broadcast_if_small(locators), ["file", "row"]
    )
    return matched.selectExpr("* EXCEPT (text)", f"{_NORMALISED_TEXT} AS text")


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _resolve_duplicate_groups(members: DataFrame) -> DataFrame:
    """Pick the document to keep per group. Deduplicating by id also makes replays idempotent."""
    members = stage_persistent_table(
        keep_first(members, ["doc_id"], ["batch", "text_sha256"]).selectExpr(
            "*", "struct(text_sha256, collision) AS content"
        )
    )
    groups = stage_persistent_table(
        summarize(members, ["content"], keep_id="max(doc_id)", group_size="count(*)")
    )
    return lookup(members, groups, ["content"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
        "first_id",
    )
