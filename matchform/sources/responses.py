"""Parse each raw HTTP response body once, and separate valid responses from rejected ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.compose import with_optimizer_barrier
from matchform.functions.json_fields import is_object
from matchform.functions.json_rescue import sanitize_json
from matchform.sources.tables import read_table

RESPONSE_TABLES = {
    "schedule": "schedule_pages",
    "summary": "summary_docs",
    "boxscore": "boxscore_docs",
    "standings": "standings_docs",
}

_REQUEST_KEYS = {
    "schedule": "string(page_date)",
    "summary": "game_id",
    "boxscore": "game_id",
    "standings": "string(NULL)",
}

# Spark's parser ignores trailing content after the first JSON value, so parse the body as the
# array [body, checksum]. The checksum is at index 1 only if the body is exactly one JSON value.
_ENVELOPE = "try_parse_json(concat('[', body, ',', string(xxhash64(body)), ']'))"
_IS_FULLY_PARSED = "try_variant_get(envelope, '$[1]', 'bigint') <=> xxhash64(body)"
_DOCUMENT = "$[0]"
_PLAYER_STATS = f"{_DOCUMENT}.playerByGameStats"

# Reasons for rejecting a response; the first that applies is reported.
_REJECT_CONDITIONS = {
    "no_response": "status IS NULL",
    "bad_status": "status != 200",
    "empty_body": "coalesce(body, '') = ''",
    "bad_json": "envelope IS NULL",
    "not_object": f"NOT {is_object('envelope', _DOCUMENT)}",
}
_BOXSCORE_REJECT_CONDITIONS = _REJECT_CONDITIONS | {
    "bad_player_stats": f"NOT {is_object('envelope', _PLAYER_STATS)}"
    f" AND try_variant_get(envelope, '{_PLAYER_STATS}') IS NOT NULL"
}


class UnusableResponseError(ValueError):
    """Raised in strict mode when a response fails validation."""


def read_responses(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the raw responses of the given kind with their declared schema.

    Box scores are highly compressible, so even a small file is expensive to parse. They are
    repartitioned if the scan would leave most cores idle, which never happens for a large table.
    """
    responses_df = read_table(spark, data_dir, RESPONSE_TABLES[kind])
    parallelism = spark.sparkContext.defaultParallelism
    if kind == "boxscore" and 4 * responses_df.rdd.getNumPartitions() <= parallelism:
        return responses_df.repartition(parallelism, "seq")
    return responses_df


def document_field(path: str, data_type: str = "variant") -> str:
    """Build SQL to extract a dotted path from the parsed body, for use in ``parse_responses``."""
    return f"try_variant_get(envelope, '{_DOCUMENT}.{path}', '{data_type}')"


def parse_responses(
    responses_df: DataFrame, kind: str, **content_exprs: str
) -> DataFrame:
    """Add ``kind``, ``request_key``, ``reason`` (null if valid) and the named content columns.

    Content is extracted in the scan stage, so later shuffles move typed values instead of bodies.
    Only bodies that Spark fails to parse leave the JVM for fallback parsing.
    """
    rules = _BOXSCORE_REJECT_CONDITIONS if kind == "boxscore" else _REJECT_CONDITIONS
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    unparsed_body = F.expr(f"if(status = 200 AND NOT ({_IS_FULLY_PARSED}), body, NULL)")
    resolved = (
        f"if({_IS_FULLY_PARSED}, envelope, parse_json(concat('[', rescued, ']')))"
    )
    envelope_expr = with_optimizer_barrier(
        {"envelope": f"if(status = 200, {_ENVELOPE}, NULL)"}
    )
    parsed_df = (
        responses_df.selectExpr("*", envelope_expr)
        .withColumn("rescued", sanitize_json(unparsed_body))
        .selectExpr(
            "* EXCEPT (envelope, rescued)",
            with_optimizer_barrier({"envelope": resolved}),
        )
    )
    return parsed_df.selectExpr(
        "* EXCEPT (envelope)",
        f"'{kind}' AS kind",
        f"{_REQUEST_KEYS[kind]} AS request_key",
        with_optimizer_barrier({"reason": f"CASE {cases} END", **content_exprs}),
    )


def clear_usable_bodies(parsed_df: DataFrame) -> DataFrame:
    """Null out valid response bodies to save storage, keeping rejected ones for quarantine."""
    return parsed_df.selectExpr(
        "* EXCEPT (body)", "if(reason IS NULL, NULL, body) AS body"
    )


def usable(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses that passed validation."""
    return parsed_df.filter("reason IS NULL")


def rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their rejection reason and raw body."""
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    return rejected_df.selectExpr(
        "kind", "seq", "request_key", "status", "reason", "body"
    )


def raise_on_rejects(rejected_df: DataFrame) -> None:
    """Enforce strict mode by raising ``UnusableResponseError`` if any response was rejected."""
    if row := rejected_df.select("kind", "seq", "reason").first():
        raise UnusableResponseError(
            f"{row.kind} response {row.seq} is unusable: {row.reason}"
        )
