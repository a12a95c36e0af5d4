"""Streaming jobs for the raw schedule pages, summaries and box scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.learning.model import load_latest_model
from matchform.learning.scoring import get_compatible_model, with_prediction
from matchform.operators.form import closing_form
from matchform.operators.game_documents import (
    get_usable_documents,
    parse_boxscores,
    parse_summaries,
    extract_team_summaries,
    team_totals,
    with_roster_totals,
)
from matchform.operators.matchups import to_side_features, with_derived_features
from matchform.operators.rows import (
    keep_first,
    keep_last,
    summarize,
    union_batches,
    drop_null_rows,
)
from matchform.operators.schedule import SCORES, TEAM_IDS, explode_listings, parse_pages
from matchform.operators.skew import lookup
from matchform.plans.scoring import read_saved_models
from matchform.schemas import SIDES
from matchform.sources.responses import (
    RESPONSE_TABLES,
    rejects,
    usable,
    clear_usable_bodies,
)
from matchform.sources.scratch import materialize
from matchform.sources.store import Store
from matchform.sources.tables import read_table, stream_table
from matchform.streaming.runner import merge_aggregate, refresh_games, run_stream

__all__ = [
    "stream_game_states",
    "stream_roster_totals",
    "stream_team_games",
    "stream_score_listings",
    "stream_fetch_health",
]

# HTTP status codes that the collector retries.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


def stream_game_states(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain ``game_states`` with the latest listing for each game as schedule pages arrive."""
    pages = stream_table(spark, data_dir, "schedule_pages", batch_files)
    listings = explode_listings(parse_pages(pages, ["listed_on", *TEAM_IDS, *SCORES]))
    states = listings.filter("game_id IS NOT NULL").selectExpr(
        "game_id",
        "listed_on AS game_date",
        "game_state",
        *TEAM_IDS,
        *SCORES,
        "seq",
        "listing_no",
        "1L AS listings",
    )
    store = Store(spark, output)

    def get_latest_listings(df: DataFrame) -> DataFrame:
        return keep_last(
            df, ["game_id"], ["seq", "listing_no"], listings="sum(listings)"
        )

    def process_batch(batch_df: DataFrame) -> None:
        merge_aggregate(
            store, "game_states", batch_df, ["game_id"], get_latest_listings
        )

    stored_df = run_stream(states, store, "game_states", process_batch)
    return stored_df.drop("seq", "listing_no")


def _quarantine(store: Store, parsed_df: DataFrame) -> DataFrame:
    """Append a batch's rejects to ``rejected_responses``, and return its usable responses."""
    parsed_df = materialize(clear_usable_bodies(parsed_df))
    store.append("rejected_responses", rejects(parsed_df))
    return usable(parsed_df)


def stream_roster_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain ``roster_totals`` from each game's earliest usable box score, even if it is late."""
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        refresh_games(
            store,
            get_usable_documents(_quarantine(store, batch_df), "sides"),
            state="first_boxscores",
            fold=lambda df: keep_first(df, ["game_id"], ["seq"]),
            result="roster_totals",
            derive=team_totals,
        )

    boxscores = stream_table(spark, data_dir, "boxscore_docs", batch_files)
    return run_stream(parse_boxscores(boxscores), store, "roster_totals", process_batch)


def stream_team_games(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain ``team_games`` from each game's latest summary and box score, in any arrival order.

    A revision replaces the earlier document entirely, so it can also delete a team's row.
    """
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        refresh_games(
            store,
            _quarantine(store, batch_df).selectExpr(
                "game_id", "kind", "seq", "entries", "sides"
            ),
            state="latest_documents",
            fold=lambda df: keep_last(df, ["game_id", "kind"], ["seq"]),
            result="team_games",
            derive=lambda df: with_roster_totals(
                extract_team_summaries(df), team_totals(df)
            ),
        )

    summaries = parse_summaries(
        stream_table(spark, data_dir, "summary_docs", batch_files)
    )
    boxscores = parse_boxscores(
        stream_table(spark, data_dir, "boxscore_docs", batch_files)
    )
    return run_stream(
        union_batches([summaries, boxscores]), store, "team_games", process_batch
    )


def stream_score_listings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
    models: str | None = None,
) -> DataFrame:
    """Append each matchup to ``predictions`` once, when it first appears on a schedule page.

    Games are scored with the archive's closing form and the latest saved model.
    """
    keys = ["game_id", *TEAM_IDS]
    form = materialize(closing_form(read_table(spark, data_dir, "team_games")))
    model = get_compatible_model(
        load_latest_model(read_saved_models(spark, data_dir, models))
    )
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        games = new_df = store.unseen("predictions", batch_df.distinct(), keys)
        for side in SIDES:
            games = lookup(
                games, to_side_features(form, side), [f"{side}_team_id"], "left", new_df
            )
        scored_df = with_prediction(with_derived_features(games), model)
        store.append(
            "predictions", scored_df.select(*keys, "probability", "prediction"), keys
        )

    pages = stream_table(spark, data_dir, "schedule_pages", batch_files)
    matchups = drop_null_rows(
        explode_listings(parse_pages(pages, TEAM_IDS)), keys
    ).selectExpr(*keys)
    return run_stream(matchups, store, "predictions", process_batch)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain ``fetch_health``: successes, throttling and failures per request kind and UTC hour.

    The counts are a streaming aggregation, whose state grows by only three rows an hour.
    """
    responses = union_batches(
        stream_table(spark, data_dir, RESPONSE_TABLES[kind], batch_files).selectExpr(
            f"'{kind}' AS kind", "fetched_at", "status"
        )
        for kind in ("schedule", "summary", "boxscore")
    )
    counts = summarize(
        responses,
        ["kind", F.window("fetched_at", "1 hour")],
        responses="count(*)",
        ok="count_if(status = 200)",
        retryable=f"count_if(status IN {RETRYABLE_STATUSES})",
        no_response="count_if(status IS NULL)",
        other_status=f"count_if(status != 200 AND status NOT IN {RETRYABLE_STATUSES})",
    )
    hourly_df = counts.selectExpr(
        "kind", "window.start AS hour_start", "* EXCEPT (kind, window)"
    )
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        store.upsert("fetch_health", batch_df, ["kind", "hour_start"])

    return run_stream(hourly_df, store, "fetch_health", process_batch, mode="update")
