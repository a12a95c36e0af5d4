"""Batch inference jobs that apply saved models without retraining."""

import logging
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.compose import array
from matchform.learning.model import OutcomeModel, load_models, load_latest_model
from matchform.learning.scoring import (
    score_with_models,
    top_contributions,
    get_compatible_model,
    with_prediction,
)
from matchform.operators.form import get_form_as_of
from matchform.operators.matchups import to_side_features, with_derived_features
from matchform.operators.rows import keep_last
from matchform.operators.schedule import (
    UPCOMING_STATE,
    SEASON,
    SEASON_END,
    SEASON_START,
    TEAM_IDS,
    explode_listings,
)
from matchform.operators.season import merge_collected_games
from matchform.plans.collection import load_season_responses
from matchform.plans.features import build_matchups
from matchform.schemas import SIDES
from matchform.sources.scratch import materialize, materialize_table
from matchform.sources.store import Store
from matchform.sources.tables import read_table, create_local_df

__all__ = ["score_saved_models", "score_upcoming_games", "explain_scores"]

logger = logging.getLogger(__name__)

# Models are compiled into the query plan, so score them in batches to limit its size.
MODELS_PER_PASS = 16


def read_saved_models(
    spark: SparkSession, data_dir: str, models: str | None
) -> DataFrame:
    """Read saved models from a ``promote_model`` output directory, or ``data_dir`` by default."""
    if models is None:
        return read_table(spark, data_dir, "saved_models")
    return Store(spark, models).read("saved_models")


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score each matchup with every saved model for which it has the required features.

    As in all scoring jobs, ``models`` is a ``promote_model`` output directory. Writes results to
    ``scores`` and records models that fail validation in ``invalid_models``.
    """
    matchups = build_matchups(spark, data_dir)
    models_df = read_saved_models(spark, data_dir, models)
    if models_df.count() > MODELS_PER_PASS:
        matchups = materialize_table(matchups)
    store = Store(spark, output)
    with store.transaction():
        write = store.overwrite
        for batch in _batches_or_one_empty(load_models(models_df)):
            errors = {model.name: error for model in batch if (error := model.fault())}
            for name, error in errors.items():
                logger.warning("Model %s is invalid: %s", name, error)
            invalid = create_local_df(
                spark, list(errors.items()), "model_name string, fault string"
            )
            write("invalid_models", invalid)
            write(
                "scores",
                score_with_models(matchups, [m for m in batch if m.name not in errors]),
            )
            write = store.append
    return store.read("scores")


def _batches_or_one_empty(
    models: Iterable[OutcomeModel],
) -> Iterator[tuple[OutcomeModel, ...]]:
    batches = batched(models, MODELS_PER_PASS)
    yield next(batches, ())
    yield from batches


def score_upcoming_games(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = SEASON_START,
    end: date = SEASON_END,
    models: str | None = None,
) -> DataFrame:
    """Predict upcoming games using the latest model and each team's point-in-time form.

    Form is computed from the archive and the season collected from ``start`` to ``end``. Writes
    ``upcoming_predictions``; games that cannot be scored have null predictions.
    """
    responses = load_season_responses(spark, data_dir, date.min, date.max)
    listings = explode_listings(responses.of_kind("schedule"))
    latest = keep_last(
        listings.filter("game_id IS NOT NULL"), ["game_id"], ["seq", "listing_no"]
    )
    upcoming = latest.filter(f"game_state = '{UPCOMING_STATE}'")
    games = materialize(upcoming.selectExpr("game_id", *TEAM_IDS))

    collected = responses.between(start, end).log_rows(SEASON)
    log = merge_collected_games(read_table(spark, data_dir, "team_games"), collected)
    fixtures = games.selectExpr("game_id", f"explode({array(TEAM_IDS)}) AS team_id")
    form = materialize(get_form_as_of(log, fixtures))
    for side in SIDES:
        side_features = to_side_features(form, side, "game_id")
        games = games.join(side_features, ["game_id", f"{side}_team_id"], "left")

    model = get_compatible_model(
        load_latest_model(read_saved_models(spark, data_dir, models))
    )
    scored = with_prediction(with_derived_features(games), model)
    predictions = scored.selectExpr("game_id", *TEAM_IDS, "probability", "prediction")
    return Store(spark, output).overwrite("upcoming_predictions", predictions)


def explain_scores(
    spark: SparkSession, data_dir: str, top: int = 3, models: str | None = None
) -> DataFrame:
    """Return each game's top feature contributions to the latest saved model's prediction.

    A positive contribution favours the home side.
    """
    model = get_compatible_model(
        load_latest_model(read_saved_models(spark, data_dir, models))
    )
    return top_contributions(build_matchups(spark, data_dir), model, top)
