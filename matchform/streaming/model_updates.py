"""Online learning: update the home-win model from the team log without retraining from scratch."""

from pyspark.sql import DataFrame, SparkSession

from matchform.learning.examples import Split, build_examples, split_by_season
from matchform.learning.model import OutcomeModel, build_models_table
from matchform.learning.newton import Fit
from matchform.learning.online import ModelUpdate, fit_incrementally
from matchform.learning.trials import Outcome, evaluate_trials
from matchform.operators.matchups import build_matchups_by_position
from matchform.sources.scratch import materialize
from matchform.sources.store import Store
from matchform.sources.tables import create_local_df, stream_table
from matchform.streaming.runner import run_stream
from matchform.streaming.team_log import update_form

__all__ = ["stream_model_updates"]

_VERSION_SCHEMA = (
    "block int, version int, season string, new_games bigint, total_games bigint"
)


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update the balanced model from each batch of results, and return its version history.

    Each game is used for training once, as soon as both teams have complete form. An update reads
    only the new games; earlier games are represented by a Gaussian prior (see ``Fit.continued``).
    A batch that spans several seasons is processed in season order, one version per season.

    Every version is appended to ``models``, a saved-models table. Its row in ``versions`` evaluates
    the *previous* version on the new games before training, so the metrics are out of sample.
    """
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        updated_games = update_form(store, batch_df).select("game_id")
        seasons, split = split_by_season(_get_unseen_examples(store, updated_games))
        fit = Fit.from_json(store.notes["fit"]) if "fit" in store.notes else None
        updates = dict(
            enumerate(fit_incrementally(split, fit), store.notes.get("version", 0) + 1)
        )
        store.append("versions", _summarize_versions(updates, seasons, split))
        if updates:
            _publish(store, updates, split)

    team_games = stream_table(spark, data_dir, "team_games", batch_files)
    return run_stream(team_games, store, "versions", process_batch)


def _get_unseen_examples(store: Store, updated_games: DataFrame) -> DataFrame:
    """Return examples for complete games not yet trained on (all of them if no model exists)."""
    form = store.read("form")
    if "fit" in store.notes:
        new_games = store.unseen("learned_games", updated_games.distinct(), ["game_id"])
        form = materialize(store.matching("form", new_games))
    return build_examples(build_matchups_by_position(form, ["season"]), keep=["season"])


def _summarize_versions(
    updates: dict[int, ModelUpdate], seasons: list[str], split: Split
) -> DataFrame:
    """Return one row per version, with the previous version's metrics on the new games."""
    rows = [
        (
            update.block,
            version,
            seasons[update.block],
            update.new_games,
            update.total_games,
        )
        for version, update in updates.items()
    ]
    previous = [
        Outcome.from_fit("previous", update.block, split.features, update.before)
        for update in updates.values()
        if update.before
    ]
    scores = evaluate_trials(split, previous).selectExpr(
        "block", "accuracy", "roc_auc", "log_loss"
    )
    versions = create_local_df(split.rows.sparkSession, rows, _VERSION_SCHEMA)
    return versions.join(scores, "block", "left").drop("block")


def _publish(store: Store, updates: dict[int, ModelUpdate], split: Split) -> None:
    """Save every model version and the state needed to resume training in the next batch."""
    models = [
        OutcomeModel.from_fit(f"online_{version:06d}", split.features, update.after)
        for version, update in updates.items()
    ]
    store.append("models", build_models_table(store.spark, models))
    store.append("learned_games", split.rows.select("game_id"), ["game_id"])
    store.notes.update(version=max(updates), fit=updates[max(updates)].after.to_json())
