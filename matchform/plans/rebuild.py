"""End-to-end pipelines from the raw team log or raw responses to a saved model."""

import hashlib
import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform import __version__
from matchform.functions.compose import explode_records
from matchform.learning.examples import build_ordered_split, train_size_sql
from matchform.learning.trials import predict_test_blocks
from matchform.operators.form import from_full_table
from matchform.operators.matchups import (
    FEATURES,
    complete_games,
    has_skewed_games,
    build_matchups_by_position,
    select_features,
)
from matchform.operators.rows import summarize, union_batches
from matchform.operators.schedule import SEASON, SEASON_END, SEASON_START
from matchform.operators.season import merge_collected_games
from matchform.plans.collection import load_season_responses
from matchform.plans.features import publish_form
from matchform.plans.training import (
    PREDICTION_COLUMNS,
    fit_balanced,
    publish_coefficients,
    publish_model,
    read_matchups,
    train_balanced,
)
from matchform.sources.filesystem import list_files
from matchform.sources.scratch import resolve_output_dir
from matchform.sources.store import Store
from matchform.sources.tables import read_table, table_path

__all__ = ["rebuild_datasets", "rebuild_stage", "refresh_season_model"]

logger = logging.getLogger(__name__)


class RebuildPipeline:
    """Three-stage pipeline from raw log to model; each stage reads the previous stage's output.

    Tables are written under ``<root>/processed`` and the model under ``<root>/models``. Each stage
    commits a fingerprint of its inputs with its output and is skipped while that fingerprint
    matches. An interrupted run therefore resumes after its last completed stage, while a changed
    log or a new package version triggers a full rebuild.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None):
        root = resolve_output_dir(spark, root)
        self._log_path = table_path(data_dir, "team_games")
        self.log = read_table(spark, data_dir, "team_games")
        self.processed = Store(spark, f"{root}/processed")
        self.models = Store(spark, f"{root}/models")
        self.stages = {
            "form": self.form,
            "matchups": self.matchups,
            "model": self.model,
        }

    def form(self) -> DataFrame:
        """Publish both form tables."""
        log_files = list_files(self.log.sparkSession, self._log_path)
        inputs = tuple(log_files.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())
        _run_stage_if_changed(
            "form",
            self.processed,
            inputs,
            lambda: publish_form(self.log, self.processed),
        )
        return self.processed.read("form_full")

    def matchups(self) -> DataFrame:
        """Publish the matchup table."""
        store = self.processed
        _run_stage_if_changed(
            "matchups",
            store,
            store.version("form_full"),
            lambda: _publish_matchups(store),
        )
        return store.read("matchups")

    def model(self) -> DataFrame:
        """Publish the model, its coefficients and its reports."""

        def train() -> None:
            report = train_balanced(
                build_ordered_split(read_matchups(self.processed)), self.models
            )
            self.models.overwrite("report", report)

        _run_stage_if_changed(
            "model", self.models, self.processed.version("matchups"), train
        )
        return self.models.read("coefficients")

    def row_counts(self) -> DataFrame:
        """Return the row count and distinct game count for each stage."""
        table_names = ("form_full", "form_clean", "matchups")
        tables = {"raw_log": self.log} | {
            name: self.processed.read(name) for name in table_names
        }
        count_exprs = ("count(*) AS row_count", "count(DISTINCT game_id) AS game_count")
        table_counts = [
            df.selectExpr(f"'{stage}' AS stage", *count_exprs)
            for stage, df in tables.items()
        ]
        train_size = train_size_sql("games")
        size_exprs = {
            "complete_games": "games",
            "train": train_size,
            "test": f"games - {train_size}",
        }
        # A difference is null exactly when either side's mean is null, so skip per-side columns.
        complete_matchups = complete_games(
            tables["matchups"], select_features(FEATURES, ["matchup_"])
        )
        split_counts = summarize(complete_matchups, [], games="count(*)").selectExpr(
            explode_records(
                {"stage": f"'{stage}'", "row_count": size_expr, "game_count": size_expr}
                for stage, size_expr in size_exprs.items()
            )
        )
        coefficient_counts = self.models.read("coefficients").selectExpr(
            "'coefficients' AS stage", "count(*) AS row_count"
        )
        return union_batches([*table_counts, split_counts, coefficient_counts])


def _run_stage_if_changed(
    stage: str, store: Store, inputs: object, publish: Callable[[], object]
) -> None:
    fingerprint = hashlib.sha256(repr((__version__, inputs)).encode()).hexdigest()
    if store.notes.get(stage) == fingerprint:
        logger.info("The %s stage is up to date", stage)
        return
    with store.transaction():
        publish()
        store.notes[stage] = fingerprint


def _publish_matchups(store: Store, *home_columns: str) -> DataFrame:
    form = from_full_table(store.read("form_full"))
    return store.overwrite(
        "matchups",
        build_matchups_by_position(form, home_columns, has_skewed_games(form)),
    )


def rebuild_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild form, matchups and the model from the raw log and return per-stage row counts.

    Rerun with the same ``output`` to resume an interrupted run.
    """
    pipeline = RebuildPipeline(spark, data_dir, output)
    for run_stage in pipeline.stages.values():
        run_stage()
    return pipeline.row_counts()


def rebuild_stage(
    spark: SparkSession, data_dir: str, output: str, stage: str
) -> DataFrame:
    """Run a single stage of ``rebuild_datasets``: ``form``, ``matchups`` or ``model``."""
    stages = RebuildPipeline(spark, data_dir, output).stages
    if stage not in stages:
        raise ValueError(f"Unknown stage {stage}; choose one of {', '.join(stages)}")
    return stages[stage]()


def refresh_season_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    season: str = SEASON,
    start: date = SEASON_START,
    end: date = SEASON_END,
    no_archive: bool = False,
) -> DataFrame:
    """Merge the ingested season into the archive, rebuild features, retrain and score the holdout.

    Form carries over from archived seasons unless ``no_archive`` is set, which excludes them.
    ``rejected_responses``, the combined ``team_log``, both form tables, ``matchups``, ``model`` and
    ``coefficients`` are overwritten in one transaction, so the job is atomic and idempotent.
    """
    responses = load_season_responses(spark, data_dir, start, end)
    season_log = responses.log_rows(season)
    archive = (
        season_log.limit(0) if no_archive else read_table(spark, data_dir, "team_games")
    )
    store = Store(spark, output)
    with store.transaction():
        store.overwrite("rejected_responses", responses.rejects())
        team_log = merge_collected_games(archive, season_log)
        publish_form(
            store.overwrite("team_log", team_log, partition_by="season"), store
        )
        split = build_ordered_split(
            _publish_matchups(store, "collected"), keep=["collected"]
        )
        fit_result = fit_balanced(split)
        publish_model(store, fit_result.model)
        publish_coefficients(store, fit_result.model)
    return predict_test_blocks(split, [fit_result]).selectExpr(
        "game_id", "collected", *PREDICTION_COLUMNS
    )
