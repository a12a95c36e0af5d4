"""Monte Carlo simulation of season outcomes using a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.compose import explode_records
from matchform.learning.model import load_latest_model
from matchform.learning.scoring import get_compatible_model, with_prediction
from matchform.operators.form import compute_latest_form
from matchform.operators.landmarks import literal_rows, row_as_json
from matchform.operators.matchups import to_side_features, with_derived_features
from matchform.operators.rows import summarize
from matchform.operators.simulation import (
    LEAGUE_SEASON_KEY,
    simulate_first_place_probabilities,
)
from matchform.operators.skew import lookup_small
from matchform.plans.scoring import read_saved_models
from matchform.schemas import SIDES
from matchform.sources.scratch import materialize
from matchform.sources.tables import read_table

__all__ = ["simulate_season"]


def simulate_season(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    trials: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Simulate each league's season from its midpoint date using the latest saved model.

    Games before the cutoff keep their actual results. The rest are sampled from the model's
    home-win probability given form as of the cutoff, or 0.5 if no prediction is available. Returns
    each team's exact ``expected_wins`` and its first-place probability, ``first_chance``, with
    ties split between the leaders. With the default number of trials, that probability has a
    standard error of at most 0.005.
    """
    games = read_table(spark, data_dir, "game_schedule").filter(
        "game_date IS NOT NULL AND home_team_id != away_team_id"
    )
    midpoint_expr = (
        "date_add(min(game_date), int(datediff(max(game_date), min(game_date)) DIV 2))"
    )
    # One row per season, so it is small enough to collect and broadcast.
    cutoffs = materialize(summarize(games, ["season"], cut=midpoint_expr))
    cutoffs_json = [row.json for row in cutoffs.select(row_as_json()).collect()]
    exploded_cutoffs = F.inline(literal_rows(cutoffs_json, cutoffs.schema))
    team_log = (
        read_table(spark, data_dir, "team_games")
        .drop("season")
        .select("*", exploded_cutoffs)
    )
    form = materialize(
        compute_latest_form(team_log.filter("game_date < cut"), ["season", "team_id"])
    )

    games = games.join(F.broadcast(cutoffs), "season")
    for side in SIDES:
        side_features = to_side_features(form, side, "season")
        games = lookup_small(
            games, side_features, ["season", f"{side}_team_id"], "left"
        )
    model = get_compatible_model(
        load_latest_model(read_saved_models(spark, data_dir, models))
    )
    side_records = (
        {
            "team_id": f"{side}_team_id",
            "is_home": str(side == "home"),
            "won": f"game_date < cut AND coalesce({side}_score > {opponent}_score, false)",
        }
        for side, opponent in (SIDES, SIDES[::-1])
    )
    sides = with_prediction(with_derived_features(games), model).selectExpr(
        *LEAGUE_SEASON_KEY,
        "game_id",
        "if(game_date < cut, NULL, coalesce(nanvl(probability, NULL), 0.5)) AS home_chance",
        explode_records(side_records),
    )
    return simulate_first_place_probabilities(materialize(sides), trials, seed)
