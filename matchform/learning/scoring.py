"""Score matchups with outcome models. Scoring runs in the JVM and needs no shuffle."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.compose import array, with_optimizer_barrier, struct
from matchform.functions.values import dot_product, logistic, predicted_class
from matchform.learning.model import OutcomeModel
from matchform.operators.matchups import complete_games

logger = logging.getLogger(__name__)

_PREDICTION = f"{predicted_class('probability')} AS prediction"
# The JVM will not JIT-compile a generated method that sums many more products than this.
_TERMS_PER_STEP = 15


def get_compatible_model(model: OutcomeModel | None) -> OutcomeModel | None:
    """Return the model if it can score matchups; otherwise log a warning and return ``None``."""
    error = "there is none" if model is None else model.fault()
    if error is None:
        return model
    logger.warning("The stored model cannot be used: %s", error)
    return None


def with_prediction(matchups: DataFrame, model: OutcomeModel | None) -> DataFrame:
    """Add ``probability`` and ``prediction``, null if the model or a feature it uses is missing."""
    probability = "double(NULL)" if model is None else model.probability()
    scored = matchups.selectExpr(
        "*", with_optimizer_barrier({"probability": probability})
    )
    return scored.selectExpr("*", _PREDICTION)


def score_with_models(matchups: DataFrame, models: Sequence[OutcomeModel]) -> DataFrame:
    """Score games in one pass, returning a row per model and game with all required features."""
    probs = (
        array(model.probability() for model in models)
        if models
        else "array(double(NULL))"
    )
    model_names = F.lit([model.name for model in models]).cast("array<string>")
    return (
        matchups.selectExpr(
            "game_id", f"posexplode({probs}) AS (model_no, probability)"
        )
        .filter("probability IS NOT NULL")
        .withColumn("model_name", F.get(model_names, "model_no"))
        .selectExpr("model_name", "game_id", "probability", _PREDICTION)
    )


def score_with_weights(df: DataFrame, n_features: int | None = None) -> DataFrame:
    """Score each row from its own ``features``, ``weights`` and ``intercept`` columns.

    If ``n_features`` is given, the dot product is unrolled so that it runs as generated code.
    """
    initial_sum = dot_product("features", "weights") if n_features is None else "0D"
    df = df.selectExpr("*", f"{initial_sum} AS _sum")
    for indices in batched(range(n_features or 0), _TERMS_PER_STEP):
        terms = " + ".join(f"features[{i}] * weights[{i}]" for i in indices)
        df = df.selectExpr(
            "* EXCEPT (_sum)", with_optimizer_barrier({"_sum": f"_sum + {terms}"})
        )
    scored = df.selectExpr(
        "*", with_optimizer_barrier({"probability": logistic("intercept + _sum")})
    )
    return scored.selectExpr(
        "* EXCEPT (features, weights, intercept, _sum)", _PREDICTION
    )


def top_contributions(
    matchups: DataFrame, model: OutcomeModel | None, top_n: int
) -> DataFrame:
    """Return each scorable game's ``top_n`` terms by absolute contribution to the log odds.

    Ties are broken in favour of the earlier term.
    """
    terms = () if model is None else model.terms
    required_features = sorted({term.feature for term in terms})
    scorable = (
        complete_games(matchups, required_features) if terms else matchups.limit(0)
    )
    contributions = (
        f"CAST({array(term.contribution() for term in terms)} AS array<double>)"
    )
    # Sorting plain doubles is cheap; only terms that meet the threshold are sorted as structs.
    threshold = f"array_min(slice(sort_array(transform(shares, s -> abs(s)), false), 1, {top_n}))"
    entry = struct(
        {"weakness": "-abs(share)", "term_no": "term_no", "contribution": "share"}
    )
    candidates = (
        f"transform(shares, (share, term_no) -> if(abs(share) >= bar, {entry}, NULL))"
    )
    top_terms = f"slice(sort_array(array_compact({candidates})), 1, {top_n})"
    feature_names = F.lit([term.feature for term in terms]).cast("array<string>")
    return (
        scorable.selectExpr("game_id", f"{contributions} AS shares")
        .selectExpr("*", with_optimizer_barrier({"bar": threshold}))
        .selectExpr("game_id", f"posexplode({top_terms}) AS (stronger, term)")
        .withColumn("feature", F.get(feature_names, "term.term_no"))
        .selectExpr(
            "game_id", "stronger + 1 AS rank_no", "feature", "term.contribution"
        )
    )
