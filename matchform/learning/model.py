"""Outcome model that combines a scaler and classifier, stored as one row and scored in SQL."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchform.functions.compose import array, double, struct
from matchform.functions.values import dot_product, logistic
from matchform.learning.newton import Fit
from matchform.operators.matchups import FEATURES
from matchform.schemas import TABLES, to_ddl
from matchform.sources.tables import create_local_df


class Term(NamedTuple):
    """A feature with its coefficient and the mean and standard deviation used to scale it."""

    feature: str
    center: float
    spread: float
    coefficient: float

    def contribution(self) -> str:
        """Return SQL for the term's contribution to the log odds. A spread of 0 is treated as 1."""
        centered = f"({self.feature} - {double(self.center)})"
        return f"{double(self.coefficient)} * {centered} / {double(self.spread or 1.0)}"


@dataclass(frozen=True)
class OutcomeModel:
    """A logistic regression model for home wins. Features are resolved by name, not position."""

    name: str
    intercept: float
    terms: tuple[Term | None, ...]

    @classmethod
    def from_fit(cls, name: str, features: Sequence[str], fit: Fit) -> "OutcomeModel":
        """Create a model from a completed fit."""
        *coefficients, intercept = fit.beta.tolist()
        terms = map(
            Term, features, fit.center.tolist(), fit.spread.tolist(), coefficients
        )
        return cls(name, intercept, tuple(terms))

    @classmethod
    def from_row(cls, row: Row) -> "OutcomeModel":
        """Create a model from a row of a saved-models table, without validating it."""
        terms = tuple(
            None if term is None else Term(**term.asDict()) for term in row.terms
        )
        return cls(row.model_name, row.intercept, terms)

    def fault(self, features: Sequence[str] = FEATURES) -> str | None:
        """Return a validation error message, or ``None`` if the model can score these features."""
        if not self.terms:
            return "no terms"
        if None in self.terms:
            return "null term"
        if unknown := [
            term.feature for term in self.terms if term.feature not in features
        ]:
            return f"unknown feature {unknown[0]}"
        params = [self.intercept, *(value for term in self.terms for value in term[1:])]
        if any(value is None or not math.isfinite(value) for value in params):
            return "null or non-finite number"
        return None

    def log_odds(self) -> str:
        """Return SQL for the log odds of a home win; null if any model feature is null."""
        return " + ".join(
            [double(self.intercept), *(term.contribution() for term in self.terms)]
        )

    def probability(self) -> str:
        """Return SQL for the probability of a home win."""
        return logistic(self.log_odds())

    def weights(self, features: Sequence[str]) -> tuple[float, list[float]]:
        """Return the equivalent intercept and weights for unstandardised features."""
        intercept = self.intercept
        weights = dict.fromkeys(features, 0.0)
        for term in self.terms:
            weight = term.coefficient / (term.spread or 1.0)
            weights[term.feature] += weight
            intercept -= weight * term.center
        return intercept, list(weights.values())

    def without(self, features: Sequence[str]) -> "OutcomeModel":
        """Return a copy without these features, equivalent to fixing each at its training mean."""
        terms = tuple(term for term in self.terms if term.feature not in features)
        return replace(self, terms=terms)

    def ranked_coefficients(
        self, spark: SparkSession, top_n: int | None = None
    ) -> DataFrame:
        """Rank standardised coefficients by descending magnitude, breaking ties by feature name."""
        ranked = sorted(
            self.terms, key=lambda term: (-abs(term.coefficient), term.feature)
        )
        rows = [
            (term.feature, term.coefficient, abs(term.coefficient), rank)
            for rank, term in enumerate(ranked[:top_n], start=1)
        ]
        schema = (
            "feature string, coefficient double, abs_coefficient double, rank_no int"
        )
        return create_local_df(spark, rows, schema).coalesce(1)


def build_models_table(
    spark: SparkSession, models: Sequence[OutcomeModel]
) -> DataFrame:
    """Build a saved-models table with increasing timestamps, so the last model is the latest."""
    now = datetime.now(UTC)
    rows = [
        (
            m.name,
            now + timedelta(microseconds=index),
            m.intercept,
            [t._asdict() for t in m.terms],
        )
        for index, m in enumerate(models)
    ]
    return create_local_df(spark, rows, to_ddl(TABLES["saved_models"])).coalesce(1)


def build_group_models_table(fits: DataFrame, key: str, prefix: str) -> DataFrame:
    """Convert per-group fits on all features to saved-model rows named ``{prefix}_{key}``."""
    term = struct(
        {
            "feature": "name",
            "center": "center[i]",
            "spread": "spread[i]",
            "coefficient": "beta[i]",
        }
    )
    return fits.selectExpr(
        f"concat('{prefix}_', {key}) AS model_name",
        "current_timestamp() AS saved_at",
        "element_at(beta, -1) AS intercept",
        f"transform({array(map(repr, FEATURES))}, (name, i) -> {term}) AS terms",
        key,
    )


def with_group_weights(fits: DataFrame) -> DataFrame:
    """Convert per-group fits to ``weights`` and ``intercept``, as in ``OutcomeModel.weights``."""
    weights = "transform(spread, (deviation, i) -> beta[i] / deviation) AS weights"
    intercept = (
        f"element_at(beta, -1) - {dot_product('weights', 'center')} AS intercept"
    )
    return fits.selectExpr("*", weights).selectExpr(
        "* EXCEPT (center, spread, beta)", intercept
    )


def load_models(saved_models: DataFrame) -> Iterator[OutcomeModel]:
    """Load models from a saved-models table, fetching one partition at a time."""
    return map(OutcomeModel.from_row, saved_models.toLocalIterator())


def load_latest_model(saved_models: DataFrame) -> OutcomeModel | None:
    """Load the latest saved model, breaking ties by smallest name; ``None`` if there is none."""
    row = saved_models.orderBy(F.desc("saved_at"), "model_name").first()
    return None if row is None else OutcomeModel.from_row(row)
