"""Newton solver that fits a logistic regression in a few passes over distributed rows.

In each pass, tasks call ``Fit.measure`` on their rows, the partial results are summed, and
``Fit.advance`` takes one Newton step from the total. With tens of features this converges in four
or five passes, versus a hundred for a gradient method, and many models can share each pass.
"""

import json
import math
from dataclasses import dataclass, fields

import numpy as np

from matchform.functions.values import ROUNDING_TOLERANCE

# Convergence is quadratic: after a step this small the remaining error is about its square.
_LAST_STEP = 1e-4


@dataclass
class Fit:
    """Solver state for a logistic regression on standardised features.

    The objective is ``c`` times the summed log loss plus half the squared norm of the coefficients.
    The intercept, last in ``beta``, is not penalised. If ``balanced``, both classes get the same
    total weight. ``status`` moves from ``new`` through ``running`` to ``fitted``. It ends as
    ``one_class`` if a class has no rows, and as ``failed`` on numeric overflow.

    Squares are summed around ``center`` to avoid losing precision when the mean is large relative
    to the standard deviation. Any data row works as the initial center; if none is given, an extra
    first pass computes the mean.
    """

    c: float = 1.0
    balanced: bool = True
    status: str = "new"
    passes: int = 0
    class_counts: np.ndarray | None = None
    center: np.ndarray | None = None
    spread: np.ndarray | None = None
    varies: np.ndarray | None = None
    beta: np.ndarray | None = None
    # The penalty is half of (beta - anchor)' stiffness (beta - anchor).
    anchor: np.ndarray | None = None
    stiffness: np.ndarray | None = None
    # The best coefficients evaluated so far, with their objective value and Hessian.
    best: np.ndarray | None = None
    objective: float = np.inf
    curvature: np.ndarray | None = None

    @property
    def done(self) -> bool:
        """Whether no further pass is needed."""
        return self.status not in ("new", "running")

    def measure(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return a batch's partial aggregates as a flat array that can be summed across batches."""
        if self.center is None:
            return _add_intercept_column(x).sum(axis=0)
        if self.status == "new":
            design = _add_intercept_column(x - self.center)
            return np.concatenate(
                [_gram_matrix(design[y == label]).ravel() for label in (0, 1)]
            )
        design = _add_intercept_column((x - self.center) * (self.varies / self.spread))
        weights = self._class_weights()[y]
        log_odds = design @ self.beta
        softplus = np.logaddexp(0.0, log_odds)
        probs = np.exp(log_odds - softplus)
        loss = weights @ (softplus - y * log_odds)
        gradient = (weights * (probs - y)) @ design
        hessian = _gram_matrix(
            design * np.sqrt(weights * probs * (1.0 - probs))[:, None]
        )
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def advance(self, sums: np.ndarray | None) -> None:
        """Update the state from the sum of ``measure`` over all rows (``None`` for no rows)."""
        self.passes += 1
        if sums is None:
            self.status = "one_class"
        elif not np.isfinite(sums).all():
            self.status = "failed"
        elif self.center is None:
            self.center = sums[:-1] / sums[-1]
        elif self.status == "new":
            n_params = math.isqrt(len(sums) // 2)
            self._start(sums.reshape(2, n_params, n_params))
        else:
            n_params = len(self.beta)
            self._step(
                sums[0],
                sums[1 : 1 + n_params],
                sums[1 + n_params :].reshape(n_params, n_params),
            )

    def continued(self) -> "Fit":
        """Return a warm-started fit that trains on new games without rereading earlier ones.

        The earlier objective is replaced by its quadratic approximation at the optimum (the Laplace
        approximation), which becomes the penalty. The standardisation is unchanged, except that
        a previously constant feature enters the model once it varies.
        """
        copied_fields = (
            "c",
            "balanced",
            "class_counts",
            "center",
            "spread",
            "varies",
            "beta",
        )
        return Fit(
            **{name: getattr(self, name) for name in copied_fields},
            anchor=self.beta,
            stiffness=self.curvature,
        )

    def to_json(self) -> str:
        """Serialise the full solver state to JSON."""
        state = {field.name: getattr(self, field.name) for field in fields(self)}
        return json.dumps(state, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "Fit":
        """Deserialise a fit from the output of ``to_json``."""
        state = json.loads(text)
        return cls(
            **{k: np.array(v) if isinstance(v, list) else v for k, v in state.items()}
        )

    def _class_weights(self) -> np.ndarray:
        counts = self.class_counts
        return self.c * (counts.sum() / (2.0 * counts) if self.balanced else np.ones(2))

    def _start(self, grams: np.ndarray) -> None:
        """Derive class counts, standardisation and the first step from per-class Gram matrices."""
        prior_counts = 0.0 if self.class_counts is None else self.class_counts
        self.class_counts = prior_counts + grams[:, -1, -1]
        self.status = "running" if self.class_counts.all() else "one_class"
        if self.done:
            return

        # Earlier games contribute zero to the centered sums of a previously constant feature.
        moments = grams.sum(axis=0) / self.class_counts.sum()
        mean_shift = moments[-1, :-1]
        std = np.sqrt(np.maximum(moments.diagonal()[:-1] - mean_shift**2, 0.0))
        has_variance = std > ROUNDING_TOLERANCE * np.maximum(
            np.abs(self.center + mean_shift), 1.0
        )
        if self.beta is not None:
            self.spread = np.where(has_variance & ~self.varies, std, self.spread)
            self.varies = self.varies | has_variance
            return

        self.center, self.varies = self.center + mean_shift, has_variance
        self.spread = np.where(has_variance, std, 1.0)
        self.beta = self.anchor = np.zeros(len(moments))
        self.stiffness = np.diag(np.append(np.ones_like(self.center), 0.0))

        # At beta = 0 every probability is 0.5, so the Gram matrices determine the first step.
        scale = self.varies / self.spread
        transform = np.diag(np.append(scale, 1.0))
        transform[:-1, -1] = -mean_shift * scale
        neg_gram, pos_gram = self._class_weights()[:, None, None] * (
            transform @ grams @ transform.T
        )
        gram = neg_gram + pos_gram
        self._step(
            np.log(2.0) * gram[-1, -1], (neg_gram[-1] - pos_gram[-1]) / 2.0, gram / 4.0
        )

    def _step(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, or halve the last one if it overshot, and check for convergence."""
        penalty_gradient = self.stiffness @ (self.beta - self.anchor)
        objective = loss + penalty_gradient @ (self.beta - self.anchor) / 2.0
        if objective >= self.objective:
            self.beta = (self.beta + self.best) / 2.0
            if np.allclose(
                self.beta, self.best, ROUNDING_TOLERANCE, ROUNDING_TOLERANCE
            ):
                self.status = "fitted"
            return
        self.best, self.objective, self.curvature = (
            self.beta,
            objective,
            hessian + self.stiffness,
        )
        step = np.linalg.solve(self.curvature, gradient + penalty_gradient)
        self.beta = self.beta - step
        expected_decrease = step @ (gradient + penalty_gradient) / 2.0
        if (
            np.abs(step).max() < _LAST_STEP
            or expected_decrease <= ROUNDING_TOLERANCE * objective
        ):
            self.status = "fitted"


def _add_intercept_column(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def _gram_matrix(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows
