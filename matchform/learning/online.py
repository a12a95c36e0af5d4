"""Incremental training: update a model from new games without rereading earlier ones."""

from collections.abc import Iterator
from dataclasses import dataclass

from matchform.learning.examples import MIN_GAMES, Split, TrainingError
from matchform.learning.fitting import FitRequest, run_batched_fits
from matchform.learning.newton import Fit


@dataclass(frozen=True)
class ModelUpdate:
    """Model state before and after training on a block. The initial fit has no ``before``."""

    block: int
    before: Fit | None
    after: Fit

    @property
    def total_games(self) -> int:
        """The cumulative number of training games."""
        return int(self.after.class_counts.sum())

    @property
    def new_games(self) -> int:
        """The number of training games added by this update."""
        return self.total_games - (
            int(self.before.class_counts.sum()) if self.before else 0
        )


def fit_incrementally(split: Split, fit: Fit | None) -> Iterator[ModelUpdate]:
    """Train block by block, yielding each model update.

    Without an existing fit, blocks accumulate until they hold enough games and both classes.
    """
    first_pending_block = 0
    for block in range(len(split.block_sizes)):
        if fit is None and split.games_before(block + 1) < MIN_GAMES:
            continue
        candidate = Fit() if fit is None else fit.continued()
        request = FitRequest(candidate, block + 1, range(len(split.features)))
        run_batched_fits(split.blocks(first_pending_block, block), [request])
        if candidate.status == "failed":
            raise TrainingError("The update overflowed; look for extreme values")
        if candidate.status == "fitted":
            yield ModelUpdate(block, fit, candidate)
            fit, first_pending_block = candidate, block + 1
