"""Build training examples and split them in game order into folds and a holdout set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.compose import array, struct
from matchform.functions.values import stddev_or_null
from matchform.operators.landmarks import RangeBoundaries
from matchform.operators.matchups import FEATURES, LABEL, complete_games, with_label
from matchform.operators.rows import summarize
from matchform.operators.timeline import Timeline
from matchform.sources.scratch import materialize_table
from matchform.sources.tables import create_local_df

MIN_GAMES = 30
TRAIN_PERCENT = 80
# Cross-validation uses one fold per this many training games, within these limits.
GAMES_PER_FOLD = 30
MIN_FOLDS, MAX_FOLDS = 2, 5


class TrainingError(ValueError):
    """Raised when the training data has too few games or only one class."""


def require_min_games(count: int) -> None:
    """Raise ``TrainingError`` if there are fewer than ``MIN_GAMES`` games."""
    if count < MIN_GAMES:
        raise TrainingError(
            f"Training needs {MIN_GAMES} games with complete form; found {count}"
        )


def train_size_sql(n_games: str) -> str:
    """Return SQL for the training set size given a game count; the rest are held out."""
    return f"({n_games} * {TRAIN_PERCENT} DIV 100)"


def build_examples(
    matchups: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return complete games with their label and a ``features`` array, materialised for reuse."""
    labelled = matchups if LABEL in matchups.columns else with_label(matchups)
    feature_array = array(f"double({name})" for name in features)
    complete = complete_games(labelled, features)
    return materialize_table(
        complete.selectExpr("game_id", *keep, LABEL, f"{feature_array} AS features")
    )


@dataclass(frozen=True)
class Split:
    """Ordered examples split into consecutive numbered blocks.

    Block 0 is used only for training, blocks 1 to ``folds`` are the equal-sized test blocks for
    expanding-window cross-validation, and the last block is the holdout. A model evaluated on a
    block is trained on the preceding blocks, which prevents leakage from later games. ``openers``
    holds the ``ordered_by`` lower bound of each block after the first, where known.
    """

    rows: DataFrame
    features: tuple[str, ...]
    block_sizes: tuple[int, ...]
    ordered_by: str = "game_id"
    openers: tuple = ()

    def blocks(self, first: int, last: int) -> DataFrame:
        """Return the games in an inclusive block range, with key bounds to enable data skipping."""
        df = self.rows.filter(f"block BETWEEN {first} AND {last}")
        key = F.col(self.ordered_by)
        if 0 < first <= len(self.openers):
            df = df.filter(key >= self.openers[first - 1])
        return (
            df.filter(key <= self.openers[last])
            if 0 <= last < len(self.openers)
            else df
        )

    def games_before(self, block: int) -> int:
        """Return the number of training games for a model evaluated on ``block``."""
        return sum(self.block_sizes[:block])

    @property
    def holdout(self) -> int:
        """The index of the holdout block."""
        return len(self.block_sizes) - 1

    @property
    def fold_blocks(self) -> range:
        """The indices of the cross-validation test blocks."""
        return range(1, self.holdout)

    @property
    def n_train(self) -> int:
        """The number of games before the holdout."""
        return self.games_before(self.holdout)

    @property
    def n_test(self) -> int:
        """The number of games in the holdout."""
        return self.block_sizes[-1]

    @property
    def train(self) -> DataFrame:
        """The games before the holdout."""
        return self.blocks(0, self.holdout - 1)

    @property
    def test(self) -> DataFrame:
        """The games in the holdout."""
        return self.blocks(self.holdout, self.holdout)


def block_sizes(n_games: int) -> tuple[int, ...]:
    """Compute a ``Split``'s block sizes. Folds are equal-sized and block 0 gets the remainder."""
    n_train = n_games * TRAIN_PERCENT // 100
    n_folds = min(MAX_FOLDS, max(MIN_FOLDS, n_train // GAMES_PER_FOLD))
    fold_size, remainder = divmod(n_train, n_folds + 1)
    return (fold_size + remainder, *[fold_size] * n_folds, n_games - n_train)


def build_ordered_split(
    matchups: DataFrame,
    features: Sequence[str] = FEATURES,
    order_by: Sequence[str] = ("game_id",),
    keep: Sequence[str] = (),
    allow_few: bool = False,
) -> Split:
    """Split complete games into exact-size blocks without sorting or shuffling their features.

    Only the sort keys are ranked, to find the first game in each block. Each row is then assigned
    a block by comparing its key with those boundaries.
    """
    examples = build_examples(
        matchups, features, [name for name in (*order_by, *keep) if name != "game_id"]
    )
    keys = examples.selectExpr(*order_by)
    n_games = keys.count()
    if not allow_few:
        require_min_games(n_games)
    sizes = block_sizes(n_games)
    offsets = [str(sum(sizes[:block])) for block in range(1, len(sizes))]
    boundaries = sorted(
        Timeline(keys, [], order_by, longest=n_games).rows_at(offsets).collect()
    )
    sort_key = struct(order_by)
    boundaries_df = create_local_df(
        examples.sparkSession,
        [boundary[: len(order_by)] for boundary in boundaries],
        keys.schema.toDDL(),
    )
    split_df = RangeBoundaries(boundaries_df.selectExpr(f"{sort_key} AS place")).locate(
        examples, sort_key, block=RangeBoundaries.PASSED
    )
    return Split(
        split_df,
        tuple(features),
        sizes,
        order_by[0],
        tuple(row[0] for row in boundaries),
    )


def split_by_season(games: DataFrame) -> tuple[list[str], Split]:
    """Split examples into one block per season. Return the seasons in block order and the split."""
    # Collects only one row per season.
    counts = sorted(games.groupBy("season").count().collect())
    seasons = [season for season, _ in counts]
    block = F.array_position(F.lit(seasons).cast("array<string>"), F.col("season")) - 1
    split_df = games.withColumn("block", block.cast("int"))
    sizes = tuple(size for _, size in counts)
    return seasons, Split(split_df, FEATURES, sizes, "season", tuple(seasons[1:]))


def compute_group_splits(games: DataFrame, key: str) -> DataFrame:
    """Compute an ordered split per group: ``n_train``, ``n_test`` and ``first_test_game``."""
    timeline = Timeline(games.selectExpr(key, "game_id"), [key], ["game_id"])
    return timeline.rows_at([train_size_sql("history_rows")]).selectExpr(
        key,
        "row_index AS n_train",
        "history_rows - row_index AS n_test",
        "game_id AS first_test_game",
    )


def compute_scaling_stats(split: Split) -> DataFrame:
    """Compute per-feature training ``center`` and ``spread``, and standardised holdout moments."""
    values = split.rows.selectExpr(
        "block", "posexplode(features) AS (place, value)"
    ).selectExpr(
        "place",
        f"if(block < {split.holdout}, value, NULL) AS train",
        f"if(block = {split.holdout}, value, NULL) AS test",
    )
    moments = summarize(
        values,
        ["place"],
        center="avg(train)",
        spread=f"coalesce({stddev_or_null('train')}, 1D)",
        later_mean="avg(test)",
        later_deviation="stddev_pop(test)",
    )
    return moments.selectExpr(
        "place",
        f"{array(map(repr, split.features))}[place] AS feature",
        "center",
        "spread",
        "(later_mean - center) / spread AS test_mean",
        "later_deviation / spread AS test_std",
    )


def compute_class_weights(train_df: DataFrame, n_train: int) -> DataFrame:
    """Compute a balanced ``class_weight`` per label, giving both classes the same total weight."""
    return summarize(train_df, [LABEL], class_weight=f"{n_train} / (2 * count(*))")
