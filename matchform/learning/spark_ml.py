"""Outcome models as Spark ML pipelines, for tree ensembles and tools that expect a pipeline."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.values import predicted_class
from matchform.learning.examples import Split, TrainingError, compute_class_weights
from matchform.operators.matchups import LABEL

_COLUMN_PARAMS = {
    "labelCol": LABEL,
    "weightCol": "class_weight",
    "probabilityCol": "chances",
}


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector("features"))


def _weighted_training_games(split: Split) -> DataFrame:
    # Safe to collect: one row per label.
    weights = dict(compute_class_weights(split.train, split.n_train).collect())
    if len(weights) < 2:
        raise TrainingError("Training needs both home wins and other results")
    weight_col = F.when(F.col(LABEL) == 1, weights[1]).otherwise(weights[0])
    return _with_vector(split.train).withColumn("class_weight", weight_col)


def fit_logistic_pipeline(split: Split, c: float = 1.0) -> PipelineModel:
    """Fit a class-balanced logistic regression on a split's training games with Spark ML.

    Spark ML averages the loss, which divides the penalty by ``n``, and scales by the sample
    standard deviation, which multiplies it by ``(n - 1) / n``. With both corrected, predictions
    match those of ``matchform.learning.trials``, at the cost of many more passes over the games.
    """
    n = split.n_train
    scaler = StandardScaler(inputCol="vector", outputCol="scaled", withMean=True)
    classifier = LogisticRegression(
        featuresCol="scaled",
        regParam=(n - 1) / (c * n * n),
        standardization=False,
        maxIter=2000,
        tol=1e-10,
        **_COLUMN_PARAMS,
    )
    return Pipeline(stages=[scaler, classifier]).fit(_weighted_training_games(split))


def fit_forest_pipeline(
    split: Split, n_trees: int, max_depth: int, seed: int = 0
) -> PipelineModel:
    """Fit a class-balanced random forest on a split's training games."""
    forest = RandomForestClassifier(
        featuresCol="vector",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        seed=seed,
        **_COLUMN_PARAMS,
    )
    return Pipeline(stages=[forest]).fit(_weighted_training_games(split))


def pipeline_predictions(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a pipeline's home-win ``probability`` and ``prediction`` to each example."""
    return (
        pipeline.transform(_with_vector(df))
        .select(*df.columns, vector_to_array("chances")[1].alias("probability"))
        .selectExpr("*", f"{predicted_class('probability')} AS prediction")
    )
