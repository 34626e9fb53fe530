"""Regression models of the log future spend, with Spark ML.

Both models learn ``FutureCLV_Log = ln(1 + FutureCLV)`` from the five
features, unscaled, in a fixed order. Predictions are turned back into
currency with ``exp(x) - 1`` and are never clipped, so a linear prediction
can fall between -1 and 0 or overflow to infinity.

The linear model is ordinary least squares with an intercept and no
penalty: Spark's normal-equation solver aggregates the 6 x 6 Gram matrix in
one distributed pass and solves it on the driver. The forest is Spark's
random forest with bootstrap samples and every feature considered at each
split. A fitted forest repeats exactly only for the same partitioning and
row order, so training rows are hash-partitioned by customer into a fixed
number of partitions and sorted within them before fitting.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.sources.schemas import FEATURES

LABEL = "FutureCLV_Log"


class EmptyTrainingSetError(ValueError):
    """No training rows: the history is shorter than the horizon."""


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")


def stable_order(train: DataFrame, partitions: int, key: str = "CustomerID") -> DataFrame:
    """Fixed partitioning and order, so that seeded sampling repeats exactly."""
    return train.repartition(partitions, key).sortWithinPartitions(key)


def _require_rows(train: DataFrame) -> None:
    if train.limit(1).count() == 0:
        raise EmptyTrainingSetError("no training rows; is the history shorter than the horizon?")


def fit_linear(train: DataFrame, label: str = LABEL) -> PipelineModel:
    """Unpenalized least squares with intercept on the unscaled features."""
    _require_rows(train)
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol="log_prediction",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    return Pipeline(stages=[assembler(), lr]).fit(train)


def forest_partitions(rows: int, fewest: int = 4_000, most: int = 250_000, partitions: int = 4096) -> int:
    """Partitions for fitting: a function of the row count, so a rerun on the same data repeats.

    Each holds ``fewest`` rows until there are ``partitions`` of them; they then fill
    up to ``most`` rows, and beyond that their number grows again.
    """
    return max(1, min(partitions, math.ceil(rows / fewest)), math.ceil(rows / most))


def fit_forest(
    train: DataFrame,
    label: str = LABEL,
    num_trees: int = 100,
    seed: int = 42,
    max_depth: int = 5,
    max_bins: int = 64,
    partitions: int | None = None,
) -> PipelineModel:
    """Random forest regressor: bootstrap samples, all features per split, variance impurity.

    Each tree level is one pass over the data that aggregates split
    statistics per partition, so the partition count follows the row count
    (``forest_partitions``) unless given.
    """
    rows = train.count()
    if rows == 0:
        raise EmptyTrainingSetError("no training rows; is the history shorter than the horizon?")
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="log_prediction",
        numTrees=num_trees,
        seed=seed,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="variance",
        maxMemoryInMB=512,
    )
    stable = stable_order(train, partitions or forest_partitions(rows))
    return Pipeline(stages=[assembler(), rf]).fit(stable)


def predict(model: PipelineModel, customers: DataFrame, output: str = "prediction") -> DataFrame:
    """Append the prediction in currency, ``exp(log prediction) - 1``, unclipped."""
    scored = model.transform(customers)
    return scored.withColumn(output, F.expm1("log_prediction")).drop("features", "log_prediction")


def linear_terms(model: PipelineModel) -> list[tuple[str, float]]:
    """Intercept and one coefficient per feature, in feature order."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (name, float(c)) for name, c in zip(FEATURES, lr.coefficients.toArray())
    ]


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Impurity-based importances of the forest, largest first, ties by name."""
    forest = model.stages[-1]
    pairs = [(name, float(v)) for name, v in zip(FEATURES, forest.featureImportances.toArray())]
    return sorted(pairs, key=lambda kv: (-kv[1], kv[0]))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
