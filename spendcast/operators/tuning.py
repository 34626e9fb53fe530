"""Choosing model settings by cross-validation.

Every setting of every family is judged on the same folds of the training
customers, by the error on the log target. Test customers play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.operators.models import LABEL, assembler, forest_partitions, stable_order
from spendcast.operators.split import split_key

FOLDS = 3

#: Tuning fits hundreds of trees, each in several passes, and every task of a pass reports to the driver.
#: So partitions are larger here than for a single forest.
ROWS_PER_PARTITION = 100_000


@dataclass
class Family:
    """A kind of model with the settings to try."""

    name: str
    estimator: object
    grid: list[dict]


@dataclass
class Tuned:
    """The best setting of a family, refitted on all training customers."""

    name: str
    tried: list[tuple[str, float]]
    settings: str
    cv_rmse: float
    model: PipelineModel


def families(trees: int = 100, seed: int = 42) -> list[Family]:
    """Least squares, random forests and boosted trees, all on the log target."""
    common = {"featuresCol": "features", "labelCol": LABEL, "predictionCol": "log_prediction"}
    linear = LinearRegression(**common, solver="normal", regParam=0.0, standardization=False)
    forest = RandomForestRegressor(**common, numTrees=trees, seed=seed, featureSubsetStrategy="all", maxBins=64, maxMemoryInMB=512)
    boosted = GBTRegressor(**common, seed=seed, maxBins=64, maxMemoryInMB=512)
    return [
        Family("Linear Regression", linear, [{}]),
        Family("Random Forest", forest, [
            {"maxDepth": depth, "minInstancesPerNode": least} for depth in (4, 6) for least in (1, 20)
        ]),
        Family("Gradient Boosting", boosted, [
            {"maxDepth": depth, "maxIter": rounds, "stepSize": step} for depth, rounds, step in ((2, 20, 0.1), (2, 20, 0.3), (3, 20, 0.1), (3, 10, 0.3))
        ]),
    ]


def with_folds(train: DataFrame, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """Adds ``fold`` from 0, by a hash of the seed and the customer, and fixes the rows' order."""
    fold = F.pmod(split_key(F.col("CustomerID"), seed + 1), F.lit(folds)).cast("int")
    return stable_order(train.withColumn("fold", fold), forest_partitions(train.count(), fewest=ROWS_PER_PARTITION))


def tune(train: DataFrame, family: Family, folds: int = FOLDS, parallel: int = 4) -> Tuned:
    """Tries all settings of a family on ``train`` (with ``fold``); ties go to the setting listed first."""
    builder = ParamGridBuilder()
    grid = [{family.estimator.getParam(k): v for k, v in setting.items()} for setting in family.grid] or builder.build()
    search = CrossValidator(
        estimator=family.estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol=LABEL, predictionCol="log_prediction", metricName="rmse"),
        numFolds=folds,
        foldCol="fold",
        parallelism=parallel,
    )
    prepared = assembler().transform(train)
    found = search.fit(prepared)
    names = [", ".join(f"{k}={v}" for k, v in setting.items()) or "no penalty" for setting in family.grid]
    best = min(range(len(names)), key=lambda i: (found.avgMetrics[i], i))
    model = PipelineModel(stages=[assembler(), found.bestModel])
    return Tuned(family.name, list(zip(names, found.avgMetrics)), names[best], found.avgMetrics[best], model)
