"""The chance that a customer stops buying.

A logistic regression on the five customer features. Counts and money are heavily
skewed, so it sees their logarithms, and products of pairs of them. The intercept
is not penalized, so the mean probability of the customers it learned from equals
their churned share.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.models import EmptyTrainingSetError, forest_partitions, stable_order
from spendcast.sources.schemas import FEATURES

LOGS = [f"_log_{name}" for name in FEATURES]
#: Least probability of either outcome when the log loss is taken.
LEAST_PROBABILITY = 1e-15


def churned() -> Column:
    """True for a customer without spend in the future window."""
    return F.col("FutureCLV") == 0


def fit_churn(train: DataFrame, penalty: float = 0.001) -> PipelineModel:
    """Learns from customers with features and FutureCLV."""
    rows = train.count()
    if rows == 0:
        raise EmptyTrainingSetError("no training rows; is the history shorter than the horizon?")
    logs = SQLTransformer(statement="SELECT *, " + ", ".join(f"ln(1 + {f}) AS {x}" for f, x in zip(FEATURES, LOGS)) + " FROM __THIS__")
    stages = [
        logs,
        VectorAssembler(inputCols=LOGS, outputCol="_logs"),
        PolynomialExpansion(degree=2, inputCol="_logs", outputCol="_terms"),
        LogisticRegression(featuresCol="_terms", labelCol="_churned", probabilityCol="_chances", regParam=penalty),
    ]
    train = train.withColumn("_churned", churned().cast("double"))
    return Pipeline(stages=stages).fit(stable_order(train, forest_partitions(rows)))


def churn_probability(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Adds ``churn_probability`` to customers with the five features."""
    scored = model.transform(customers)
    return scored.select(*customers.columns, vector_to_array("_chances")[1].alias("churn_probability"))


def churn_report(scored: DataFrame) -> DataFrame:
    """Per split: customers, churned share, mean probability, log loss and area under the ROC curve.

    The area is null where only one outcome occurs.
    """
    p = F.least(F.greatest("churn_probability", F.lit(LEAST_PROBABILITY)), F.lit(1 - LEAST_PROBABILITY))
    sums = scored.groupBy("split").agg(
        F.count("*").alias("customers"),
        F.avg(F.col("churned").cast("double")).alias("churned_share"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg(-F.log(F.when(F.col("churned"), p).otherwise(1 - p))).alias("log_loss"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="_churned", numBins=10_000)
    rows = []
    for row in sums.orderBy("split").collect():  # a row per split
        some = scored.filter(F.col("split") == row["split"]).withColumn("_churned", F.col("churned").cast("double"))
        area = evaluator.evaluate(some) if 0 < row["churned_share"] < 1 else None
        rows.append((*row, area))
    return scored.sparkSession.createDataFrame(
        rows, "split string, customers long, churned_share double, mean_probability double, log_loss double, roc_area double"
    )
