"""Jobs that split customers, fit the two models and evaluate them.

The customer training table is written once to the shared folder and read
back before modelling: the split and the forest make several passes over it,
and a written table both cuts the lineage back to the invoice lines and
survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import metrics, models, split
from spendcast.plans.customer_tables import training_table
from spendcast.session import run_dir
from spendcast.sources import sinks, tables

TEST_FRACTION = 0.2
SEED = 42


def materialized_training_table(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Training table written as Parquet under ``work_dir`` and read back."""
    path = f"{work_dir}/training_table"
    sinks.write_parquet(training_table(spark, tables_dir), path)
    return spark.read.parquet(path)


def split_customers(training: DataFrame) -> DataFrame:
    return split.holdout_split(training, TEST_FRACTION, SEED)


def _prepared(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, str]:
    """The split training table, built once and read back from storage for the passes that follow."""
    work = run_dir(spark, job)
    training = materialized_training_table(spark, tables_dir, work)
    return split_customers(training), work


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training customer marked train or test; exactly ceil(0.2 n) test, seed 42."""
    data, _ = _prepared(spark, tables_dir, "holdout_split")
    return data.select("CustomerID", "split")


def linear_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit on train customers; every customer's spend predicted in currency."""
    data, _ = _prepared(spark, tables_dir, "linear_predictions")
    model = models.fit_linear(data.filter(F.col("split") == "train"))
    return models.predict(model, data).select("CustomerID", "split", "FutureCLV", "prediction")


def linear_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of the least-squares fit on all customers."""
    model = models.fit_linear(training_table(spark, tables_dir))
    return spark.createDataFrame(models.linear_terms(model), "term string, coefficient double")


def _test_metrics(predictions: DataFrame, name: str) -> DataFrame:
    test = predictions.filter(F.col("split") == "test")
    return metrics.regression_metrics(test, label="FutureCLV", prediction="prediction").select(
        F.lit(name).alias("Model"), "n", "MAE", "RMSE", "R2"
    )


def linear_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R2 in currency of the linear model on the test customers."""
    return _test_metrics(linear_predictions(spark, tables_dir), "Linear Regression")


def forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree forest fitted on train customers; every customer's spend predicted in currency."""
    data, _ = _prepared(spark, tables_dir, "forest_predictions")
    model = models.fit_forest(data.filter(F.col("split") == "train"))
    return models.predict(model, data).select("CustomerID", "split", "FutureCLV", "prediction")


def forest_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R2 in currency of the forest on the test customers."""
    return _test_metrics(forest_predictions(spark, tables_dir), "Random Forest")


def fit_forest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest on train customers and save it; returns where it was saved."""
    data, work = _prepared(spark, tables_dir, "fit_forest_model")
    model = models.fit_forest(data.filter(F.col("split") == "train"))
    path = f"{work}/forest_model"
    models.save_model(model, path)
    return spark.createDataFrame([(path, len(model.stages[-1].trees))], "model_path string, trees int")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's five features ranked by impurity-based importance."""
    data, _ = _prepared(spark, tables_dir, "feature_importance")
    model = models.fit_forest(data.filter(F.col("split") == "train"))
    return spark.createDataFrame(models.feature_importance(model), "Feature string, Importance double")


def score_saved_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every training customer scored by the forest that ``fit_forest_model`` saved at ``model_path``.

    Without a path the forest is fitted and saved first, then loaded from there.
    """
    if model_path is None:
        model_path = fit_forest_model(spark, tables_dir).first()["model_path"]
    customers = materialized_training_table(spark, tables_dir, run_dir(spark, "score_saved_model"))
    model = models.load_model(model_path)
    return models.predict(model, customers, output="PredictedCLV").select("CustomerID", "PredictedCLV")


def prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model MAE, RMSE and R2 in currency over stored held-out predictions."""
    return metrics.stored_prediction_metrics(tables.model_predictions(spark, tables_dir))


def prediction_metrics_log_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model metrics on ln(1 + value), skipping predictions at or below -1."""
    return metrics.stored_prediction_metrics(tables.model_predictions(spark, tables_dir), log_scale=True)
