"""The whole customer-value run and its three stages as jobs.

1. ``customer_value_dataset``: clean lines, anchors, customer training table
   and retention, with the table written to storage.
2. ``train_and_compare_models``: exact 80/20 split, linear model and forest
   on the log target, test-set metrics in currency, importances, saved forest.
3. ``score_and_tier_customers``: reload the forest, score every customer,
   place each in a quartile tier, write scored customers and the tier summary.

Every stage reads its input from what the previous stage wrote, so a stage
can be rerun alone, a lost executor only costs the current stage, and the
lineage of the models never reaches back to the invoice lines. Every run
writes all its outputs to a new folder, so a rerun after a stop never mixes with
what the stopped run left. Its last step marks the folder as complete;
``spendcast.session.newest_run`` names the newest such folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.operators import cleaning, features, metrics, models, split, tiers
from spendcast.session import finish_run, run_dir
from spendcast.sources import sinks, tables
from spendcast.sources.schemas import TRAINING_TABLE

TEST_FRACTION = 0.2
SEED = 42
MODEL_NAMES = {"linear": "Linear Regression", "forest": "Random Forest"}
SCORED_COLUMNS = [
    "CustomerID", "Recency", "TenureDays", "Frequency", "MonetaryValue", "AOV",
    "FutureCLV", "FutureCLV_Log", "PredictedCLV", "Segment",
]


@dataclass
class RunPaths:
    """Where one run keeps its outputs, under a single folder."""

    root: str

    @property
    def training_table(self) -> str:
        return f"{self.root}/training_table"

    @property
    def training_csv(self) -> str:
        return f"{self.root}/training_table_csv"

    @property
    def dataset_report(self) -> str:
        return f"{self.root}/dataset_report"

    @property
    def model_results(self) -> str:
        return f"{self.root}/model_results"

    @property
    def feature_importance(self) -> str:
        return f"{self.root}/feature_importance"

    @property
    def forest_model(self) -> str:
        return f"{self.root}/forest_model"

    @property
    def scored_customers(self) -> str:
        return f"{self.root}/scored_customers"

    @property
    def tier_summary(self) -> str:
        return f"{self.root}/tier_summary"


def build_dataset(spark: SparkSession, lines: DataFrame, paths: RunPaths, horizon_months: int = 3) -> DataFrame:
    """Write the customer training table and a one-row report; return the table as written."""
    clean = cleaning.clean_transactions(lines)
    training, anchors, snapshot, clean_lines = features.single_scan_training_table(clean, horizon_months)
    sinks.write_parquet(training, paths.training_table)
    table = spark.read.schema(TRAINING_TABLE).parquet(paths.training_table)
    retention = features.retention(table).first()
    report = spark.createDataFrame(
        [(clean_lines, anchors.latest, anchors.cutoff, snapshot,
          retention["customers"], retention["retained"], retention["retention_pct"], retention["lost_pct"])],
        T.StructType([
            T.StructField("clean_lines", T.LongType()),
            T.StructField("latest", T.TimestampNTZType()),
            T.StructField("cutoff", T.TimestampNTZType()),
            T.StructField("snapshot", T.TimestampNTZType()),
            T.StructField("customers", T.LongType()),
            T.StructField("retained", T.LongType()),
            T.StructField("retention_pct", T.DoubleType()),
            T.StructField("lost_pct", T.DoubleType()),
        ]),
    )
    sinks.write_single_csv(report, paths.dataset_report)
    return table


def train_models(spark: SparkSession, table: DataFrame, paths: RunPaths, forest_params: dict | None = None) -> DataFrame:
    """Split, fit both models on train rows, write metrics and importances, save the forest."""
    data = split.holdout_split(table, TEST_FRACTION, SEED)
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    linear = models.fit_linear(train)
    forest = models.fit_forest(train, **(forest_params or {}))
    models.save_model(forest, paths.forest_model)
    preds = models.predict(forest, models.predict(linear, test, "p_linear"), "p_forest")
    long = preds.select(
        "FutureCLV",
        F.explode(
            F.array(
                F.struct(F.lit(MODEL_NAMES["linear"]).alias("Model"), F.col("p_linear").alias("p")),
                F.struct(F.lit(MODEL_NAMES["forest"]).alias("Model"), F.col("p_forest").alias("p")),
            )
        ).alias("m"),
    ).select("FutureCLV", "m.Model", "m.p")
    results = (
        metrics.regression_metrics(long, label="FutureCLV", prediction="p", group="Model")
        .select("Model", "MAE", "RMSE", "R2")
        .withColumn("_rank", F.when(F.col("Model") == MODEL_NAMES["linear"], 1).otherwise(2))
    )
    sinks.write_single_csv(results, paths.model_results, order_by=["_rank"], drop=["_rank"])
    importance = spark.createDataFrame(models.feature_importance(forest), "Feature string, Importance double")
    sinks.write_single_csv(importance, paths.feature_importance)
    return sinks.read_csv(spark, paths.model_results, T.StructType([
        T.StructField("Model", T.StringType()),
        T.StructField("MAE", T.DoubleType()),
        T.StructField("RMSE", T.DoubleType()),
        T.StructField("R2", T.DoubleType()),
    ]))


def score_and_tier(
    spark: SparkSession, table: DataFrame, paths: RunPaths, duplicates: str = "keep", model_path: str | None = None
) -> DataFrame:
    """Score every customer with a saved forest (by default this run's), tier them, write customers and the tier summary.

    Quartile edges repeat when, for example, a quarter of all customers are
    scored exactly 0. Tied scores then get the lowest tier that holds them, and
    a tier may stay empty; ``duplicates="raise"`` fails the run instead.
    """
    forest = models.load_model(model_path or paths.forest_model)
    scored = models.predict(forest, table, "PredictedCLV")
    sinks.write_parquet(scored, f"{paths.root}/scored_parquet")
    scored = spark.read.parquet(f"{paths.root}/scored_parquet")
    tiered = tiers.assign_segments(scored, "PredictedCLV", duplicates=duplicates).select(*SCORED_COLUMNS)
    sinks.write_csv(tiered, paths.scored_customers)
    customers = sinks.read_csv(spark, paths.scored_customers, tiered.schema)
    summary = tiers.segment_summary(tiered, score="PredictedCLV").withColumn(
        "_rank", tiers.tier_rank(F.col("Segment"))
    )
    sinks.write_single_csv(summary, paths.tier_summary, order_by=["_rank"], drop=["_rank"])
    return customers


def _paths(spark: SparkSession, job: str, out_dir: str | None) -> RunPaths:
    """A fresh folder for the run's outputs, in ``out_dir`` if given."""
    return RunPaths(run_dir(spark, job, out_dir))


def _finished(spark: SparkSession, paths: RunPaths, result: DataFrame) -> DataFrame:
    """Marks the run as complete, so that readers find it as the newest one."""
    finish_run(spark, paths.root)
    return result


def customer_value_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer training table from invoice lines, written with its anchors and retention report."""
    paths = _paths(spark, "customer_value_dataset", out_dir)
    return _finished(spark, paths, build_dataset(spark, tables.invoice_lines(spark, tables_dir), paths))


def customer_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training table written as CSV with a header and read back with declared types."""
    paths = _paths(spark, "customer_export", out_dir)
    table = build_dataset(spark, tables.invoice_lines(spark, tables_dir), paths)
    sinks.write_csv(table, paths.training_csv)
    return _finished(spark, paths, sinks.read_csv(spark, paths.training_csv, TRAINING_TABLE))


def train_and_compare_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear model and forest fitted on 80% of customers and compared on the other 20%."""
    paths = _paths(spark, "train_and_compare_models", out_dir)
    table = build_dataset(spark, tables.invoice_lines(spark, tables_dir), paths)
    return _finished(spark, paths, train_models(spark, table, paths))


def score_and_tier_customers(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    duplicates: str = "keep",
    model_path: str | None = None,
) -> DataFrame:
    """Every customer scored by a saved forest and placed in a value tier.

    ``model_path`` names a forest saved earlier; without it one is fitted and saved first.
    """
    paths = _paths(spark, "score_and_tier_customers", out_dir)
    table = build_dataset(spark, tables.invoice_lines(spark, tables_dir), paths)
    if model_path is None:
        train_models(spark, table, paths)
    scored = score_and_tier(spark, table, paths, duplicates, model_path)
    return _finished(spark, paths, scored.select("CustomerID", "PredictedCLV", "Segment"))


def clv_end_to_end(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, duplicates: str = "keep"
) -> DataFrame:
    """The whole run: customer table, model comparison, forest scores, tiers, reports and model."""
    paths = _paths(spark, "clv_end_to_end", out_dir)
    table = build_dataset(spark, tables.invoice_lines(spark, tables_dir), paths)
    train_models(spark, table, paths)
    return _finished(spark, paths, score_and_tier(spark, table, paths, duplicates))
