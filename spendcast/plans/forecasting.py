"""Jobs that look ahead: churn, tuned models, past accuracy, the next quarter, and moves between tiers.

Each reads the invoice lines once, into a stored customer table, and works from
there. Jobs that write return what they wrote, from a new folder for each run;
``spendcast.session.newest_run`` finds the last complete one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.labels import TIERS
from spendcast.functions.timecalc import ntz_literal
from spendcast.operators import backtest, churn, cleaning, features, metrics, models, split, tiers, tuning
from spendcast.operators.periods import Anchors
from spendcast.plans.customer_tables import HORIZON_MONTHS
from spendcast.plans.modeling import SEED, TEST_FRACTION, materialized_training_table, split_customers
from spendcast.session import finish_run, materialize, run_dir
from spendcast.sources import sinks, tables


def churn_prediction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer's chance of not buying again, by a classifier fitted on the train customers.

    Writes the classifier and a report on both splits (log loss, area under the
    ROC curve, mean probability against the churned share).
    """
    work = run_dir(spark, "churn_prediction", out_dir)
    customers = split_customers(materialized_training_table(spark, tables_dir, work)).withColumn("churned", churn.churned())
    model = churn.fit_churn(customers.filter(F.col("split") == "train"))
    models.save_model(model, f"{work}/churn_model")
    scored = churn.churn_probability(model, customers).select("CustomerID", "split", "churned", "churn_probability")
    sinks.write_parquet(scored, f"{work}/churn")
    written = spark.read.schema(scored.schema).parquet(f"{work}/churn")
    sinks.write_single_csv(churn.churn_report(written), f"{work}/churn_report")
    finish_run(spark, work)
    return written


def tune_and_select_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The best setting of each kind of model by cross-validation, and its errors on the test customers.

    Writes every setting tried with its error, and the model with the lowest one.
    """
    work = run_dir(spark, "tune_and_select_model", out_dir)
    customers = split_customers(materialized_training_table(spark, tables_dir, work))
    train = tuning.with_folds(customers.filter(F.col("split") == "train"))
    test = customers.filter(F.col("split") == "test")
    tuned = [tuning.tune(train, family) for family in tuning.families(seed=SEED)]
    tried = [(t.name, setting, float(error)) for t in tuned for setting, error in t.tried]
    sinks.write_single_csv(spark.createDataFrame(tried, "Model string, settings string, cv_rmse double"), f"{work}/settings")
    best = min(tuned, key=lambda t: (t.cv_rmse, t.name))
    models.save_model(best.model, f"{work}/model")

    chosen = [(t.name, t.settings, len(t.tried), float(t.cv_rmse), t is best) for t in tuned]
    summary = spark.createDataFrame(chosen, "Model string, settings string, settings_tried long, cv_rmse double, selected boolean")
    predicted = [models.predict(t.model, test).select(F.lit(t.name).alias("Model"), "FutureCLV", "prediction") for t in tuned]
    errors = metrics.regression_metrics(reduce(DataFrame.union, predicted), label="FutureCLV", group="Model")
    columns = ["Model", "settings", "settings_tried", "cv_rmse", "MAE", "RMSE", "R2", "selected"]
    result = materialize(summary.join(errors, "Model", "left").select(*columns), "tune_and_select_model")
    finish_run(spark, work)
    return result


def _with_log_target(customers: DataFrame) -> DataFrame:
    return customers.withColumn(models.LABEL, F.log1p("FutureCLV"))


def _cutoffs(table: DataFrame) -> list[dt.datetime]:
    """The cutoffs of a backtest, latest first (ten at most)."""
    return [r["cutoff"] for r in table.select("cutoff").distinct().orderBy(F.desc("cutoff")).collect()]


def _at(table: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return table.filter(F.col("cutoff") == ntz_literal(cutoff))


def walk_forward_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of both models at seven monthly cutoffs, each trained on what was known by then.

    The models for a cutoff learn from the customers of three months earlier, whose
    future window ends at the cutoff. Cutoffs without such customers have no row.
    """
    clean = cleaning.clean_transactions(tables.invoice_lines(spark, tables_dir))
    return walk_forward(clean)


def walk_forward(clean: DataFrame, horizon: int = HORIZON_MONTHS, cutoffs: int = 7) -> DataFrame:
    table = materialize(_with_log_target(backtest.backtest_tables(clean, horizon, cutoffs + 2 * horizon - 1, horizon)))
    _, dates = backtest.monthly_cutoffs(clean, cutoffs + 2 * horizon - 1)
    held = set(_cutoffs(table))
    predicted = []
    for k in range(horizon, horizon + cutoffs):
        if dates[k] in held and dates[k + horizon] in held:
            known, asked = _at(table, dates[k + horizon]), _at(table, dates[k])
            for name, fit in (("Linear Regression", models.fit_linear), ("Random Forest", models.fit_forest)):
                found = models.predict(fit(known), asked)
                predicted.append(found.select("cutoff", F.lit(name).alias("Model"), "FutureCLV", "prediction"))
    if not predicted:
        return clean.sparkSession.createDataFrame([], "cutoff timestamp_ntz, Model string, customers long, MAE double, RMSE double, R2 double")
    errors = metrics.regression_metrics(reduce(DataFrame.union, predicted), label="FutureCLV", group=["cutoff", "Model"])
    return errors.withColumnRenamed("n", "customers")


def next_quarter_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current customer's features as of the latest purchase, forecast spend in the next three months, and tier.

    The forest learns from the last quarter whose outcome is known. Writes the forecast.
    """
    work = run_dir(spark, "next_quarter_forecast", out_dir)
    clean = cleaning.clean_transactions(tables.invoice_lines(spark, tables_dir))
    forecast = forecast_spend(clean)
    sinks.write_parquet(forecast, f"{work}/forecast")
    finish_run(spark, work)
    return spark.read.schema(forecast.schema).parquet(f"{work}/forecast")


def forecast_spend(clean: DataFrame, horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Features as of the latest purchase, PredictedCLV and Segment per customer with a dated clean line."""
    parts = materialize(features.invoice_parts(clean))
    latest, cutoffs = backtest.monthly_cutoffs(parts, horizon_months)
    known = materialize(features.training_table_from_invoices(parts, Anchors(latest, cutoffs[horizon_months])))
    model = models.fit_forest(split.holdout_split(known, TEST_FRACTION, SEED).filter(F.col("split") == "train"))
    now = Anchors(latest, latest + dt.timedelta(seconds=1))  # so that every dated line is past
    current = features.training_table_from_invoices(parts, now).select(*features.FEATURE_COLUMNS)
    scored = materialize(models.predict(model, current, "PredictedCLV"))
    return tiers.assign_segments(scored, "PredictedCLV", duplicates="keep")


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers moved from each value tier to each other between neighbouring monthly cutoffs."""
    return count_transitions(tiers_by_cutoff(cleaning.clean_transactions(tables.invoice_lines(spark, tables_dir))))


def tiers_by_cutoff(clean: DataFrame, first_k: int = 3, last_k: int = 12) -> DataFrame:
    """(cutoff, CustomerID, tier): quartile tiers of a forest's forecasts at each monthly cutoff.

    Each cutoff has a forest of its own, fitted on four fifths of its customers.
    """
    table = materialize(_with_log_target(backtest.backtest_tables(clean, first_k, last_k, HORIZON_MONTHS)))
    tiered = []
    for cutoff in _cutoffs(table):
        customers = split.holdout_split(_at(table, cutoff), TEST_FRACTION, SEED)
        model = models.fit_forest(customers.filter(F.col("split") == "train"))
        scored = materialize(models.predict(model, customers, "PredictedCLV").select("cutoff", "CustomerID", "PredictedCLV"))
        found = tiers.assign_segments(scored, "PredictedCLV", duplicates="keep")
        tiered.append(found.select("cutoff", "CustomerID", F.col("Segment").alias("tier")))
    empty = clean.sparkSession.createDataFrame([], "cutoff timestamp_ntz, CustomerID long, tier string")
    return reduce(DataFrame.union, tiered, empty)


def count_transitions(tiered: DataFrame) -> DataFrame:
    """Customers per pair of neighbouring cutoffs and pair of tiers, with 0 where nobody moved so.

    ``New`` stands for customers that the earlier cutoff did not have yet.
    """
    spark = tiered.sparkSession
    tiered = materialize(tiered)
    dates = sorted(_cutoffs(tiered))
    pairs = spark.createDataFrame(
        [(a, b, x, y) for a, b in zip(dates, dates[1:]) for x in ("New", *TIERS) for y in TIERS],
        "from_cutoff timestamp_ntz, to_cutoff timestamp_ntz, from_tier string, to_tier string",
    )
    before = Window.partitionBy("CustomerID").orderBy("cutoff")  # a customer has a row for every cutoff after the first purchase
    moves = tiered.withColumn("from_tier", F.coalesce(F.lag("tier").over(before), F.lit("New")))
    counts = moves.groupBy(F.col("cutoff").alias("to_cutoff"), "from_tier", F.col("tier").alias("to_tier")).agg(F.count("*").alias("n"))
    found = pairs.join(counts, ["to_cutoff", "from_tier", "to_tier"], "left")
    return found.select("from_cutoff", "to_cutoff", "from_tier", "to_tier", F.coalesce("n", F.lit(0)).alias("customers"))
