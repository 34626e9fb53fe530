"""Jobs on how customers come back and what they are worth, with reference SQL for each.

Each function takes a session and the folder holding the ``*.parquet`` tables.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.rules import exact_revenue, money
from spendcast.operators import cleaning, lifetime, loyalty
from spendcast.operators.metrics import regression_metrics
from spendcast.operators.periods import Anchors, future_condition, past_condition
from spendcast.plans.customer_tables import HORIZON_MONTHS, clean_and_anchor
from spendcast.session import finish_run, run_dir
from spendcast.sources import sinks, tables


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by month of first purchase, followed through every later month."""
    return loyalty.cohort_retention(cleaning.clean_transactions(tables.invoice_lines(spark, tables_dir)))


def purchase_gap_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each customer buys, and how overdue the next purchase is."""
    return loyalty.purchase_gaps(cleaning.clean_transactions(tables.invoice_lines(spark, tables_dir)), HORIZON_MONTHS)


def profit_based_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's profit before and after the cutoff, at the product costs of the day."""
    clean, anchors = clean_and_anchor(spark, tables_dir)
    return loyalty.profit_value(clean, tables.read_table(spark, tables_dir, "product_costs"), anchors)


def lifetime_value_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each customer will spend in the next twelve months, and the chance that they are still active.

    Writes the fitted ``parameters``, and as ``accuracy`` the errors of such a
    forecast of the last three months, fitted on earlier lines only.
    """
    clean, anchors = clean_and_anchor(spark, tables_dir)
    work = run_dir(spark, "lifetime_value_forecast", out_dir)
    sinks.write_single_csv(forecast_errors(clean, anchors), f"{work}/accuracy")
    values, model = lifetime.forecast_values(lifetime.purchase_histories(clean))
    sinks.write_single_csv(spark.createDataFrame([astuple(model)], "r double, alpha double, a double, b double"), f"{work}/parameters")
    sinks.write_parquet(values, f"{work}/customers")
    finish_run(spark, work)
    return spark.read.parquet(f"{work}/customers")


def forecast_errors(clean: DataFrame, anchors: Anchors) -> DataFrame:
    """MAE, RMSE and R2 of the spend forecast from the cutoff to the latest date, for customers known by the cutoff."""
    days = max((anchors.latest - anchors.cutoff).days, 1)
    values, _ = lifetime.forecast_values(lifetime.purchase_histories(clean.filter(past_condition(anchors))), days)
    spent = clean.filter(future_condition(anchors)).groupBy("CustomerID").agg(money(F.sum(exact_revenue())).alias("spent"))
    both = values.join(spent, "CustomerID", "left").withColumn("spent", F.coalesce("spent", F.lit(0.0)))
    return regression_metrics(both, "spent", "ExpectedValue")


_CLEAN = """
clean AS (
    SELECT * FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)
      AND (InvoiceNo IS NULL OR NOT starts_with(InvoiceNo, 'C')) AND InvoiceDate IS NOT NULL
),
edge AS (SELECT max(InvoiceDate) AS latest, max(InvoiceDate) - INTERVAL 3 MONTH AS cutoff FROM clean)
"""

COHORT_RETENTION_SQL = f"""
WITH {_CLEAN},
firsts AS (SELECT CustomerID, date_trunc('month', min(InvoiceDate))::DATE AS cohort_month FROM clean GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (
    SELECT cohort_month, cohort_size,
           unnest(range(0, date_diff('month', cohort_month, latest::DATE) + 1)) AS months_since
    FROM sizes, edge
),
bought AS (
    SELECT cohort_month, date_diff('month', cohort_month, InvoiceDate::DATE) AS months_since,
           count(DISTINCT CustomerID) AS active, sum(Quantity * UnitPrice) AS revenue
    FROM clean JOIN firsts USING (CustomerID) GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, coalesce(active, 0) AS active,
       100.0::DOUBLE * coalesce(active, 0) / cohort_size AS retention_pct, coalesce(revenue, 0)::DOUBLE AS revenue
FROM grid LEFT JOIN bought USING (cohort_month, months_since)
"""

PURCHASE_GAP_FEATURES_SQL = f"""
WITH {_CLEAN},
days AS (SELECT DISTINCT CustomerID, InvoiceDate::DATE AS day FROM clean, edge WHERE InvoiceDate < cutoff),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY CustomerID ORDER BY day) AS gap FROM days)
SELECT CustomerID, count(*) AS PurchaseDays, avg(gap) AS MeanGap, max(gap) AS MaxGap,
       arg_max(gap, day) AS LastGap, stddev_pop(gap) AS GapStdDev,
       ((SELECT max(day) FROM days) - max(day)) / avg(gap) AS OverdueRatio
FROM gaps GROUP BY CustomerID
"""

PROFIT_BASED_VALUE_SQL = f"""
WITH {_CLEAN},
costs AS (SELECT StockCode, valid_from, any_value(unit_cost) AS unit_cost FROM product_costs GROUP BY 1, 2),
priced AS (
    SELECT c.*, CASE WHEN isnan(k.unit_cost) THEN NULL ELSE k.unit_cost END AS cost
    FROM clean c ASOF LEFT JOIN costs k ON c.StockCode = k.StockCode AND c.InvoiceDate >= k.valid_from
)
SELECT CustomerID,
       coalesce(sum(Quantity * (UnitPrice - cost)) FILTER (InvoiceDate < cutoff), 0)::DOUBLE AS PastProfit,
       coalesce(sum(Quantity * (UnitPrice - cost)) FILTER (InvoiceDate >= cutoff), 0)::DOUBLE AS FutureProfit,
       coalesce(sum(Quantity * UnitPrice) FILTER (cost IS NULL), 0)::DOUBLE AS UncostedRevenue
FROM priced, edge GROUP BY CustomerID HAVING count(*) FILTER (InvoiceDate < cutoff) > 0
"""
