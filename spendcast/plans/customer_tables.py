"""Jobs over a folder of tables that build the customer tables.

Each function takes a session and the folder holding the ``*.parquet``
tables and returns a DataFrame; none collects rows beyond the scalar anchors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import backtest, cleaning, features, periods, sketches
from spendcast.sources import tables

HORIZON_MONTHS = 3


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_transactions(tables.invoice_lines(spark, tables_dir))


def clean_and_anchor(spark: SparkSession, tables_dir: str, horizon_months: int = HORIZON_MONTHS):
    """Clean lines and their anchors (not a job: returns a pair)."""
    clean = _clean(spark, tables_dir)
    return clean, periods.resolve_anchors(clean, horizon_months)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines that pass cleaning, with line revenue."""
    return _clean(spark, tables_dir)


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines that cleaning drops, with the first rule each fails."""
    return cleaning.cleaning_rejects(tables.invoice_lines(spark, tables_dir))


def cleaning_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw lines fail each cleaning rule, and how many survive."""
    return cleaning.cleaning_rule_counts(tables.invoice_lines(spark, tables_dir))


def clean_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of invoice lines that survive cleaning."""
    return cleaning.clean_row_count(tables.invoice_lines(spark, tables_dir))


def ingest_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: loaded, clean and rejected lines, load time and date range."""
    return cleaning.ingest_file_audit(tables.invoice_lines(spark, tables_dir))


def time_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest clean date, the cutoff three calendar months earlier, and the snapshot date."""
    clean, anchors = clean_and_anchor(spark, tables_dir)
    return periods.anchors_frame(clean, anchors)


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated clean lines labelled past or future around the cutoff."""
    clean, anchors = clean_and_anchor(spark, tables_dir)
    return periods.split_periods(clean, anchors)


def future_only_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who buy only in the future window (one scan of the lines)."""
    return features.future_only_customers(_clean(spark, tables_dir), horizon_months=HORIZON_MONTHS)


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, tenure, invoice count, spend and mean line spend per past customer (one scan)."""
    table = features.single_scan_training_table(_clean(spark, tables_dir), HORIZON_MONTHS)[0]
    return table.select(*features.FEATURE_COLUMNS)


def customer_features_order_aov(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer features with spend per invoice as AOV (one scan)."""
    table = features.single_scan_training_table(_clean(spark, tables_dir), HORIZON_MONTHS, aov="order")[0]
    return table.select(*features.FEATURE_COLUMNS)


def feature_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five lowest customer ids of the feature table."""
    return features.feature_preview(customer_features(spark, tables_dir))


def future_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Future-window revenue per customer."""
    clean, anchors = clean_and_anchor(spark, tables_dir)
    return features.future_value(clean, anchors)


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, future spend (0 if none) and its log, one row per past customer (one scan of the lines)."""
    return features.single_scan_training_table(_clean(spark, tables_dir), HORIZON_MONTHS)[0]


def retention_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of past customers who spend again in the future window."""
    return features.retention(training_table(spark, tables_dir))


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input vectors in the fixed feature order, with the log target."""
    return features.model_inputs(training_table(spark, tables_dir))


FIXED_CUTOFF = dt.datetime(2022, 10, 1)


def features_at_fixed_cutoff(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = FIXED_CUTOFF) -> DataFrame:
    """Training table at a cutoff the user gives instead of one derived from the data."""
    clean = _clean(spark, tables_dir)
    return features.training_table(clean, periods.fixed_anchors(cutoff))


def retention_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention and spend of past customers by their most frequent country (one scan)."""
    return features.retention_by_country(_clean(spark, tables_dir), horizon_months=HORIZON_MONTHS)


def monthly_cutoff_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training tables at cutoffs 3 to 12 months before the latest date, each with a 3-month window."""
    return backtest.backtest_tables(_clean(spark, tables_dir), first_k=3, last_k=12, horizon=3)


def backtest_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention at each of ten monthly cutoffs: the walk-forward trend of the model target."""
    return backtest.retention_by_cutoff(monthly_cutoff_backtest(spark, tables_dir))


def horizon_sweep_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention rate for future windows of one, three and six months."""
    return backtest.horizon_retention(_clean(spark, tables_dir), [1, 3, 6])


def approx_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers among clean lines (HyperLogLog sketch)."""
    return sketches.approx_customer_count(_clean(spark, tables_dir))


def approx_customer_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct past invoices per customer (HyperLogLog sketch)."""
    clean, anchors = clean_and_anchor(spark, tables_dir)
    return sketches.approx_customer_frequency(clean, anchors)
