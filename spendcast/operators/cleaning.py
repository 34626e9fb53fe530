"""Cleaning of invoice lines: keep, quarantine, count and audit.

A clean line has a customer, is not a cancellation, and has positive
quantity and price. Exact repeats are kept: they count twice in spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions import rules
from spendcast.sources.schemas import LINE_COLUMNS


def clean_transactions(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Clean lines with all input columns unchanged plus ``Revenue`` (double).

    A line with no invoice date survives; it is simply in neither period
    later on. The filter is one conjunction, which Catalyst pushes into the
    Parquet scan.
    """
    return lines.filter(rules.is_clean(cancel_prefix)).withColumn("Revenue", rules.line_revenue())


def cleaning_rejects(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Lines that cleaning drops, each with the first rule it fails as ``reason``."""
    reason = rules.first_failed_rule(cancel_prefix)
    return (
        lines.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*LINE_COLUMNS, "reason")
    )


def cleaning_rule_counts(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """One row: raw lines, lines failing each rule on its own, clean lines, clean null-dated lines."""
    checks = rules.rule_columns(cancel_prefix)
    clean = rules.is_clean(cancel_prefix)
    return lines.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        *[F.count_if(checks[name]).alias(name) for name in rules.RULES],
        F.count_if(clean).alias("clean_lines"),
        F.count_if(clean & F.col("InvoiceDate").isNull()).alias("null_date_clean"),
    )


def clean_row_count(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    return lines.agg(F.count_if(rules.is_clean(cancel_prefix)).alias("clean_lines"))


def ingest_file_audit(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Per export file: lines, clean lines, rejected lines, first load time, date range."""
    clean = rules.is_clean(cancel_prefix)
    return (
        lines.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(clean).alias("clean_lines"),
            F.min("loaded_at").alias("first_loaded"),
            F.min("InvoiceDate").alias("min_date"),
            F.max("InvoiceDate").alias("max_date"),
        )
        .select(
            "source_file",
            "lines",
            "clean_lines",
            (F.col("lines") - F.col("clean_lines")).alias("rejected"),
            "first_loaded",
            "min_date",
            "max_date",
        )
    )
