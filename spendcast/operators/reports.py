"""Scores and sales figures for reports: RFM scores and a cube over month, country and tier."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.rules import exact_revenue, money
from spendcast.operators.quantiles import exact_order_stats

SCORES = 5


def _fifths(customers: DataFrame, n: int, column: str, low_is_best: bool = False) -> Column:
    """1 + the whole part of 5 * s / n, where s counts the customers with a strictly worse value.

    A customer reaches the next score by beating the value at one given rank, so
    only four ranks are looked up and no customer is sorted.
    """
    places = [math.ceil(k * n / SCORES) for k in range(1, SCORES)]
    ranks = [n - p if low_is_best else p - 1 for p in places]
    found = exact_order_stats(customers.select(column), column, ranks)
    value = F.col(column).cast("double")
    beaten = [(value < found[r] if low_is_best else value > found[r]).cast("long") for r in ranks]
    return sum(beaten, F.lit(1).cast("long"))


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Adds RScore, FScore and MScore from 1 to 5 (best), and RFM, their digits as text.

    ``customers`` needs Recency, Frequency and MonetaryValue and is read several
    times, so it should be a stored table. Equal values get equal scores.
    """
    n = customers.count()
    if n == 0:
        scores = [F.lit(None).cast("long")] * 3
    else:
        scores = [_fifths(customers, n, "Recency", low_is_best=True), _fifths(customers, n, "Frequency"), _fifths(customers, n, "MonetaryValue")]
    names = ["RScore", "FScore", "MScore"]
    return customers.withColumns(dict(zip(names, scores))).withColumn("RFM", F.concat(*[F.col(c).cast("string") for c in names]))


def rfm_outcomes(scored: DataFrame) -> DataFrame:
    """Per RFM value that occurs, at most 125: customers, share of them who came back, and mean future spend."""
    return scored.groupBy("RFM").agg(
        F.count("*").alias("customers"),
        (F.lit(100.0) * F.count_if(F.col("FutureCLV") > 0) / F.count("*")).alias("returned_pct"),
        F.avg("FutureCLV").alias("mean_FutureCLV"),
    )


def sales_cube(clean: DataFrame, tiered: DataFrame) -> DataFrame:
    """Revenue, invoices and customers for every choice of month, country and value tier.

    Null in month, country or tier means all of them together. Countries are
    trimmed and lower-cased, "unspecified" without a name; customers without a
    tier in ``tiered`` (CustomerID, Segment) are "Unscored". Lines are summed per
    invoice before the cube repeats rows for each of its eight groupings.
    """
    country = F.lower(F.trim("Country"))
    invoices = (
        clean.filter(F.col("InvoiceDate").isNotNull())
        .groupBy(
            F.trunc(F.to_date("InvoiceDate"), "month").alias("month"),
            F.when(country != "", country).otherwise("unspecified").alias("country"),
            "CustomerID",
            "InvoiceNo",
        )
        .agg(F.sum(exact_revenue()).alias("revenue"))
    )
    with_tier = invoices.join(tiered.select("CustomerID", "Segment"), "CustomerID", "left")
    return (
        with_tier.withColumn("tier", F.coalesce("Segment", F.lit("Unscored")))
        .cube("month", "country", "tier")
        .agg(
            F.coalesce(money(F.sum("revenue")), F.lit(0.0)).alias("revenue"),
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.count_distinct("CustomerID").alias("customers"),
        )
    )
