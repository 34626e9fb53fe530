"""How customers come back: cohorts by first month, gaps between purchases, and profit.

All three read the clean lines once or join them once, and shuffle sums per
customer and month, day or cost rather than lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.rules import MONEY_SCALE, exact_revenue, money
from spendcast.functions.timecalc import months_before, ntz_literal
from spendcast.operators.periods import Anchors, future_condition, past_condition
from spendcast.session import materialize


def _months_between(start: Column, end: Column) -> Column:
    """Calendar months from the month of ``start`` to that of ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("long")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: cohort size, active customers, their share and revenue.

    Every cohort has a row for each month up to the latest purchase of anyone;
    a month in which nobody of the cohort buys has zeros. Undated lines are
    left out.
    """
    month = F.trunc(F.to_date("InvoiceDate"), "month")
    months = (
        clean.filter(F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID", month.alias("month"))
        .agg(F.sum(exact_revenue()).alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    )
    bought = materialize(
        months.groupBy("cohort_month", _months_between(F.col("cohort_month"), F.col("month")).alias("months_since"))
        .agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"), F.max("month").alias("month"))
    )
    latest = F.lit(bought.agg(F.max("month")).first()[0]).cast("date")
    cohorts = bought.filter("months_since = 0").select(
        "cohort_month",
        F.col("active").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0).cast("long"), _months_between(F.col("cohort_month"), latest))).alias("months_since"),
    )
    active = F.coalesce("active", F.lit(0))
    return cohorts.join(bought.drop("month"), ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active.alias("active"),
        (F.lit(100.0) * active / F.col("cohort_size")).alias("retention_pct"),
        F.coalesce(money(F.col("revenue")), F.lit(0.0)).alias("revenue"),
    )


def purchase_gaps(clean: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Per customer with a purchase before the cutoff: days between purchase days, and how overdue the next is.

    The cutoff lies ``horizon_months`` before the latest purchase. Several
    invoices on one day are one purchase day; a customer with one purchase
    day has no gaps, so all but PurchaseDays are null.
    """
    days = materialize(
        clean.filter(F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID", F.to_date("InvoiceDate").alias("day"))
        .agg(F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last"))
    )
    cutoff = days.agg(F.max("last").alias("latest")).select(months_before(F.col("latest"), horizon_months)).first()[0]
    past = days.filter(F.col("first") < ntz_literal(cutoff))
    newest = F.lit(past.agg(F.max("day")).first()[0]).cast("date")
    before = F.lag("day").over(Window.partitionBy("CustomerID").orderBy("day"))
    gaps = past.withColumn("gap", F.datediff("day", before).cast("long")).groupBy("CustomerID").agg(
        F.count("*").alias("PurchaseDays"),
        F.avg("gap").alias("MeanGap"),
        F.max("gap").alias("MaxGap"),
        F.max_by("gap", "day").alias("LastGap"),
        F.stddev_pop("gap").alias("GapStdDev"),
        F.max("day").alias("_last"),
    )
    return gaps.withColumn("OverdueRatio", F.datediff(newest, "_last") / F.col("MeanGap")).drop("_last")


def profit_value(clean: DataFrame, costs: DataFrame, anchors: Anchors) -> DataFrame:
    """Per customer with a past line: profit before and after the cutoff, and revenue without a known cost.

    A line's cost is the one of its product (``costs``: StockCode, unit_cost,
    valid_from) with the latest valid_from not after the invoice date. If that
    is null or NaN, or there is none, the line counts as uncosted; older costs
    do not step in. Each cost holds until the next one of its product, so a
    line meets one cost at most.
    """
    next_from = F.lead("valid_from").over(Window.partitionBy("StockCode").orderBy("valid_from"))
    periods = costs.dropDuplicates(["StockCode", "valid_from"]).select(
        F.col("StockCode").alias("_code"), "unit_cost", "valid_from", next_from.alias("_until")
    )
    date = F.col("InvoiceDate")
    holds = (F.col("valid_from") <= date) & (F.col("_until").isNull() | (date < F.col("_until")))
    lines = clean.filter(date.isNotNull()).select("CustomerID", "StockCode", "InvoiceDate", "Quantity", "UnitPrice")
    priced = lines.join(periods, (F.col("StockCode") == F.col("_code")) & holds, "left")
    costed = F.col("unit_cost").isNotNull() & ~F.isnan("unit_cost")
    profit = (F.col("Quantity") * (F.col("UnitPrice") - F.col("unit_cost"))).try_cast(f"decimal(38,{MONEY_SCALE})")
    past, future = past_condition(anchors), future_condition(anchors)
    sums = priced.groupBy("CustomerID").agg(
        F.count_if(past).alias("_past"),
        F.sum(F.when(past & costed, profit)).alias("PastProfit"),
        F.sum(F.when(future & costed, profit)).alias("FutureProfit"),
        F.sum(F.when(~costed, exact_revenue())).alias("UncostedRevenue"),
    )
    values = ["PastProfit", "FutureProfit", "UncostedRevenue"]
    return sums.filter("_past > 0").select("CustomerID", *[F.coalesce(money(F.col(c)), F.lit(0.0)).alias(c) for c in values])
