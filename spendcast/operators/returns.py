"""Which purchased units customers sent back.

Each returned unit undoes the earliest unit of the same customer and product that
was bought no later and is not undone yet. So the undone units of a customer and
product are always the first ones bought, and their number follows from running
totals: returns without a purchase are the highest surplus of returns over
purchases so far. No unit is ever handled by itself.

The running totals are taken within calendar months first, then over the months,
so a customer who buys and returns one product all the time is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.rules import is_clean
from spendcast.session import materialize

PRODUCT = ["CustomerID", "StockCode"]
MONTH = [*PRODUCT, "month"]


def purchases_and_returns(lines: DataFrame) -> DataFrame:
    """Units bought and units returned per customer, product, time and price; returns have no price.

    A return is a cancelled line with a negative quantity, whatever its price.
    Lines without a customer, product or date are left out.
    """
    known = F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()
    is_return = F.coalesce(F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0), F.lit(False))
    units = F.abs("Quantity")
    return (
        lines.filter(known & (is_clean() | is_return))
        .groupBy(*PRODUCT, "InvoiceDate", F.when(~is_return, F.col("UnitPrice")).alias("UnitPrice"), is_return.alias("is_return"))
        .agg(F.sum(F.when(is_return, 0).otherwise(units)).alias("bought"), F.sum(F.when(is_return, units).otherwise(0)).alias("back"))
        .withColumn("month", F.trunc(F.to_date("InvoiceDate"), "month"))
    )


def match_units(events: DataFrame) -> DataFrame:
    """Adds ``returned`` to purchases and ``unmatched`` to returns of ``purchases_and_returns``; stored once.

    At equal times, purchases count as made before returns, the cheapest first.
    """
    order = Window.partitionBy(*MONTH).orderBy("InvoiceDate", "is_return", "UnitPrice")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("surplus", F.sum(F.col("back") - F.col("bought")).over(so_far))
    events = materialize(
        events.withColumn("peak", F.max("surplus").over(so_far))
        .withColumn("peak_before", F.max("surplus").over(earlier))
        .withColumn("bought_before", F.coalesce(F.sum("bought").over(earlier), F.lit(0)))
        .drop("surplus"),
        "returns",
    )
    months = events.groupBy(*MONTH).agg(F.sum("bought").alias("b"), F.sum("back").alias("r"), F.max("peak").alias("p"))
    past = Window.partitionBy(*PRODUCT).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*PRODUCT)
    months = (
        months.withColumn("month_bought", F.coalesce(F.sum("b").over(past), F.lit(0)))
        .withColumn("month_surplus", F.coalesce(F.sum(F.col("r") - F.col("b")).over(past), F.lit(0)))
        .withColumn("month_peak", F.col("month_surplus") + F.col("p"))
        .withColumn("lost_before", F.greatest(F.max("month_peak").over(past), F.lit(0)))
        .withColumn("undone", F.sum("r").over(whole) - F.greatest(F.max("month_peak").over(whole), F.lit(0)))
        .select(*MONTH, "month_bought", "month_surplus", "lost_before", "undone")
    )
    left = F.col("undone") - F.col("month_bought") - F.col("bought_before")
    lost = F.greatest("lost_before", F.col("month_surplus") + F.col("peak"))
    lost_earlier = F.greatest("lost_before", F.col("month_surplus") + F.col("peak_before"))
    matched = events.join(months, MONTH).select(
        *PRODUCT, "InvoiceDate", "UnitPrice", "is_return", "bought", "back",
        F.greatest(F.least(left, "bought"), F.lit(0)).alias("returned"),
        (lost - lost_earlier).alias("unmatched"),
    )
    return materialize(matched, "returns")


def kept_purchases(matched: DataFrame) -> DataFrame:
    """Per customer, product, time and price of purchases: units bought, units returned and the revenue kept."""
    kept = F.col("bought") - F.col("returned")
    return matched.filter("not is_return").select(
        *PRODUCT, "InvoiceDate", "UnitPrice", "bought", "returned",
        F.when(kept > 0, kept * F.col("UnitPrice")).otherwise(0.0).alias("kept_revenue"),
    )


def unmatched_returns(matched: DataFrame) -> DataFrame:
    """Returned units that undo no purchase, per customer, product and time of the return."""
    return matched.filter("is_return and unmatched > 0").select(*PRODUCT, "InvoiceDate", "unmatched")
