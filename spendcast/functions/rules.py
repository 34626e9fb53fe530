"""Cleaning rules as column expressions.

Each rule is written so that a missing value gives a definite answer: Spark
treats ``NaN > 0`` as true and ``NOT NULL`` as null, and a filter on a null
would silently drop a row the rules keep.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names in the order they are checked; a rejected line reports the first.
RULES = ["missing_customer", "cancelled", "bad_quantity", "bad_price"]


def missing_customer() -> Column:
    return F.col("CustomerID").isNull()


def cancelled(prefix: str = "C") -> Column:
    """Invoice number starts with ``prefix``: case-sensitive, untrimmed; null never fails."""
    return F.coalesce(F.col("InvoiceNo").startswith(prefix), F.lit(False))


def bad_quantity() -> Column:
    return F.coalesce(F.col("Quantity") <= 0, F.lit(True))


def bad_price() -> Column:
    price = F.col("UnitPrice")
    return F.coalesce((price <= 0) | F.isnan(price), F.lit(True))


def rule_columns(prefix: str = "C") -> dict[str, Column]:
    return {
        "missing_customer": missing_customer(),
        "cancelled": cancelled(prefix),
        "bad_quantity": bad_quantity(),
        "bad_price": bad_price(),
    }


def is_clean(prefix: str = "C") -> Column:
    """True when a line passes every rule.

    Written as positive comparisons so that Parquet can use
    ``CustomerID IS NOT NULL``, ``Quantity > 0`` and ``UnitPrice > 0`` to skip
    row groups.
    """
    inv = F.col("InvoiceNo")
    price = F.col("UnitPrice")
    return (
        F.col("CustomerID").isNotNull()
        & (F.col("Quantity") > 0)
        & (price > 0)
        & ~F.isnan(price)
        & (inv.isNull() | ~inv.startswith(prefix))
    )


def first_failed_rule(prefix: str = "C") -> Column:
    """Name of the first rule a line fails, or null if it is clean."""
    rules = rule_columns(prefix)
    expr = F.lit(None).cast("string")
    for name in reversed(RULES):
        expr = F.when(rules[name], F.lit(name)).otherwise(expr)
    return expr


def line_revenue() -> Column:
    """Line revenue as a double, quantity times unit price."""
    return (F.col("Quantity") * F.col("UnitPrice")).cast("double")


# Decimal places that money sums keep.
MONEY_SCALE = 10


def exact_revenue(scale: int = MONEY_SCALE) -> Column:
    """Line revenue as a decimal of 38 digits, ``scale`` of them after the point.

    Float sums change with partitioning; decimal sums do not, and they hold
    totals up to 10**(38 - scale). A revenue that is no finite number is null.
    """
    return line_revenue().try_cast(f"decimal(38,{scale})")


def money(total: Column) -> Column:
    """A sum of ``exact_revenue`` as a currency double."""
    return total.cast("double")
