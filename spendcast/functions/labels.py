"""Value tier names and matching of free-typed tier labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier names, lowest to highest, as the scoring job labels them.
TIERS = ["Low", "Mid", "High", "VIP"]


def tier_rank(segment: Column) -> Column:
    """1 for Low up to 4 for VIP; sorts tiers in value order instead of by name."""
    expr = F.lit(None).cast("int")
    for rank, name in reversed(list(enumerate(TIERS, start=1))):
        expr = F.when(segment == name, F.lit(rank)).otherwise(expr)
    return expr


def label_key(label: Column) -> Column:
    """Match key of a typed tier label: trimmed, lower-cased, final word "value" dropped.

    " VIP" gives "vip", "mid value" gives "mid", "Low Value " gives "low".
    """
    lowered = F.lower(F.trim(label))
    return F.trim(F.regexp_replace(lowered, r"(^|\s+)value$", ""))
