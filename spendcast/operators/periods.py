"""Time anchors and the past/future split.

The latest clean invoice date fixes a cutoff some calendar months earlier.
Lines before the cutoff are the past, from which features come; lines at or
after it are the future, whose spend is the target. The anchors are scalars:
one tiny aggregate computes them, and they are then used as literals so that
``InvoiceDate < cutoff`` can be pushed into the Parquet scan and skip row
groups on data stored in load order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.timecalc import months_before, ntz_literal, plus_one_day


@dataclass(frozen=True)
class Anchors:
    """Latest clean invoice date and the cutoff derived from it."""

    latest: dt.datetime | None
    cutoff: dt.datetime | None

    @property
    def cutoff_col(self) -> Column:
        return ntz_literal(self.cutoff)

    @property
    def latest_col(self) -> Column:
        return ntz_literal(self.latest)


def resolve_anchors(clean: DataFrame, horizon_months: int = 3) -> Anchors:
    """Compute latest and cutoff with one global aggregate (a single row reaches the driver).

    Null dates are ignored. With no dated clean line both anchors are null and
    every period is empty.
    """
    row = (
        clean.agg(F.max("InvoiceDate").alias("latest"))
        .select("latest", months_before(F.col("latest"), horizon_months).alias("cutoff"))
        .first()
    )
    return Anchors(latest=row["latest"], cutoff=row["cutoff"])


def fixed_anchors(cutoff: dt.datetime) -> Anchors:
    """Anchors for a cutoff chosen by the user, for reproducible reruns."""
    return Anchors(latest=None, cutoff=cutoff)


def anchors_frame(clean: DataFrame, anchors: Anchors) -> DataFrame:
    """One row: latest, cutoff and snapshot (last past invoice date plus one day)."""
    past = clean.filter(F.col("InvoiceDate") < anchors.cutoff_col)
    return past.agg(F.max("InvoiceDate").alias("_last")).select(
        anchors.latest_col.alias("latest"),
        anchors.cutoff_col.alias("cutoff"),
        plus_one_day(F.col("_last")).alias("snapshot"),
    )


def past_condition(anchors: Anchors) -> Column:
    return F.col("InvoiceDate") < anchors.cutoff_col


def future_condition(anchors: Anchors) -> Column:
    return F.col("InvoiceDate") >= anchors.cutoff_col


def split_periods(clean: DataFrame, anchors: Anchors) -> DataFrame:
    """Dated clean lines labelled ``period`` = past or future; null-dated lines drop out."""
    return clean.filter(F.col("InvoiceDate").isNotNull()).withColumn(
        "period", F.when(past_condition(anchors), F.lit("past")).otherwise(F.lit("future"))
    )
