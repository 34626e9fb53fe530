"""Training tables at several monthly cutoffs from one pass over the lines.

Rebuilding the table once per cutoff would read every line once per cutoff.
Instead the lines are read once into invoice-level sums, and each sum is
placed in the interval between consecutive monthly cutoffs it falls in.
They are summed per (customer, invoice, interval); a
window over each invoice marks the interval it first appears in; a second
aggregation per (customer, interval) gives a small table, materialized once,
from which each cutoff's features are sums, minima and maxima over whole
intervals. An invoice counts toward a cutoff's Frequency if its earliest line
lies before that cutoff, which is the same as counting distinct invoice
numbers among that cutoff's past lines.

With cutoffs c_k = latest - k months (c_0 = latest), a date d has interval
j = the largest k in 1..K with d < c_k, or 0 if none. Then d is before c_k
exactly when j >= k, and in the window [c_k, c_(k-h)) exactly when
k - h <= j <= k - 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.rules import money
from spendcast.operators.features import invoice_parts
from spendcast.functions.timecalc import months_before, ntz_literal, whole_days
from spendcast.session import materialize


def monthly_cutoffs(clean: DataFrame, max_months: int) -> tuple[dt.datetime | None, list[dt.datetime | None]]:
    """Latest clean date and the cutoffs c_0..c_max_months (one row reaches the driver)."""
    latest = F.max("InvoiceDate")
    row = clean.agg(latest.alias("c0")).select(
        *[months_before(F.col("c0"), k).alias(f"c{k}") for k in range(max_months + 1)]
    ).first()
    cutoffs = [row[f"c{k}"] for k in range(max_months + 1)]
    return cutoffs[0], cutoffs


def interval_index(date: Column, cutoffs: list[dt.datetime]) -> Column:
    """The interval j of ``date``: largest k >= 1 with date < c_k, else 0."""
    expr = F.lit(0)
    for k in range(1, len(cutoffs)):
        expr = F.when(date < ntz_literal(cutoffs[k]), F.lit(k)).otherwise(expr)
    return expr


def backtest_tables(
    clean: DataFrame,
    first_k: int = 3,
    last_k: int = 12,
    horizon: int = 3,
) -> DataFrame:
    """One row per (cutoff, customer with a past line) for cutoffs first_k..last_k months back.

    The lines are read once, into materialized invoice-level sums; the
    cutoffs and everything after come from those.
    """
    parts = materialize(invoice_parts(clean))
    latest, cutoffs = monthly_cutoffs(parts, last_k)
    spark = clean.sparkSession
    columns = "cutoff timestamp_ntz, CustomerID bigint, Recency bigint, TenureDays bigint, Frequency bigint, MonetaryValue double, AOV double, FutureCLV double"
    if latest is None:
        return spark.createDataFrame([], columns)
    date = F.col("InvoiceDate")
    dated = parts.filter(date.isNotNull()).select(
        "CustomerID", "InvoiceNo", date.alias("d"), interval_index(date, cutoffs).alias("j"),
        "lines", F.col("revenue").alias("rev"),
    )
    invoices = dated.groupBy("CustomerID", "InvoiceNo", "j").agg(
        F.sum("lines").alias("lines"),
        F.sum("rev").alias("rev"),
        F.min("d").alias("min_d"),
        F.max("d").alias("max_d"),
    )
    # An invoice first appears in its largest interval (its earliest date).
    per_invoice = Window.partitionBy("CustomerID", "InvoiceNo")
    first_seen = F.col("InvoiceNo").isNotNull() & (F.col("j") == F.max("j").over(per_invoice))
    intervals = materialize(
        invoices.withColumn("_first", first_seen.cast("long"))
        .groupBy("CustomerID", "j")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("rev").alias("rev"),
            F.min("min_d").alias("min_d"),
            F.max("max_d").alias("max_d"),
            F.sum("_first").alias("new_invoices"),
        )
    )
    ks = list(range(first_k, last_k + 1))
    # Snapshot per cutoff: the last date before it plus one day, from per-interval maxima.
    interval_max = {r["j"]: r["m"] for r in intervals.groupBy("j").agg(F.max("max_d").alias("m")).collect()}
    targets = []
    for k in ks:
        before = [m for j, m in interval_max.items() if j >= k and m is not None]
        snapshot = max(before) + dt.timedelta(days=1) if before else None
        targets.append((k, cutoffs[k].strftime("%Y-%m-%d %H:%M:%S.%f"),
                        snapshot.strftime("%Y-%m-%d %H:%M:%S.%f") if snapshot else None))
    cut_table = spark.createDataFrame(targets, "k int, cutoff string, snapshot string").select(
        "k", F.col("cutoff").cast("timestamp_ntz").alias("cutoff"), F.col("snapshot").cast("timestamp_ntz").alias("snapshot")
    )
    j, k = F.col("j"), F.col("k")
    past = j >= k
    future = (j >= k - horizon) & (j <= k - 1)
    per_cutoff = (
        intervals.withColumn("k", F.explode(F.array(*[F.lit(x) for x in ks])))
        .filter(past | future)
        .groupBy("k", "CustomerID")
        .agg(
            F.sum(F.when(past, F.col("lines"))).alias("past_lines"),
            F.sum(F.when(past, F.col("rev"))).alias("past_rev"),
            F.min(F.when(past, F.col("min_d"))).alias("first_past"),
            F.max(F.when(past, F.col("max_d"))).alias("last_past"),
            F.sum(F.when(past, F.col("new_invoices"))).alias("Frequency"),
            F.sum(F.when(future, F.col("rev"))).alias("future_rev"),
        )
        .filter(F.col("past_lines") > 0)
    )
    monetary = money(F.col("past_rev"))
    return (
        per_cutoff.join(F.broadcast(cut_table), "k")
        .select(
            "cutoff",
            "CustomerID",
            whole_days(F.col("last_past"), F.col("snapshot")).alias("Recency"),
            whole_days(F.col("first_past"), F.col("last_past")).alias("TenureDays"),
            F.col("Frequency").cast("long").alias("Frequency"),
            monetary.alias("MonetaryValue"),
            (monetary / F.col("past_lines")).alias("AOV"),
            F.coalesce(money(F.col("future_rev")), F.lit(0.0)).alias("FutureCLV"),
        )
    )


def retention_by_cutoff(tables: DataFrame) -> DataFrame:
    """Per cutoff of a backtest: customers, retained (FutureCLV > 0), retention_pct, mean FutureCLV."""
    return (
        tables.groupBy("cutoff")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("FutureCLV") > 0).alias("retained"),
            F.avg("FutureCLV").alias("mean_future_clv"),
        )
        .select(
            "cutoff",
            "customers",
            "retained",
            (F.lit(100.0) * F.col("retained") / F.col("customers")).alias("retention_pct"),
            "mean_future_clv",
        )
    )


def horizon_retention(clean: DataFrame, horizons: list[int]) -> DataFrame:
    """Retention for several future-window lengths from one per-customer aggregate.

    A customer is in the past of cutoff c if its first dated clean line is
    before c, and retained if its last one is at or after c. The lines are
    read once, into a materialized table of these two dates per customer.
    """
    spark = clean.sparkSession
    span = materialize(
        clean.filter(F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID")
        .agg(F.min("InvoiceDate").alias("first_d"), F.max("InvoiceDate").alias("last_d"))
    )
    latest, cutoffs = monthly_cutoffs(span.select(F.col("last_d").alias("InvoiceDate")), max(horizons))
    schema = "horizon_months int, cutoff timestamp_ntz, customers bigint, retained bigint, retention_pct double"
    if latest is None:
        return spark.createDataFrame([(h, None, 0, 0, None) for h in horizons], schema)
    aggs = []
    for h in horizons:
        c = ntz_literal(cutoffs[h])
        aggs.append(F.count_if(F.col("first_d") < c).alias(f"n{h}"))
        aggs.append(F.count_if((F.col("first_d") < c) & (F.col("last_d") >= c)).alias(f"r{h}"))
    counts = span.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(h).alias("horizon_months"),
                ntz_literal(cutoffs[h]).alias("cutoff"),
                F.col(f"n{h}").alias("customers"),
                F.col(f"r{h}").alias("retained"),
            )
            for h in horizons
        ]
    )
    return counts.select(F.inline(rows)).withColumn(
        "retention_pct",
        F.when(F.col("customers") > 0, F.lit(100.0) * F.col("retained") / F.col("customers")),
    )
