"""Per-customer features and the future-spend target.

Everything per customer comes from one aggregation over the dated clean
lines, with conditional aggregates for the past and the future. That needs
no join between a feature table and a target table, and Spark's plan for the
one distinct count pre-aggregates at (customer, invoice) level before the
per-customer shuffle, so a customer holding a large share of all lines is
spread over many tasks instead of landing in one.

Money is summed exactly, as whole numbers of small currency units, and turned
into a double at the end, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.rules import exact_revenue, money
from spendcast.functions.timecalc import months_before, ntz_literal, plus_one_day, whole_days
from spendcast.operators.periods import Anchors, future_condition, past_condition
from spendcast.session import materialize
from spendcast.sources.schemas import FEATURES

FEATURE_COLUMNS = ["CustomerID", "Recency", "TenureDays", "Frequency", "MonetaryValue", "AOV"]
TRAINING_COLUMNS = FEATURE_COLUMNS + ["FutureCLV", "FutureCLV_Log"]


def customer_activity(clean: DataFrame, anchors: Anchors, include_future: bool = True) -> DataFrame:
    """Per customer with a dated clean line: past and future aggregates.

    Columns: CustomerID, first_past, last_past, Frequency, past_revenue
    (exact), past_lines, future_revenue (exact), future_lines.
    """
    date = F.col("InvoiceDate")
    past = past_condition(anchors)
    future = future_condition(anchors)
    rev = exact_revenue()
    lines = clean.filter(date.isNotNull())
    if not include_future:
        lines = lines.filter(past)
    return lines.groupBy("CustomerID").agg(
        F.min(F.when(past, date)).alias("first_past"),
        F.max(F.when(past, date)).alias("last_past"),
        F.count_distinct(F.when(past, F.col("InvoiceNo"))).alias("Frequency"),
        F.sum(F.when(past, rev)).alias("past_revenue"),
        F.count_if(past).alias("past_lines"),
        F.sum(F.when(future, rev)).alias("future_revenue"),
        F.count_if(future).alias("future_lines"),
    )


def snapshot_frame(clean: DataFrame, anchors: Anchors) -> DataFrame:
    """One row: the snapshot date, the last past purchase of anyone plus one day.

    A global maximum needs no shuffle: each task keeps one value, and the
    ``InvoiceDate < cutoff`` filter reaches the Parquet scan.
    """
    return (
        clean.filter(past_condition(anchors))
        .agg(F.max("InvoiceDate").alias("_last"))
        .select(plus_one_day(F.col("_last")).alias("_snapshot"))
    )


def snapshot_value(activity: DataFrame):
    """The snapshot date (last past purchase of anyone plus one day) of a materialized activity table."""
    return activity.agg(F.max("last_past").alias("_last")).select(plus_one_day(F.col("_last")).alias("s")).first()["s"]


def features_from_activity(activity: DataFrame, snapshot: Column, aov: str = "line") -> DataFrame:
    """Feature columns for customers with a past line; ``snapshot`` is the snapshot date.

    ``aov="line"`` is spend per line (the default, used by the models);
    ``aov="order"`` is spend per distinct invoice, null without one.
    """
    monetary = money(F.col("past_revenue"))
    if aov == "line":
        aov_col = monetary / F.col("past_lines")
    elif aov == "order":
        aov_col = F.when(F.col("Frequency") > 0, monetary / F.col("Frequency"))
    else:
        raise ValueError(f"aov must be 'line' or 'order', not {aov!r}")
    return activity.filter(F.col("past_lines") > 0).select(
        "CustomerID",
        whole_days(F.col("last_past"), snapshot).alias("Recency"),
        whole_days(F.col("first_past"), F.col("last_past")).alias("TenureDays"),
        F.col("Frequency").cast("long").alias("Frequency"),
        monetary.alias("MonetaryValue"),
        aov_col.cast("double").alias("AOV"),
        "future_revenue",
    )


def _features(activity: DataFrame, aov: str) -> tuple[DataFrame, object]:
    """Materialize the customer aggregate once, take the snapshot from it, derive features."""
    activity = materialize(activity)
    snapshot = snapshot_value(activity)
    return features_from_activity(activity, ntz_literal(snapshot), aov), snapshot


def customer_features(clean: DataFrame, anchors: Anchors, aov: str = "line") -> DataFrame:
    """Recency, TenureDays, Frequency, MonetaryValue and AOV per customer with a past line."""
    activity = customer_activity(clean, anchors, include_future=False)
    return _features(activity, aov)[0].select(*FEATURE_COLUMNS)


def _with_target(feats: DataFrame) -> DataFrame:
    future = F.coalesce(money(F.col("future_revenue")), F.lit(0.0))
    return (
        feats.withColumn("FutureCLV", future)
        .withColumn("FutureCLV_Log", F.log1p(F.col("FutureCLV")))
        .select(*TRAINING_COLUMNS)
    )


def training_table_and_snapshot(clean: DataFrame, anchors: Anchors, aov: str = "line"):
    """The training table and its snapshot date."""
    activity = customer_activity(clean, anchors, include_future=True)
    feats, snapshot = _features(activity, aov)
    return _with_target(feats), snapshot


def training_table(clean: DataFrame, anchors: Anchors, aov: str = "line") -> DataFrame:
    """Features plus FutureCLV (0 without future spend) and FutureCLV_Log = ln(1 + FutureCLV).

    Customers seen only in the future window are left out. The lines are
    scanned once: the per-customer aggregate is materialized and the
    snapshot date is read off it.
    """
    return training_table_and_snapshot(clean, anchors, aov)[0]


def invoice_parts(clean: DataFrame) -> DataFrame:
    """Clean lines summed per (customer, invoice, date): lines and exact revenue.

    Every customer-table figure is a sum, minimum, maximum or distinct count
    over these rows, so the lines need to be read only once. Lines of one
    invoice share a date, so this is roughly one row per invoice, and the
    shuffle is combined map-side. Undated lines stay as their own groups so
    that counts of clean lines still add up.
    """
    return clean.groupBy("CustomerID", "InvoiceNo", "InvoiceDate").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(exact_revenue()).alias("revenue")
    )


def training_table_from_invoices_and_snapshot(parts: DataFrame, anchors: Anchors, aov: str = "line"):
    """Training table and snapshot date from ``invoice_parts`` rows.

    Gives the same rows as ``training_table`` on the lines the sums came from.
    """
    date = F.col("InvoiceDate")
    past = past_condition(anchors)
    future = future_condition(anchors)
    activity = parts.filter(date.isNotNull()).groupBy("CustomerID").agg(
        F.min(F.when(past, date)).alias("first_past"),
        F.max(F.when(past, date)).alias("last_past"),
        F.count_distinct(F.when(past, F.col("InvoiceNo"))).alias("Frequency"),
        F.sum(F.when(past, F.col("revenue"))).alias("past_revenue"),
        F.coalesce(F.sum(F.when(past, F.col("lines"))), F.lit(0)).alias("past_lines"),
        F.sum(F.when(future, F.col("revenue"))).alias("future_revenue"),
    )
    feats, snapshot = _features(activity, aov)
    return _with_target(feats), snapshot


def training_table_from_invoices(parts: DataFrame, anchors: Anchors, aov: str = "line") -> DataFrame:
    """Training table from ``invoice_parts`` rows."""
    return training_table_from_invoices_and_snapshot(parts, anchors, aov)[0]


def single_scan_training_table(clean: DataFrame, horizon_months: int = 3, aov: str = "line"):
    """Training table, anchors, snapshot and clean line count from one scan of the lines.

    The lines are summed per (customer, invoice, date) and materialized; the
    anchors and the customer aggregate are then computed from that much
    smaller table. One scan of the lines replaces two (anchors first, then
    the aggregate), at the cost of a shuffle of invoice-level rows.
    """
    parts = materialize(invoice_parts(clean))
    head = (
        parts.agg(F.sum("lines").alias("clean_lines"), F.max("InvoiceDate").alias("latest"))
        .withColumn("cutoff", months_before(F.col("latest"), horizon_months))
        .first()
    )
    anchors = Anchors(latest=head["latest"], cutoff=head["cutoff"])
    table, snapshot = training_table_from_invoices_and_snapshot(parts, anchors, aov)
    return table, anchors, snapshot, head["clean_lines"] or 0


def future_value(clean: DataFrame, anchors: Anchors) -> DataFrame:
    """FutureCLV per customer with at least one future line."""
    return (
        clean.filter(future_condition(anchors))
        .groupBy("CustomerID")
        .agg(money(F.sum(exact_revenue())).alias("FutureCLV"))
    )


def future_only_customers(clean: DataFrame, anchors: Anchors | None = None, horizon_months: int = 3) -> DataFrame:
    """Customers with future lines but no past line: left out of the training table.

    Read from materialized invoice-level sums, so the lines are scanned once;
    the anchors come from the same sums unless given.
    """
    parts = materialize(invoice_parts(clean)).filter(F.col("InvoiceDate").isNotNull())
    if anchors is None:
        head = parts.agg(F.max("InvoiceDate").alias("latest")).withColumn(
            "cutoff", months_before(F.col("latest"), horizon_months)
        ).first()
        anchors = Anchors(latest=head["latest"], cutoff=head["cutoff"])
    past = past_condition(anchors)
    future = future_condition(anchors)
    activity = parts.groupBy("CustomerID").agg(
        F.sum(F.when(past, F.col("lines"))).alias("past_lines"),
        F.sum(F.when(future, F.col("lines"))).alias("future_lines"),
        F.sum(F.when(future, F.col("revenue"))).alias("future_revenue"),
    )
    return activity.filter(F.col("past_lines").isNull() & (F.col("future_lines") > 0)).select(
        "CustomerID",
        F.col("future_lines").cast("long").alias("future_lines"),
        money(F.col("future_revenue")).alias("FutureCLV"),
    )


def feature_preview(features: DataFrame, rows: int = 5) -> DataFrame:
    """The first customers by ascending id; a distributed top-k, not a full sort."""
    return features.orderBy("CustomerID").limit(rows)


def retention(training: DataFrame) -> DataFrame:
    """One row: customers, retained (FutureCLV > 0), retention_pct and lost_pct."""
    stats = training.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("FutureCLV") > 0).alias("retained"),
    )
    pct = F.when(F.col("customers") > 0, F.lit(100.0) * F.col("retained") / F.col("customers"))
    return stats.select(
        "customers",
        "retained",
        pct.alias("retention_pct"),
        (F.lit(100.0) - pct).alias("lost_pct"),
    )


def model_inputs(training: DataFrame) -> DataFrame:
    """Features as an array of doubles in model order, and the log target as label."""
    return training.select(
        "CustomerID",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col("FutureCLV_Log").alias("label"),
    )


def retention_by_country(clean: DataFrame, anchors: Anchors | None = None, horizon_months: int = 3) -> DataFrame:
    """Per country (null included): customers, retained, retention_pct, spend and future spend.

    A customer's country is the most frequent trimmed, lower-cased Country
    over its past lines (nulls ignored, ties to the first name). The lines
    are read once, into materialized sums per (customer, invoice, date,
    country), from which the anchors come unless given. Everything needed
    (past lines, past and future spend) adds up across a customer's country
    spellings, so one aggregation by (customer, country), rolled up per
    customer, gives both the sums and the country, with no join. Both steps
    combine map-side, so a customer with many lines adds one row per country
    and task to each shuffle.
    """
    parts = materialize(
        clean.withColumn("country", F.lower(F.trim(F.col("Country"))))
        .groupBy("CustomerID", "InvoiceNo", "InvoiceDate", "country")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(exact_revenue()).alias("revenue"))
    ).filter(F.col("InvoiceDate").isNotNull())
    if anchors is None:
        head = parts.agg(F.max("InvoiceDate").alias("latest")).withColumn(
            "cutoff", months_before(F.col("latest"), horizon_months)
        ).first()
        anchors = Anchors(latest=head["latest"], cutoff=head["cutoff"])
    past = past_condition(anchors)
    future = future_condition(anchors)
    per_country = parts.groupBy("CustomerID", "country").agg(
        F.coalesce(F.sum(F.when(past, F.col("lines"))), F.lit(0)).alias("past_lines"),
        F.sum(F.when(past, F.col("revenue"))).alias("past_rev"),
        F.sum(F.when(future, F.col("revenue"))).alias("future_rev"),
    )
    ranked = F.when(
        F.col("country").isNotNull() & (F.col("past_lines") > 0),
        F.struct((-F.col("past_lines")).alias("neg_lines"), F.col("country")),
    )
    customers = (
        per_country.groupBy("CustomerID")
        .agg(
            F.sum("past_lines").alias("past_lines"),
            F.sum("past_rev").alias("past_rev"),
            F.sum("future_rev").alias("future_rev"),
            F.min(ranked).getField("country").alias("country"),
        )
        .filter(F.col("past_lines") > 0)
    )
    future_units = F.coalesce(F.col("future_rev"), F.lit(0))
    return (
        customers.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(future_units > 0).alias("retained"),
            money(F.sum("past_rev")).alias("monetary_value"),
            money(F.sum(future_units)).alias("future_clv"),
        )
        .select(
            "country",
            "customers",
            "retained",
            (F.lit(100.0) * F.col("retained") / F.col("customers")).alias("retention_pct"),
            "monetary_value",
            "future_clv",
        )
    )
