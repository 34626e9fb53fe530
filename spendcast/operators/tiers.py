"""Quartile value tiers and the reports built on them.

Edges are the linearly interpolated quartiles of the score. Bins are closed
on the right and the minimum belongs to the lowest tier: Low = [e0, e1],
Mid = (e1, e2], High = (e2, e3], VIP = (e3, e4]. Equal scores share a tier,
null and NaN scores get none. The edges are five numbers; they are computed
once and applied to every row as literals, so tiering a customer is a
projection, never a sort or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.labels import TIERS, label_key, tier_rank
from spendcast.operators.quantiles import approx_quantiles, exact_quantiles, usable

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


class RepeatedEdgesError(ValueError):
    """Two quartile edges are equal, so a tier would be empty by construction."""


def tier_edges(scored: DataFrame, score: str = "score") -> list[float] | None:
    """The five exact quartile edges of the usable scores, or None without any."""
    return exact_quantiles(scored, score, QUARTILES)


def approx_tier_edges(scored: DataFrame, score: str = "score", rank_error: float = 0.001) -> list[float] | None:
    """Quartile edges from a one-pass sketch; each edge's rank is off by at most rank_error * n."""
    return approx_quantiles(scored, score, QUARTILES, rank_error)


def edges_frame(spark, edges: list[float] | None) -> DataFrame:
    rows = [] if edges is None else [(q, float(e)) for q, e in zip(QUARTILES, edges)]
    return spark.createDataFrame(rows, "q double, edge double")


def segment_of(value: Column, edges: list[float] | None, duplicates: str = "raise", clamp: bool = False) -> Column:
    """Tier label for ``value`` under the given edges.

    ``duplicates="raise"`` refuses repeated edges; ``"keep"`` gives a tied score
    the first tier whose bin holds it. ``clamp`` sends scores outside
    [e0, e4] to the nearest end tier (for approximate edges).
    """
    if edges is None:
        return F.lit(None).cast("string")
    if duplicates not in ("raise", "keep"):
        raise ValueError("duplicates must be 'raise' or 'keep'")
    if duplicates == "raise" and len(set(edges)) < len(edges):
        raise RepeatedEdgesError(f"quartile edges repeat: {edges}")
    e = [F.lit(float(x)) for x in edges]
    ok = usable(value)
    if clamp:
        expr = (
            F.when(~ok, F.lit(None))
            .when(value <= e[1], F.lit("Low"))
            .when(value <= e[2], F.lit("Mid"))
            .when(value <= e[3], F.lit("High"))
            .otherwise(F.lit("VIP"))
        )
    else:
        expr = (
            F.when(~ok, F.lit(None))
            .when((value >= e[0]) & (value <= e[1]), F.lit("Low"))
            .when((value > e[1]) & (value <= e[2]), F.lit("Mid"))
            .when((value > e[2]) & (value <= e[3]), F.lit("High"))
            .when((value > e[3]) & (value <= e[4]), F.lit("VIP"))
        )
    return expr.cast("string")


def nan_to_null(value: Column) -> Column:
    return F.when(F.isnan(value), F.lit(None)).otherwise(value)


def assign_segments(
    scored: DataFrame,
    score: str = "score",
    duplicates: str = "raise",
    edges: list[float] | None = None,
    clamp: bool = False,
) -> DataFrame:
    """Add ``Segment`` to every row; the score column reports NaN as null."""
    if edges is None:
        edges = tier_edges(scored, score)
    return scored.withColumn(score, nan_to_null(F.col(score))).withColumn(
        "Segment", segment_of(F.col(score), edges, duplicates, clamp)
    )


def tier_list(spark) -> DataFrame:
    """The four tiers with their rank: a fixed, four-row dimension."""
    return spark.createDataFrame([(t, i) for i, t in enumerate(TIERS, start=1)], "Segment string, SegmentRank int")


def segment_summary(tiered: DataFrame, score: str = "PredictedCLV") -> DataFrame:
    """Mean score, Frequency, MonetaryValue and Recency per tier, four rows in tier order.

    The aggregate has at most four groups; the four-row tier list is broadcast
    to keep empty tiers, and the rows are ordered by tier rank, not by name.
    """
    means = tiered.filter(F.col("Segment").isNotNull()).groupBy("Segment").agg(
        F.avg(score).alias("PredictedCLV"),
        F.avg("Frequency").alias("Frequency"),
        F.avg("MonetaryValue").alias("MonetaryValue"),
        F.avg("Recency").alias("Recency"),
    )
    return (
        F.broadcast(tier_list(tiered.sparkSession))
        .join(means, "Segment", "left")
        .orderBy("SegmentRank")
        .select("Segment", "PredictedCLV", "Frequency", "MonetaryValue", "Recency")
    )


def segment_distribution(tiered: DataFrame) -> DataFrame:
    """Customers per tier and each tier's share of all tiered customers."""
    counts = tiered.filter(F.col("Segment").isNotNull()).groupBy("Segment").agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = F.broadcast(tier_list(tiered.sparkSession)).join(counts, "Segment", "left")
    customers = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    total = counts.agg(F.sum("_n").alias("_total"))
    return (
        joined.select("Segment", "SegmentRank", customers.alias("customers"))
        .crossJoin(F.broadcast(total))
        .withColumn("share", F.when(F.col("_total") > 0, F.col("customers") / F.col("_total")))
        .orderBy("SegmentRank")
        .select("Segment", "customers", "share")
    )


def playbook_by_tier(playbook: DataFrame) -> DataFrame:
    """Playbook rows keyed by tier name; labels match after trimming, case-folding and dropping "value".

    Labels that match no tier are ignored. If two labels match one tier, the
    most recently updated wins, so the result has at most four rows and is
    safe to broadcast.
    """
    keyed = playbook.withColumn("_key", label_key(F.col("segment_label")))
    tiers = tier_list(playbook.sparkSession).withColumn("_key", F.lower(F.col("Segment")))
    matched = keyed.join(F.broadcast(tiers), "_key")
    best = matched.groupBy("Segment").agg(
        F.max_by(F.struct("objective", "action"), F.struct("updated_at", "segment_label")).alias("_pick")
    )
    return best.select("Segment", F.col("_pick.objective").alias("objective"), F.col("_pick.action").alias("action"))


def attach_playbook(tiered: DataFrame, playbook: DataFrame) -> DataFrame:
    """Objective and action of each tiered customer's tier; untiered customers drop out."""
    return (
        tiered.filter(F.col("Segment").isNotNull())
        .join(F.broadcast(playbook_by_tier(playbook)), "Segment", "left")
        .select("CustomerID", "Segment", "objective", "action")
    )


def segment_outcomes(tiered: DataFrame) -> DataFrame:
    """Per tier: customers, retained, retention_pct, mean score and mean FutureCLV, four rows."""
    stats = tiered.filter(F.col("Segment").isNotNull()).groupBy("Segment").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("FutureCLV") > 0).alias("_retained"),
        F.avg("score").alias("mean_score"),
        F.avg("FutureCLV").alias("mean_future_clv"),
    )
    customers = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    retained = F.coalesce(F.col("_retained"), F.lit(0)).cast("long")
    return (
        F.broadcast(tier_list(tiered.sparkSession))
        .join(stats, "Segment", "left")
        .orderBy("SegmentRank")
        .select(
            "Segment",
            customers.alias("customers"),
            retained.alias("retained"),
            F.when(customers > 0, F.lit(100.0) * retained / customers).alias("retention_pct"),
            "mean_score",
            "mean_future_clv",
        )
    )
