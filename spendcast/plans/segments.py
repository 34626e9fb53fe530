"""Jobs that tier customers by a stored score and report on the tiers.

Scores come from the ``customer_scores`` table of an earlier scoring run;
features and outcomes come from the customer training table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import tiers
from spendcast.plans.customer_tables import training_table
from spendcast.session import finish_run, run_dir
from spendcast.sources import sinks, tables
from spendcast.sources.schemas import TIER_SUMMARY


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.customer_scores(spark, tables_dir).select("CustomerID", "score")


def value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored customer's quartile tier; repeated edges fail the job."""
    return tiers.assign_segments(_scores(spark, tables_dir), "score", duplicates="raise")


def value_segments_keep_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile tiers that allow repeated edges; a tie takes the lowest tier holding it."""
    return tiers.assign_segments(_scores(spark, tables_dir), "score", duplicates="keep")


def tier_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five exact quartile edges of the score."""
    return tiers.edges_frame(spark, tiers.tier_edges(_scores(spark, tables_dir), "score"))


def approx_tier_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile edges from a one-pass sketch with rank error at most 0.001 n."""
    return tiers.edges_frame(spark, tiers.approx_tier_edges(_scores(spark, tables_dir), "score", 0.001))


def approx_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiers from approximate edges; only scores next to an edge may differ from exact tiers."""
    scores = _scores(spark, tables_dir)
    edges = tiers.approx_tier_edges(scores, "score", 0.001)
    return tiers.assign_segments(scores, "score", duplicates="keep", edges=edges, clamp=True)


def _tiered_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered scored customers matched to the training table (inner join on customer)."""
    tiered = value_segments(spark, tables_dir).filter(F.col("Segment").isNotNull())
    return training_table(spark, tables_dir).join(tiered, "CustomerID")


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tier: mean score, invoice count, spend and recency, four rows in tier order."""
    return tiers.segment_summary(_tiered_customers(spark, tables_dir), score="score")


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per tier and each tier's share."""
    return tiers.segment_distribution(value_segments(spark, tables_dir))


def segment_playbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tiered customer with the tier's objective and suggested action."""
    return tiers.attach_playbook(value_segments(spark, tables_dir), tables.tier_playbook(spark, tables_dir))


def segment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tier: how many came back in the future window and actual spend against the score."""
    return tiers.segment_outcomes(_tiered_customers(spark, tables_dir))


def vip_action_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """VIP customers with spend, recency and the VIP action, written as CSV for a campaign."""
    vip = _tiered_customers(spark, tables_dir).filter(F.col("Segment") == "VIP")
    action = tiers.playbook_by_tier(tables.tier_playbook(spark, tables_dir)).filter(F.col("Segment") == "VIP")
    result = vip.join(F.broadcast(action.select("Segment", "action")), "Segment", "left").select(
        "CustomerID", "score", "MonetaryValue", "Recency", "action"
    )
    path = run_dir(spark, "vip_action_list", out_dir)
    sinks.write_csv(result, path)
    finish_run(spark, path)
    return sinks.read_csv(spark, path, result.schema)


SCORED_COLUMNS = [
    "CustomerID", "Recency", "TenureDays", "Frequency", "MonetaryValue", "AOV",
    "FutureCLV", "FutureCLV_Log", "PredictedCLV", "Segment",
]


def scored_customer_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training table with the stored score as PredictedCLV and its tier, written as CSV."""
    tiered = value_segments(spark, tables_dir).select(
        "CustomerID", F.col("score").alias("PredictedCLV"), "Segment"
    )
    result = training_table(spark, tables_dir).join(tiered, "CustomerID", "left").select(*SCORED_COLUMNS)
    path = run_dir(spark, "scored_customer_table", out_dir)
    sinks.write_csv(result, path)
    finish_run(spark, path)
    return sinks.read_csv(spark, path, result.schema)


def report_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tier summary written as one CSV file in tier order, and read back."""
    summary = segment_summary(spark, tables_dir)
    path = run_dir(spark, "report_export", out_dir)
    ranked = summary.withColumn("_rank", tiers.tier_rank(F.col("Segment")))
    sinks.write_single_csv(ranked, path, order_by=["_rank"], drop=["_rank"])
    finish_run(spark, path)
    return sinks.read_csv(spark, path, TIER_SUMMARY)
