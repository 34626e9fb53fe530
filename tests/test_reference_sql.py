"""Each deterministic job equals its reference SQL run in DuckDB, on the
sf0.01 tables and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from sqlcheck import assert_same_rows, data_dir, duck_for
from spendcast.plans import customer_tables as ct
from spendcast.plans import customer_tables_sql as cq
from spendcast.plans import baskets, end_to_end, ingest, loyalty, modeling, sales, segments
from spendcast.plans import ingest_sql as iq
from spendcast.plans import segments_sql as sq

CASES = [
    ("clean_transactions", ct.clean_transactions, cq.CLEAN_TRANSACTIONS_SQL),
    ("cleaning_rejects", ct.cleaning_rejects, cq.CLEANING_REJECTS_SQL),
    ("cleaning_rule_counts", ct.cleaning_rule_counts, cq.CLEANING_RULE_COUNTS_SQL),
    ("clean_row_count", ct.clean_row_count, cq.CLEAN_ROW_COUNT_SQL),
    ("time_anchors", ct.time_anchors, cq.TIME_ANCHORS_SQL),
    ("temporal_split", ct.temporal_split, cq.TEMPORAL_SPLIT_SQL),
    ("future_only_customers", ct.future_only_customers, cq.FUTURE_ONLY_CUSTOMERS_SQL),
    ("ingest_file_audit", ct.ingest_file_audit, cq.INGEST_FILE_AUDIT_SQL),
    ("customer_features", ct.customer_features, cq.CUSTOMER_FEATURES_SQL),
    ("customer_features_order_aov", ct.customer_features_order_aov, cq.CUSTOMER_FEATURES_ORDER_AOV_SQL),
    ("future_value", ct.future_value, cq.FUTURE_VALUE_SQL),
    ("training_table", ct.training_table, cq.TRAINING_TABLE_SQL),
    ("customer_value_dataset", end_to_end.customer_value_dataset, cq.TRAINING_TABLE_SQL),
    ("customer_export", end_to_end.customer_export, cq.TRAINING_TABLE_SQL),
    ("retention_rate", ct.retention_rate, cq.RETENTION_RATE_SQL),
    ("model_inputs", ct.model_inputs, cq.MODEL_INPUTS_SQL),
    ("holdout_split", modeling.holdout_split, cq.HOLDOUT_SPLIT_SQL),
    ("features_at_fixed_cutoff", ct.features_at_fixed_cutoff, cq.FEATURES_AT_FIXED_CUTOFF_SQL),
    ("retention_by_country", ct.retention_by_country, cq.RETENTION_BY_COUNTRY_SQL),
    ("horizon_sweep_retention", ct.horizon_sweep_retention, cq.HORIZON_SWEEP_RETENTION_SQL),
    ("monthly_cutoff_backtest", ct.monthly_cutoff_backtest, cq.MONTHLY_CUTOFF_BACKTEST_SQL),
    ("backtest_retention", ct.backtest_retention, cq.BACKTEST_RETENTION_SQL),
    ("value_segments", segments.value_segments, sq.VALUE_SEGMENTS_SQL),
    ("tier_edges", segments.tier_edges, sq.TIER_EDGES_SQL),
    ("segment_distribution", segments.segment_distribution, sq.SEGMENT_DISTRIBUTION_SQL),
    ("segment_playbook", segments.segment_playbook, sq.SEGMENT_PLAYBOOK_SQL),
    ("segment_summary", segments.segment_summary, sq.SEGMENT_SUMMARY_SQL),
    ("segment_outcomes", segments.segment_outcomes, sq.SEGMENT_OUTCOMES_SQL),
    ("vip_action_list", segments.vip_action_list, sq.VIP_ACTION_LIST_SQL),
    ("scored_customer_table", segments.scored_customer_table, sq.SCORED_CUSTOMER_TABLE_SQL),
    ("report_export", segments.report_export, sq.SEGMENT_SUMMARY_SQL),
    ("prediction_metrics", modeling.prediction_metrics, sq.PREDICTION_METRICS_SQL),
    ("prediction_metrics_log_scale", modeling.prediction_metrics_log_scale, sq.PREDICTION_METRICS_LOG_SCALE_SQL),
    ("cohort_retention", loyalty.cohort_retention, loyalty.COHORT_RETENTION_SQL),
    ("purchase_gap_features", loyalty.purchase_gap_features, loyalty.PURCHASE_GAP_FEATURES_SQL),
    ("profit_based_value", loyalty.profit_based_value, loyalty.PROFIT_BASED_VALUE_SQL),
    ("bundle_suggestions", baskets.bundle_suggestions, baskets.BUNDLE_SUGGESTIONS_SQL),
    ("product_recommendations", baskets.product_recommendations, baskets.PRODUCT_RECOMMENDATIONS_SQL),
    ("match_returns", sales.match_returns, sales.MATCH_RETURNS_SQL),
    ("merge_reexports", sales.merge_reexports, sales.MERGE_REEXPORTS_SQL),
    ("rfm_scores", sales.rfm_scores, sales.RFM_SCORES_SQL),
    ("dashboard_cube", sales.dashboard_cube, sales.DASHBOARD_CUBE_SQL),
    ("parse_invoice_dates", ingest.parse_invoice_dates, iq.PARSE_INVOICE_DATES_SQL),
    ("workbook_ingest", ingest.workbook_ingest, iq.WORKBOOK_INGEST_SQL),
    ("workbook_quarantine", ingest.workbook_quarantine, iq.WORKBOOK_QUARANTINE_SQL),
]

ORDERED = {"segment_distribution", "segment_summary", "segment_outcomes", "report_export", "feature_preview"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    con = duck_for(folder)
    assert_same_rows(job(spark, folder), con, sql, ordered=name in ORDERED)


def test_feature_preview_is_first_five(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(ct.feature_preview(spark, folder), duck_for(folder), cq.FEATURE_PREVIEW_SQL, ordered=True)
