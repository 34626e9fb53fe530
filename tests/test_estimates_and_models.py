"""Queries without reference SQL, checked against brute-force versions on the tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlcheck import data_dir
from spendcast.plans import customer_tables as ct
from spendcast.plans import modeling, segments
from spendcast.sources.schemas import FEATURES

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_customer_count_within_two_percent(spark, scale):
    folder = data_dir(scale)
    est = ct.approx_customer_count(spark, folder).first()["customers_est"]
    exact = ct.clean_transactions(spark, folder).select(F.count_distinct("CustomerID")).first()[0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_approx_frequency_within_five_percent(spark, scale):
    folder = data_dir(scale)
    est = ct.approx_customer_frequency(spark, folder)
    exact = ct.customer_features(spark, folder).select("CustomerID", "Frequency")
    joined = est.join(exact, "CustomerID", "full")
    assert joined.filter(F.col("frequency_est").isNull() | F.col("Frequency").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("frequency_est") - F.col("Frequency")) > 0.05 * F.col("Frequency")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_approx_tiers_differ_only_near_edges(spark, scale):
    folder = data_dir(scale)
    exact = segments.value_segments_keep_ties(spark, folder)
    approx = segments.approx_value_segments(spark, folder)
    scores = sorted(r["score"] for r in exact.filter(F.col("score").isNotNull()).select("score").collect())
    n = len(scores)
    edges = segments.tiers.tier_edges(exact, "score")
    differing = (
        exact.alias("a").join(approx.alias("b"), "CustomerID")
        .filter(~F.col("a.Segment").eqNullSafe(F.col("b.Segment")))
        .select("a.score").collect()
    )
    for row in differing:
        s = row["score"]
        between = min(abs(np.searchsorted(scores, s) - np.searchsorted(scores, e)) for e in edges[1:4])
        assert between < 0.002 * n + 1


def test_linear_predictions_equal_least_squares_on_train_rows(spark):
    folder = data_dir("sf0.01")
    preds = modeling.linear_predictions(spark, folder)
    table = {r["CustomerID"]: r for r in ct.training_table(spark, folder).collect()}
    rows = preds.collect()
    train = [table[r["CustomerID"]] for r in rows if r["split"] == "train"]
    x = np.array([[1.0] + [float(t[c]) for c in FEATURES] for t in train])
    y = np.array([t["FutureCLV_Log"] for t in train])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * len(rows))
    for r in rows:
        t = table[r["CustomerID"]]
        fitted = float(np.dot([1.0] + [float(t[c]) for c in FEATURES], beta))
        assert r["prediction"] == pytest.approx(math.expm1(fitted), rel=1e-6, abs=1e-6)


def test_forest_predictions_in_label_range_and_metrics_bounds(spark):
    folder = data_dir("sf0.01")
    preds = modeling.forest_predictions(spark, folder).collect()
    train_labels = [r["FutureCLV"] for r in preds if r["split"] == "train"]
    low, high = min(train_labels), max(train_labels)
    assert all(low - 1e-6 <= r["prediction"] <= high * (1 + 1e-9) + 1e-6 for r in preds)
    row = modeling.linear_metrics(spark, folder).first()
    assert row["n"] == math.ceil(0.2 * len(preds))
    assert row["RMSE"] >= row["MAE"] >= 0


def test_forest_holdout_metrics_bounds(spark):
    folder = data_dir("sf0.01")
    row = modeling.forest_holdout_metrics(spark, folder).first()
    customers = ct.training_table(spark, folder).count()
    assert row["Model"] == "Random Forest" and row["n"] == math.ceil(0.2 * customers)
    assert row["RMSE"] >= row["MAE"] >= 0


def test_feature_importance_sums_to_one(spark):
    rows = modeling.feature_importance(spark, data_dir("sf0.01")).collect()
    assert [r["Feature"] for r in rows] and sorted(r["Feature"] for r in rows) == sorted(FEATURES)
    assert sum(r["Importance"] for r in rows) == pytest.approx(1.0)
    values = [r["Importance"] for r in rows]
    assert values == sorted(values, reverse=True)


def test_saved_model_scores_every_customer(spark):
    folder = data_dir("sf0.01")
    scored = modeling.score_saved_model(spark, folder)
    assert scored.count() == ct.training_table(spark, folder).count()
    assert scored.filter(F.col("PredictedCLV").isNull()).count() == 0


def test_linear_coefficients_fit_all_customers(spark):
    folder = data_dir("sf0.01")
    terms = {r["term"]: r["coefficient"] for r in modeling.linear_coefficients(spark, folder).collect()}
    rows = ct.training_table(spark, folder).collect()
    x = np.array([[1.0] + [float(r[c]) for c in FEATURES] for r in rows])
    y = np.array([r["FutureCLV_Log"] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    ours = np.array([terms["intercept"]] + [terms[c] for c in FEATURES])
    assert np.allclose(x @ ours, x @ beta, rtol=1e-6, atol=1e-6)


def test_model_comparison_matches_single_model_metrics(spark):
    from spendcast.plans import end_to_end

    folder = data_dir("sf0.01")
    compared = {r["Model"]: r for r in end_to_end.train_and_compare_models(spark, folder).collect()}
    singles = [modeling.linear_metrics(spark, folder).first(), modeling.forest_holdout_metrics(spark, folder).first()]
    for single in singles:
        row = compared[single["Model"]]
        for name in ("MAE", "RMSE", "R2"):
            assert row[name] == pytest.approx(single[name], rel=1e-9), (single["Model"], name)


def test_end_to_end_rerun_writes_a_complete_new_folder(spark, tmp_path):
    import glob

    from spendcast.plans import end_to_end

    folder = data_dir("sf0.01")
    (tmp_path / "notes.txt").write_text("kept")
    first = end_to_end.clv_end_to_end(spark, folder, out_dir=str(tmp_path))
    second = end_to_end.clv_end_to_end(spark, folder, out_dir=str(tmp_path))
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))
    assert (tmp_path / "notes.txt").read_text() == "kept"
    runs = sorted(glob.glob(f"{tmp_path}/run-*"))
    assert len(runs) == 2 and all(runs[1] in file for file in second.inputFiles())
    paths = end_to_end.RunPaths(runs[1])
    for written in (paths.scored_customers, paths.model_results, paths.feature_importance, paths.tier_summary):
        assert len(glob.glob(f"{written}/_SUCCESS")) == 1
    assert len(glob.glob(f"{paths.tier_summary}/*.csv")) == 1
    summary = spark.read.option("header", True).csv(paths.tier_summary).collect()
    assert [r["Segment"] for r in summary] == ["Low", "Mid", "High", "VIP"]
    results = spark.read.option("header", True).csv(paths.model_results).collect()
    assert [r["Model"] for r in results] == ["Linear Regression", "Random Forest"]


def test_saved_forest_scores_in_a_fresh_process_without_fitting(spark):
    import subprocess
    import sys

    from spendcast.plans import end_to_end

    folder = data_dir("sf0.01")
    saved = modeling.fit_forest_model(spark, folder).first()
    assert saved["trees"] == 100
    job = """
import sys
from pyspark.sql import SparkSession
from spendcast.operators import models
from spendcast.plans import modeling
models.fit_forest = None
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
rows = modeling.score_saved_model(spark, sys.argv[1], sys.argv[2]).collect()
print("SCORES", repr(sorted(map(tuple, rows))))
"""
    done = subprocess.run([sys.executable, "-c", job, folder, saved["model_path"]], capture_output=True, text=True, check=True)
    tiered = end_to_end.score_and_tier_customers(spark, folder, model_path=saved["model_path"]).collect()
    here = sorted((r["CustomerID"], r["PredictedCLV"]) for r in tiered)
    assert done.stdout.split("SCORES ")[1].strip() == repr(here)
    by_score = [r["Segment"] for r in sorted(tiered, key=lambda r: r["PredictedCLV"])]
    assert by_score == sorted(by_score, key=["Low", "Mid", "High", "VIP"].index)


def test_small_tables_with_repeated_tier_edges_run_through(spark):
    from spendcast.plans import end_to_end

    rows = end_to_end.clv_end_to_end(spark, data_dir("sf0.001")).collect()
    assert rows and all(r["Segment"] in ("Low", "Mid", "High", "VIP") for r in rows)
