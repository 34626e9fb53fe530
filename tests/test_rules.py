"""Hand-computed cases for cleaning, anchors, features, tiers, metrics and parsing."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.operators import cleaning, features, metrics, periods, quantiles, split, tiers
from spendcast.sources.schemas import INVOICE_LINES

T = dt.datetime
LOADED = T(2011, 7, 1)

# Invented invoice lines, one per rule or boundary.
EDGE_LINES = [
    ("1001", 2, T(2011, 1, 1, 23, 0), 5.00, 1),
    ("1001", 1, T(2011, 1, 1, 23, 0), 20.00, 1),
    ("1002", 3, T(2011, 1, 3, 1, 0), 10.00, 1),
    ("1003", 4, T(2011, 2, 28, 12, 49), 2.50, 2),
    ("1004", 1, T(2011, 2, 28, 12, 50), 7.00, 2),
    ("1005", 1, T(2011, 5, 31, 12, 50), 100.00, 3),
    ("1006", 1, T(2011, 2, 1, 10, 0), 8.00, 4),
    ("1006", 1, T(2011, 2, 1, 10, 0), 8.00, 4),
    (None, 1, T(2011, 2, 10, 10, 0), 4.00, 5),
    ("c1007", 1, T(2011, 4, 1, 9, 0), 6.00, 4),
    ("C1008", 1, T(2011, 6, 15, 9, 0), 9.00, 1),
    ("1009", 1, T(2011, 1, 5, 9, 0), 9.00, None),
    ("1010", 0, T(2011, 1, 5, 9, 0), 9.00, 1),
    ("1011", -2, T(2011, 1, 5, 9, 0), 9.00, 1),
    ("1012", 1, T(2011, 1, 5, 9, 0), 0.00, 1),
    ("1013", 1, T(2011, 1, 5, 9, 0), float("nan"), 1),
    ("1014", 1, None, 3.00, 1),
    ("1015", 1, T(2011, 4, 2, 9, 0), 0.001, 4),
]


@pytest.fixture(scope="module")
def edge_lines(spark):
    rows = [(inv, "S", "D", q, d, p, c, "UK", "f.xlsx", LOADED) for inv, q, d, p, c in EDGE_LINES]
    return spark.createDataFrame(rows, INVOICE_LINES)


def test_cleaning_keeps_twelve_lines(edge_lines):
    clean = cleaning.clean_transactions(edge_lines)
    assert clean.count() == 12
    rejects = {r["InvoiceNo"]: r["reason"] for r in cleaning.cleaning_rejects(edge_lines).collect()}
    assert rejects == {
        "C1008": "cancelled", "1009": "missing_customer", "1010": "bad_quantity",
        "1011": "bad_quantity", "1012": "bad_price", "1013": "bad_price",
    }


def test_anchors_ignore_dropped_and_null_dates(edge_lines):
    clean = cleaning.clean_transactions(edge_lines)
    anchors = periods.resolve_anchors(clean)
    assert anchors.latest == T(2011, 5, 31, 12, 50)
    assert anchors.cutoff == T(2011, 2, 28, 12, 50)
    row = periods.anchors_frame(clean, anchors).first()
    assert row["snapshot"] == T(2011, 3, 1, 12, 49)
    split_rows = periods.split_periods(clean, anchors).groupBy("period").count().collect()
    assert {r["period"]: r["count"] for r in split_rows} == {"past": 7, "future": 4}


def test_training_table_by_hand(edge_lines):
    clean = cleaning.clean_transactions(edge_lines)
    anchors = periods.resolve_anchors(clean)
    got = {r["CustomerID"]: r for r in features.training_table(clean, anchors).collect()}
    expected = {
        1: (57, 1, 2, 60.0, 20.0, 0.0),
        2: (1, 0, 1, 10.0, 10.0, 7.0),
        4: (28, 0, 1, 16.0, 8.0, 6.001),
        5: (19, 0, 0, 4.0, 4.0, 0.0),
    }
    assert set(got) == set(expected)
    for cid, (rec, ten, freq, mon, aov, fut) in expected.items():
        r = got[cid]
        assert (r["Recency"], r["TenureDays"], r["Frequency"]) == (rec, ten, freq)
        assert r["MonetaryValue"] == pytest.approx(mon)
        assert r["AOV"] == pytest.approx(aov)
        assert r["FutureCLV"] == pytest.approx(fut)
        assert r["FutureCLV_Log"] == pytest.approx(math.log1p(fut))
    retention = features.retention(features.training_table(clean, anchors)).first()
    assert retention["retention_pct"] == pytest.approx(50.0)
    order = {r["CustomerID"]: r["AOV"] for r in features.customer_features(clean, anchors, aov="order").collect()}
    assert order[1] == pytest.approx(30.0) and order[5] is None


def test_future_lines_never_change_features(edge_lines, spark):
    clean = cleaning.clean_transactions(edge_lines)
    anchors = periods.resolve_anchors(clean)
    base = {tuple(r) for r in features.customer_features(clean, anchors).collect()}
    extra = spark.createDataFrame(
        [("2001", 50, T(2011, 4, 1), 3.0, 1, "UK", "S", "D", "f", LOADED)],
        "InvoiceNo string, Quantity long, InvoiceDate timestamp_ntz, UnitPrice double, CustomerID long, "
        "Country string, StockCode string, Description string, source_file string, loaded_at timestamp_ntz",
    ).select(*INVOICE_LINES.fieldNames())
    more = cleaning.clean_transactions(edge_lines.unionByName(extra))
    assert {tuple(r) for r in features.customer_features(more, anchors).collect()} == base


def test_short_history_gives_empty_table(spark):
    rows = [("1", "S", "D", 1, T(2011, 1, d), 1.0, 7, "UK", "f", LOADED) for d in range(1, 20)]
    clean = cleaning.clean_transactions(spark.createDataFrame(rows, INVOICE_LINES))
    anchors = periods.resolve_anchors(clean)
    assert features.training_table(clean, anchors).count() == 0
    assert features.retention(features.training_table(clean, anchors)).first()["retention_pct"] is None


TIER_CASES = [
    ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5], ["Low", "Low", "Mid", "High", "VIP"]),
    ([1, 2, 3, 4, 5, 6], [1, 2.25, 3.5, 4.75, 6], ["Low", "Low", "Mid", "High", "VIP", "VIP"]),
    ([1, 2, 2, 3, 4, 5, 6, 7], [1, 2, 3.5, 5.25, 7], ["Low", "Low", "Low", "Mid", "High", "High", "VIP", "VIP"]),
    ([1, 2], [1, 1.25, 1.5, 1.75, 2], ["Low", "VIP"]),
]


@pytest.mark.parametrize("scores,edges,labels", TIER_CASES)
def test_tiers_by_hand(spark, scores, edges, labels):
    df = spark.createDataFrame([(i, float(s)) for i, s in enumerate(scores)], "CustomerID long, score double")
    assert tiers.tier_edges(df) == pytest.approx(edges)
    got = [r["Segment"] for r in tiers.assign_segments(df).orderBy("CustomerID").collect()]
    assert got == labels


def test_repeated_edges_raise_or_keep(spark):
    df = spark.createDataFrame([(i, float(s)) for i, s in enumerate([0, 0, 0, 0, 5])], "CustomerID long, score double")
    with pytest.raises(tiers.RepeatedEdgesError):
        tiers.assign_segments(df, duplicates="raise")
    got = [r["Segment"] for r in tiers.assign_segments(df, duplicates="keep").orderBy("CustomerID").collect()]
    assert got == ["Low", "Low", "Low", "Low", "VIP"]


def test_untiered_scores_and_empty_tiers(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (2, 2.0), (3, None), (4, float("nan"))], "CustomerID long, score double"
    )
    tiered = tiers.assign_segments(df)
    rows = {r["CustomerID"]: (r["score"], r["Segment"]) for r in tiered.collect()}
    assert rows[3] == (None, None) and rows[4] == (None, None)
    dist = [(r["Segment"], r["customers"]) for r in tiers.segment_distribution(tiered).collect()]
    assert dist == [("Low", 1), ("Mid", 0), ("High", 0), ("VIP", 1)]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(2, 1.5, 5000), 2)
    values[:1500] = 0.0  # a heavy tie, as with many zero scores
    df = spark.createDataFrame([(float(v),) for v in values], "score double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = quantiles.exact_quantiles(df, "score", probs, buckets=16)
    assert got == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)


def test_exact_order_stats_refines_large_buckets(spark):
    rng = np.random.default_rng(11)
    values = np.round(rng.exponential(50, 3000), 1)
    values[:700] = 3.0  # a heavy tie inside one bucket
    df = spark.createDataFrame([(float(v),) for v in values], "score double")
    ranks = [0, 1, 699, 1500, 2222, 2999]
    got = quantiles.exact_order_stats(df, "score", ranks, buckets=4, max_rows=100)
    ordered = np.sort(values)
    assert {r: got[r] for r in ranks} == {r: float(ordered[r]) for r in ranks}


def test_approx_edges_within_rank_error(spark):
    rng = np.random.default_rng(3)
    values = np.sort(rng.normal(0, 1, 20000))
    df = spark.createDataFrame([(float(v),) for v in values], "score double")
    edges = tiers.approx_tier_edges(df, "score", rank_error=0.001)
    n = len(values)
    for q, e in zip(tiers.QUARTILES, edges):
        rank = np.searchsorted(values, e)
        assert abs(rank - q * (n - 1)) <= 0.001 * n


METRIC_CASES = [
    ([0, 10, 20, 30], [5, 10, 15, 40], 5.0, 6.123724, 0.7),
    ([0, 10], [10, 0], 10.0, 10.0, -3.0),
    ([5, 5], [5, 5], 0.0, 0.0, 1.0),
    ([5, 5], [4, 6], 1.0, 1.0, 0.0),
    ([5], [4], 1.0, 1.0, None),
]


@pytest.mark.parametrize("labels,preds,mae,rmse,r2", METRIC_CASES)
def test_metrics_by_hand(spark, labels, preds, mae, rmse, r2):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(labels, preds)], "label double, prediction double")
    row = metrics.regression_metrics(df).first()
    assert row["MAE"] == pytest.approx(mae)
    assert row["RMSE"] == pytest.approx(rmse, rel=1e-6)
    assert (row["R2"] is None) if r2 is None else row["R2"] == pytest.approx(r2)


def test_infinite_prediction(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, float("inf"))], "label double, prediction double")
    row = metrics.regression_metrics(df).first()
    assert row["MAE"] == math.inf and row["RMSE"] == math.inf and row["R2"] == -math.inf


@pytest.mark.parametrize("n,test_rows", [(5, 1), (11, 3), (1498, 300)])
def test_split_sizes_and_stability(spark, n, test_rows):
    df = spark.createDataFrame([(i * 7919 + 13,) for i in range(n)], "CustomerID long")
    a = split.holdout_split(df.repartition(3))
    b = split.holdout_split(df.repartition(7).orderBy(F.rand(1)))
    tests_a = {r["CustomerID"] for r in a.filter("split = 'test'").collect()}
    tests_b = {r["CustomerID"] for r in b.filter("split = 'test'").collect()}
    tests_c = {r["CustomerID"] for r in split.holdout_split(df, max_rows=2).filter("split = 'test'").collect()}
    assert len(tests_a) == test_rows
    assert tests_a == tests_b == tests_c


def test_results_do_not_depend_on_session_time_zone(spark):
    from sqlcheck import data_dir
    from spendcast.plans import customer_tables as ct

    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = (ct.time_anchors(spark, folder).first(), sorted(map(tuple, ct.training_table(spark, folder).collect())))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = (ct.time_anchors(spark, folder).first(), sorted(map(tuple, ct.training_table(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == ny


def test_metrics_agree_with_regression_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    rng = np.random.default_rng(5)
    rows = [(float(y), float(y + rng.normal(0, 3))) for y in rng.exponential(10, 500)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = metrics.regression_metrics(df).first()
    for name, key in (("mae", "MAE"), ("rmse", "RMSE"), ("r2", "R2")):
        theirs = RegressionEvaluator(metricName=name).evaluate(df)
        assert ours[key] == pytest.approx(theirs, rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_scan_equals_two_pass_training_table(spark, scale):
    from sqlcheck import data_dir
    from spendcast.sources import tables

    clean = cleaning.clean_transactions(tables.invoice_lines(spark, data_dir(scale)))
    single, anchors, _, clean_lines = features.single_scan_training_table(clean)
    assert anchors == periods.resolve_anchors(clean)
    assert clean_lines == clean.count()
    two_pass = features.training_table(clean, anchors)
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, two_pass.collect()))


@pytest.mark.parametrize("quantity,price,total", [(100_000, 0.00004, 4.0), (10**12, 1200.0, 1.2e15)])
def test_money_sums_keep_small_prices_and_large_totals(spark, quantity, price, total):
    from spendcast.functions.rules import exact_revenue, money

    df = spark.createDataFrame([(quantity, price)], "Quantity long, UnitPrice double")
    assert df.agg(money(F.sum(exact_revenue()))).first()[0] == total


@pytest.mark.parametrize("text", ["20221001", "99999999999", "2022-01-01 10:00:60", "31/02/2022 10:00"])
def test_unreadable_dates_are_null(spark, text):
    from spendcast.functions.cells import parse_timestamp

    assert spark.createDataFrame([(text,)], "t string").select(parse_timestamp(F.col("t"))).first()[0] is None
