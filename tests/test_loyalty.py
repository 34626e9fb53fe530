"""Hand-computed cases of cohorts, purchase gaps and profit."""

from __future__ import annotations

import datetime as dt

from spendcast.operators import loyalty, periods

LINES = "CustomerID long, InvoiceNo string, StockCode string, InvoiceDate timestamp_ntz, Quantity long, UnitPrice double"


def _lines(spark, rows):
    return spark.createDataFrame([(c, f"{c}-{d}", code, d and dt.datetime(*d), q, p) for c, d, code, q, p in rows], LINES)


def test_months_without_purchases_are_kept(spark):
    lines = _lines(spark, [
        (1, (2022, 1, 31), "A", 1, 2.0), (1, (2022, 3, 1), "A", 1, 3.0), (2, (2022, 3, 5), "A", 2, 5.0), (3, None, "A", 1, 1.0),
    ])
    found = sorted(tuple(r) for r in loyalty.cohort_retention(lines).collect())
    january, march = dt.date(2022, 1, 1), dt.date(2022, 3, 1)
    assert found == [(january, 0, 1, 1, 100.0, 2.0), (january, 1, 1, 0, 0.0, 0.0), (january, 2, 1, 1, 100.0, 3.0), (march, 0, 1, 1, 100.0, 10.0)]
    assert loyalty.cohort_retention(lines.limit(0)).collect() == []


def test_gaps_count_days_once_and_stop_at_the_cutoff(spark):
    lines = _lines(spark, [
        (1, (2022, 1, 1, 9), "A", 1, 1.0), (1, (2022, 1, 1, 17), "B", 1, 1.0), (1, (2022, 1, 5), "A", 1, 1.0), (1, (2022, 1, 11), "A", 1, 1.0),
        (2, (2022, 1, 21), "A", 1, 1.0), (3, (2022, 6, 1), "A", 1, 1.0),
    ])
    found = sorted(tuple(r) for r in loyalty.purchase_gaps(lines).collect())
    assert found == [(1, 3, 5.0, 6, 6, 1.0, 2.0), (2, 1, None, None, None, None, None)]
    assert loyalty.purchase_gaps(lines.limit(0)).collect() == []


def test_an_unknown_newer_cost_hides_the_older_one(spark):
    lines = _lines(spark, [
        (1, (2022, 1, 5), "A", 2, 5.0), (1, (2022, 2, 5), "A", 1, 5.0), (1, (2022, 4, 5), "A", 1, 5.0), (1, (2022, 1, 5), None, 1, 7.0),
    ])
    costs = [("A", 1.0, dt.datetime(2022, 1, 5)), ("A", 1.0, dt.datetime(2022, 1, 5)), ("A", float("nan"), dt.datetime(2022, 2, 1)), ("A", 6.0, dt.datetime(2022, 3, 1))]
    costs = spark.createDataFrame(costs, "StockCode string, unit_cost double, valid_from timestamp_ntz")
    found = loyalty.profit_value(lines, costs, periods.fixed_anchors(dt.datetime(2022, 3, 1))).collect()
    assert [tuple(r) for r in found] == [(1, 8.0, -1.0, 12.0)]
