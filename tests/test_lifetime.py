"""The repeat purchase model: a published figure, its likelihood term by term, and customers simulated by it."""

from __future__ import annotations

import datetime as dt
from math import exp, lgamma, log

import numpy as np
import pytest

from spendcast.operators import lifetime
from spendcast.plans import loyalty
from spendcast.session import newest_run
from sqlcheck import data_dir


def _likelihood(model, rows):
    r, alpha, a, b = model
    total = 0.0
    for x, active, observed, n in rows:
        beta = lgamma(a + b) - lgamma(b)
        stayed = exp(beta + lgamma(b + x) - lgamma(a + b + x)) * (alpha + observed) ** -(r + x)
        left = exp(beta + log(a) + lgamma(b + x - 1) - lgamma(a + b + x)) * (alpha + active) ** -(r + x) if x else 0
        total += n * (lgamma(r + x) - lgamma(r) + r * log(alpha) + log(stayed + left))
    return total


def _simulated(n):
    """Purchase histories made up by the model itself, for the test."""
    rng = np.random.default_rng(1)
    rows = []
    for rate, drop in zip(rng.gamma(0.8, 1 / 20, n), rng.beta(0.9, 2.5, n)):
        observed, now, x = int(rng.integers(100, 400)), 0.0, 0
        while rng.random() > drop * (x > 0):
            later = now + rng.exponential(1 / rate)
            if later > observed:
                break
            now, x = later, x + 1
        rows.append((x, int(now), observed, 1))
    return rows


def test_forecast_equals_a_published_example():
    model = lifetime.PurchaseModel(0.243, 4.414, 0.793, 2.426)
    alive, expected = lifetime.expected_purchases(model, *(np.array([v]) for v in (2.0, 30.43, 38.86)), 39)
    assert expected[0] == pytest.approx(1.226, abs=5e-4) and 0 < alive[0] < 1


def test_fit_finds_the_likeliest_parameters(spark):
    rows = _simulated(1500)
    histories = spark.createDataFrame(rows, "RepeatPurchases long, ActiveDays long, ObservedDays long, customers long")
    model = lifetime.fit_purchases(histories)
    found = np.array([model.r, model.alpha, model.a, model.b])
    best = _likelihood(found, rows)
    for i in range(4):
        for factor in (0.99, 1.01):
            other = found.copy()
            other[i] *= factor
            assert _likelihood(other, rows) < best
    assert best > _likelihood([0.8, 20, 0.9, 2.5], rows)
    with pytest.raises(ValueError):
        lifetime.fit_purchases(histories.limit(0))


def test_histories_count_purchase_days(spark):
    day = dt.datetime
    rows = [(1, day(2022, 1, 1, 9), 1, 2.0), (1, day(2022, 1, 1, 17), 1, 2.0), (1, day(2022, 1, 11), 2, 3.0), (2, day(2022, 1, 21), 1, 1.0), (3, None, 1, 1.0)]
    lines = spark.createDataFrame(rows, "CustomerID long, InvoiceDate timestamp_ntz, Quantity long, UnitPrice double")
    assert sorted(tuple(r) for r in lifetime.purchase_histories(lines).collect()) == [(1, 1, 10, 20, 5.0), (2, 0, 0, 0, 1.0)]


def test_forecast_covers_all_customers_and_saves_its_parameters(spark, work_dir):
    folder, out = data_dir("sf0.01"), f"{work_dir}/lifetime"
    rows = loyalty.lifetime_value_forecast(spark, folder, out).collect()
    clean = spark.read.parquet(f"{folder}/invoice_lines.parquet").where(
        "CustomerID is not null and Quantity > 0 and UnitPrice > 0 and not isnan(UnitPrice) and InvoiceDate is not null"
    ).where("InvoiceNo is null or InvoiceNo not like 'C%'")
    assert len(rows) == clean.select("CustomerID").distinct().count()
    seen = {}
    for r in rows:
        assert 0 <= r.AliveProbability <= 1 and r.ExpectedPurchases >= 0 and (r.RepeatPurchases or r.AliveProbability == 1)
        same = seen.setdefault((r.RepeatPurchases, r.ActiveDays, r.ObservedDays), (r.AliveProbability, r.ExpectedPurchases))
        assert same == (r.AliveProbability, r.ExpectedPurchases)
    run = newest_run(spark, "lifetime_value_forecast", out)
    saved = spark.read.csv(f"{run}/parameters", header=True, inferSchema=True).first()
    assert min(saved) > 0 and spark.read.csv(f"{run}/accuracy", header=True).columns[-3:] == ["MAE", "RMSE", "R2"]
