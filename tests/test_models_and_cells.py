"""Model behaviour, model persistence and worksheet cell typing."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.functions import cells
from spendcast.operators import models
from spendcast.sources.schemas import FEATURES


def _customers(spark, n, seed, label_fn):
    """Made-up customers with random features and a label from ``label_fn``."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        rec, freq, mon, aov, ten = rng.integers(1, 400), rng.integers(1, 50), rng.uniform(10, 5000), rng.uniform(1, 200), rng.integers(0, 700)
        rows.append((i, int(rec), int(ten), int(freq), float(mon), float(aov), float(label_fn(rec, freq, mon, aov, ten))))
    return spark.createDataFrame(
        rows,
        "CustomerID long, Recency long, TenureDays long, Frequency long, MonetaryValue double, AOV double, FutureCLV_Log double",
    )


def test_linear_recovers_coefficients(spark):
    df = _customers(spark, 200, 1, lambda r, f, m, a, t: 5 - 0.01 * r + 0.1 * f)
    terms = dict(models.linear_terms(models.fit_linear(df)))
    assert terms["intercept"] == pytest.approx(5, abs=1e-6)
    assert terms["Recency"] == pytest.approx(-0.01, abs=1e-6)
    assert terms["Frequency"] == pytest.approx(0.1, abs=1e-6)
    for name in ("MonetaryValue", "AOV", "TenureDays"):
        assert terms[name] == pytest.approx(0, abs=1e-6)


def test_forest_finds_planted_signal_and_reloads(spark, work_dir):
    df = _customers(spark, 2000, 2, lambda r, f, m, a, t: 8.0 if m > 2500 else 1.0)
    model = models.fit_forest(df, num_trees=20)
    ranked = models.feature_importance(model)
    assert ranked[0][0] == "MonetaryValue"
    assert sum(v for _, v in ranked) == pytest.approx(1.0)
    assert {name for name, _ in ranked} == set(FEATURES)
    path = f"{work_dir}/planted_forest"
    models.save_model(model, path)
    before = models.predict(model, df).select("CustomerID", "prediction")
    after = models.predict(models.load_model(path), df).select("CustomerID", F.col("prediction").alias("again"))
    assert before.join(after, "CustomerID").filter(F.col("prediction") != F.col("again")).count() == 0


def test_forest_repeats_for_same_seed(spark):
    df = _customers(spark, 300, 3, lambda r, f, m, a, t: np.log1p(m / 100))
    a = models.predict(models.fit_forest(df, num_trees=10), df).select("CustomerID", "prediction")
    b = models.predict(models.fit_forest(df.orderBy(F.rand(5)), num_trees=10), df).select(
        "CustomerID", F.col("prediction").alias("again")
    )
    assert a.join(b, "CustomerID").filter(F.col("prediction") != F.col("again")).count() == 0


def test_fitting_without_rows_raises(spark):
    empty = _customers(spark, 5, 4, lambda *a: 1.0).limit(0)
    with pytest.raises(models.EmptyTrainingSetError):
        models.fit_linear(empty)


CELL_CASES = [
    ("2021-01-04 07:40:00", dt.datetime(2021, 1, 4, 7, 40), False),
    ("04/01/2021 07:40", dt.datetime(2021, 1, 4, 7, 40), False),
    ("44203.3", dt.datetime(2021, 1, 7, 7, 12), False),
    ("44200.319444", dt.datetime(2021, 1, 4, 7, 40), False),
    ("31/02/2022 10:00", None, True),
    ("2022-13-01 10:00:00", None, True),
    ("tomorrow", None, True),
    ("  ", None, False),
    ("", None, False),
]


def test_date_cells(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(CELL_CASES)], "i int, InvoiceDate string")
    text = cells.cell("InvoiceDate")
    parsed = cells.parse_timestamp(text)
    got = df.select("i", parsed.alias("ts"), cells.fails(text, parsed).alias("bad")).orderBy("i").collect()
    for row, (raw, ts, bad) in zip(got, CELL_CASES):
        assert row["ts"] == ts, raw
        assert row["bad"] == bad, raw


def test_number_cells(spark):
    df = spark.createDataFrame([("12.0",), ("-3",), ("twelve",), ("1.5",), ("20050001661.0",)], "v string")
    got = [r[0] for r in df.select(cells.parse_integer(cells.cell("v"))).collect()]
    assert got == [12, -3, None, None, 20050001661]
    assert [r[0] for r in df.select(cells.parse_invoice_no(F.col("v"))).collect()][0] == "12"
