"""Churn, tuning, walk-forward errors, forecasts and tier moves on small histories made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from spendcast.operators import backtest, churn, features, models, split, tuning
from spendcast.plans import customer_tables, end_to_end, forecasting
from spendcast.session import finish_run, newest_run, run_dir
from spendcast.sources.schemas import INVOICE_LINES
from sqlcheck import data_dir

LATEST = dt.datetime(2022, 12, 30, 12)


def _history(customers: int = 120) -> list[tuple]:
    """Invoice lines over 16 months; customers with even numbers stop buying at some time."""
    rng = random.Random(5)
    rows = []
    for c in range(customers):
        stop = 60 if c % 2 else rng.randint(90, 400)
        day = rng.randint(stop, 480)
        while day > (0 if c % 2 else stop - 60):
            when = LATEST - dt.timedelta(days=day, hours=rng.randint(0, 9))
            rows.append((f"{c}-{day}", rng.choice("ABCD"), "", rng.randint(1, 9), when, rng.randint(1, 50) / 4, c, "x", "f", LATEST))
            day -= rng.randint(5, 40)
    return [*rows, ("last", "A", "", 1, LATEST, 1.0, 1, "x", "f", LATEST)]


@pytest.fixture(scope="module")
def history():
    return _history()


def _lines(spark, rows):
    return spark.createDataFrame(rows, INVOICE_LINES)


@pytest.fixture(scope="module")
def folder(spark, history, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("retail"))
    _lines(spark, history).write.parquet(f"{root}/invoice_lines.parquet")
    return root


def test_churn_probabilities(spark, folder, history, tmp_path_factory):
    rows = forecasting.churn_prediction(spark, folder, out_dir=f"{folder}/churn").collect()
    table = {r.CustomerID: r for r in customer_tables.training_table(spark, folder).collect()}
    assert {r.CustomerID: r.churned for r in rows} == {c: r.FutureCLV == 0 for c, r in table.items()}
    train = [r for r in rows if r.split == "train"]
    assert len(rows) - len(train) == math.ceil(0.2 * len(rows))
    assert abs(sum(r.churn_probability - r.churned for r in train)) / len(train) < 0.01
    by_kind = [[r.churn_probability for r in rows if r.churned == kind] for kind in (True, False)]
    assert sum(by_kind[0]) / len(by_kind[0]) > 0.3 + sum(by_kind[1]) / len(by_kind[1])

    run = newest_run(spark, "churn_prediction", f"{folder}/churn")
    again = churn.churn_probability(models.load_model(f"{run}/churn_model"), customer_tables.training_table(spark, folder))
    assert {r.CustomerID: r.churn_probability for r in again.collect()} == {r.CustomerID: r.churn_probability for r in rows}
    report = {r.split: r for r in spark.read.option("header", True).option("inferSchema", True).csv(f"{run}/churn_report").collect()}
    test = [r for r in rows if r.split == "test"]
    pairs = [(a.churn_probability > b.churn_probability) + 0.5 * (a.churn_probability == b.churn_probability) for a in test if a.churned for b in test if not b.churned]
    loss = -sum(math.log(r.churn_probability if r.churned else 1 - r.churn_probability) for r in test) / len(test)
    assert report["test"].roc_area == pytest.approx(sum(pairs) / len(pairs)) and report["test"].log_loss == pytest.approx(loss)

    # More spend of a test customer who came back changes no probability.
    some = next(r.CustomerID for r in test if not r.churned)
    other = str(tmp_path_factory.mktemp("changed"))
    _lines(spark, history + [("more", "A", "", 99, LATEST - dt.timedelta(days=3), 9.0, some, "x", "f", LATEST)]).write.parquet(f"{other}/invoice_lines.parquet")
    changed = forecasting.churn_prediction(spark, other).collect()
    assert {r.CustomerID: r.churn_probability for r in changed} == pytest.approx({r.CustomerID: r.churn_probability for r in rows}, abs=1e-9)


def test_churn_with_one_outcome(spark):
    customers = [(i, i, 1, 2.0 * i, 2.0, 3, 0.0) for i in range(1, 9)]
    table = spark.createDataFrame(customers, "CustomerID long, Recency long, Frequency long, MonetaryValue double, AOV double, TenureDays long, FutureCLV double")
    scored = churn.churn_probability(churn.fit_churn(table), table).withColumns({"churned": churn.churned(), "split": F.lit("train")})
    assert [r.churn_probability for r in scored.collect()] == [1.0] * 8
    assert churn.churn_report(scored).first().roc_area is None
    with pytest.raises(models.EmptyTrainingSetError):
        churn.fit_churn(table.limit(0))


def test_the_newest_finished_run_is_found(spark, work_dir):
    first, second, stopped = (run_dir(spark, "x", work_dir) for _ in range(3))
    assert newest_run(spark, "x", work_dir) is None
    finish_run(spark, second)
    finish_run(spark, first)
    assert newest_run(spark, "x", work_dir).endswith(second)


def test_tuning_never_sees_test_customers(spark, folder, monkeypatch):
    few = [f for f in tuning.families(trees=3) if f.name != "Gradient Boosting"]
    few.append(tuning.families()[2])
    few[2].grid = [{"maxDepth": 2, "maxIter": n, "stepSize": 0.3} for n in (1, 2)]
    monkeypatch.setattr(tuning, "families", lambda seed: few)
    rows = {r.Model: r for r in forecasting.tune_and_select_model(spark, folder, out_dir=f"{folder}/tuned").collect()}
    assert {m: r.settings_tried for m, r in rows.items()} == {"Linear Regression": 1, "Random Forest": 4, "Gradient Boosting": 2}
    assert [m for m, r in rows.items() if r.selected] == [min(rows, key=lambda m: (rows[m].cv_rmse, m))]
    run = newest_run(spark, "tune_and_select_model", f"{folder}/tuned")
    tried = spark.read.option("header", True).option("inferSchema", True).csv(f"{run}/settings").collect()
    assert len(tried) == 7 and all(rows[m].cv_rmse == pytest.approx(min(t.cv_rmse for t in tried if t.Model == m)) for m in rows)
    assert models.load_model(f"{run}/model").stages[-1].uid

    linear = end_to_end.train_and_compare_models(spark, folder).filter("Model = 'Linear Regression'").first()
    assert [rows["Linear Regression"][k] for k in ("MAE", "RMSE", "R2")] == pytest.approx([linear[k] for k in ("MAE", "RMSE", "R2")])

    # The linear model's error, fold by fold.
    data = split.holdout_split(customer_tables.training_table(spark, folder), 0.2, 42).filter("split = 'train'")
    folds, errors = tuning.with_folds(data), []
    for k in range(3):
        model = models.fit_linear(folds.filter(F.col("fold") != k))
        found = model.transform(folds.filter(F.col("fold") == k)).select(F.sqrt(F.avg((F.col("log_prediction") - F.col("FutureCLV_Log")) ** 2)))
        errors.append(found.first()[0])
    assert rows["Linear Regression"].cv_rmse == pytest.approx(sum(errors) / 3)


def test_walk_forward_errors(spark, history):
    rows = {(r.cutoff, r.Model): r for r in forecasting.walk_forward(_lines(spark, history)).collect()}
    assert len(rows) == 14
    table = backtest.backtest_tables(_lines(spark, history)).withColumn("FutureCLV_Log", F.log1p("FutureCLV"))
    dates = sorted({c for c, _ in rows}, reverse=True)
    assert dates[0] == dt.datetime(2022, 9, 30, 12)
    known, asked = (table.filter(F.col("cutoff") == F.lit(str(d)).cast("timestamp_ntz")) for d in (dates[3], dates[0]))
    found = models.predict(models.fit_linear(known), asked).select(F.count("*"), F.avg(F.abs(F.col("FutureCLV") - F.col("prediction")))).first()
    row = rows[dates[0], "Linear Regression"]
    assert (row.customers, row.MAE) == (found[0], pytest.approx(found[1]))


def test_later_lines_change_no_earlier_prediction(spark, history, monkeypatch):
    """The predictions for the cutoff three months back stay when lines after it change."""
    seen = []
    monkeypatch.setattr(forecasting.metrics, "regression_metrics", lambda scored, **_: seen.append(scored) or scored.withColumn("n", F.lit(1)))
    edge = dt.datetime(2022, 9, 30, 12)
    for rows in (history, [r if r[4] < edge or r[4] == LATEST else (*r[:3], r[3] + 5, *r[4:]) for r in history]):
        forecasting.walk_forward(_lines(spark, rows), cutoffs=1)
    before, after = (sorted((r.Model, r.prediction) for r in s.collect()) for s in seen)
    assert before == after and len(before) > 100


def test_forecast_of_current_customers(spark, history):
    newcomer = ("new", "A", "", 2, LATEST - dt.timedelta(days=1), 3.0, 9999, "x", "f", LATEST)
    rows = {r.CustomerID: r for r in forecasting.forecast_spend(_lines(spark, [*history, newcomer])).collect()}
    assert set(rows) == {r[6] for r in history} | {9999}
    assert tuple(rows[9999])[:6] == (9999, 2, 0, 1, 6.0, 6.0)
    known = features.single_scan_training_table(_lines(spark, [*history, newcomer]))[0].agg(F.min("FutureCLV"), F.max("FutureCLV")).first()
    assert all(known[0] <= r.PredictedCLV <= known[1] * (1 + 1e-12) and r.Segment for r in rows.values())


def test_transitions_add_up(spark):
    days = [dt.datetime(2022, m, 1) for m in (1, 2, 3)]
    tiers = [(days[0], 1, "Low"), (days[0], 2, "VIP"), (days[1], 1, "Mid"), (days[1], 2, "VIP"), (days[1], 3, "Low")]
    tiers += [(days[2], 1, "Mid"), (days[2], 2, "Low"), (days[2], 3, "Low"), (days[2], 4, "High")]
    rows = forecasting.count_transitions(spark.createDataFrame(tiers, "cutoff timestamp_ntz, CustomerID long, tier string")).collect()
    assert len(rows) == 40
    moved = {(r.from_cutoff.month, r.to_cutoff.month, r.from_tier, r.to_tier): r.customers for r in rows if r.customers}
    assert moved == {
        (1, 2, "Low", "Mid"): 1, (1, 2, "VIP", "VIP"): 1, (1, 2, "New", "Low"): 1,
        (2, 3, "Mid", "Mid"): 1, (2, 3, "VIP", "Low"): 1, (2, 3, "Low", "Low"): 1, (2, 3, "New", "High"): 1,
    }


def test_tier_moves_cover_all_customers(spark):
    folder = data_dir("sf0.01")
    rows = forecasting.tier_transitions(spark, folder).collect()
    assert len(rows) == 180
    held = {r.cutoff: r["count"] for r in customer_tables.monthly_cutoff_backtest(spark, folder).groupBy("cutoff").count().collect()}
    for before, after in zip(sorted(held), sorted(held)[1:]):
        pair = [r for r in rows if r.to_cutoff == after]
        assert sum(r.customers for r in pair) == held[after]
        assert sum(r.customers for r in pair if r.from_tier != "New") == held[before]


def test_tuning_cuts_customers_into_few_partitions(spark):
    train = spark.range(30_000).withColumnRenamed("id", "CustomerID")
    assert tuning.with_folds(train).rdd.getNumPartitions() == 1
