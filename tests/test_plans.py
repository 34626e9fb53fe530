"""Physical plans: cleaning reaches the Parquet scan, and batch jobs stay on the JVM."""

from __future__ import annotations

import pytest

from sqlcheck import data_dir
from spendcast.operators import cleaning, features
from spendcast.plans import customer_tables as ct
from spendcast.plans import segments
from spendcast.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_cleaning_and_pruning_reach_the_scan(spark, capsys):
    clean = cleaning.clean_transactions(tables.invoice_lines(spark, data_dir("sf0.01")))
    text = plan_text(features.invoice_parts(clean), capsys)
    text += plan_text(ct.future_value(spark, data_dir("sf0.01")), capsys)
    for pushed in ("IsNotNull(CustomerID)", "GreaterThan(Quantity,0)", "GreaterThan(UnitPrice,0.0)"):
        assert pushed in text
    assert "GreaterThanOrEqual(InvoiceDate," in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("Description" not in line and "StockCode" not in line for line in scans)


JOBS = [
    ct.clean_transactions,
    ct.cleaning_rule_counts,
    ct.time_anchors,
    ct.training_table,
    ct.retention_by_country,
    ct.monthly_cutoff_backtest,
    ct.horizon_sweep_retention,
    ct.approx_customer_frequency,
    segments.value_segments,
    segments.segment_summary,
    segments.segment_playbook,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_batch_plans(spark, capsys, job):
    text = plan_text(job(spark, data_dir("sf0.01")), capsys)
    assert not any(node in text for node in PYTHON_NODES)
