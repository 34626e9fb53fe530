"""Returns, re-exports, RFM scores and the sales cube, against brute force and hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from spendcast.operators import reports, returns
from spendcast.plans import sales
from spendcast.session import newest_run
from spendcast.sources import reexports
from spendcast.sources.schemas import INVOICE_LINES
from sqlcheck import data_dir

SOLD = "InvoiceNo string, StockCode string, Quantity long, InvoiceDate timestamp_ntz, UnitPrice double, CustomerID long"


def _undo_unit_by_unit(rows):
    """Takes units back one at a time, in order of their return."""
    bought, returned, lost = [], Counter(), Counter()
    for invoice, code, quantity, date, price, customer in rows:
        if quantity > 0:
            bought += [(customer, code, date, price)] * quantity
    left = sorted(bought)
    for invoice, code, quantity, date, price, customer in sorted((r for r in rows if r[2] < 0), key=lambda r: r[3]):
        for _ in range(-quantity):
            unit = next((u for u in left if u[:2] == (customer, code) and u[2] <= date), None)
            if unit:
                left.remove(unit)
                returned[unit] += 1
            else:
                lost[customer, code, date] += 1
    return Counter(bought), returned, lost


def test_returns_equal_taking_back_unit_by_unit(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        back = rng.random() < 0.45
        date = dt.datetime(2022, rng.choice([1, 1, 2, 4]), rng.randint(1, 9))
        rows.append((f"{'C' * back}{i}", rng.choice("AB"), rng.randint(1, 4) * (-1 if back else 1), date, rng.choice([1.5, 2.0]), rng.randint(1, 5)))
    bought, returned, lost = _undo_unit_by_unit(rows)
    ignored = [("C1", None, -1, rows[0][3], 1.0, 1), ("C2", "A", -1, None, 1.0, 1), ("3", "A", -1, rows[0][3], 1.0, 1), (None, "A", None, None, None, None)]
    matched = returns.match_units(returns.purchases_and_returns(spark.createDataFrame(rows + ignored, SOLD)))
    kept = returns.kept_purchases(matched).collect()
    assert {tuple(r)[:4]: (r.bought, r.returned) for r in kept} == {u: (n, returned[u]) for u, n in bought.items()}
    assert all(r.kept_revenue == (r.bought - r.returned) * r.UnitPrice for r in kept) and len(kept) == len(bought)
    assert {tuple(r)[:3]: r.unmatched for r in returns.unmatched_returns(matched).collect()} == dict(lost)
    assert lost and returned
    assert returns.match_units(returns.purchases_and_returns(spark.createDataFrame([], SOLD))).count() == 0


def test_lines_sent_again_stay_once(spark):
    day = dt.datetime(2022, 1, 5)

    def line(number, file, loaded=1, price=1.0):
        return (number, "A", None, 1, day, price, 7, "France", file, dt.datetime(2022, 2, loaded))

    rows = [line("1", "jan.csv")] * 2 + [line("1", "jan_reexport.csv", 2)]  # an original holds it, twice
    rows += [line("2", "b_reexport.csv", 3)] * 2 + [line("2", "c_reexport.csv", 3), line("2", "a_reexport.csv", 4)]
    rows += [line(None, "a_reexport.csv", 4, float("nan")), line(None, "jan.csv", 1, float("nan"))]
    lines = spark.createDataFrame(rows, INVOICE_LINES)
    merged = reexports.merge_reexports(lines, reexports.lines_to_keep(lines))
    files = sorted((r.InvoiceNo or "", r.source_file) for r in merged.collect())
    assert files == [("", "jan.csv"), ("1", "jan.csv"), ("1", "jan.csv"), ("2", "b_reexport.csv"), ("2", "b_reexport.csv")]
    dropped = {r.source_file: (r.n_rows, r.dropped) for r in reexports.dropped_rows(lines, merged).collect()}
    assert dropped == {"jan_reexport.csv": (1, 1), "a_reexport.csv": (2, 2), "b_reexport.csv": (2, 0), "c_reexport.csv": (1, 1)}
    again = reexports.merge_reexports(merged, reexports.lines_to_keep(merged))
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def test_scores_count_strictly_worse_customers(spark):
    rng = random.Random(2)
    for n in (1, 4, 37):
        rows = [(i, rng.randint(0, 9), rng.randint(1, 3), rng.random(), float(i % 2)) for i in range(n)]
        customers = spark.createDataFrame(rows, "CustomerID long, Recency long, Frequency long, MonetaryValue double, FutureCLV double")
        for r in reports.rfm_scores(customers).collect():
            worse = [sum(x[1] > r.Recency for x in rows), sum(x[2] < r.Frequency for x in rows), sum(x[3] < r.MonetaryValue for x in rows)]
            want = [1 + 5 * s // n for s in worse]
            assert [r.RScore, r.FScore, r.MScore] == want and r.RFM == "".join(map(str, want))
    assert reports.rfm_scores(customers.limit(0)).count() == 0


def test_reports_are_written_beside_the_results(spark, work_dir):
    folder = data_dir("sf0.001")
    scored = sales.rfm_scores(spark, folder, f"{work_dir}/rfm")
    outcomes = spark.read.csv(f"{newest_run(spark, 'rfm_scores', f'{work_dir}/rfm')}/rfm_outcomes", header=True, inferSchema=True)
    assert {r.RFM: r.customers for r in outcomes.collect()} == Counter(int(r.RFM) for r in scored.collect())
    merged = sales.merge_reexports(spark, folder, f"{work_dir}/merged")
    report = spark.read.csv(f"{newest_run(spark, 'merge_reexports', f'{work_dir}/merged')}/dropped", header=True, inferSchema=True)
    lines = spark.read.parquet(f"{folder}/invoice_lines.parquet").count()
    assert lines - merged.count() == (report.selectExpr("sum(dropped)").first()[0] or 0)


def test_cube_totals_add_up(spark):
    folder = data_dir("sf0.001")
    rows = sales.dashboard_cube(spark, folder).collect()
    total = next(r for r in rows if r.month is None and r.country is None and r.tier is None)
    for split in ("month", "country", "tier"):
        others = [c for c in ("month", "country", "tier") if c != split]
        parts = [r for r in rows if r[split] is not None and all(r[c] is None for c in others)]
        assert abs(sum(r.revenue for r in parts) - total.revenue) < 1e-6 * total.revenue
