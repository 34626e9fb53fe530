"""Properties over generated invoice lines and scores."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendcast.operators import cleaning, features, periods, tiers
from spendcast.sources.schemas import INVOICE_LINES

START = dt.datetime(2021, 1, 1)
LOADED = dt.datetime(2023, 1, 1)

# Generated lines: small customer and invoice pools so that repeats and ties occur.
line = st.tuples(
    st.one_of(st.none(), st.sampled_from(["1", "2", "3", "C4", "c5", "6"])),
    st.one_of(st.none(), st.integers(-2, 5)),
    st.one_of(st.none(), st.integers(0, 700 * 24 * 60).map(lambda m: START + dt.timedelta(minutes=m))),
    st.one_of(st.none(), st.sampled_from([0.0, 0.001, 1.5, -2.0, 3.25, float("nan")])),
    st.one_of(st.none(), st.integers(1, 6)),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(inv, "S", "D", q, d, p, c, "UK", "f", LOADED) for inv, q, d, p, c in rows]
    return spark.createDataFrame(data, INVOICE_LINES)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=60))
def test_clean_and_rejects_cover_the_input(spark, rows):
    lines = _frame(spark, rows)
    assert cleaning.clean_transactions(lines).count() + cleaning.cleaning_rejects(lines).count() == len(rows)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=60))
def test_periods_partition_dated_lines_and_features_are_stable(spark, rows):
    clean = cleaning.clean_transactions(_frame(spark, rows))
    anchors = periods.resolve_anchors(clean)
    split = periods.split_periods(clean, anchors)
    dated = clean.filter(F.col("InvoiceDate").isNotNull()).count()
    assert split.count() == dated
    table = features.training_table(clean, anchors)
    assert table.filter(F.col("Recency") < 1).count() == 0
    again = features.training_table(clean.repartition(5).orderBy(F.rand(3)), anchors)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, again.collect()))


@SETTINGS
@given(st.lists(st.floats(-1, 500, allow_nan=False).map(lambda v: round(v, 2)), min_size=5, max_size=80))
def test_tiers_never_decrease_with_score(spark, scores):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "CustomerID long, score double")
    rank = {"Low": 1, "Mid": 2, "High": 3, "VIP": 4}
    rows = sorted(
        (r["score"], rank[r["Segment"]]) for r in tiers.assign_segments(df, duplicates="keep").collect()
    )
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))
