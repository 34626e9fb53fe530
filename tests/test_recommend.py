"""Recommendations against scores computed for every customer and product."""

from __future__ import annotations

import random

import pytest

from spendcast.operators import recommend

LINES = "CustomerID long, StockCode string"


@pytest.mark.parametrize("size", [1_000_000, 40])
def test_recommendations_equal_brute_force(spark, size):
    rng = random.Random(4)
    codes = [f"P{i}" for i in range(20)] + ["p1", "É"]
    rows = [(c, rng.choice(codes[: 5 + c % 17])) for c in range(30) for _ in range(rng.randint(1, 8))]
    rows += [(50, c) for c in codes] + [(51, "alone"), (52, None), (53, "POSTAGE"), (1, "FEE"), (2, "FEE")]
    held: dict[int, set[str]] = {}
    for customer, code in rows:
        if code and code not in recommend.CHARGES:
            held.setdefault(customer, set()).add(code)
    buyers = {p: {c for c in held if p in held[c]} for p in [*codes, "alone"]}
    want = {}
    for customer, own in held.items():
        scores = {
            p: round(sum(len(buyers[p] & buyers[q]) / (len(buyers[p]) * len(buyers[q])) ** 0.5 for q in own), 6)
            for p in buyers if p not in own
        }
        for rank, p in enumerate(sorted((p for p in scores if scores[p] > 0), key=lambda p: (-scores[p], p))[:10], 1):
            want[customer, rank] = (p, pytest.approx(scores[p], abs=2e-6))
    lines = spark.createDataFrame(rows, LINES)
    found = recommend.recommend(lines, similarities_per_block=size, purchases_per_block=size).collect()
    assert {(r.CustomerID, r["rank"]): (r.StockCode, r.score) for r in found} == want and len(found) == len(want)
    assert not {50, 51, 52, 53} & {r.CustomerID for r in found}
    assert recommend.recommend(lines.limit(0)).count() == 0


def test_hit_rate_counts_customers_once(spark):
    chosen = spark.createDataFrame([(1, "A"), (1, "B"), (2, "A"), (3, "A")], LINES)
    later = spark.createDataFrame([(1, "A"), (1, "B"), (2, "C"), (9, "A")], LINES)
    row = recommend.hit_rate(chosen, later).first()
    assert (row.customers, row.hits, round(row.hit_pct, 3)) == (3, 1, 33.333)
    assert recommend.hit_rate(chosen.limit(0), later).first().hit_pct is None
