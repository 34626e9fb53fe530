"""Products bought together, against counts over all pairs of every basket."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import permutations

import pytest

from spendcast.operators import baskets

LINES = "InvoiceNo string, StockCode string"


@pytest.mark.parametrize("block", [200, 4])
def test_companions_equal_brute_force(spark, block):
    rng = random.Random(3)
    codes = [f"P{i}" for i in range(25)] + ["p1", "É"]
    rows = [(f"{i}", rng.choice(codes[: 3 + i % 25])) for i in range(60) for _ in range(rng.randint(1, 6))]
    rows += [("large", c) for c in codes] * 2 + [(None, "P1"), ("7", None)]
    held: dict[str, set[str]] = {}
    for invoice, code in rows:
        if invoice and code:
            held.setdefault(invoice, set()).add(code)
    n = {c: sum(c in b for b in held.values()) for c in codes}
    want = {}
    for c in codes:
        found = []
        for d in codes:
            together = sum(c in b and d in b for b in held.values())
            surplus = together - Fraction(n[c] * n[d], len(held))
            if c != d and surplus > 0:
                found.append((-surplus, d, together, Fraction(together * len(held), n[c] * n[d])))
        for rank, (less, d, together, lift) in enumerate(sorted(found)[:5], 1):
            want[c, rank] = (d, together, pytest.approx(float(-less)), pytest.approx(float(lift)))
    result = baskets.companions(spark.createDataFrame(rows, LINES), block=block).collect()
    assert {(r.StockCode, r["rank"]): tuple(r)[2:] for r in result} == want and len(result) == len(want)


def test_pairs_of_a_large_basket_are_spread(spark):
    items = spark.createDataFrame([("1", f"P{i:03}") for i in range(300)], LINES)
    counts = baskets.pair_counts(items, block=20)
    found = {(r.a, r.b) for r in counts.collect()}
    assert found == {(a, b) for a, b in permutations([f"P{i:03}" for i in range(300)], 2) if a < b}
    assert baskets.companions(items).count() == 0  # with one basket, nothing exceeds chance
    assert baskets.companions(items.limit(0)).count() == 0


def test_pairs_are_counted_before_they_are_shuffled(spark):
    items = spark.range(400).selectExpr("cast(id div 20 as string) InvoiceNo", "concat('P', id % 20) StockCode")
    counts = baskets.pair_counts(items)
    assert {r.together for r in counts.collect()} == {20} and counts.count() == 190
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
