"""How often customers will buy again, by the BG/NBD model of repeat purchases.

The model (Fader, Hardie and Lee, 2005) has each customer buy at a rate of their
own and drop out after any purchase with a chance of their own; rates follow a gamma
distribution (r, alpha), chances a beta distribution (a, b). It needs three numbers
per customer: repeat purchases, days from the first to the last, and days observed.
Customers who share all three count as one row with a weight, and every step of the
fit is one pass over these rows, summed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.rules import exact_revenue, money
from spendcast.session import materialize

HISTORY = ["RepeatPurchases", "ActiveDays", "ObservedDays"]

#: Logarithms of the parameters stay within these limits, where the likelihood has no maximum.
LIMIT = 12.0


@dataclass(frozen=True)
class PurchaseModel:
    """The fitted parameters: purchase rates (r, alpha, in days) and chances to drop out (a, b)."""

    r: float
    alpha: float
    a: float
    b: float


def purchase_histories(clean: DataFrame) -> DataFrame:
    """Per customer: repeat purchase days, active and observed days, and mean spend per purchase day; stored once.

    Observation ends on the last purchase day of any customer. Undated lines are left out.
    """
    days = (
        clean.filter(F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID", F.to_date("InvoiceDate").alias("day"))
        .agg(F.sum(exact_revenue()).alias("spend"))
    )
    customers = materialize(
        days.groupBy("CustomerID").agg(
            F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"), F.sum("spend").alias("spend")
        ),
        "lifetime",
    )
    end = F.lit(customers.agg(F.max("last")).first()[0]).cast("date")
    return customers.select(
        "CustomerID",
        (F.col("n") - 1).alias("RepeatPurchases"),
        F.datediff("last", "first").cast("long").alias("ActiveDays"),
        F.datediff(end, "first").cast("long").alias("ObservedDays"),
        (F.coalesce(money(F.col("spend")), F.lit(0.0)) / F.col("n")).alias("MeanPurchase"),
    )


def _gamma_terms(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the gamma function and its derivative, for positive numbers."""
    z = np.asarray(z, dtype=float)
    log, slope = np.zeros_like(z), np.zeros_like(z)
    for k in range(10):  # the series below is exact to double precision from 10 on
        log -= np.log(z + k)
        slope -= 1 / (z + k)
    z = z + 10
    log += (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi)
    log += 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7) + 1 / (1188 * z**9)
    slope += np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6) + 1 / (240 * z**8) - 1 / (132 * z**10)
    return log, slope


def log_likelihood(logs: np.ndarray, x: np.ndarray, active: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Per history, its log likelihood and the derivatives by the logarithms of r, alpha, a and b (five rows)."""
    r, alpha, a, b = np.exp(logs)
    again = x > 0
    (rx, d_rx), (r0, d_r0), (ab, d_ab) = _gamma_terms(r + x), _gamma_terms(r), _gamma_terms(a + b)
    (bx, d_bx), (b0, d_b0), (abx, d_abx) = _gamma_terms(b + x), _gamma_terms(b), _gamma_terms(a + b + x)
    stayed = -(r + x) * np.log(alpha + observed)
    before = np.where(again, b + x - 1, 1.0)
    left = np.where(again, np.log(a / before) - (r + x) * np.log(alpha + active), -np.inf)
    either = np.logaddexp(stayed, left)
    p_stayed, p_left = np.exp(stayed - either), np.exp(left - either)
    return np.stack([
        rx - r0 + r * np.log(alpha) + ab + bx - b0 - abx + either,
        r * (d_rx - d_r0 + np.log(alpha) - p_stayed * np.log(alpha + observed) - p_left * np.log(alpha + active)),
        r - alpha * (r + x) * (p_stayed / (alpha + observed) + p_left / (alpha + active)),
        a * (d_ab - d_abx) + p_left,
        b * (d_ab + d_bx - d_b0 - d_abx - p_left / before),
    ])


def _totals(histories: DataFrame, points: np.ndarray) -> np.ndarray:
    """Log likelihood and derivatives of all histories at each of ``points``, from one pass."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(points), 5))
        for batch in batches:
            x, active, observed, weight = (batch[c].to_numpy(float) for c in [*HISTORY, "customers"])
            total += np.stack([log_likelihood(p, x, active, observed) @ weight for p in points])
        yield pd.DataFrame(total, columns=list("vwxyz")).assign(point=range(len(points)))

    parts = histories.mapInPandas(sums, "v double, w double, x double, y double, z double, point int")
    rows = parts.groupBy("point").agg(*[F.sum(c).alias(c) for c in "vwxyz"]).collect()  # one row per point
    return np.array([[r[c] for c in "vwxyz"] for r in sorted(rows, key=lambda r: r["point"])])


def fit_purchases(histories: DataFrame, steps: int = 60) -> PurchaseModel:
    """The parameters under which ``histories`` (with the number of ``customers`` of each) are likeliest.

    Newton's method on the logarithms of the parameters: one pass gives the
    slopes around the current point, another compares step lengths. Without any
    history there is nothing to fit, which is an error.
    """
    sizes = histories.agg(
        F.sum("customers").alias("n"),
        F.sum(F.col("customers") * F.col("RepeatPurchases")).alias("x"),
        F.sum(F.col("customers") * F.col("ObservedDays")).alias("t"),
    ).first()
    if not sizes["n"]:
        raise ValueError("no customer has a dated purchase")
    now = np.log([1.0, (sizes["t"] + 1) / (sizes["x"] + 1), 1.0, 2.0])
    h = 1e-4
    for _ in range(steps):
        around = [now] + [now + s * h * np.eye(4)[i] for i in range(4) for s in (1, -1)]
        found = _totals(histories, np.array(around)) / sizes["n"]
        slope = found[0, 1:]
        if np.abs(slope).max() < 1e-10:
            break
        bend = np.stack([(found[1 + 2 * i, 1:] - found[2 + 2 * i, 1:]) / (2 * h) for i in range(4)])
        values, axes = np.linalg.eigh(-(bend + bend.T) / 2)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(values), 1e-7))
        step *= min(1.0, 2.0 / np.abs(step).max())
        tries = np.clip([now + step * 0.5**k for k in range(0, 16, 2)] + [now + step / 2], -LIMIT, LIMIT)
        likely = _totals(histories, tries)[:, 0] / sizes["n"]
        # Near the maximum, rounding hides the gain of a full step.
        best = 0 if likely[0] >= found[0, 0] - 1e-13 and np.abs(step).max() < 1e-3 else int(np.argmax(likely))
        if best and likely[best] <= found[0, 0] or np.abs(tries[best] - now).max() < 1e-12:
            break
        now = tries[best]
    return PurchaseModel(*(float(v) for v in np.exp(now)))


def expected_purchases(
    model: PurchaseModel, x: np.ndarray, active: np.ndarray, observed: np.ndarray, days: float
) -> tuple[np.ndarray, np.ndarray]:
    """Chance that a customer is still active, and purchase days expected in the next ``days``."""
    r, alpha, a, b = model.r, model.alpha, model.a, model.b
    odds = np.where(x > 0, a / np.where(x > 0, b + x - 1, 1.0) * np.exp((r + x) * np.log((alpha + observed) / (alpha + active))), 0.0)
    alive = 1 / (1 + odds)
    if abs(a - 1) < 1e-6:  # the formula divides by a - 1, though its limit is finite
        a = 1 + 1e-6
    z = days / (alpha + observed + days)
    top = a + b + x - 1
    term = np.ones_like(z)
    series = term.copy()
    for n in range(100_000):  # Gauss's hypergeometric function
        term = term * ((a - 1 + n) * (a + b - 1 - r + n) / ((top + n) * (n + 1)) * z)
        series += term
        if np.all(np.abs(term) <= 1e-15 * np.abs(series) * (1 - z)):
            break
    return alive, top / (a - 1) * (1 - (1 - z) ** (a - 1) * series) * alive


def forecast_values(customers: DataFrame, days: int = 365) -> tuple[DataFrame, PurchaseModel]:
    """Adds AliveProbability, ExpectedPurchases and ExpectedValue of the next ``days`` to ``purchase_histories``.

    Also returns the model, fitted on the same customers. Each distinct history
    is forecast once, so customers who share one get equal values.
    """
    histories = materialize(customers.groupBy(*HISTORY).agg(F.count("*").alias("customers")), "lifetime")
    model = fit_purchases(histories)

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alive, expected = expected_purchases(model, *(batch[c].to_numpy(float) for c in HISTORY), days)
            yield batch[HISTORY].assign(AliveProbability=alive, ExpectedPurchases=expected)

    schema = ", ".join(f"{c} long" for c in HISTORY) + ", AliveProbability double, ExpectedPurchases double"
    found = materialize(histories.mapInPandas(forecast, schema), "lifetime")
    value = F.col("ExpectedPurchases") * F.col("MeanPurchase")
    return customers.join(found, HISTORY).select(
        "CustomerID", *HISTORY, "AliveProbability", "ExpectedPurchases", "MeanPurchase", value.alias("ExpectedValue")
    ), model
