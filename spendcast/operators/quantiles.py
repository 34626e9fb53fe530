"""Exact and approximate order statistics of a numeric column.

Spark's exact ``percentile`` merges every distinct value into one task, which
does not hold for very many customers. ``exact_order_stats`` finds the values
at given ranks with a fixed number of small jobs instead:

1. ``percentile_approx`` proposes bucket boundaries (a fixed-size sketch);
2. one pass counts the rows per bucket (a few thousand counts reach the
   driver), which locates the bucket and the offset of each wanted rank;
3. only the buckets holding wanted ranks are reduced to (value, count) pairs,
   and a window partitioned by bucket walks their running counts; a wanted
   bucket that is still too large is split again the same way.

Ties collapse into one (value, count) pair, so a score repeated by a third of
all customers costs one row. The result is exact; the sketch only decides how
the work is split.
"""

from __future__ import annotations

import bisect
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(value: Column) -> Column:
    """Not null and not NaN."""
    return value.isNotNull() & ~F.isnan(value)


def quantile_positions(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """For each q: the 0-based ranks i and i+1 around position q(n-1), and the fraction f."""
    out = []
    for q in probs:
        pos = q * (n - 1)
        i = int(math.floor(pos))
        f = pos - i
        j = min(i + 1, n - 1)
        out.append((i, j, f))
    return out


def _bucket_bounds(values: DataFrame, column: str, buckets: int) -> tuple[int, list[float]]:
    """Row count and approximate bucket boundaries, from one pass."""
    probs = [k / buckets for k in range(1, buckets)]
    row = values.agg(
        F.percentile_approx(column, probs, 10 * buckets).alias("bounds"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    bounds = sorted(set(float(b) for b in (row["bounds"] or []) if b is not None and not math.isinf(b)))
    return row["n"], bounds


def exact_order_stats(
    values: DataFrame,
    column: str,
    ranks: list[int],
    bounds: list[float] | None = None,
    buckets: int = 1024,
    max_rows: int = 2_000_000,
    depth: int = 0,
) -> dict[int, float]:
    """Values at the given 0-based ranks of ``column`` in ascending order.

    ``values`` must hold only usable (non-null, non-NaN) values in ``column``.
    ``bounds`` are bucket boundaries from ``_bucket_bounds``; computed if absent.
    A target bucket with more than ``max_rows`` rows is split again with its
    own sketch (up to three levels), so no single task ranks more than about
    ``max_rows`` values however large the input; a bucket that stays large
    is dominated by a few tied values, which collapse into a few pairs.
    """
    wanted = sorted(set(ranks))
    if not wanted:
        return {}
    if bounds is None:
        _, bounds = _bucket_bounds(values, column, buckets)
    splits = [-math.inf] + list(bounds) + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol="_bucket").transform(
        values.select(F.col(column).cast("double").alias(column))
    ).withColumn("_bucket", F.col("_bucket").cast("long"))
    counts = {r["_bucket"]: r["count"] for r in bucketed.groupBy("_bucket").count().collect()}
    order = sorted(counts)
    starts, total = [], 0
    for b in order:
        starts.append(total)
        total += counts[b]
    if min(wanted) < 0 or max(wanted) >= total:
        raise ValueError(f"ranks must lie in [0, {total})")
    targets = []
    for r in wanted:
        idx = bisect.bisect_right(starts, r) - 1
        targets.append((order[idx], r - starts[idx], r))
    found: dict[int, float] = {}
    small = []
    for bucket in sorted({t[0] for t in targets}):
        inside = [t for t in targets if t[0] == bucket]
        if counts[bucket] > max_rows and depth < 3:
            rows = bucketed.filter(F.col("_bucket") == bucket).select(column)
            local = exact_order_stats(
                rows, column, [t[1] for t in inside], buckets=buckets, max_rows=max_rows, depth=depth + 1
            )
            found.update({t[2]: local[t[1]] for t in inside})
        else:
            small.extend(inside)
    if small:
        target_df = values.sparkSession.createDataFrame(small, "_bucket long, _offset long, _rank long")
        pairs = bucketed.filter(F.col("_bucket").isin(sorted({t[0] for t in small}))).groupBy("_bucket", column).count()
        w = Window.partitionBy("_bucket").orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = pairs.withColumn("_upto", F.sum("count").over(w)).withColumn("_from", F.col("_upto") - F.col("count"))
        picked = running.join(F.broadcast(target_df), "_bucket").filter(
            (F.col("_offset") >= F.col("_from")) & (F.col("_offset") < F.col("_upto"))
        )
        found.update({r["_rank"]: r[column] for r in picked.select("_rank", column).collect()})
    return found


def exact_quantiles(values: DataFrame, column: str, probs: list[float], buckets: int = 1024) -> list[float] | None:
    """Linearly interpolated quantiles (position q(n-1)); None when no value is usable."""
    data = values.select(F.col(column).cast("double").alias(column)).filter(usable(F.col(column)))
    n, bounds = _bucket_bounds(data, column, buckets)
    if n == 0:
        return None
    positions = quantile_positions(n, probs)
    ranks = [p[0] for p in positions] + [p[1] for p in positions]
    stats = exact_order_stats(data, column, ranks, bounds)
    out = []
    for i, j, f in positions:
        lo, hi = stats[i], stats[j]
        out.append(lo + f * (hi - lo) if f > 0 else lo)
    return out


def approx_quantiles(values: DataFrame, column: str, probs: list[float], rank_error: float = 0.001) -> list[float] | None:
    """One-pass quantiles whose ranks are off by at most ``rank_error * n``.

    Uses the Greenwald-Khanna sketch behind ``percentile_approx``; its
    accuracy parameter A bounds the rank error by n / A, and A is set to
    twice the bound the caller asks for.
    """
    accuracy = int(math.ceil(2.0 / rank_error))
    data = values.filter(usable(F.col(column)))
    row = data.agg(
        F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("edges"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if row["n"] == 0:
        return None
    return [float(e) for e in row["edges"]]
