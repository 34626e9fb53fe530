"""Reproducible train/test split with an exact test size.

Each customer gets a 60-bit key from ``md5(seed:CustomerID)``; the test set is
the ``ceil(fraction * n)`` customers with the smallest (key, CustomerID). The
key depends only on the seed and the id, so membership is the same for any
row order or partitioning. The threshold is found without a global sort: the
top 12 bits of the key split customers into 4,096 near-equal buckets, their
counts locate the bucket holding the threshold, and only that bucket is
ranked (split further by the next bits while it is too large for one task).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 60
BUCKET_BITS = 12


def split_key(customer: Column, seed: int) -> Column:
    """First 15 hex digits of md5(seed || ':' || id), read as a non-negative long."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), customer.cast("string")))
    return F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("long")


def _bucket_counts(keyed: DataFrame, inside: Column, shift: int) -> dict[int, int]:
    bucket = F.shiftright(F.col("_h"), shift)
    return {r["_b"]: r["count"] for r in keyed.filter(inside).groupBy(bucket.alias("_b")).count().collect()}


def _threshold(keyed: DataFrame, k: int, key: str, max_rows: int, counts: dict[int, int]) -> tuple[int, object]:
    """The k-th smallest (key hash, id), 1-based, without sorting everything.

    ``counts`` are the row counts per top BUCKET_BITS bits of the hash. Each
    round keeps the bucket holding the k-th row; while that bucket has more
    than ``max_rows`` rows, its rows are counted again by the next bits of
    the hash. The final bucket alone is ranked. Hashes are uniform, so one
    round suffices below about 4,096 * max_rows customers.
    """
    inside = F.lit(True)
    shift = KEY_BITS - BUCKET_BITS
    while True:
        before = 0
        for b in sorted(counts):
            if before + counts[b] >= k:
                break
            before += counts[b]
        k -= before
        inside = inside & (F.shiftright(F.col("_h"), shift) == F.lit(b))
        if counts[b] <= max_rows or shift == 0:
            break
        shift = max(0, shift - BUCKET_BITS)
        counts = _bucket_counts(keyed, inside, shift)
    w = Window.partitionBy(F.shiftright(F.col("_h"), shift)).orderBy("_h", key)
    row = (
        keyed.filter(inside)
        .select("_h", key)
        .withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") == k)
        .first()
    )
    return row["_h"], row[key]


def holdout_split(
    customers: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 42,
    key: str = "CustomerID",
    max_rows: int = 2_000_000,
) -> DataFrame:
    """Add ``split`` = "test" or "train"; exactly ceil(test_fraction * n) rows are test.

    ``key`` must be unique per row.
    """
    keyed = customers.withColumn("_h", split_key(F.col(key), seed))
    counts = _bucket_counts(keyed, F.lit(True), KEY_BITS - BUCKET_BITS)
    n = sum(counts.values())
    k = int(math.ceil(test_fraction * n - 1e-9)) if n else 0
    if k <= 0:
        label = F.lit("train")
    elif k >= n:
        label = F.lit("test")
    else:
        h_max, id_max = _threshold(keyed, k, key, max_rows, counts)
        is_test = (F.col("_h") < F.lit(h_max)) | ((F.col("_h") == F.lit(h_max)) & (F.col(key) <= F.lit(id_max)))
        label = F.when(is_test, F.lit("test")).otherwise(F.lit("train"))
    return keyed.withColumn("split", label).drop("_h")
