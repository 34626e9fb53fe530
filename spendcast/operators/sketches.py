"""Approximate distinct counts with HyperLogLog sketches.

Each task keeps a sketch per group and sketches merge exactly, so an
estimate needs no shuffle of the counted values: a global count is one pass,
and a per-customer count shuffles one sketch per customer and task instead
of every (customer, invoice) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.operators.periods import Anchors, past_condition


def approx_customer_count(clean: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated number of distinct customers.

    A DataSketches HLL sketch with 2**16 registers has a relative standard
    error of about 0.4%, and is exact up to hash collisions for small counts.
    The sketch is one binary buffer per task, so it stays cheap to generate
    code for and to merge.
    """
    return clean.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_config_k)).cast("double").alias("customers_est")
    )


def approx_customer_frequency(clean: DataFrame, anchors: Anchors, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct past invoices per customer with a past line.

    Uses the DataSketches HLL sketch: a customer with few invoices keeps a
    short list of hashed values (exact up to hash collisions and a few bytes
    each), and only customers with many invoices grow a register array of
    2**lg_config_k entries (relative standard error about 1.04 / 2**(lg/2),
    0.8% at 14).
    """
    past = clean.filter(F.col("InvoiceDate").isNotNull() & past_condition(anchors))
    return past.groupBy("CustomerID").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("InvoiceNo", lg_config_k)).cast("double").alias("frequency_est")
    )
