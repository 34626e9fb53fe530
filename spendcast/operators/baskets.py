"""Which products are bought together more often than chance would have it.

Products are dealt into blocks, and baskets are cut by them. For two blocks, a task
counts the pairs of many baskets in one table of the blocks' products. So only counts
leave a task, never the pairs themselves, of which a basket of n products has n * n / 2.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import materialize

BLOCK = 2000
#: Pairs that a task counts, and how many of them take as long as handling one more basket.
PAIRS_PER_TASK = 500_000_000
PAIRS_PER_BASKET = 3000


def basket_items(clean: DataFrame) -> DataFrame:
    """Each product once per invoice; lines without an invoice number or a product are left out."""
    known = F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull()
    return clean.filter(known).select("InvoiceNo", "StockCode").distinct()


def _count_pairs(baskets: pd.DataFrame) -> pd.DataFrame:
    """Baskets that hold product a of one block and b of another or the same, for each such pair."""
    block, other = int(baskets["block"].iloc[0]), int(baskets["other"].iloc[0])
    together = np.zeros([1 + max(x.max() for x in baskets[c]) for c in "xy"], dtype=np.int32)
    for x, y in zip(baskets["x"], baskets["y"]):
        together[x[:, None], y] += 1
    a, b = np.nonzero(np.triu(together, 1) if block == other else together)
    return pd.DataFrame({"a": (block << 16) + a, "b": (other << 16) + b, "together": together[a, b]})


def pair_counts(items: DataFrame, block: int = BLOCK, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(a, b, together): baskets that hold both products, for each pair a < b that shares one."""
    products = items.select("StockCode").distinct()
    blocks = 1 + products.count() // block
    place = F.row_number().over(Window.partitionBy("block").orderBy("StockCode")) - 1
    products = products.withColumn("block", F.pmod(F.xxhash64("StockCode"), F.lit(blocks))).withColumn("place", place.cast("short"))
    products = materialize(products, "baskets")
    held = items.join(products, "StockCode").groupBy("InvoiceNo", "block").agg(F.collect_list("place").alias("x"))
    held = materialize(held, "baskets")
    met = held.join(held.select("InvoiceNo", F.col("block").alias("other"), F.col("x").alias("y")), "InvoiceNo").filter("block <= other")
    work = met.agg(F.sum(F.size("x").cast("long") * F.size("y") + PAIRS_PER_BASKET)).first()[0] or 0
    parts = 1 + work // (pairs_per_task * blocks * (blocks + 1) // 2)
    dealt = met.withColumn("part", F.pmod(F.xxhash64("InvoiceNo"), F.lit(parts))).drop("InvoiceNo")
    counted = dealt.groupBy("block", "other", "part").applyInPandas(_count_pairs, "a long, b long, together long")
    pairs = counted.groupBy("a", "b").agg(F.sum("together").alias("together"))
    number = F.shiftleft("block", 16) + F.col("place")
    names = [products.select(number.alias(c), F.col("StockCode").alias(f"_{c}")) for c in "ab"]
    named = pairs.join(names[0], "a").join(names[1], "b")
    return named.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"), "together")


def companions(clean: DataFrame, most: int = 5, block: int = BLOCK) -> DataFrame:
    """Per product, up to ``most`` others that share more baskets with it than expected, best first.

    Expected are the baskets of one times the baskets of the other, divided by all
    baskets. Products are ranked by how far they exceed that (``surplus``), compared
    exactly, ties going to the smaller code; ``lift`` is the ratio. A product that
    exceeds it with no other has no row.
    """
    items = materialize(basket_items(clean), "baskets")
    held = materialize(items.groupBy("StockCode").agg(F.count("*").cast("decimal(38,0)").alias("n")), "baskets")
    total = F.lit(items.select("InvoiceNo").distinct().count()).cast("decimal(19,0)")
    counts = (
        pair_counts(items, block)
        .join(held.select(F.col("StockCode").alias("a"), F.col("n").alias("n_a")), "a")
        .join(held.select(F.col("StockCode").alias("b"), F.col("n").alias("n_b")), "b")
    )
    by_chance = F.col("n_a").cast("decimal(19,0)") * F.col("n_b").cast("decimal(19,0)")
    found = F.col("together").cast("decimal(19,0)") * total
    counts = counts.withColumn("excess", found - by_chance).filter("excess > 0")
    counts = counts.withColumn("lift", found.cast("double") / by_chance.cast("double"))
    both = counts.select(
        F.explode(F.array(F.struct(F.col("a").alias("StockCode"), F.col("b").alias("companion")),
                          F.struct(F.col("b").alias("StockCode"), F.col("a").alias("companion")))).alias("p"),
        "together", "excess", "lift",
    ).select("p.*", "together", (F.col("excess").cast("double") / total.cast("double")).alias("surplus"), "lift", "excess")
    best = Window.partitionBy("StockCode").orderBy(F.desc("excess"), "companion")
    ranked = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.select("StockCode", F.col("rank").cast("long"), "companion", "together", "surplus", "lift")
