"""Products a customer may want next, judged by what buyers of the same products bought.

Two products are similar if many customers bought both: customers with both,
divided by the square root of the product of their numbers of buyers. A product's
score for a customer is the sum of its similarities to all they have bought.

That is a product of two large sparse matrices, customers by products and products
by products. Both are cut into blocks of bounded size, every pair of blocks is
multiplied in a task of its own, and only the best few per customer leave it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.operators.baskets import pair_counts
from spendcast.session import materialize

#: Stock codes of charges rather than goods.
CHARGES = ["POSTAGE", "MANUAL", "DISCOUNT", "FEE", "ADJUST"]

#: Each block of one matrix is copied for every block of the other, so blocks are as large as a task can hold.
SIMILARITIES_PER_BLOCK = 5_000_000
PURCHASES_PER_BLOCK = 5_000_000


def products_bought(clean: DataFrame) -> DataFrame:
    """Each product once per customer; charges and lines without a product are left out."""
    return clean.filter(~F.col("StockCode").isin(CHARGES)).select("CustomerID", "StockCode").distinct()


def similarities(bought: DataFrame, products: DataFrame) -> DataFrame:
    """(known, other, similarity) for every two products that a customer bought both of, in both directions.

    ``bought`` has CustomerID and product, ``products`` the buyers of each product.
    """
    pairs = pair_counts(bought.select(F.col("CustomerID").alias("InvoiceNo"), F.col("product").alias("StockCode")))
    sides = [products.select(F.col("product").alias(c), F.col("buyers").alias(f"n_{c}")) for c in "ab"]
    found = pairs.join(sides[0], "a").join(sides[1], "b")
    similarity = F.col("together") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    both = F.array(*[F.struct(F.col(x).alias("known"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    return found.select(F.explode(both).alias("p"), similarity.alias("similarity")).select("p.*", "similarity")


def _best_of_block(most: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(bought: pd.DataFrame, similar: pd.DataFrame) -> pd.DataFrame:
        """The best products of one block for each customer of one block."""
        if similar.empty or bought.empty:
            return pd.DataFrame({"CustomerID": [], "product": [], "score": []})
        similar = similar.sort_values("known")
        others, other = np.unique(np.concatenate(similar["others"].to_list()), return_inverse=True)
        weight = np.concatenate(similar["similarities"].to_list())
        known = similar["known"].to_numpy()
        sizes = similar["others"].str.len().to_numpy()
        edges = np.concatenate(([0], np.cumsum(sizes)))
        table = None
        if len(known) * len(others) <= 4 * len(weight):  # well filled, and faster to add up as whole rows
            table = np.zeros((len(known), len(others)))
            table[np.repeat(np.arange(len(known)), sizes), other] = weight
        chosen, best_scores = [], []
        for products in bought["products"]:
            products = np.sort(products)
            rows = np.flatnonzero(np.isin(known, products))
            if table is None:
                scores = np.zeros(len(others))
                for row in rows:  # a product meets each other one once
                    scores[other[edges[row] : edges[row + 1]]] += weight[edges[row] : edges[row + 1]]
            else:
                scores = table[rows].sum(axis=0)
            scores[np.isin(others, products)] = 0
            scores = np.floor(scores * 1e6 + 0.5) / 1e6
            first = np.flatnonzero(scores > 0)
            if len(first) > most:
                first = first[scores[first] >= np.partition(scores, -most)[-most]]
            first = first[np.argsort(-scores[first], kind="stable")[:most]]
            chosen.append(others[first])
            best_scores.append(scores[first])
        customers = np.repeat(bought["CustomerID"].to_numpy(), [len(x) for x in chosen])
        return pd.DataFrame({"CustomerID": customers, "product": np.concatenate(chosen), "score": np.concatenate(best_scores)})

    return best


def recommend(
    clean: DataFrame,
    most: int = 10,
    similarities_per_block: int = SIMILARITIES_PER_BLOCK,
    purchases_per_block: int = PURCHASES_PER_BLOCK,
) -> DataFrame:
    """Per customer, up to ``most`` products they have not bought, best first: CustomerID, rank, StockCode, score.

    Scores are rounded to six decimals, ties go to the smaller code, and only
    scores above 0 count.
    """
    items = materialize(products_bought(clean), "recommend")
    # Numbers that rise with the code stand for products, so that blocks stay small and ties keep their order.
    products = items.groupBy("StockCode").agg(F.count("*").alias("buyers")).orderBy("StockCode")
    products = materialize(products.withColumn("product", F.monotonically_increasing_id()), "recommend")
    bought = materialize(items.join(products, "StockCode").select("CustomerID", "product"), "recommend")
    similar = materialize(similarities(bought, products), "recommend")
    product_blocks = 1 + similar.count() // similarities_per_block
    customer_blocks = 1 + bought.count() // purchases_per_block

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    # Lists take a fraction of the room of single purchases and similarities, which counts as they are copied.
    left = bought.groupBy("CustomerID").agg(F.collect_list("product").alias("products"))
    left = left.withColumn("c", F.pmod(F.xxhash64("CustomerID"), F.lit(customer_blocks)).cast("int")).withColumn("p", every(product_blocks))
    right = similar.withColumn("p", F.pmod(F.xxhash64("other"), F.lit(product_blocks)).cast("int")).groupBy("known", "p")
    pair = F.collect_list(F.struct("other", "similarity"))
    right = right.agg(pair.alias("x")).select("known", "p", F.col("x.other").alias("others"), F.col("x.similarity").alias("similarities"))
    right = right.withColumn("c", every(customer_blocks))
    tasks = left.groupBy("c", "p").cogroup(right.groupBy("c", "p"))
    chosen = tasks.applyInPandas(_best_of_block(most), "CustomerID long, product long, score double")
    best = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "product")
    ranked = chosen.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= most)
    return ranked.join(products.select("product", "StockCode"), "product").select("CustomerID", "rank", "StockCode", "score")


def hit_rate(recommended: DataFrame, later: DataFrame) -> DataFrame:
    """One row: customers with recommendations, those who later bought one of the products, and their share in percent."""
    hits = products_bought(later).join(recommended, ["CustomerID", "StockCode"], "left_semi").select("CustomerID").distinct()
    everyone = recommended.select("CustomerID").distinct().join(hits.withColumn("hit", F.lit(1)), "CustomerID", "left")
    row = everyone.agg(F.count("*").alias("customers"), F.count("hit").alias("hits"))
    return row.withColumn("hit_pct", F.try_divide(F.lit(100.0) * F.col("hits"), F.col("customers")))
