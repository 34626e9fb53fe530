"""Jobs on what customers buy together, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import baskets, cleaning, recommend
from spendcast.operators.periods import future_condition, past_condition
from spendcast.plans.customer_tables import clean_and_anchor
from spendcast.session import finish_run, materialize, run_dir
from spendcast.sources import sinks, tables


def bundle_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the five products that share invoices with it most beyond chance."""
    return baskets.companions(cleaning.clean_transactions(tables.invoice_lines(spark, tables_dir)), most=5)


def product_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten products for each customer that they have not bought yet.

    Writes ``hit_rate``: how many customers bought a recommended product in the
    last three months, had the recommendations been made before.
    """
    clean, anchors = clean_and_anchor(spark, tables_dir)
    work = run_dir(spark, "product_recommendations", out_dir)
    earlier = materialize(recommend.recommend(clean.filter(past_condition(anchors))), "recommend")
    sinks.write_single_csv(recommend.hit_rate(earlier, clean.filter(future_condition(anchors))), f"{work}/hit_rate")
    sinks.write_parquet(recommend.recommend(clean), f"{work}/recommendations")
    finish_run(spark, work)
    return spark.read.parquet(f"{work}/recommendations")


BUNDLE_SUGGESTIONS_SQL = """
WITH items AS (
    SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND StockCode IS NOT NULL AND InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
      AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)
),
held AS (SELECT StockCode, count(*)::HUGEINT AS n FROM items GROUP BY 1),
everything AS (SELECT count(DISTINCT InvoiceNo)::HUGEINT AS total FROM items),
pairs AS (
    SELECT x.StockCode, y.StockCode AS companion, count(*) AS together
    FROM items x JOIN items y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode <> y.StockCode GROUP BY 1, 2
),
scored AS (
    SELECT p.*, together * total - x.n * y.n AS excess, total, x.n * y.n AS chance
    FROM pairs p JOIN held x ON p.StockCode = x.StockCode JOIN held y ON p.companion = y.StockCode, everything
)
SELECT StockCode, row_number() OVER (PARTITION BY StockCode ORDER BY excess DESC, companion) AS rank, companion, together,
       excess::DOUBLE / total::DOUBLE AS surplus, together::DOUBLE * total::DOUBLE / chance::DOUBLE AS lift
FROM scored WHERE excess > 0 QUALIFY rank <= 5
"""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH items AS (
    SELECT DISTINCT CustomerID, StockCode FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND StockCode NOT IN ('POSTAGE', 'MANUAL', 'DISCOUNT', 'FEE', 'ADJUST')
      AND (InvoiceNo IS NULL OR NOT starts_with(InvoiceNo, 'C')) AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)
),
held AS (SELECT StockCode, count(*)::DOUBLE AS n FROM items GROUP BY 1),
pairs AS (
    SELECT x.StockCode AS known, y.StockCode AS other, count(*) AS together
    FROM items x JOIN items y ON x.CustomerID = y.CustomerID AND x.StockCode <> y.StockCode GROUP BY 1, 2
),
likeness AS (
    SELECT known, other, together / sqrt(k.n * o.n) AS similarity
    FROM pairs JOIN held k ON known = k.StockCode JOIN held o ON other = o.StockCode
),
scored AS (
    SELECT CustomerID, other AS StockCode, round(sum(similarity), 6) AS score
    FROM items JOIN likeness ON known = StockCode GROUP BY 1, 2
)
SELECT CustomerID, row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, StockCode) AS rank, StockCode, score
FROM scored ANTI JOIN items USING (CustomerID, StockCode) WHERE score > 0 QUALIFY rank <= 10
"""
