"""Jobs on what was sold, sent again and sent back, with reference SQL for each.

Each function takes a session and the folder holding the ``*.parquet`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import cleaning, reports, returns
from spendcast.plans.customer_tables import training_table
from spendcast.plans.customer_tables_sql import CLEAN_LINES_CTE, TRAINING_TABLE_SQL
from spendcast.plans.segments import value_segments_keep_ties
from spendcast.plans.segments_sql import TIERS_CTE
from spendcast.session import finish_run, materialize, run_dir
from spendcast.sources import reexports, sinks, tables


def match_returns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What customers kept of each purchase; returned units without a purchase are written as ``unmatched``."""
    matched = returns.match_units(returns.purchases_and_returns(tables.invoice_lines(spark, tables_dir)))
    work = run_dir(spark, "match_returns", out_dir)
    sinks.write_parquet(returns.unmatched_returns(matched), f"{work}/unmatched")
    sinks.write_parquet(returns.kept_purchases(matched), f"{work}/purchases")
    finish_run(spark, work)
    return spark.read.parquet(f"{work}/purchases")


def merge_reexports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One table of invoice lines in which lines sent again count once; writes ``dropped`` rows per re-export."""
    lines = tables.invoice_lines(spark, tables_dir)
    merged = reexports.merge_reexports(lines, reexports.lines_to_keep(lines))
    work = run_dir(spark, "merge_reexports", out_dir)
    sinks.write_csv(reexports.dropped_rows(lines, merged), f"{work}/dropped")
    finish_run(spark, work)
    return merged


def rfm_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer's recency, frequency and spend scored from 1 to 5; writes what each combination spent later."""
    scored = reports.rfm_scores(materialize(training_table(spark, tables_dir)))
    work = run_dir(spark, "rfm_scores", out_dir)
    sinks.write_single_csv(reports.rfm_outcomes(scored), f"{work}/rfm_outcomes", order_by=["RFM"])
    finish_run(spark, work)
    return scored.select("CustomerID", "RScore", "FScore", "MScore", "RFM")


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales figures for every choice of month, country and value tier, totals included."""
    clean = cleaning.clean_transactions(tables.invoice_lines(spark, tables_dir))
    return reports.sales_cube(clean, value_segments_keep_ties(spark, tables_dir))


MATCH_RETURNS_SQL = """
WITH events AS (
    SELECT CustomerID, StockCode, InvoiceDate, CASE WHEN NOT back THEN UnitPrice END AS UnitPrice, back, sum(abs(Quantity)) AS units
    FROM (SELECT *, coalesce(starts_with(InvoiceNo, 'C'), false) AS back FROM invoice_lines)
    WHERE CustomerID IS NOT NULL AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL
      AND CASE WHEN back THEN Quantity < 0 ELSE Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice) END
    GROUP BY ALL
),
running AS (
    SELECT *, sum(CASE WHEN back THEN units ELSE -units END) OVER so_far AS surplus,
           sum(CASE WHEN back THEN 0 ELSE units END) OVER so_far AS bought_so_far
    FROM events WINDOW so_far AS (PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, back, UnitPrice)
),
undone AS (
    SELECT CustomerID, StockCode, coalesce(sum(units) FILTER (back), 0) - greatest(max(surplus), 0) AS undone
    FROM running GROUP BY 1, 2
),
purchases AS (
    SELECT r.*, greatest(least(undone - (bought_so_far - units), units), 0) AS returned
    FROM running r JOIN undone USING (CustomerID, StockCode) WHERE NOT back
)
SELECT CustomerID, StockCode, InvoiceDate, UnitPrice, units::BIGINT AS bought, returned::BIGINT AS returned,
       CASE WHEN returned < units THEN (units - returned)::DOUBLE * UnitPrice ELSE 0 END::DOUBLE AS kept_revenue
FROM purchases
"""

_LINE = ", ".join(reexports.LINE)

MERGE_REEXPORTS_SQL = f"""
WITH seen AS (
    SELECT *, contains(source_file, '_reexport') AS again,
           bool_and(contains(source_file, '_reexport')) OVER (PARTITION BY {_LINE}) AS only_again,
           first_value(source_file) OVER (PARTITION BY {_LINE} ORDER BY loaded_at, source_file) AS first_file
    FROM invoice_lines
)
SELECT {_LINE}, source_file, loaded_at FROM seen WHERE NOT again OR (only_again AND source_file = first_file)
"""

RFM_SCORES_SQL = f"""
WITH customers AS ({TRAINING_TABLE_SQL}),
scored AS (
    SELECT CustomerID,
           1 + 5 * (rank() OVER (ORDER BY Recency DESC) - 1) // count(*) OVER () AS RScore,
           1 + 5 * (rank() OVER (ORDER BY Frequency) - 1) // count(*) OVER () AS FScore,
           1 + 5 * (rank() OVER (ORDER BY MonetaryValue) - 1) // count(*) OVER () AS MScore
    FROM customers
)
SELECT *, concat(RScore, FScore, MScore) AS RFM FROM scored
"""

DASHBOARD_CUBE_SQL = f"""
WITH {CLEAN_LINES_CTE}, {TIERS_CTE},
named AS (
    SELECT date_trunc('month', InvoiceDate)::DATE AS month, coalesce(nullif(lower(trim(Country)), ''), 'unspecified') AS country,
           coalesce(Segment, 'Unscored') AS tier, Quantity * UnitPrice AS revenue, InvoiceNo, CustomerID
    FROM clean LEFT JOIN tiered USING (CustomerID) WHERE InvoiceDate IS NOT NULL
)
SELECT month, country, tier, sum(revenue)::DOUBLE AS revenue, count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT CustomerID) AS customers
FROM named GROUP BY CUBE (month, country, tier)
"""
