"""Reference SQL (DuckDB dialect) for the customer-table jobs.

Each constant states what the job of the same name returns, over views named
after the input tables. Tests run them in DuckDB and compare the results with
the Spark jobs. Day counts use microsecond epochs, and month steps use
DuckDB's interval arithmetic, which clamps to the month's end.
"""

CLEAN_LINES_CTE = """
clean AS (
  SELECT *, CAST(Quantity AS DOUBLE) * UnitPrice AS Revenue
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)
    AND (InvoiceNo IS NULL OR NOT starts_with(InvoiceNo, 'C'))
)"""

ANCHORS_CTE = """
anchors AS (
  SELECT max(InvoiceDate) AS latest, max(InvoiceDate) - INTERVAL 3 MONTH AS cutoff FROM clean
),
snap AS (
  SELECT max(c.InvoiceDate) + INTERVAL 1 DAY AS snapshot
  FROM clean c, anchors a WHERE c.InvoiceDate < a.cutoff
)"""

FEATURES_CTE = """
past AS (SELECT c.* FROM clean c, anchors a WHERE c.InvoiceDate < a.cutoff),
future AS (SELECT c.* FROM clean c, anchors a WHERE c.InvoiceDate >= a.cutoff),
feat AS (
  SELECT CustomerID,
    (epoch_us(any_value(s.snapshot)) - epoch_us(max(InvoiceDate))) // 86400000000 AS Recency,
    (epoch_us(max(InvoiceDate)) - epoch_us(min(InvoiceDate))) // 86400000000 AS TenureDays,
    count(DISTINCT InvoiceNo) AS Frequency,
    sum(Revenue) AS MonetaryValue,
    sum(Revenue) / count(*) AS AOV
  FROM past, snap s GROUP BY CustomerID
),
fut AS (SELECT CustomerID, sum(Revenue) AS FutureCLV FROM future GROUP BY CustomerID),
training AS (
  SELECT f.*, coalesce(u.FutureCLV, 0.0) AS FutureCLV, ln(1 + coalesce(u.FutureCLV, 0.0)) AS FutureCLV_Log
  FROM feat f LEFT JOIN fut u USING (CustomerID)
)"""

LINE_COLUMNS = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file, loaded_at"

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

CLEANING_REJECTS_SQL = f"""
SELECT {LINE_COLUMNS},
  CASE WHEN CustomerID IS NULL THEN 'missing_customer'
       WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 'cancelled'
       WHEN Quantity IS NULL OR Quantity <= 0 THEN 'bad_quantity'
       WHEN UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0 THEN 'bad_price'
  END AS reason
FROM invoice_lines
WHERE CustomerID IS NULL OR coalesce(starts_with(InvoiceNo, 'C'), false)
   OR Quantity IS NULL OR Quantity <= 0 OR UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0
"""

CLEANING_RULE_COUNTS_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT
  (SELECT count(*) FROM invoice_lines) AS raw_lines,
  (SELECT count(*) FROM invoice_lines WHERE CustomerID IS NULL) AS missing_customer,
  (SELECT count(*) FROM invoice_lines WHERE starts_with(InvoiceNo, 'C')) AS cancelled,
  (SELECT count(*) FROM invoice_lines WHERE Quantity IS NULL OR Quantity <= 0) AS bad_quantity,
  (SELECT count(*) FROM invoice_lines WHERE UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0) AS bad_price,
  (SELECT count(*) FROM clean) AS clean_lines,
  (SELECT count(*) FROM clean WHERE InvoiceDate IS NULL) AS null_date_clean
"""

CLEAN_ROW_COUNT_SQL = f"WITH {CLEAN_LINES_CTE} SELECT count(*) AS clean_lines FROM clean"

TIME_ANCHORS_SQL = f"WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE} SELECT latest, cutoff, snapshot FROM anchors, snap"

TEMPORAL_SPLIT_SQL = f"""
WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}
SELECT c.*, CASE WHEN c.InvoiceDate < a.cutoff THEN 'past' ELSE 'future' END AS period
FROM clean c, anchors a WHERE c.InvoiceDate IS NOT NULL
"""

FUTURE_ONLY_CUSTOMERS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}
SELECT CustomerID, count(*) AS future_lines, sum(Revenue) AS FutureCLV
FROM clean c, anchors a
WHERE c.InvoiceDate >= a.cutoff
  AND CustomerID NOT IN (SELECT CustomerID FROM clean c2, anchors a2 WHERE c2.InvoiceDate < a2.cutoff)
GROUP BY CustomerID
"""

INGEST_FILE_AUDIT_SQL = f"""
WITH {CLEAN_LINES_CTE},
counts AS (SELECT source_file, count(*) AS clean_lines FROM clean GROUP BY source_file)
SELECT l.source_file, count(*) AS lines, coalesce(any_value(k.clean_lines), 0) AS clean_lines,
  count(*) - coalesce(any_value(k.clean_lines), 0) AS rejected,
  min(loaded_at) AS first_loaded, min(InvoiceDate) AS min_date, max(InvoiceDate) AS max_date
FROM invoice_lines l LEFT JOIN counts k USING (source_file)
GROUP BY l.source_file
"""

CUSTOMER_FEATURES_SQL = f"WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE} SELECT * FROM feat"

CUSTOMER_FEATURES_ORDER_AOV_SQL = f"""
WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE}
SELECT CustomerID, Recency, TenureDays, Frequency, MonetaryValue,
  CASE WHEN Frequency > 0 THEN MonetaryValue / Frequency END AS AOV
FROM feat
"""

FEATURE_PREVIEW_SQL = f"WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE} SELECT * FROM feat ORDER BY CustomerID LIMIT 5"

FUTURE_VALUE_SQL = f"WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE} SELECT * FROM fut"

TRAINING_TABLE_SQL = f"WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE} SELECT * FROM training"

RETENTION_RATE_SQL = f"""
WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE}
SELECT count(*) AS customers, count(*) FILTER (WHERE FutureCLV > 0) AS retained,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE FutureCLV > 0) / count(*) END AS retention_pct,
  CASE WHEN count(*) > 0 THEN 100.0 - 100.0 * count(*) FILTER (WHERE FutureCLV > 0) / count(*) END AS lost_pct
FROM training
"""

FEATURES_AT_FIXED_CUTOFF_SQL = (
    f"WITH {CLEAN_LINES_CTE}, "
    + """
anchors AS (SELECT TIMESTAMP '2022-10-01 00:00:00' AS cutoff),
snap AS (SELECT max(c.InvoiceDate) + INTERVAL 1 DAY AS snapshot FROM clean c, anchors a WHERE c.InvoiceDate < a.cutoff),
"""
    + FEATURES_CTE
    + " SELECT * FROM training"
)

RETENTION_BY_COUNTRY_SQL = f"""
WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE},
country_counts AS (
  SELECT CustomerID, lower(trim(Country)) AS country, count(*) AS n
  FROM past WHERE Country IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT CustomerID, country,
    row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, country ASC) AS r
  FROM country_counts
)
SELECT k.country, count(*) AS customers, count(*) FILTER (WHERE t.FutureCLV > 0) AS retained,
  100.0 * count(*) FILTER (WHERE t.FutureCLV > 0) / count(*) AS retention_pct,
  sum(t.MonetaryValue) AS monetary_value, sum(t.FutureCLV) AS future_clv
FROM training t LEFT JOIN (SELECT * FROM ranked WHERE r = 1) k USING (CustomerID)
GROUP BY k.country
"""

HORIZON_SWEEP_RETENTION_SQL = f"""
WITH {CLEAN_LINES_CTE},
latest AS (SELECT max(InvoiceDate) AS latest FROM clean),
h AS (SELECT unnest([1, 3, 6]) AS horizon_months),
cut AS (SELECT horizon_months, latest - to_months(horizon_months) AS cutoff FROM h, latest),
per AS (
  SELECT x.horizon_months, x.cutoff, c.CustomerID,
    bool_or(c.InvoiceDate < x.cutoff) AS has_past, bool_or(c.InvoiceDate >= x.cutoff) AS has_future
  FROM cut x, clean c WHERE c.InvoiceDate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT CAST(horizon_months AS INTEGER) AS horizon_months, cutoff,
  count(*) FILTER (WHERE has_past) AS customers,
  count(*) FILTER (WHERE has_past AND has_future) AS retained,
  CASE WHEN count(*) FILTER (WHERE has_past) > 0 THEN
    100.0 * count(*) FILTER (WHERE has_past AND has_future) / count(*) FILTER (WHERE has_past) END AS retention_pct
FROM per GROUP BY 1, 2
"""

MONTHLY_CUTOFF_BACKTEST_SQL = f"""
WITH {CLEAN_LINES_CTE},
latest AS (SELECT max(InvoiceDate) AS latest FROM clean),
ks AS (SELECT unnest(range(3, 13)) AS k),
cut AS (
  SELECT k, latest - to_months(k) AS cutoff,
    CASE WHEN k = 3 THEN latest + INTERVAL 1 SECOND ELSE latest - to_months(k - 3) END AS window_end
  FROM ks, latest
),
past AS (SELECT x.k, x.cutoff, c.* FROM cut x, clean c WHERE c.InvoiceDate < x.cutoff),
snap AS (SELECT k, max(InvoiceDate) + INTERVAL 1 DAY AS snapshot FROM past GROUP BY k),
feat AS (
  SELECT p.k, any_value(p.cutoff) AS cutoff, p.CustomerID,
    (epoch_us(any_value(s.snapshot)) - epoch_us(max(p.InvoiceDate))) // 86400000000 AS Recency,
    (epoch_us(max(p.InvoiceDate)) - epoch_us(min(p.InvoiceDate))) // 86400000000 AS TenureDays,
    count(DISTINCT p.InvoiceNo) AS Frequency,
    sum(p.Revenue) AS MonetaryValue,
    sum(p.Revenue) / count(*) AS AOV
  FROM past p JOIN snap s USING (k) GROUP BY p.k, p.CustomerID
),
fut AS (
  SELECT x.k, c.CustomerID, sum(c.Revenue) AS FutureCLV
  FROM cut x, clean c WHERE c.InvoiceDate >= x.cutoff AND c.InvoiceDate < x.window_end
  GROUP BY 1, 2
)
SELECT f.cutoff, f.CustomerID, f.Recency, f.TenureDays, f.Frequency, f.MonetaryValue, f.AOV,
  coalesce(u.FutureCLV, 0.0) AS FutureCLV
FROM feat f LEFT JOIN fut u ON f.k = u.k AND f.CustomerID = u.CustomerID
"""

MODEL_INPUTS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE}
SELECT CustomerID,
  [CAST(Recency AS DOUBLE), CAST(Frequency AS DOUBLE), MonetaryValue, AOV, CAST(TenureDays AS DOUBLE)] AS features,
  FutureCLV_Log AS label
FROM training
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {FEATURES_CTE},
keyed AS (
  SELECT CustomerID, CAST(('0x' || substr(md5('42:' || CAST(CustomerID AS VARCHAR)), 1, 15)) AS BIGINT) AS h
  FROM training
),
ranked AS (SELECT CustomerID, row_number() OVER (ORDER BY h, CustomerID) AS r, count(*) OVER () AS n FROM keyed)
SELECT CustomerID, CASE WHEN r <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM ranked
"""

BACKTEST_RETENTION_SQL = f"""
WITH bt AS ({MONTHLY_CUTOFF_BACKTEST_SQL})
SELECT cutoff, count(*) AS customers, count(*) FILTER (WHERE FutureCLV > 0) AS retained,
  100.0 * count(*) FILTER (WHERE FutureCLV > 0) / count(*) AS retention_pct,
  avg(FutureCLV) AS mean_future_clv
FROM bt GROUP BY cutoff
"""
