"""Reference SQL (DuckDB dialect) for typing worksheet rows."""

DATA_ROWS_CTE = r"""
data_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, row_no ORDER BY sheet_name) AS rn
    FROM sheet_rows WHERE coalesce(trim(InvoiceNo) <> 'InvoiceNo', true)
  ) WHERE rn = 1
),
cells AS (
  SELECT file_name, row_no, InvoiceNo AS raw_invoice, StockCode, Description, Country,
    Quantity AS raw_quantity, InvoiceDate AS raw_date, UnitPrice AS raw_price, CustomerID AS raw_customer,
    nullif(trim(InvoiceNo), '') AS inv, nullif(trim(Quantity), '') AS qty, nullif(trim(InvoiceDate), '') AS d,
    nullif(trim(UnitPrice), '') AS price, nullif(trim(CustomerID), '') AS cust
  FROM data_rows
),
typed AS (
  SELECT *,
    regexp_replace(inv, '\.0$', '') AS InvoiceNo,
    CASE WHEN regexp_full_match(qty, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(qty, '\.0+$', '') AS BIGINT) END AS Quantity,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%d/%m/%Y %H:%M')
         WHEN regexp_full_match(d, '[0-9]+(\.[0-9]+)?') THEN
           TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(d AS DECIMAL(20, 9)) * 86400) AS BIGINT))
    END AS InvoiceDate,
    CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS UnitPrice,
    CASE WHEN regexp_full_match(cust, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(cust, '\.0+$', '') AS BIGINT) END AS CustomerID
  FROM cells
),
checked AS (
  SELECT *,
    CASE WHEN qty IS NOT NULL AND Quantity IS NULL THEN 'Quantity'
         WHEN d IS NOT NULL AND InvoiceDate IS NULL THEN 'InvoiceDate'
         WHEN price IS NOT NULL AND UnitPrice IS NULL THEN 'UnitPrice'
         WHEN cust IS NOT NULL AND CustomerID IS NULL THEN 'CustomerID' END AS reason
  FROM typed
)"""

PARSE_INVOICE_DATES_SQL = f"""
WITH {DATA_ROWS_CTE}
SELECT file_name, row_no, InvoiceDate, (d IS NOT NULL AND InvoiceDate IS NULL) AS bad_date FROM checked
"""

WORKBOOK_INGEST_SQL = f"""
WITH {DATA_ROWS_CTE}
SELECT file_name, row_no, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM checked WHERE reason IS NULL
"""

WORKBOOK_QUARANTINE_SQL = f"""
WITH {DATA_ROWS_CTE}
SELECT file_name, row_no, reason,
  CASE reason WHEN 'Quantity' THEN raw_quantity WHEN 'InvoiceDate' THEN raw_date
              WHEN 'UnitPrice' THEN raw_price ELSE raw_customer END AS value
FROM checked WHERE reason IS NOT NULL
"""
