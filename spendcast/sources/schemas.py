"""Declared schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LINE_COLUMNS = [f.name for f in INVOICE_LINES.fields]

SHEET_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
    ]
    + [
        T.StructField(c, T.StringType())
        for c in ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    ]
)

TIER_PLAYBOOK = T.StructType(
    [
        T.StructField("segment_label", T.StringType()),
        T.StructField("objective", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CUSTOMER_SCORES = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

MODEL_PREDICTIONS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

PRODUCT_COSTS = T.StructType(
    [
        T.StructField("StockCode", T.StringType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("valid_from", T.TimestampNTZType()),
    ]
)

TABLES = {
    "product_costs": PRODUCT_COSTS,
    "invoice_lines": INVOICE_LINES,
    "sheet_rows": SHEET_ROWS,
    "tier_playbook": TIER_PLAYBOOK,
    "customer_scores": CUSTOMER_SCORES,
    "model_predictions": MODEL_PREDICTIONS,
}

# Feature order of the model input vector; it differs from the table order.
FEATURES = ["Recency", "Frequency", "MonetaryValue", "AOV", "TenureDays"]

FEATURE_TABLE = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Recency", T.LongType()),
        T.StructField("TenureDays", T.LongType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("MonetaryValue", T.DoubleType()),
        T.StructField("AOV", T.DoubleType()),
    ]
)

TRAINING_TABLE = T.StructType(
    FEATURE_TABLE.fields
    + [T.StructField("FutureCLV", T.DoubleType()), T.StructField("FutureCLV_Log", T.DoubleType())]
)

TIER_SUMMARY = T.StructType(
    [
        T.StructField("Segment", T.StringType()),
        T.StructField("PredictedCLV", T.DoubleType()),
        T.StructField("Frequency", T.DoubleType()),
        T.StructField("MonetaryValue", T.DoubleType()),
        T.StructField("Recency", T.DoubleType()),
    ]
)
