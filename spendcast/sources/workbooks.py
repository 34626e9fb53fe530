"""Typing of raw worksheet rows into invoice lines.

Workbook uploads arrive as rows of text cells (``sheet_rows``): numbers may
be float-formatted, dates come in three shapes, stray header rows sit inside
files and a workbook may be uploaded twice. Typing is a projection per row
plus one de-duplication by (file_name, row_no); rows whose non-empty cells
cannot be typed go to a quarantine with the first failing column, so they
can be fixed and reloaded. Cancellations, negatives and nulls stay: typing
does not clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions import cells

# Columns checked for typing, in the order a failing row reports them.
CHECKED = ["Quantity", "InvoiceDate", "UnitPrice", "CustomerID"]

TYPED_COLUMNS = [
    "file_name", "row_no", "InvoiceNo", "StockCode", "Description",
    "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per (file_name, row_no), stray header rows removed.

    Rows sharing a (file_name, row_no) are copies of one upload, so keeping
    any one of them is exact.
    """
    is_header = F.coalesce(F.trim(F.col("InvoiceNo")) == F.lit("InvoiceNo"), F.lit(False))
    return sheet_rows.filter(~is_header).dropDuplicates(["file_name", "row_no"])


def _parsed(rows: DataFrame) -> DataFrame:
    text = {c: cells.cell(c) for c in ["InvoiceNo", *CHECKED]}
    parsed = {
        "Quantity": cells.parse_integer(text["Quantity"]),
        "InvoiceDate": cells.parse_timestamp(text["InvoiceDate"]),
        "UnitPrice": cells.parse_decimal(text["UnitPrice"]),
        "CustomerID": cells.parse_integer(text["CustomerID"]),
    }
    reason = F.lit(None).cast("string")
    for name in reversed(CHECKED):
        reason = F.when(cells.fails(text[name], parsed[name]), F.lit(name)).otherwise(reason)
    return rows.select(
        "file_name",
        "row_no",
        cells.parse_invoice_no(text["InvoiceNo"]).alias("InvoiceNo"),
        "StockCode",
        "Description",
        parsed["Quantity"].alias("Quantity"),
        parsed["InvoiceDate"].alias("InvoiceDate"),
        parsed["UnitPrice"].alias("UnitPrice"),
        parsed["CustomerID"].alias("CustomerID"),
        "Country",
        reason.alias("_reason"),
        *[F.col(c).alias(f"_raw_{c}") for c in CHECKED],
    )


def parse_invoice_dates(sheet_rows: DataFrame) -> DataFrame:
    """Per data row: the parsed invoice date and whether a non-empty cell failed to parse."""
    rows = data_rows(sheet_rows)
    text = cells.cell("InvoiceDate")
    parsed = cells.parse_timestamp(text)
    return rows.select(
        "file_name",
        "row_no",
        parsed.alias("InvoiceDate"),
        cells.fails(text, parsed).alias("bad_date"),
    )


def parsed_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows with every cell typed and the first failing column (``_reason``), if any."""
    return _parsed(data_rows(sheet_rows))


def typed_lines(sheet_rows: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Data rows whose cells all type, as invoice lines."""
    parsed = parsed if parsed is not None else parsed_rows(sheet_rows)
    return parsed.filter(F.col("_reason").isNull()).select(*TYPED_COLUMNS)


def quarantine(sheet_rows: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Data rows with a cell that does not type: the first failing column and its raw text."""
    parsed = parsed if parsed is not None else parsed_rows(sheet_rows)
    raw = F.lit(None).cast("string")
    for name in CHECKED:
        raw = F.when(F.col("_reason") == name, F.col(f"_raw_{name}")).otherwise(raw)
    return parsed.filter(F.col("_reason").isNotNull()).select(
        "file_name", "row_no", F.col("_reason").alias("reason"), raw.alias("value")
    )
