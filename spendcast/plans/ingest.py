"""Jobs that load raw worksheet rows into typed invoice lines.

Typed lines and quarantined rows are written to a new folder for each run, so
rerunning after a stop gives a table with each worksheet row once.
The rows are de-duplicated and typed once and both outputs are cut from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.session import materialize, run_dir
from spendcast.sources import sinks, tables, workbooks


def parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice date text of each worksheet row read as a timestamp, with unreadable cells flagged."""
    return workbooks.parse_invoice_dates(tables.sheet_rows(spark, tables_dir))


def workbook_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksheet rows that cannot be typed, with the first failing column and its text."""
    return workbooks.quarantine(tables.sheet_rows(spark, tables_dir))


def workbook_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type worksheet rows into invoice lines; write the lines and the quarantine; read the lines back."""
    rows = tables.sheet_rows(spark, tables_dir)
    path = run_dir(spark, "workbook_ingest", out_dir)
    parsed = materialize(workbooks.parsed_rows(rows))
    sinks.write_parquet(workbooks.typed_lines(rows, parsed), f"{path}/lines")
    sinks.write_parquet(workbooks.quarantine(rows, parsed), f"{path}/quarantine")
    return spark.read.parquet(f"{path}/lines")
