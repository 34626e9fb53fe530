"""Export files load exactly once, whole or not at all, and mismatched files are refused."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from spendcast.sources import exports
from spendcast.sources.schemas import INVOICE_LINES

LOADED = dt.datetime(2022, 2, 1, 6, 0)


def _export(spark, folder, name, rows, schema=INVOICE_LINES):
    """Write one export as a single Parquet file and return its path."""
    target = f"{folder}/tmp-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(target)
    part = glob.glob(f"{target}/*.parquet")[0]
    path = f"{folder}/{name}.parquet"
    os.rename(part, path)
    return path


def _lines(n, source):
    # Invented lines for the test.
    return [
        (f"{100 + i}", "S", "D", 1 + i, dt.datetime(2022, 1, 3, 10, i), 2.5, 7, "UK", source, LOADED)
        for i in range(n)
    ]


def test_each_file_loads_once(spark, work_dir):
    folder = f"{work_dir}/exports-once"
    os.makedirs(folder, exist_ok=True)
    a = _export(spark, folder, "a", _lines(3, "a.xlsx") + _lines(1, "a.xlsx"))
    b = _export(spark, folder, "b", _lines(2, "b.xlsx"))
    bad = _export(
        spark, folder, "bad", [("1", 2)], "InvoiceNo string, Quantity string"
    )
    table, ledger = f"{folder}/table", f"{folder}/ledger"
    first = exports.ingest_exports(spark, [a], table, ledger)
    assert first["loaded"] == [a]
    second = exports.ingest_exports(spark, [a, b, bad], table, ledger)
    assert second["loaded"] == [b] and second["skipped"] == [a]
    assert second["rejected"] == [bad]
    exports.ingest_exports(spark, [a, b], table, ledger)
    result = exports.read_line_table(spark, table)
    assert result.count() == 6
    assert result.filter(F.col("source_file") == "a.xlsx").count() == 4
    assert result.columns == INVOICE_LINES.fieldNames()


def test_only_the_ledger_counts(spark, work_dir):
    folder = f"{work_dir}/exports-ledger"
    os.makedirs(folder, exist_ok=True)
    a = _export(spark, folder, "a", _lines(3, "a.xlsx"))
    table = f"{folder}/table"
    exports.ingest_exports(spark, [a], table, f"{folder}/ledger-1")
    # A partition that a stopped run left in part: one of the three lines.
    part = spark.read.parquet(table).limit(1).collect()
    rows = spark.createDataFrame(part, spark.read.parquet(table).schema)
    rows.write.mode("overwrite").partitionBy("export_file").parquet(table)
    again = exports.ingest_exports(spark, [a], table, f"{folder}/ledger-2")
    assert again["loaded"] == [a]
    assert exports.read_line_table(spark, table).count() == 3


def test_files_of_one_name_in_two_folders(spark, work_dir):
    folder = f"{work_dir}/exports-names"
    for month in ("jan", "feb"):
        os.makedirs(f"{folder}/{month}", exist_ok=True)
    jan = _export(spark, f"{folder}/jan", "lines", _lines(3, "jan.xlsx"))
    feb = _export(spark, f"{folder}/feb", "lines", _lines(2, "feb.xlsx"))
    table, ledger = f"{folder}/table", f"{folder}/ledger"
    exports.ingest_exports(spark, [jan], table, ledger)
    assert exports.ingest_exports(spark, [jan, feb], table, ledger)["loaded"] == [feb]
    assert exports.read_line_table(spark, table).count() == 5


def test_read_transactions_maps_names_and_formats(spark, work_dir):
    from sqlcheck import data_dir
    from spendcast.sources import sinks, tables

    lines = tables.invoice_lines(spark, data_dir("sf0.01"))
    renamed = lines.withColumnRenamed("InvoiceNo", "Invoice").withColumnRenamed("CustomerID", "Customer ID")
    path = f"{work_dir}/transactions_csv"
    sinks.write_csv(renamed, path)
    back = tables.read_transactions(spark, path, "csv", {"Invoice": "InvoiceNo", "Customer ID": "CustomerID"})
    assert back.schema == INVOICE_LINES
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
