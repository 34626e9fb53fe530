"""Readers for the input tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.sources.schemas import INVOICE_LINES, TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with the table's declared schema.

    Declaring the schema skips inference and makes a file with drifted types
    fail at read time instead of producing a different result.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def tier_playbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tier_playbook")


def customer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_scores")


def model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions")


def read_transactions(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Invoice lines from Parquet or CSV files, renamed and typed to the declared schema.

    ``columns`` maps the caller's column names to the declared ones (for
    example ``{"Invoice": "InvoiceNo", "Customer ID": "CustomerID"}``).
    Columns are read as text and cast with ``try_cast``, so a malformed cell
    becomes null instead of failing the scan; timestamps are read as wall
    clock times (``timestamp_ntz``). Declared columns the files lack come back
    as nulls.
    """
    mapping = columns or {}
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        raise ValueError(f"fmt must be 'parquet' or 'csv', not {fmt!r}")
    renamed = raw.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in raw.columns])
    present = set(renamed.columns)
    return renamed.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in INVOICE_LINES.fields
        ]
    )
