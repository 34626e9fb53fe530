"""Writers for result tables and their read-back.

Customer-level tables are written in parallel, one file per partition.
Reports (a handful of rows) are written as a single ordered file. A path that
exists already is never replaced: the write fails instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, one file per partition; text is kept exactly, spaces included."""
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def write_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None, drop: list[str] | None = None) -> None:
    """A small table as one CSV file with a header, rows in ``order_by`` order.

    ``drop`` names sort-only columns left out of the file. Only for bounded
    reports: all rows go through one task.
    """
    one = df.coalesce(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    if drop:
        one = one.drop(*drop)
    write_csv(one, path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with declared types.

    Quoted values may span lines; each written file is read by one task, and
    files are read in parallel.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)
