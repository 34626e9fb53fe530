"""Exactly-once loading of invoice-line export files into one line table.

The line table is partitioned by the export file, named by its full path. Only
the ledger says what is loaded: it is written after the lines, and a file it
does not list is loaded with its partition replaced. So a stop at any point
leaves no file out, no file twice and no file in part. Files whose schema does
not match the declared one are not loaded and are listed as rejected.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.sources.schemas import INVOICE_LINES, LINE_COLUMNS

LEDGER_SCHEMA = "export_file string, status string, detail string"

#: Files whose schemas are read at the same time, each by a small Spark job.
SCHEMAS_AT_ONCE = 32


def _read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except Exception as err:  # a missing ledger means nothing was loaded yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def file_identity(spark: SparkSession, path: str) -> str:
    """The full path of a file, written as Spark's ``_metadata.file_path`` writes it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "/", fs.makeQualified(jvm_path).toUri().toString())


def schema_problem(found: T.StructType, declared: T.StructType = INVOICE_LINES) -> str | None:
    """Why a file's schema does not match the declared one, or None if it does."""
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            return f"missing column {field.name}"
        if have[field.name] != field.dataType:
            return f"{field.name} is {have[field.name].simpleString()}, not {field.dataType.simpleString()}"
    return None


def _schema_problems(spark: SparkSession, paths: list[str], schema: T.StructType) -> list[str | None]:
    """``schema_problem`` of each file, in order."""
    with ThreadPoolExecutor(SCHEMAS_AT_ONCE) as pool:
        return list(pool.map(lambda path: schema_problem(spark.read.parquet(path).schema, schema), paths))


def _loaded(spark: SparkSession, ledger: DataFrame | None, names: list[str]) -> set[str]:
    """Those of ``names`` that the ledger lists as loaded; the rest of the ledger stays where it is."""
    if ledger is None or not names:
        return set()
    asked = spark.createDataFrame([(name,) for name in names], "export_file string")
    return {r["export_file"] for r in asked.join(ledger.filter("status = 'loaded'"), "export_file", "left_semi").collect()}


def ingest_exports(
    spark: SparkSession,
    export_files: list[str],
    table_path: str,
    ledger_path: str,
    schema: T.StructType = INVOICE_LINES,
) -> dict[str, list[str]]:
    """Load the export files not yet in the ledger; return the files loaded, skipped and rejected."""
    names = {path: file_identity(spark, path) for path in export_files}
    done = _loaded(spark, _read_ledger(spark, ledger_path), list(names.values()))
    pending = [path for path in names if names[path] not in done]
    checked = list(zip(pending, _schema_problems(spark, pending, schema)))
    accepted = [(path, why) for path, why in checked if why is None]
    rejected = [(path, why) for path, why in checked if why is not None]
    if accepted:
        lines = spark.read.schema(schema).parquet(*[p for p, _ in accepted]).select(
            *LINE_COLUMNS, F.regexp_replace("_metadata.file_path", "^file:/+", "/").alias("export_file")
        )
        writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("export_file").parquet(table_path)
    entries = [(names[p], "loaded", None) for p, _ in accepted]
    entries += [(names[p], "rejected", why) for p, why in rejected]
    if entries:
        spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)
    return {
        "loaded": [p for p, _ in accepted],
        "skipped": [p for p in names if names[p] in done],
        "rejected": [p for p, _ in rejected],
    }


def read_line_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded line table with its ten declared columns (empty before any load)."""
    try:
        return spark.read.schema(INVOICE_LINES).parquet(table_path).select(*LINE_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], INVOICE_LINES)
        raise
