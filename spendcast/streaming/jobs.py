"""Structured Streaming jobs over invoice-line export files as they arrive.

The source is a folder that export files (Parquet, the invoice_lines schema)
land in; ``line_stream`` reads it with a declared schema, a few files per
micro-batch. Every job keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off and no line is lost or counted twice:

- stateless outputs use the exactly-once file sink;
- per-batch writes go to a folder named after the batch id with overwrite,
  so a batch replayed after a failure replaces its own output;
- running totals live in Spark's state store; each batch merges its changes into
  a new version of the totals table, which has one row per key.

Late lines (months after their invoice date) are never dropped: the totals
keep state without a watermark, which is what exact totals over all history
require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions import rules
from spendcast.functions.timecalc import whole_days
from spendcast.operators import cleaning, features, periods
from spendcast.sources import versions
from spendcast.sources.schemas import INVOICE_LINES, LINE_COLUMNS, TRAINING_TABLE


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap) unless the session chose a provider.

    The running totals keep one entry per (customer, invoice) and per
    customer for all history, which outgrows executor memory on large data.
    Each batch saves only its changes to the state; Spark saves the whole of
    it from time to time. The settings apply to queries started afterwards.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    changes = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if not spark.conf.get(changes, None):
        spark.conf.set(changes, "true")


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 8, bytes_per_batch: int | None = None) -> DataFrame:
    """Export files landing in ``landing_dir`` as a stream of invoice lines.

    With ``bytes_per_batch`` the size of the files bounds a batch instead of
    their number. Each batch has a fixed cost, so many small files are then
    no slower than a few large ones.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(INVOICE_LINES).option(*limit).parquet(landing_dir)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of all per-batch folders under ``root``, without the batch column."""
    return spark.read.schema(schema).parquet(root)


# Clean lines and quarantine


def start_clean_lines(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append clean lines (with Revenue) and rejected lines (with reason) per micro-batch.

    A batch's files are read once for each of the two, which takes half the time of keeping their lines in memory.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaning.clean_transactions(batch).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/clean", batch_id))
        cleaning.cleaning_rejects(batch).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))

    return lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).start()


def clean_lines_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(INVOICE_LINES.fields + [T.StructField("Revenue", T.DoubleType())])
    return read_batches(spark, f"{out_dir}/clean", schema).select(*LINE_COLUMNS, "Revenue")


def quarantine_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(INVOICE_LINES.fields + [T.StructField("reason", T.StringType())])
    return read_batches(spark, f"{out_dir}/quarantine", schema).select(*LINE_COLUMNS, "reason")


# Late lines


def late_lines(lines: DataFrame, max_delay_days: int = 35) -> DataFrame:
    """Rows loaded more than ``max_delay_days`` after their invoice date, with the delay in whole days."""
    delay = F.col("loaded_at") - F.col("InvoiceDate")
    return lines.filter(
        F.col("InvoiceDate").isNotNull() & (delay > F.make_dt_interval(F.lit(max_delay_days)))
    ).select(
        "source_file", "InvoiceNo", "CustomerID", "InvoiceDate", "loaded_at",
        whole_days(F.col("InvoiceDate"), F.col("loaded_at")).alias("delay_days"),
    )


def start_late_lines(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append late rows to a Parquet table through the exactly-once file sink."""
    return (
        late_lines(lines).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).start(out_dir)
    )


# Running totals

CUSTOMER_TOTALS = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("invoices", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("first_purchase", T.TimestampNTZType()),
    T.StructField("last_purchase", T.TimestampNTZType()),
])

DAILY_REVENUE = T.StructType([
    T.StructField("invoice_day", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("customers", T.LongType()),
])


def _with_first_invoice_flags(clean: DataFrame, key: list[str], distinct_col: str) -> DataFrame:
    """All clean lines, plus one extra marker row per first sighting of (key, distinct_col).

    Deduplication keeps the sightings in the state store, spread over
    partitions by the pair, so no single key's values gather in one task.
    """
    lines = clean.select(*key, F.lit(1).alias("_line"), F.lit(0).alias("_first"), "_rev", "InvoiceDate")
    firsts = (
        clean.filter(F.col(distinct_col).isNotNull())
        .dropDuplicates([*key, distinct_col])
        .select(
            *key, F.lit(0).alias("_line"), F.lit(1).alias("_first"),
            F.lit(None).cast(f"decimal(38,{rules.MONEY_SCALE})").alias("_rev"), F.lit(None).cast("timestamp_ntz").alias("InvoiceDate"),
        )
    )
    return lines.unionByName(firsts)


def customer_totals(lines: DataFrame) -> DataFrame:
    """Streaming per-customer totals: lines, distinct invoices, revenue, first and last purchase."""
    clean = cleaning.clean_transactions(lines).withColumn("_rev", rules.exact_revenue())
    both = _with_first_invoice_flags(clean, ["CustomerID"], "InvoiceNo")
    return both.groupBy("CustomerID").agg(
        F.sum("_line").cast("long").alias("lines"),
        F.sum("_first").cast("long").alias("invoices"),
        rules.money(F.sum("_rev")).alias("revenue"),
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"),
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Streaming per-day totals of dated clean lines: lines, revenue, distinct customers."""
    clean = (
        cleaning.clean_transactions(lines)
        .filter(F.col("InvoiceDate").isNotNull())
        .withColumn("invoice_day", F.to_date("InvoiceDate"))
        .withColumn("_rev", rules.exact_revenue())
        .withColumn("_customer", F.col("CustomerID"))
    )
    both = _with_first_invoice_flags(clean, ["invoice_day"], "_customer")
    return both.groupBy("invoice_day").agg(
        F.sum("_line").cast("long").alias("lines"),
        rules.money(F.sum("_rev")).alias("revenue"),
        F.sum("_first").cast("long").alias("customers"),
    )


def start_totals(totals: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep a table of the totals current, one row per key (their first column).

    Each batch merges the rows that it changes into the table before it, so a
    batch replayed after a failure gives the same table again. Read it with
    ``versions.read_newest``.
    """
    use_rocksdb_state(totals.sparkSession)
    key, *values = totals.columns
    made: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = versions.read_newest(batch.sparkSession, out_dir, totals.schema, before=batch_id)
        rows = before.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), "_new").alias("_v")).select(key, "_v.*")
        versions.write_version(latest, out_dir, batch_id, made)

    return (
        totals.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).start()
    )


# Training table kept current


def start_training_table(lines: DataFrame, out_dir: str, checkpoint: str, horizon_months: int = 3) -> StreamingQuery:
    """After each batch, publish a new training table over all lines arrived so far.

    Each batch appends its invoice-level sums (replayable per batch id); the
    table is then rebuilt from those sums, which are far fewer than lines,
    because a moving cutoff changes every customer's features. Each table
    replaces the one before; ``training_table_result`` reads the newest one.
    """
    parts_dir = f"{out_dir}/invoice_parts"
    made: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = features.invoice_parts(cleaning.clean_transactions(batch))
        parts.write.mode("overwrite").parquet(_batch_path(parts_dir, batch_id))
        parts = spark.read.parquet(parts_dir).drop("batch_id")
        anchors = periods.resolve_anchors(parts.filter(F.col("InvoiceDate").isNotNull()), horizon_months)
        table = features.training_table_from_invoices(parts, anchors)
        versions.write_version(table, f"{out_dir}/table", batch_id, made)

    return lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).start()


def training_table_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published training table."""
    return versions.read_newest(spark, f"{out_dir}/table", TRAINING_TABLE)
