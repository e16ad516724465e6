"""Per-customer RFM inputs maintained over invoice lines arriving as a stream.

Customers are dealt to buckets. Each micro-batch of new lines is first added up per invoice,
then merged with what the buckets of its customers hold, and only those buckets are written
again; a batch with few customers touches few files. An invoice whose lines arrive in several
batches, even weeks apart, counts once, and a customer with a huge share of the lines has one
row per invoice, not per line.

The number of the micro-batch is the version of the tables. A batch that is repeated after a
failure starts from the version before it, so no line is lost or counted twice. Readers see
whole versions only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import no_nulls
from lodestar.sources.tables import SCHEMAS
from lodestar.sources.versions import read_parts, write_parts

#: A bucket should hold about as much as one file: raise this for tables of many gigabytes.
BUCKETS = 16
_INVOICES = "customer_id long, invoice string, last_invoice_date timestamp_ntz, total double"
_CUSTOMERS = "customer_id long, last_invoice_date timestamp_ntz, frequency long, monetary double"


def kept_lines(lines: DataFrame) -> DataFrame:
    """Complete lines whose invoice does not contain 'C', with their total."""
    return (lines.filter(no_nulls(lines.columns) & ~F.col("invoice").contains("C"))
                 .withColumn("total", F.col("quantity") * F.col("price")))


def merge_batch(lines: DataFrame, table_dir: str, version: int, buckets: int = BUCKETS) -> None:
    """Add new invoice lines to the invoice and customer tables below ``table_dir``."""
    spark = lines.sparkSession
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int").alias("bucket")
    lines = kept_lines(lines)
    changed = [r["bucket"] for r in lines.select(bucket).distinct().collect()]
    parts = [f"bucket={b}" for b in changed]
    invoices, customers = os.path.join(table_dir, "invoices"), os.path.join(table_dir, "customers")
    known = read_parts(spark, invoices, _INVOICES, before=version, parts=parts)
    new = lines.select("customer_id", "invoice", F.col("invoice_date").alias("last_invoice_date"), "total")
    merged = known.unionByName(new).groupBy("customer_id", "invoice").agg(
        F.max("last_invoice_date").alias("last_invoice_date"), F.sum("total").alias("total"))
    write_parts(merged.withColumn("bucket", bucket), invoices, "bucket", changed, version)
    totals = read_parts(spark, invoices, _INVOICES, parts=parts).groupBy("customer_id").agg(
        F.max("last_invoice_date").alias("last_invoice_date"), F.count("*").alias("frequency"), F.sum("total").alias("monetary"))
    write_parts(totals.withColumn("bucket", bucket), customers, "bucket", changed, version)


def run(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_root: str,
        files_per_batch: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Process every file now in ``landing_dir`` (resuming from the
    checkpoints under ``checkpoint_root``) and return the customer table:
    customer_id, last_invoice_date, frequency, monetary. A table keeps the
    number of ``buckets`` that it began with."""
    source = (spark.readStream.schema(SCHEMAS["invoice_lines"])
                   .option("maxFilesPerTrigger", files_per_batch)
                   .parquet(landing_dir))
    query = (source.writeStream.option("checkpointLocation", checkpoint_root)
                   .foreachBatch(lambda batch, version: merge_batch(batch, table_dir, version, buckets))
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    return customer_table(spark, table_dir)


def customer_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The customers as of the last complete micro-batch."""
    return read_parts(spark, os.path.join(table_dir, "customers"), _CUSTOMERS)
