"""Cancelled units matched to the purchases that they reverse.

A customer's units of a product form a stack: purchases lay units on it, a cancellation takes
the latest ones off. The height of the stack follows from running totals, and a purchase keeps
what lies below the lowest height that comes after it. So sorted windows do the matching, and
no group of rows is held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import no_nulls

_ORDER = ["invoice_date", "is_cancelled", "invoice", "price"]


def settle_cancellations(lines: DataFrame) -> DataFrame:
    """Purchases and cancellations among complete invoice ``lines``, equal ones added up:
    (customer_id, stock_code, invoice, invoice_date, price, is_cancelled, units, matched).

    For a purchase ``matched`` counts the units taken back later, for a cancellation those
    that it takes back. A cancellation only reaches purchases of the same customer and product
    up to its own date: the latest first, on the same date the greater invoice and then the
    higher price.
    """
    cancelled = F.col("invoice").contains("C")
    bought = ~cancelled & (F.col("quantity") > 0) & (F.col("price") > 0)
    rows = lines.filter(no_nulls(lines.columns) & (bought | (cancelled & (F.col("quantity") < 0)))) \
        .groupBy("customer_id", "stock_code", "invoice", "invoice_date", "price", cancelled.alias("is_cancelled")) \
        .agg(F.abs(F.sum("quantity")).alias("units"))
    product = Window.partitionBy("customer_id", "stock_code")
    forward, backward = product.orderBy(*_ORDER), product.orderBy(*[F.desc(c) for c in _ORDER])
    upto = forward.rowsBetween(Window.unboundedPreceding, 0)
    change = F.when(F.col("is_cancelled"), -F.col("units")).otherwise(F.col("units"))
    # The running total falls below zero where a cancellation finds nothing left to take back.
    heights = rows.withColumn("total", F.sum(change).over(upto)) \
        .withColumn("height", F.col("total") - F.least(F.min("total").over(upto), F.lit(0))) \
        .withColumn("below", F.lag("height", 1, 0).over(forward)) \
        .withColumn("lowest", F.min("height").over(backward.rowsBetween(Window.unboundedPreceding, 0)))
    kept = F.greatest(F.least(F.col("lowest") - F.col("below"), F.col("units")), F.lit(0))
    matched = F.when(F.col("is_cancelled"), F.col("below") - F.col("height")).otherwise(F.col("units") - kept)
    return heights.withColumn("matched", matched).drop("total", "height", "below", "lowest")


def kept_goods(settled: DataFrame) -> DataFrame:
    """Units and revenue of each invoice with purchases, before and after cancellations."""
    kept = F.col("units") - F.col("matched")
    return settled.filter(~F.col("is_cancelled")).groupBy("customer_id", "invoice").agg(
        F.sum("units").alias("units"), F.sum(kept).alias("units_kept"),
        F.sum(F.col("units") * F.col("price")).alias("revenue"), F.sum(kept * F.col("price")).alias("net_revenue"))
