"""Customer lifetime summaries and value models.

The summary reduces invoice lines to one row per repeat customer:
``recency`` (weeks from first to last purchase), ``t`` (weeks from first
purchase to the as-of date), ``frequency`` (invoices) and ``monetary`` (mean
spend per invoice). Those four numbers are what the purchase-count (BG/NBD)
and order-value (gamma-gamma) models consume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.quantiles import column_percentiles
from lodestar.operators.customers import clean_transactions


def upper_fences(df: DataFrame, cols: list[str], q_lo: float = 0.01, q_hi: float = 0.99) -> dict[str, float]:
    """Upper interquantile fence ``Q(hi) + 1.5 (Q(hi) - Q(lo))`` per column."""
    qs = column_percentiles(df, cols, [q_lo, q_hi])
    return {c: (v[1] + 1.5 * (v[1] - v[0])) if v[0] is not None else None for c, v in qs.items()}


def cap_above(col: str, fence: float | None) -> Column:
    c = F.col(col).cast("double")
    if fence is None:
        return c
    return F.when(c > F.lit(fence), F.lit(fence)).otherwise(c)


def lifetime_lines(lines: DataFrame) -> DataFrame:
    """Complete, non-cancelled lines with positive quantity and price, both
    capped at their upper 1%/99% fence, with the capped line total."""
    kept = clean_transactions(lines).filter((F.col("quantity") > 0) & (F.col("price") > 0))
    fences = upper_fences(kept, ["quantity", "price"])
    capped = (kept.withColumn("quantity", cap_above("quantity", fences["quantity"]))
                  .withColumn("price", cap_above("price", fences["price"])))
    return capped.withColumn("total", F.col("quantity") * F.col("price"))


def lifetime_summary(lines: DataFrame, as_of: datetime, customer: str = "customer_id",
                     invoice: str = "invoice", date: str = "invoice_date",
                     amount: str = "total", min_frequency: int = 2) -> DataFrame:
    """One row per customer with at least ``min_frequency`` invoices."""
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    agg = lines.groupBy(customer).agg(
        F.min(date).alias("_first"), F.max(date).alias("_last"),
        F.count_distinct(invoice).alias("frequency"), F.sum(amount).alias("_spend"))
    return (agg.filter(F.col("frequency") >= min_frequency)
               .select(customer,
                       (F.timestamp_diff("DAY", F.col("_first"), F.col("_last")) / 7.0).alias("recency"),
                       (F.timestamp_diff("DAY", F.col("_first"), as_of_lit) / 7.0).alias("t"),
                       "frequency",
                       (F.col("_spend") / F.col("frequency")).alias("monetary")))


def expected_average_profit(p: float, q: float, v: float, frequency: str = "frequency",
                            monetary: str = "monetary") -> Column:
    """Gamma-gamma conditional expected mean order value:
    ``p (v + x m) / (p x + q - 1)``."""
    x, m = F.col(frequency).cast("double"), F.col(monetary).cast("double")
    return F.lit(p) * (F.lit(v) + x * m) / (F.lit(p) * x + F.lit(q - 1.0))
