"""Transaction cleaning, RFM metrics, scores and segments.

RFM summarises each customer by Recency (days since the last purchase),
Frequency (distinct invoices) and Monetary value (total spend), scores each
into quintiles and names a segment from the recency and frequency scores.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.columns import no_nulls
from lodestar.functions.quantiles import bin_by_edges, check_distinct_edges, ranked_percentiles
from lodestar.functions.ranking import with_row_number

# Segment names for (recency score, frequency score), as used by marketing
# teams; 'cant_loose' keeps its customary spelling.
RFM_SEGMENT_RULES = [
    # (recency scores, frequency scores, segment)
    ((1, 2), (1, 2), "hibernating"),
    ((1, 2), (3, 4), "at_risk"),
    ((1, 2), (5,), "cant_loose"),
    ((3,), (1, 2), "about_to_sleep"),
    ((3,), (3,), "need_attention"),
    ((3, 4), (4, 5), "loyal_customers"),
    ((4,), (1,), "promising"),
    ((5,), (1,), "new_customers"),
    ((4, 5), (2, 3), "potential_loyalists"),
    ((5,), (4, 5), "champions"),
]


def reject_reason(df: DataFrame, invoice: str = "invoice") -> Column:
    """'missing' when any column is null, else 'cancelled' when the invoice
    number contains 'C', else null (the line is kept)."""
    return (F.when(~no_nulls(df.columns), F.lit("missing"))
             .when(F.col(invoice).contains("C"), F.lit("cancelled")))


def clean_transactions(lines: DataFrame, invoice: str = "invoice", quantity: str = "quantity",
                       price: str = "price") -> DataFrame:
    """Keep complete, non-cancelled lines and add ``total = quantity * price``."""
    kept = lines.filter(no_nulls(lines.columns) & ~F.col(invoice).contains("C"))
    return kept.withColumn("total", F.col(quantity) * F.col(price))


def split_transactions(lines: DataFrame, invoice: str = "invoice", quantity: str = "quantity",
                       price: str = "price") -> tuple[DataFrame, DataFrame]:
    """Return ``(clean, rejected)``: clean lines with their total, and rejected
    lines with a ``reason`` column. Every input row lands in exactly one."""
    # The clean side is a plain conjunction of null checks and a substring
    # test, which Parquet can push down; the rejected side carries the reason.
    clean = clean_transactions(lines, invoice, quantity, price)
    rejected = (lines.withColumn("reason", reject_reason(lines, invoice))
                     .filter(F.col("reason").isNotNull()))
    return clean, rejected


def rfm_metrics(lines: DataFrame, as_of: datetime, customer: str = "customer_id",
                invoice: str = "invoice", date: str = "invoice_date",
                amount: str = "total") -> DataFrame:
    """Per customer: whole days since the last purchase, distinct invoices and
    total spend. Customers with non-positive spend are dropped."""
    agg = lines.groupBy(customer).agg(
        F.max(date).alias("_last"),
        F.count_distinct(invoice).alias("frequency"),
        F.sum(amount).alias("monetary"))
    return (agg.filter(F.col("monetary") > 0)
               .select(customer,
                       F.timestamp_diff("DAY", F.col("_last"), F.lit(as_of).cast("timestamp_ntz"))
                        .cast("long").alias("recency"),
                       "frequency", "monetary"))


def rank_edges(n: int, q: int) -> list[float]:
    """Percentile edges of the ranks 1..n (exact: position p*(n-1) of 1..n)."""
    return [1 + (i / q) * (n - 1) for i in range(q + 1)]


def rfm_scores(metrics: DataFrame, customer: str = "customer_id", q: int = 5) -> DataFrame:
    """Quintile scores: recency reversed (5 = most recent), frequency on its
    rank (ties broken by lower customer id first), monetary on its value."""
    # Recency has few distinct values (days), so the map-based percentile is
    # small; spend has about one value per customer, so it is ranked instead.
    ps = [i / q for i in range(q + 1)]
    stats = metrics.agg(F.count(F.lit(1)).alias("n"),
                        F.percentile(F.col("recency").cast("double"), ps).alias("r")).first()
    n = stats["n"]
    if n == 0:
        return (metrics.withColumn("recency_score", F.lit(None).cast("int"))
                       .withColumn("frequency_score", F.lit(None).cast("int"))
                       .withColumn("monetary_score", F.lit(None).cast("int"))
                       .withColumn("rfm_score", F.lit(None).cast("string")))
    r_edges, m_edges, f_edges = list(stats["r"]), ranked_percentiles(metrics, "monetary", ps), rank_edges(n, q)
    check_distinct_edges(r_edges, "recency")
    check_distinct_edges(f_edges, "frequency rank")
    check_distinct_edges(m_edges, "monetary")
    ranked = with_row_number(metrics, [F.col("frequency"), F.col(customer)], "_f_rank")
    scored = (ranked
              .withColumn("recency_score", (q + 1 - bin_by_edges("recency", r_edges)).cast("int"))
              .withColumn("frequency_score", bin_by_edges("_f_rank", f_edges))
              .withColumn("monetary_score", bin_by_edges("monetary", m_edges))
              .drop("_f_rank"))
    return scored.withColumn("rfm_score", F.concat(F.col("recency_score").cast("string"),
                                                   F.col("frequency_score").cast("string")))


def rfm_segment_expr(r: str = "recency_score", f: str = "frequency_score") -> Column:
    expr = F.lit(None).cast("string")
    for rs, fs, name in reversed(RFM_SEGMENT_RULES):
        expr = F.when(F.col(r).isin(*rs) & F.col(f).isin(*fs), F.lit(name)).otherwise(expr)
    return expr


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.withColumn("segment", rfm_segment_expr())


def segment_profile(segments: DataFrame, segment: str = "segment") -> DataFrame:
    """Customer count and mean recency, frequency and monetary per segment."""
    return segments.groupBy(segment).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"))
