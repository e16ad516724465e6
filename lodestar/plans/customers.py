"""Customer segmentation jobs over raw invoice lines."""

from __future__ import annotations

import logging
import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators import baskets
from lodestar.operators import customers as cu
from lodestar.operators.churn import churn_probabilities
from lodestar.operators.returns import kept_goods, settle_cancellations
from lodestar.session import checkpoint, checkpoint_dir
from lodestar.sources import SCHEMAS, read_table, write_table
from lodestar.sources.exchange import read_csv_set, write_csv_sets

log = logging.getLogger(__name__)

RFM_AS_OF = datetime(2023, 12, 24)


def transactions_clean(spark: SparkSession, data_dir: str, clean_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Validate invoice lines: incomplete or cancelled lines go to a quarantine
    table with their reason, the rest form the clean transaction table with a
    line total. Returns the clean lines."""
    lines = read_table(spark, data_dir, "invoice_lines")
    clean, rejected = cu.split_transactions(lines)
    if quarantine_path:
        write_table(rejected, quarantine_path)
    if clean_path:
        write_table(clean, clean_path)
    return clean


def rfm_customers(spark: SparkSession, data_dir: str, as_of: datetime = RFM_AS_OF) -> DataFrame:
    """Per-customer RFM metrics, materialised once in the checkpoint folder
    because percentiles, the range sample and the final projection all read it."""
    lines = cu.clean_transactions(read_table(spark, data_dir, "invoice_lines"))
    metrics = cu.rfm_metrics(lines, as_of)
    checkpoint_dir(spark)
    return metrics.checkpoint(eager=True)


def rfm_segmentation(spark: SparkSession, data_dir: str, output: str | None = None,
                     as_of: datetime = RFM_AS_OF) -> DataFrame:
    """Raw invoice lines to one RFM score and named segment per customer.

    When ``output`` is given the segment table is written there, replacing the
    previous run.
    """
    scores = cu.rfm_scores(rfm_customers(spark, data_dir, as_of))
    result = cu.rfm_segments(scores).select(
        "customer_id", "recency", "frequency", "monetary", "recency_score",
        "frequency_score", "monetary_score", "rfm_score", "segment")
    if output:
        write_table(result, output)
    return result


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean recency, frequency and monetary value of each RFM segment."""
    return cu.segment_profile(rfm_segmentation(spark, data_dir))


# DuckDB statement of the RFM segment table over the raw invoice_lines table.
RFM_SEGMENTS_SQL = """
WITH kept AS (
  SELECT * FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL AND loaded_at IS NOT NULL
    AND NOT contains(invoice, 'C')
), m AS (
  SELECT customer_id,
         CAST(floor(epoch(TIMESTAMP '2023-12-24 00:00:00' - max(invoice_date)) / 86400) AS BIGINT) AS recency,
         count(DISTINCT invoice) AS frequency,
         sum(quantity * price) AS monetary
  FROM kept GROUP BY customer_id HAVING sum(quantity * price) > 0
), r AS (
  SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS frank FROM m
), e AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me,
         count(*) AS n FROM m
), s AS (
  SELECT r.*,
    6 - (1 + (recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT + (recency > re[4])::INT) AS recency_score,
    1 + (frank > 1 + 0.2 * (n - 1))::INT + (frank > 1 + 0.4 * (n - 1))::INT
      + (frank > 1 + 0.6 * (n - 1))::INT + (frank > 1 + 0.8 * (n - 1))::INT AS frequency_score,
    1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT + (monetary > me[4])::INT AS monetary_score
  FROM r, e
)
SELECT customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
       CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rfm_score,
       CASE
         WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating'
         WHEN recency_score <= 2 AND frequency_score <= 4 THEN 'at_risk'
         WHEN recency_score <= 2 THEN 'cant_loose'
         WHEN recency_score = 3 AND frequency_score <= 2 THEN 'about_to_sleep'
         WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
         WHEN recency_score IN (3, 4) AND frequency_score >= 4 THEN 'loyal_customers'
         WHEN recency_score = 4 AND frequency_score = 1 THEN 'promising'
         WHEN recency_score = 5 AND frequency_score = 1 THEN 'new_customers'
         WHEN frequency_score IN (2, 3) THEN 'potential_loyalists'
         ELSE 'champions'
       END AS segment
FROM s
"""

SEGMENT_PROFILE_SQL = f"""
SELECT segment, count(*) AS customers, avg(recency) AS mean_recency,
       avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
FROM ({RFM_SEGMENTS_SQL}) t GROUP BY segment
"""

TRANSACTIONS_CLEAN_SQL = """
SELECT *, quantity * price AS total FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
  AND customer_id IS NOT NULL AND country IS NOT NULL AND loaded_at IS NOT NULL
  AND NOT contains(invoice, 'C')
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month still buy in every later
    month up to the latest one, and what they spend; months without purchases
    are listed with zeros."""
    lines = cu.clean_transactions(read_table(spark, data_dir, "invoice_lines"))
    monthly = lines.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")) \
                   .agg(F.sum("total").alias("revenue"))
    # At most one row per customer and month reaches this window.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cells = checkpoint(monthly.withColumn("cohort", cohort).groupBy("cohort", "month")
                              .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    last = F.lit(cells.agg(F.max("month")).first()[0]).cast("date")
    months = F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH")))
    grid = cells.filter("month = cohort").select("cohort", F.col("active").alias("customers"), months.alias("month"))
    active = F.coalesce("active", F.lit(0))
    return grid.join(cells, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customers",
        active.alias("active"), (active / F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, total
           FROM ({TRANSACTIONS_CLEAN_SQL}) t),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
g AS (SELECT cohort, customers, CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP),
             (SELECT CAST(max(month) AS TIMESTAMP) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort)),
s AS (SELECT cohort, month, count(DISTINCT customer_id) AS active, sum(total) AS revenue
      FROM m JOIN c USING (customer_id) GROUP BY cohort, month)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, customers,
       coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention, coalesce(revenue, 0) AS revenue
FROM g LEFT JOIN s USING (cohort, month)
"""


def basket_rules(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Which products are bought together, for cross-selling: rules over the products of an
    invoice, guests included, cancellations and free lines left out."""
    lines = read_table(spark, data_dir, "invoice_lines").filter("NOT contains(invoice, 'C') AND quantity > 0 AND price > 0")
    return baskets.basket_rules(lines, "invoice", "stock_code", min_share)


def churn_prediction(spark: SparkSession, data_dir: str, as_of: datetime = RFM_AS_OF, days: int = 90) -> DataFrame:
    """Chance that each customer buys nothing in the next ``days`` days, beside what was
    expected and what happened in the last ``days`` days."""
    return churn_probabilities(cu.clean_transactions(read_table(spark, data_dir, "invoice_lines")), as_of, days)


def invoice_year_exchange(spark: SparkSession, data_dir: str, year: int = 2023, output: str | None = None) -> DataFrame:
    """Write all invoice lines as CSV, one data set per calendar year, to ``output`` (by
    default a new folder below the checkpoint folder), and load those of ``year`` back."""
    output = output or os.path.join(checkpoint_dir(spark), f"invoice-years-{uuid.uuid4().hex}")
    write_csv_sets(read_table(spark, data_dir, "invoice_lines"), output, "year", F.year("invoice_date"))
    return read_csv_set(spark, output, "year", year, SCHEMAS["invoice_lines"])


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each invoice is worth after the cancellations that reverse parts of it. Logs how
    many cancelled units match no purchase."""
    settled = checkpoint(settle_cancellations(read_table(spark, data_dir, "invoice_lines")))
    total = unmatched_cancellations(settled).agg(F.sum("cancelled").alias("cancelled"), F.sum("unmatched").alias("unmatched")).first()
    log.info("%s of %s cancelled units match no purchase", total["unmatched"], total["cancelled"])
    return kept_goods(settled)


def unmatched_cancellations(settled: DataFrame) -> DataFrame:
    """Cancelled units per product, and how many of them match no purchase."""
    return settled.filter("is_cancelled").groupBy("stock_code").agg(
        F.sum("units").alias("cancelled"), F.sum(F.col("units") - F.col("matched")).alias("unmatched"))


def segments_at(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """RFM segments as they stood at ``as_of``: only lines invoiced before it count."""
    lines = cu.clean_transactions(read_table(spark, data_dir, "invoice_lines"))
    lines = lines.filter(F.col("invoice_date") < F.lit(as_of).cast("timestamp_ntz"))
    checkpoint_dir(spark)
    metrics = cu.rfm_metrics(lines, as_of).checkpoint(eager=True)
    return cu.rfm_segments(cu.rfm_scores(metrics))


def segment_migration(spark: SparkSession, data_dir: str, as_of: datetime = RFM_AS_OF,
                      days_before: int = 90) -> DataFrame:
    """Each customer's RFM segment now and ``days_before`` days earlier, with
    the direction of the move: 'new' (no segment before), 'up', 'down' or
    'same' by the sum of recency and frequency scores. Segments drifting
    down flag customers to win back."""
    before = segments_at(spark, data_dir, as_of - timedelta(days=days_before)).select(
        "customer_id", F.col("segment").alias("segment_before"),
        (F.col("recency_score") + F.col("frequency_score")).alias("score_before"))
    now = segments_at(spark, data_dir, as_of).select(
        "customer_id", F.col("segment").alias("segment_now"),
        (F.col("recency_score") + F.col("frequency_score")).alias("score_now"))
    joined = now.join(before, "customer_id", "left")
    move = (F.when(F.col("score_before").isNull(), "new")
             .when(F.col("score_now") > F.col("score_before"), "up")
             .when(F.col("score_now") < F.col("score_before"), "down").otherwise("same"))
    return joined.select("customer_id", "segment_before", "segment_now",
                         F.col("score_before").cast("int"), F.col("score_now").cast("int"), move.alias("move"))
