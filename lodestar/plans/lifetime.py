"""Customer lifetime value jobs over raw invoice lines."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.quantiles import bin_by_edges, check_distinct_edges, ranked_percentiles
from lodestar.functions.ranking import with_row_number
from lodestar.operators import clv
from lodestar.operators import lifetime as lt
from lodestar.session import checkpoint, checkpoint_dir
from lodestar.sources import read_table, write_table

LIFETIME_AS_OF = datetime(2023, 12, 24)


def lifetime_summary_table(spark: SparkSession, data_dir: str,
                           as_of: datetime = LIFETIME_AS_OF) -> DataFrame:
    """Per repeat customer: recency and t in weeks, invoices and mean spend."""
    lines = lt.lifetime_lines(read_table(spark, data_dir, "invoice_lines"))
    return lt.lifetime_summary(lines, as_of)


def lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime_summary_table(spark, data_dir).select(
        "customer_id", "recency", "t", "frequency", "monetary")


def materialised_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary written once to the checkpoint folder, for iterative fits
    that scan it many times."""
    checkpoint_dir(spark)
    return lifetime_summary_table(spark, data_dir).checkpoint(eager=True)


def expected_order_value(spark: SparkSession, data_dir: str, p: float | None = None,
                         q: float | None = None, v: float | None = None) -> DataFrame:
    """Expected mean order value per repeat customer under the gamma-gamma model with the
    parameters (p, q, v), fitted to these customers unless all three are given."""
    summary = materialised_summary(spark, data_dir)
    if None in (p, q, v):
        if (p, q, v) != (None, None, None):
            raise ValueError("give all of p, q and v, or none of them")
        model = clv.fit_gamma_gamma(summary, penalizer=GAMMA_GAMMA_PENALIZER)
        p, q, v = model.p, model.q, model.v
    return summary.select("customer_id", lt.expected_average_profit(p, q, v).alias("expected_average_profit"))


# DuckDB statement of the lifetime summary.
LIFETIME_SUMMARY_SQL = """
WITH kept AS (
  SELECT * FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL AND loaded_at IS NOT NULL
    AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0
), f AS (
  SELECT quantile_cont(quantity, 0.99) + 1.5 * (quantile_cont(quantity, 0.99) - quantile_cont(quantity, 0.01)) AS fq,
         quantile_cont(price, 0.99) + 1.5 * (quantile_cont(price, 0.99) - quantile_cont(price, 0.01)) AS fp
  FROM kept
), c AS (
  SELECT customer_id, invoice, invoice_date,
         least(CAST(quantity AS DOUBLE), fq) * least(price, fp) AS total
  FROM kept, f
)
SELECT customer_id,
  floor(epoch(max(invoice_date) - min(invoice_date)) / 86400) / 7.0 AS recency,
  floor(epoch(TIMESTAMP '2023-12-24 00:00:00' - min(invoice_date)) / 86400) / 7.0 AS t,
  count(DISTINCT invoice) AS frequency,
  sum(total) / count(DISTINCT invoice) AS monetary
FROM c GROUP BY customer_id HAVING count(DISTINCT invoice) > 1
"""

# With p = 3, q = 4 and v = 20.
EXPECTED_ORDER_VALUE_SQL = f"""
SELECT customer_id, 3.0 * (20.0 + frequency * monetary) / (3.0 * frequency + 4.0 - 1) AS expected_average_profit
FROM ({LIFETIME_SUMMARY_SQL}) s
"""


# --- Purchase-count and order-value models ---------------------------------


BGNBD_PENALIZER = 0.001
GAMMA_GAMMA_PENALIZER = 0.01
WEEKS_PER_MONTH = 4.345
DISCOUNT_RATE = 0.01
SEGMENT_LABELS = ["D", "C", "B", "A"]


def bgnbd_fit(spark: SparkSession, data_dir: str, penalizer: float = BGNBD_PENALIZER) -> DataFrame:
    """BG/NBD parameters (r, alpha, a, b) fitted to the repeat-customer summary."""
    m = clv.fit_bgnbd(materialised_summary(spark, data_dir), penalizer=penalizer)
    return spark.createDataFrame([(m.r, m.alpha, m.a, m.b)], "r double, alpha double, a double, b double")


def gamma_gamma_fit(spark: SparkSession, data_dir: str, penalizer: float = GAMMA_GAMMA_PENALIZER) -> DataFrame:
    """Gamma-gamma parameters (p, q, v) fitted to invoice counts and mean spend."""
    m = clv.fit_gamma_gamma(materialised_summary(spark, data_dir), penalizer=penalizer)
    return spark.createDataFrame([(m.p, m.q, m.v)], "p double, q double, v double")


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected purchases of every repeat customer in the next 1, 4 and 12
    weeks, ranked by the 12-week figure (the top ten are ranks 1-10). The row
    without customer_id and rank is the company total."""
    summary = materialised_summary(spark, data_dir)
    model = clv.fit_bgnbd(summary, penalizer=BGNBD_PENALIZER)
    columns = {f"expected_{w}w": clv.expected_purchases(model, w) for w in (1, 4, 12)}
    out = checkpoint(summary.select("customer_id", *[value.alias(name) for name, value in columns.items()]))
    ranked = with_row_number(out, [-F.col("expected_12w"), F.col("customer_id")], "rank")
    total = out.agg(*[F.sum(name).alias(name) for name in columns]) \
               .withColumns({"customer_id": F.lit(None).cast("long"), "rank": F.lit(None).cast("long")})
    return ranked.unionByName(total).select("customer_id", *columns, F.col("rank").cast("int").alias("rank"))


def purchase_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per purchase count: actual against the number the fitted
    purchase model expects, for every count from two to the highest observed.
    The summary holds only customers with two or more purchases, so each
    customer's model probabilities are taken given that."""
    summary = materialised_summary(spark, data_dir)
    model = clv.fit_bgnbd(summary, penalizer=BGNBD_PENALIZER)
    actual = summary.groupBy(F.col("frequency").cast("int").alias("frequency")).agg(F.count(F.lit(1)).alias("actual"))
    highest = actual.agg(F.max("frequency")).first()[0]
    # Customers of equal age share their probabilities: one row per age, not per customer.
    ages = summary.groupBy("t").agg(F.count(F.lit(1)).alias("customers")).repartition(spark.sparkContext.defaultParallelism)
    expected = clv.expected_repeat_counts(ages, model, highest)
    return expected.join(actual, "frequency", "left") \
                   .select("frequency", F.coalesce("actual", F.lit(0)).alias("actual"), "expected")


def lifetime_value_segmentation(spark: SparkSession, data_dir: str, months: int = 3,
                                output: str | None = None) -> DataFrame:
    """Three-month customer lifetime value of every repeat customer and its
    quartile segment (D lowest to A): expected order value times discounted
    expected purchases per month."""
    summary = materialised_summary(spark, data_dir)
    bg = clv.fit_bgnbd(summary, penalizer=BGNBD_PENALIZER)
    gg = clv.fit_gamma_gamma(summary, penalizer=GAMMA_GAMMA_PENALIZER)
    horizon = [clv.expected_purchases(bg, WEEKS_PER_MONTH * i) for i in range(months + 1)]
    value = lt.expected_average_profit(gg.p, gg.q, gg.v)
    clv_expr = F.lit(0.0)
    for i in range(1, months + 1):
        step = horizon[i] - (horizon[i - 1] if i > 1 else F.lit(0.0))
        clv_expr = clv_expr + value * step / F.lit((1 + DISCOUNT_RATE) ** i)
    scored = summary.select("customer_id", "recency", "t", "frequency", "monetary",
                            value.alias("expected_average_profit"), clv_expr.alias("clv")).checkpoint(eager=True)
    edges = ranked_percentiles(scored, "clv", [0, .25, .5, .75, 1])
    if edges[0] is None:
        return scored.withColumn("segment", F.lit(None).cast("string"))
    check_distinct_edges(edges, "lifetime value quartiles")
    labels = F.array(*[F.lit(s) for s in SEGMENT_LABELS])
    result = scored.withColumn("segment", F.element_at(labels, bin_by_edges("clv", edges)))
    if output:
        write_table(result, output)
    return result


def purchase_holdout_check(spark: SparkSession, data_dir: str, holdout_weeks: int = 12,
                           as_of: datetime = LIFETIME_AS_OF) -> DataFrame:
    """Calibration/holdout check of the purchase-count model: fitted on the
    lines before ``as_of - holdout_weeks``, its expected purchases in the
    holdout weeks against the invoices repeat customers actually placed
    there, averaged per calibration purchase count."""
    cut = as_of - timedelta(weeks=holdout_weeks)
    raw = read_table(spark, data_dir, "invoice_lines")
    cut_lit, end_lit = F.lit(cut).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")
    lines = lt.lifetime_lines(raw.filter(F.col("invoice_date") < cut_lit))
    checkpoint_dir(spark)
    summary = lt.lifetime_summary(lines, cut).checkpoint(eager=True)
    model = clv.fit_bgnbd(summary, penalizer=BGNBD_PENALIZER)
    later = lt.lifetime_lines(raw.filter((F.col("invoice_date") >= cut_lit) & (F.col("invoice_date") < end_lit)))
    actual = later.groupBy("customer_id").agg(F.count_distinct("invoice").alias("actual"))
    scored = (summary.select("customer_id", "frequency",
                             clv.expected_purchases(model, float(holdout_weeks)).alias("expected"))
                     .join(actual, "customer_id", "left")
                     .withColumn("actual", F.coalesce("actual", F.lit(0))))
    return scored.groupBy(F.col("frequency").cast("int").alias("frequency")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("expected").alias("mean_expected"),
        F.avg("actual").alias("mean_actual"))
