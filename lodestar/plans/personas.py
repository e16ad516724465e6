"""Persona segmentation jobs over app purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import personas as pe
from lodestar.sources import read_table, write_table


def _max_group_age(groups: DataFrame) -> int:
    return int(groups.agg(F.max("age")).first()[0])


def persona_table(purchases: DataFrame) -> DataFrame:
    groups = pe.persona_groups(purchases)
    return pe.price_quartile_segments(pe.personas(groups, _max_group_age(groups)))


def persona_segmentation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Persona keys with expected revenue and a quartile segment (D..A).

    When ``output`` is given the persona table is written there as the lookup
    table for new customers.
    """
    result = persona_table(read_table(spark, data_dir, "app_purchases")).select(
        "persona", "price", "segment")
    if output:
        write_table(result, output)
    return result


def persona_lookup(spark: SparkSession, data_dir: str, requests: DataFrame | None = None,
                   personas: DataFrame | None = None) -> DataFrame:
    """Persona segment and expected revenue for customers given their country,
    source, sex and age.

    ``requests`` has columns (customer_ref, country, source, sex, age). When it
    is omitted, every distinct purchase in app_purchases is scored, keyed by
    its purchase id: the batch form used to tag existing customers.
    ``personas`` defaults to the persona table built from app_purchases.
    """
    purchases = read_table(spark, data_dir, "app_purchases")
    groups = pe.persona_groups(purchases)
    max_age = _max_group_age(groups)
    if personas is None:
        personas = pe.price_quartile_segments(pe.personas(groups, max_age))
    if requests is None:
        requests = (purchases.select(F.col("purchase_id").cast("string").alias("customer_ref"),
                                     "country", "source", "sex", "age")
                             .dropDuplicates(["customer_ref"]))
    band = pe.age_band("age", max_age)
    keyed = requests.withColumn(
        "persona", F.when(band.isNotNull(), pe.persona_key(F.col("country"), F.col("source"),
                                                         F.col("sex"), band)))
    return keyed.join(personas.select("persona", "price", "segment"), "persona", "left") \
                .select("customer_ref", "persona", "price", "segment")


def persona_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per raw country with one column per source (android, ios)."""
    p = read_table(spark, data_dir, "app_purchases").filter(
        F.col("price").isNotNull() & F.col("country").isNotNull() & F.col("source").isNotNull())
    wide = p.groupBy("country").pivot("source", ["android", "ios"]).agg(F.avg("price"))
    counts = p.groupBy("country").agg(F.count(F.lit(1)).alias("purchases"))
    return wide.join(counts, "country").select("country", "android", "ios", "purchases")


def bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase's age in the bands 0_18 .. 41_MAX, MAX the oldest age."""
    p = read_table(spark, data_dir, "app_purchases")
    max_age = p.agg(F.max("age")).first()[0]
    band = pe.age_band("age", int(max_age)) if max_age is not None else F.lit(None).cast("string")
    return p.select("purchase_id", "age", band.alias("age_band"))


def bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persona prices split into three equal-width bands: low, mid, high."""
    table = persona_segmentation(spark, data_dir)
    return pe.equal_width_bands(table, "price").select("persona", "price", "band")


_PERSONA_GROUPS_SQL = """
  SELECT country, source, sex, age, avg(price) AS price FROM app_purchases
  WHERE price IS NOT NULL AND country IS NOT NULL AND source IS NOT NULL
    AND sex IS NOT NULL AND age IS NOT NULL
  GROUP BY country, source, sex, age
"""

# DuckDB statement of the persona table (key, expected revenue, quartile segment).
PERSONA_SEGMENTS_SQL = f"""
WITH g AS ({_PERSONA_GROUPS_SQL}),
mx AS (SELECT max(age) AS a FROM g),
b AS (
  SELECT g.*, CASE WHEN age > 0 AND age <= 18 THEN '0_18' WHEN age > 18 AND age <= 23 THEN '19_23'
    WHEN age > 23 AND age <= 30 THEN '24_30' WHEN age > 30 AND age <= 40 THEN '31_40'
    WHEN age > 40 AND age <= mx.a THEN '41_' || CAST(mx.a AS VARCHAR) END AS band
  FROM g, mx
), k AS (
  SELECT upper(country || '_' || source || '_' || sex || '_' || band) AS persona, avg(price) AS price
  FROM b WHERE band IS NOT NULL GROUP BY 1
), e AS (SELECT quantile_cont(price, [0.25, 0.5, 0.75]) AS q FROM k)
SELECT persona, price,
  CASE 1 + (price > q[1])::INT + (price > q[2])::INT + (price > q[3])::INT
    WHEN 1 THEN 'D' WHEN 2 THEN 'C' WHEN 3 THEN 'B' ELSE 'A' END AS segment
FROM k, e
"""

PERSONA_PRICE_PIVOT_SQL = """
SELECT country, avg(price) FILTER (WHERE source = 'android') AS android,
       avg(price) FILTER (WHERE source = 'ios') AS ios, count(*) AS purchases
FROM app_purchases
WHERE price IS NOT NULL AND country IS NOT NULL AND source IS NOT NULL
GROUP BY country
"""

AGE_BANDS_SQL = """
WITH mx AS (SELECT max(age) AS a FROM app_purchases)
SELECT purchase_id, age,
  CASE WHEN age > 0 AND age <= 18 THEN '0_18' WHEN age > 18 AND age <= 23 THEN '19_23'
    WHEN age > 23 AND age <= 30 THEN '24_30' WHEN age > 30 AND age <= 40 THEN '31_40'
    WHEN age > 40 AND age <= mx.a THEN '41_' || CAST(mx.a AS VARCHAR) END AS age_band
FROM app_purchases, mx
"""

PRICE_BANDS_SQL = f"""
WITH p AS ({PERSONA_SEGMENTS_SQL}),
s AS (SELECT min(price) AS mn, max(price) AS mx FROM p)
SELECT persona, price,
  CASE WHEN mx = mn THEN 'mid'
       WHEN price > mn - 0.001 * (mx - mn) AND price <= mn + (mx - mn) / 3 THEN 'low'
       WHEN price > mn + (mx - mn) / 3 AND price <= mn + 2 * (mx - mn) / 3 THEN 'mid'
       ELSE 'high' END AS band
FROM p, s
"""

PERSONA_LOOKUP_SQL = f"""
WITH p AS ({PERSONA_SEGMENTS_SQL}),
mx AS (SELECT max(age) AS a FROM ({_PERSONA_GROUPS_SQL})),
r AS (SELECT DISTINCT ON (purchase_id) CAST(purchase_id AS VARCHAR) AS customer_ref, country, source, sex, age
      FROM app_purchases),
k AS (
  SELECT customer_ref, upper(country || '_' || source || '_' || sex || '_' ||
    CASE WHEN age > 0 AND age <= 18 THEN '0_18' WHEN age > 18 AND age <= 23 THEN '19_23'
      WHEN age > 23 AND age <= 30 THEN '24_30' WHEN age > 30 AND age <= 40 THEN '31_40'
      WHEN age > 40 AND age <= mx.a THEN '41_' || CAST(mx.a AS VARCHAR) END) AS persona
  FROM r, mx
)
SELECT k.customer_ref, k.persona, p.price, p.segment FROM k LEFT JOIN p USING (persona)
"""
