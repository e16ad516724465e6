"""Review helpfulness and time-weighted rating jobs over product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import ratings as ra
from lodestar.sources import read_table, write_table


def unique_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product reviews with logged copies of the same review removed."""
    return read_table(spark, data_dir, "product_reviews").dropDuplicates(["review_id"])


def review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpfulness scores of every review."""
    return ra.review_scores(unique_reviews(spark, data_dir)).select(
        "review_id", "asin", "helpful_yes", "helpful_no", "score_pos_neg_diff",
        "score_average_rating", "wilson_lower_bound")


def review_ranking(spark: SparkSession, data_dir: str, k: int = 20,
                   output: str | None = None) -> DataFrame:
    """The ``k`` most helpful reviews of each product, ranked by Wilson bound."""
    ranked = ra.top_reviews(ra.review_scores(unique_reviews(spark, data_dir)), k)
    result = ranked.select("asin", "rank", "review_id", "helpful_yes", "helpful_no",
                           "score_pos_neg_diff", "score_average_rating", "wilson_lower_bound")
    result = result.withColumn("rank", result["rank"].cast("int"))
    if output:
        write_table(result, output)
    return result


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products, best first, by a cautious estimate of their average rating."""
    return ra.bayesian_ranking(unique_reviews(spark, data_dir))


PRODUCT_RANKING_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) asin, overall FROM product_reviews),
k AS (SELECT asin, count(*) AS reviews, avg(overall) AS average_rating, sum(overall) AS s, sum(overall * overall) AS q
      FROM r WHERE overall IN (1, 2, 3, 4, 5) GROUP BY asin),
m AS (SELECT *, (s + 15) / (reviews + 5) AS s1, (q + 55) / (reviews + 5) AS s2 FROM k),
b AS (SELECT *, s1 - 1.959963984540054 * sqrt((s2 - s1 * s1) / (reviews + 6)) AS score FROM m)
SELECT CAST(row_number() OVER (ORDER BY round(score, 12) DESC, asin) AS INTEGER) AS position, asin, reviews, average_rating, score FROM b
"""


def rating_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: review count, plain mean rating and time-weighted rating."""
    return ra.time_weighted_rating(unique_reviews(spark, data_dir)).select(
        "asin", "reviews", "average_rating", "time_weighted_rating")


_SCORES_SQL = """
SELECT review_id, asin, helpful_yes, total_vote - helpful_yes AS helpful_no,
  helpful_yes - (total_vote - helpful_yes) AS score_pos_neg_diff,
  CASE WHEN total_vote = 0 THEN 0.0 ELSE helpful_yes / total_vote END AS score_average_rating,
  CASE WHEN helpful_yes <= 0 OR total_vote <= 0 THEN 0.0 ELSE greatest(0.0,
    (helpful_yes / total_vote + 1.959963984540054 ^ 2 / (2 * total_vote)
     - 1.959963984540054 * sqrt((helpful_yes / total_vote * (1 - helpful_yes / total_vote)
       + 1.959963984540054 ^ 2 / (4 * total_vote)) / total_vote))
    / (1 + 1.959963984540054 ^ 2 / total_vote)) END AS wilson_lower_bound
FROM (SELECT DISTINCT ON (review_id) * FROM product_reviews)
"""

# DuckDB statements of the review jobs.
REVIEW_SCORES_SQL = _SCORES_SQL

REVIEW_RANKING_SQL = f"""
SELECT asin, rank, review_id, helpful_yes, helpful_no, score_pos_neg_diff,
       score_average_rating, wilson_lower_bound
FROM (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY wilson_lower_bound DESC, review_id) AS rank
      FROM ({_SCORES_SQL}))
WHERE rank <= 20
"""

RATING_TIME_WEIGHTED_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM product_reviews),
q AS (SELECT asin, quantile_cont(day_diff, 0.25) q1, quantile_cont(day_diff, 0.5) q2,
             quantile_cont(day_diff, 0.75) q3, avg(overall) AS average_rating,
             count(DISTINCT review_id) AS reviews FROM r GROUP BY asin)
SELECT asin, any_value(reviews) AS reviews, any_value(average_rating) AS average_rating,
  0.28 * avg(overall) FILTER (WHERE day_diff <= q1)
  + 0.26 * avg(overall) FILTER (WHERE day_diff > q1 AND day_diff <= q2)
  + 0.24 * avg(overall) FILTER (WHERE day_diff > q2 AND day_diff <= q3)
  + 0.22 * avg(overall) FILTER (WHERE day_diff > q3) AS time_weighted_rating
FROM r JOIN q USING (asin) GROUP BY asin
"""
