"""Linear models of sales on advertising spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import linear as li
from lodestar.sources import read_table

SPEND = ["tv", "radio", "newspaper"]


def ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_spend")


def linear_simple(spark: SparkSession, data_dir: str, x: str = "tv", y: str = "sales") -> DataFrame:
    """Least-squares line of sales on TV spend with in-sample errors."""
    return li.simple_fit(ads(spark, data_dir), x, y)


def linear_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of sales on the three spends."""
    g = li.gram(ads(spark, data_dir), SPEND, "sales")
    intercept, w = li.ols(g)
    return spark.createDataFrame(li.coefficient_rows(None, SPEND, intercept, w), "term string, coefficient double")


def linear_gradient_descent(spark: SparkSession, data_dir: str, learning_rate: float = 0.001,
                            iterations: int = 100000) -> DataFrame:
    """Cost after every gradient-descent step of sales on radio spend."""
    return li.gradient_descent_path(ads(spark, data_dir), "radio", "sales", learning_rate,
                                    0.001, 0.001, iterations)


# DuckDB statement of the fitted line and its in-sample errors.
LINEAR_SIMPLE_SQL = """
WITH f AS (SELECT count(*) AS n, regr_intercept(sales, tv) AS intercept, regr_slope(sales, tv) AS slope,
                  corr(sales, tv) ^ 2 AS r2 FROM ad_spend WHERE tv IS NOT NULL AND sales IS NOT NULL)
SELECT n, intercept, slope, r2, avg((sales - intercept - slope * tv) ^ 2) AS mse,
       sqrt(avg((sales - intercept - slope * tv) ^ 2)) AS rmse, avg(abs(sales - intercept - slope * tv)) AS mae
FROM ad_spend, f WHERE tv IS NOT NULL AND sales IS NOT NULL GROUP BY n, intercept, slope, r2
"""
