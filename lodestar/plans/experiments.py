"""Hypothesis-test jobs: restaurant bills, course reviews and passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import guarded_corr
from lodestar.operators import stats as st
from lodestar.operators.experiments import arm_reports, scorecard
from lodestar.sources import read_table


def bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restaurant_bills")


def test_shapiro(spark: SparkSession, data_dir: str, metric: str = "total_bill", group: str = "day") -> DataFrame:
    """Shapiro-Wilk normality test of the bill on each day."""
    return st.test_shapiro(bills(spark, data_dir), metric, group)


def test_levene(spark: SparkSession, data_dir: str, metric: str = "total_bill", group: str = "day") -> DataFrame:
    """Levene test of equal bill variance across days."""
    return st.test_levene(bills(spark, data_dir), metric, group)


def test_t(spark: SparkSession, data_dir: str, metric: str = "total_bill", group: str = "smoker",
           a: str = "Yes", b: str = "No", equal_var: bool = True) -> DataFrame:
    """t test of the bill between smokers and non-smokers."""
    return st.test_t(bills(spark, data_dir), metric, group, a, b, equal_var)


def test_anova(spark: SparkSession, data_dir: str, metric: str = "total_bill", group: str = "day") -> DataFrame:
    """One-way ANOVA of the bill across days."""
    return st.test_anova(bills(spark, data_dir), metric, group)


def test_kruskal(spark: SparkSession, data_dir: str, metric: str = "total_bill", group: str = "day") -> DataFrame:
    """Kruskal-Wallis test of the bill across days."""
    return st.test_kruskal(bills(spark, data_dir), metric, group)


def test_tukey(spark: SparkSession, data_dir: str, metric: str = "total_bill", group: str = "day") -> DataFrame:
    """Tukey HSD of the bill between every pair of days."""
    return st.test_tukey(bills(spark, data_dir), metric, group)


def mean_interval(spark: SparkSession, data_dir: str, cols: tuple = ("total_bill", "tip")) -> DataFrame:
    """95% confidence interval of the mean bill and tip."""
    return st.mean_interval(bills(spark, data_dir), list(cols))


def ab_test_report(spark: SparkSession, data_dir: str, metric: str = "total_bill", group: str = "smoker",
                   a: str = "Yes", b: str = "No") -> DataFrame:
    """Smokers against non-smokers: assumptions checked, the fitting test run."""
    return st.ab_test_report(bills(spark, data_dir), metric, group, a, b)


def ab_test_by_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report for every experiment that runs at the moment, control 'A' against
    variant 'B'. Events that were logged twice count once."""
    events = read_table(spark, data_dir, "experiment_events").dropDuplicates(["event_id"])
    return arm_reports(events, "experiment", "arm", "value", "A", "B")


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which experiments changed their metric per user, and by how much, with false
    discoveries held to 5 % over all of them."""
    events = read_table(spark, data_dir, "experiment_events").dropDuplicates(["event_id"])
    return scorecard(events, "experiment", "arm", "user_id", "value", "A", "B")


def test_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course ratings of learners who watched over 75% against under 25%."""
    df = read_table(spark, data_dir, "course_reviews")
    return st.test_mann_whitney(df, "rating", F.col("progress") > 75, F.col("progress") < 25)


def test_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate of female against male passengers."""
    df = read_table(spark, data_dir, "passengers")
    return st.test_proportions(df, "survived", F.col("sex") == "female", F.col("sex") == "male")


def resample_means(spark: SparkSession, data_dir: str, metric: str = "total_bill", replicates: int = 10,
                   size: int = 100, seed: int = 42) -> DataFrame:
    """Means of repeated samples of the bill drawn with replacement."""
    return st.resample_means(bills(spark, data_dir), metric, "bill_id", replicates, size, seed)


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the tip with the bill before tip."""
    df = bills(spark, data_dir)
    n, r = guarded_corr(F.col("tip"), F.col("total_bill") - F.col("tip"))
    return df.agg(n.alias("n"), r.alias("r"))


# DuckDB statement of the tip-bill correlation.
PAIR_CORRELATION_SQL = """
SELECT count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(tip) < max(tip) AND min(total_bill - tip) < max(total_bill - tip)
       THEN corr(tip, total_bill - tip) END AS r
FROM restaurant_bills WHERE tip IS NOT NULL AND total_bill IS NOT NULL
"""
