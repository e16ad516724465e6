"""Chance that a customer stops buying, learned from how customers behaved in the past."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint

FOLDS = 5
#: Days before the date of view in which recent invoices are counted.
RECENT_DAYS = (30, 90, 180, 365)
_DAY = 86_400


def _moment(at: datetime) -> Column:
    return F.lit(at).cast("timestamp_ntz")


def _days(start: Column, end: Column) -> Column:
    seconds = lambda c: F.unix_timestamp(c.cast("timestamp"))
    return (seconds(end) - seconds(start)) / _DAY


def purchase_habits(lines: DataFrame, at: datetime) -> DataFrame:
    """How each customer with a line before ``at`` bought until then: (customer_id, silent,
    and one column per habit). Later lines have no influence."""
    before = lines.filter(F.col("invoice_date") < _moment(at))
    invoices = before.groupBy("customer_id", "invoice").agg(F.max("invoice_date").alias("day"), F.sum("total").alias("total"))
    age = _days(F.col("day"), _moment(at))
    totals = invoices.groupBy("customer_id").agg(
        F.min(age).alias("silent"), F.max(age).alias("known"), F.count("*").alias("invoices"), F.sum("total").alias("spent"),
        *[F.count_if(age <= d).alias(f"recent_{d}") for d in RECENT_DAYS])
    gap = (F.col("known") - F.col("silent") + 30) / F.col("invoices")
    logs = {"log_silent": F.col("silent"), "log_known": F.col("known"), "log_invoices": F.col("invoices"), "log_gap": gap,
            "log_overdue": F.col("silent") / gap, "log_spent": F.greatest("spent", F.lit(0.0)), **{f"log_recent_{d}": F.col(f"recent_{d}") for d in RECENT_DAYS}}
    return totals.select("customer_id", "silent", *[F.log1p(c).alias(name) for name, c in logs.items()])


def _fit_and_score(known: DataFrame, scored: DataFrame, name: str) -> DataFrame:
    """``scored`` (customer_id, habits) with the probability that ``churned`` is 1. Without both
    outcomes among ``known`` customers it is the share of those who churned, or a half."""
    share = known.agg(F.avg("churned")).first()[0]
    if share in (None, 0.0, 1.0):
        return scored.select("customer_id", F.lit(0.5 if share is None else share).alias(name))
    habits = [c for c in scored.columns if c.startswith("log_")]
    steps = [VectorAssembler(inputCols=habits, outputCol="habits"), StandardScaler(inputCol="habits", outputCol="features", withMean=True),
             LogisticRegression(labelCol="churned", regParam=0.001, maxIter=100)]
    return Pipeline(stages=steps).fit(known).transform(scored).select("customer_id", vector_to_array("probability")[1].alias(name))


def churn_probabilities(lines: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """For every customer with a line (customer_id, invoice, invoice_date, total) before
    ``as_of``: (customer_id, churned, holdout_probability, next_probability).

    ``churned`` tells whether a customer known ``days`` before ``as_of`` has bought nothing
    since, and ``holdout_probability`` what a model expected of them then that had learned
    from other customers only. Both are null for newer customers. ``next_probability`` is the
    chance that nothing is bought in the ``days`` from ``as_of``.
    """
    cutoff = as_of - timedelta(days=days)
    lines = lines.filter(F.col("invoice_date") < _moment(as_of))
    active = lines.filter(F.col("invoice_date") >= _moment(cutoff)).select("customer_id").distinct().withColumn("active", F.lit(1))
    known = checkpoint(purchase_habits(lines, cutoff).join(active, "customer_id", "left")
                       .withColumn("churned", (1 - F.coalesce("active", F.lit(0))).cast("long")).drop("active")
                       .withColumn("fold", F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS))))
    unseen = [_fit_and_score(known.filter(F.col("fold") != i), known.filter(F.col("fold") == i), "holdout_probability") for i in range(FOLDS)]
    result = _fit_and_score(known, purchase_habits(lines, as_of), "next_probability")
    return result.join(known.select("customer_id", "churned"), "customer_id", "left") \
        .join(reduce(DataFrame.unionByName, unseen), "customer_id", "left") \
        .select("customer_id", "churned", "holdout_probability", "next_probability")
