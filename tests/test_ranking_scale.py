"""Distributed ranking with a thousand buckets and with one very frequent value."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestar.functions.ranking import with_row_number


def test_row_numbers_with_a_thousand_buckets(spark):
    df = spark.range(30_000).select("id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") * 7919 % 30_011).alias("v"))
    ranked = with_row_number(df, ["v", "id"], "r", num_partitions=1_000).toPandas()
    expected = ranked.sort_values(["v", "id"])
    assert list(expected["r"]) == list(range(1, 30_001))
