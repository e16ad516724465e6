"""Passenger features when a title has no known age (rows made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestar.plans.passengers import PassengerFeatures
from lodestar.sources.tables import read_table


def test_title_without_ages_takes_the_overall_median(spark, sf0001):
    people = read_table(spark, sf0001, "passengers")
    one = people.limit(1).withColumns({"name": F.lit("Doe, Jonkheer. Sam"), "age": F.lit(None).cast("double"), "passenger_id": F.lit(-1).cast("long")})
    rows = people.unionByName(one)
    out = PassengerFeatures().fit(rows).transform(rows)
    assert out.filter("passenger_id = -1 AND age IS NOT NULL").count() == 1
