"""Rule-based persona segmentation of app purchases.

A persona is (country, source, sex, age band). Its expected revenue is the
plain mean of the mean prices of the raw (country, source, sex, age) groups it
contains; personas are then cut into price quartiles D (lowest) to A.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.quantiles import (bin_by_edges, check_distinct_edges,
                                          column_percentiles, right_closed_bin)

# Inner age edges of the persona bands; the last band runs to the oldest age.
AGE_EDGES = [0, 18, 23, 30, 40]
SEGMENT_LABELS = ["D", "C", "B", "A"]
PRICE_BANDS = ["low", "mid", "high"]


def age_band_labels(max_age: int) -> tuple[list[float], list[str]]:
    edges = [float(e) for e in AGE_EDGES] + [float(max_age)]
    labels = []
    for lo, hi in zip(edges, edges[1:]):
        start = 0 if lo == 0 else int(lo) + 1
        labels.append(f"{start}_{int(hi)}" if hi != edges[-1] else f"{start}_{int(max_age)}")
    return edges, labels


def age_band(age: str | Column, max_age: int) -> Column:
    """Right-closed age band; null for a null age, age <= 0 or age > max_age."""
    edges, labels = age_band_labels(max_age)
    return right_closed_bin(age, edges, labels)


def persona_key(country: Column, source: Column, sex: Column, band: Column) -> Column:
    """Upper-cased ``country_source_sex_band``; null when any part is null."""
    sep = F.lit("_")
    return F.upper(F.concat(country, sep, source, sep, sex, sep, band))


def persona_groups(purchases: DataFrame) -> DataFrame:
    """Mean price per raw (country, source, sex, age), over complete rows."""
    complete = purchases.filter(F.col("price").isNotNull() & F.col("country").isNotNull()
                                & F.col("source").isNotNull() & F.col("sex").isNotNull()
                                & F.col("age").isNotNull())
    return complete.groupBy("country", "source", "sex", "age").agg(F.avg("price").alias("price"))


def personas(groups: DataFrame, max_age: int) -> DataFrame:
    """Persona key and expected revenue (unweighted mean of group means)."""
    banded = groups.withColumn("band", age_band("age", max_age)).filter(F.col("band").isNotNull())
    keyed = banded.withColumn("persona", persona_key(F.col("country"), F.col("source"),
                                                     F.col("sex"), F.col("band")))
    return keyed.groupBy("persona").agg(F.avg("price").alias("price"))


def price_quartile_segments(table: DataFrame, price: str = "price") -> DataFrame:
    edges = column_percentiles(table, [price], [0, .25, .5, .75, 1])[price]
    if edges[0] is None:
        return table.withColumn("segment", F.lit(None).cast("string"))
    check_distinct_edges(edges, "persona price quartiles")
    labels = F.array(*[F.lit(s) for s in SEGMENT_LABELS])
    return table.withColumn("segment", F.element_at(labels, bin_by_edges(price, edges)))


def equal_width_edges(mn: float, mx: float, bins: int) -> list[float]:
    """Equal-width edges over [mn, mx], the lowest lowered by 0.1% of the range."""
    width = (mx - mn) / bins
    edges = [mn + i * width for i in range(bins + 1)]
    edges[-1] = mx
    edges[0] = mn - (mx - mn) * 0.001
    return edges


def equal_width_bands(table: DataFrame, col: str, labels: list[str] = PRICE_BANDS) -> DataFrame:
    """Label each row with its right-closed equal-width band of ``col``."""
    row = table.agg(F.min(col).alias("mn"), F.max(col).alias("mx")).first()
    if row["mn"] is None:
        return table.withColumn("band", F.lit(None).cast("string"))
    mn, mx = float(row["mn"]), float(row["mx"])
    if mn == mx:
        return table.withColumn("band", F.when(F.col(col).isNotNull(),
                                               F.lit(labels[len(labels) // 2])))
    edges = equal_width_edges(mn, mx, len(labels))
    return table.withColumn("band", right_closed_bin(col, edges, labels))
