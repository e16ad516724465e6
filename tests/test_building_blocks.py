"""Building blocks on small rows built here, including nulls, ties and
repeated rows."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestar.functions import distributions as dist
from lodestar.functions.columns import guarded_corr, wilson_lower_bound
from lodestar.functions.quantiles import bin_by_edges, quantile_edges, right_closed_bin
from lodestar.functions.ranking import with_group_position, with_row_number, with_running_sum
from lodestar.operators import encode as en
from lodestar.operators.missing import mode_values
from lodestar.operators.personas import equal_width_edges
from lodestar.operators.stats import proportions_numbers


def test_row_number_is_total_order_whatever_the_partitioning(spark):
    rows = [(i, (i * 7) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    got = with_row_number(df, [F.col("v"), F.col("id")], "rn", num_partitions=5).toPandas()
    expected = pd.DataFrame(rows, columns=["id", "v"]).sort_values(["v", "id"])
    expected["rn"] = range(1, 201)
    merged = got.merge(expected, on=["id", "v"], suffixes=("", "_e"))
    assert len(merged) == 200 and (merged["rn"] == merged["rn_e"]).all()


def test_running_sum_and_group_position(spark):
    df = spark.createDataFrame([(1, 3), (2, 1), (3, 4), (4, 1), (5, 5)], "k long, v long")
    got = {r["k"]: r["s"] for r in with_running_sum(df, [F.col("k")], "v", "s", inclusive=False).collect()}
    assert got == {1: 0, 2: 3, 3: 4, 4: 8, 5: 9}
    g = spark.createDataFrame([("a", 5), ("b", 1), ("a", 2), ("b", 9), ("a", 7)], "g string, x long")
    pos = {(r["g"], r["x"]): (r["position"], r["group_size"])
           for r in with_group_position(g, ["g"], [F.col("x")]).collect()}
    assert pos == {("a", 2): (1, 3), ("a", 5): (2, 3), ("a", 7): (3, 3), ("b", 1): (1, 2), ("b", 9): (2, 2)}


def test_quantile_bins_keep_ties_together(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 2, 2, 2, 3, 4, 5, 6, 7]] + [(None,)], "x double")
    edges = quantile_edges(df, "x", 2)
    got = [r["b"] for r in df.select(bin_by_edges("x", edges).alias("b")).collect()]
    assert got == [1, 1, 1, 1, 1, 2, 2, 2, 2, 2, None]


def test_right_closed_bands_and_equal_width_edges(spark):
    df = spark.createDataFrame([(0,), (1,), (18,), (19,), (66,), (None,)], "age long")
    labels = ["0_18", "19_23", "24_30", "31_40", "41_66"]
    got = [r["b"] for r in df.select(right_closed_bin("age", [0, 18, 23, 30, 40, 66], labels).alias("b")).collect()]
    assert got == [None, "0_18", "0_18", "19_23", "41_66", None]
    assert np.allclose(equal_width_edges(1, 10, 3), [0.991, 4, 7, 10])


def test_wilson_lower_bound(spark):
    df = spark.createDataFrame([(600, 1000), (2, 2), (100, 101), (0, 0), (0, 5)], "up long, n long")
    got = [r["w"] for r in df.select(wilson_lower_bound("up", "n").alias("w")).collect()]
    assert np.allclose(got, [0.569309, 0.342380, 0.946033, 0.0, 0.0], atol=1e-6)
    assert got[-1] == 0.0


def test_proportion_and_distribution_checks():
    z, p = proportions_numbers(300, 1000, 250, 1100)
    assert z == pytest.approx(3.785786, abs=1e-6) and p == pytest.approx(0.000153223, rel=1e-4)
    assert dist.t_two_sided(1.3384, 242) == pytest.approx(0.1820, abs=5e-4)
    assert dist.f_sf(4.0537, 1, 242) == pytest.approx(0.0452, abs=5e-4)
    assert dist.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert dist.studentized_range_ppf(0.95, 3, 20) == pytest.approx(3.578, abs=2e-3)


def test_guarded_correlation_is_null_on_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    n, r = guarded_corr("a", "b")
    assert df.agg(r).first()[0] is None
    tenth = spark.createDataFrame([(0.1, float(i)) for i in range(50)], "a double, b double").repartition(5)
    assert tenth.agg(guarded_corr("a", "b")[1]).first()[0] is None


def test_mode_breaks_ties_to_smallest(spark):
    df = spark.createDataFrame([(v,) for v in "bacbac"] + [(None,)], "c string")
    assert mode_values(df, ["c"]) == {"c": "a"}


def test_elapsed_days_are_whole_24_hour_periods(spark):
    df = spark.createDataFrame([(datetime(2011, 12, 9, 12, 50), datetime(2011, 12, 11))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(F.timestamp_diff("DAY", "a", "b")).first()[0] == 1


def test_scalers_invert(spark):
    rows = [(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (None, 5.0), (8.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, k double")
    for scaler in (en.StandardScaler.fit(df, ["x", "k"]), en.MinMaxScaler.fit(df, ["x", "k"])):
        back = scaler.inverse(scaler.transform(df)).toPandas()
        assert np.allclose(back["x"].fillna(-1), pd.DataFrame(rows)[0].fillna(-1))
    z = en.StandardScaler.fit(df, ["x", "k"]).transform(df).toPandas()
    assert (z["k"] == 0).all()
    assert abs(z["x"].mean()) < 1e-12 and math.isclose(z["x"].std(ddof=0), 1.0)


def test_label_and_one_hot_encoders(spark):
    df = spark.createDataFrame([(1, "male", 1), (2, "female", 3), (3, None, None), (4, "male", 2)],
                               "id long, sex string, c long")
    lab = en.LabelEncoder.fit(df, ["sex"])
    assert [r["sex"] for r in lab.transform(df).orderBy("id").collect()] == [1, 0, None, 1]
    oh = en.OneHotEncoder.fit(df, ["c"])
    out = oh.transform(df).orderBy("id").toPandas()
    assert oh.output_columns() == ["c_2", "c_3"]
    assert out[["c_2", "c_3"]].values.tolist() == [[0, 0], [0, 1], [0, 0], [1, 0]]


def test_row_numbers_stay_a_permutation_when_materialised(spark):
    # many ties in the sort key and every column needed downstream
    rows = [(i, i % 7, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k long, s string").repartition(6)
    ranked = with_row_number(df, [F.col("k")], "rn", num_partitions=4).persist()
    got = ranked.agg(F.count("*"), F.count_distinct("rn"), F.min("rn"), F.max("rn")).first()
    assert tuple(got) == (3000, 3000, 1, 3000)
    ranked.unpersist()


def test_ranked_percentiles_equal_the_percentile_aggregate(spark):
    from lodestar.functions.quantiles import ranked_percentiles
    rng = np.random.default_rng(5)
    vals = [float(v) for v in rng.normal(size=400).round(1)] + [None, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    ps = [0.0, 0.2, 0.25, 0.5, 0.75, 0.99, 1.0]
    expected = df.agg(F.percentile("x", ps)).first()[0]
    assert ranked_percentiles(df, "x", ps) == pytest.approx(list(expected), rel=0, abs=1e-12)
