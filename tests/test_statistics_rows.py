"""Statistics and encoders on small rows, against values worked out step by step."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lodestar.operators import encode, evaluate, missing, stats


@pytest.fixture(scope="module")
def groups(spark):
    """Three groups with ties, a null value and a null group."""
    values = {"a": [1.0, 2.0, 2.0, 5.0], "b": [2.0, 6.0, 7.0], "c": [3.0, 8.0, 9.0, 9.0, 20.0]}
    rows = [(g, v) for g, vs in values.items() for v in vs]
    return spark.createDataFrame([*rows, ("a", None), (None, 4.0)], "g string, x double"), values


def test_kruskal_equals_its_formula(spark, groups):
    df, values = groups
    ranks = pd.Series(np.concatenate(list(values.values()))).rank()
    n, at, between = len(ranks), 0, 0.0
    for vs in values.values():
        between += ranks[at:at + len(vs)].sum() ** 2 / len(vs)
        at += len(vs)
    ties = sum(t ** 3 - t for t in ranks.value_counts())
    h = (12 / (n * (n + 1)) * between - 3 * (n + 1)) / (1 - ties / (n ** 3 - n))
    row = stats.test_kruskal(df, "x", "g").first()
    assert (row["groups"], row["n"]) == (3, n)
    assert row["h"] == pytest.approx(h)
    assert row["p_value"] == pytest.approx(np.exp(-h / 2))  # chi-square tail with two degrees of freedom


def test_levene_is_anova_of_distances_to_the_median(groups, spark):
    df, values = groups
    distances = [(g, abs(v - float(np.median(vs)))) for g, vs in values.items() for v in vs]
    expected = stats.test_anova(spark.createDataFrame(distances, "g string, x double"), "x", "g").first()
    row = stats.test_levene(df, "x", "g").first()
    assert row["statistic"] == pytest.approx(expected["f"]) and row["p_value"] == pytest.approx(expected["p_value"])
    assert row["equal_variance"] == (row["p_value"] >= 0.05)


@pytest.mark.parametrize("draw, test", [("normal", "student_t"), ("exponential", "mann_whitney")])
def test_arm_report_picks_the_test_by_normality(spark, draw, test):
    rng = np.random.default_rng(5)
    rows = [(g, float(v)) for g, shift in (("old", 0), ("new", 3)) for v in getattr(rng, draw)(size=200) + shift]
    row = stats.ab_test_report(spark.createDataFrame(rows, "g string, x double"), "x", "g", "old", "new").first()
    assert row["test"] == test and row["reject"]


def test_classification_report_on_counted_rows(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 1)] * 2 + [(0, 0)] * 4
    report = {r["label"]: r for r in evaluate.classification_report(spark.createDataFrame(rows, "y long, p long"), "y", "p").collect()}
    assert (report["1"]["precision"], report["1"]["recall"], report["1"]["support"]) == (3 / 5, 3 / 4, 4)
    assert report["1"]["f1"] == pytest.approx(2 / 3) and report["accuracy"]["f1"] == pytest.approx(0.7)
    assert report["macro avg"]["precision"] == pytest.approx((3 / 5 + 4 / 5) / 2)
    assert report["weighted avg"]["recall"] == pytest.approx(0.7)


def test_rare_levels_merge_below_the_share_only(spark):
    df = spark.createDataFrame([("a",)] * 7 + [("b",)] * 2 + [("c",)] + [(None,)] * 10, "v string")
    got = encode.RareEncoder.fit(df, ["v"], rare_perc=0.1).transform(df).groupBy("v").count().collect()
    assert {r["v"]: r["count"] for r in got} == {"a": 7, "b": 2, "Rare": 1, None: 10}


def test_near_constant_columns_have_two_values(spark):
    rows = [(i, 1 if i == 3 else 0, i % 2, "x") for i in range(200)]
    got = encode.near_constant_columns(spark.createDataFrame(rows, "id long, flag int, even int, same string")).collect()
    assert [tuple(r) for r in got] == [("flag", "1", 1 / 200)]


def test_null_flags_correlate(spark):
    rows = [(None, None, 1, 1), (1, 1, None, 1), (1, 1, None, 1), (None, None, 1, 1), (None, 1, 1, 1)]
    df = spark.createDataFrame(rows, "a int, b int, c int, full int")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in missing.missing_correlation(df).collect()}
    flags = pd.DataFrame(rows, columns=["a", "b", "c", "full"]).isna()[["a", "b", "c"]].astype(float).corr()
    assert got == {(a, b): pytest.approx(flags.loc[a, b]) for a in flags for b in flags if a != b}
