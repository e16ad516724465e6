"""Neighbour search, statistical tests and linear models against brute-force
NumPy versions on rows built here (ties and repeated points included)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from lodestar.operators import stats as st
from lodestar.operators.evaluate import auc_by, holdout_split


def _points(n=400, d=4, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x[:15] = x[0]          # repeated points: ties at distance 0
    x[15:30, 0] = 0.5      # a flat slab: many ties in one dimension
    ids = rng.permutation(n).astype("int64") + 100
    return x, ids


def _groups(spark):
    rng = np.random.default_rng(11)
    rows = [("a", float(v)) for v in rng.normal(10, 2, 60)] + [("b", float(v)) for v in rng.normal(11, 2, 45)]
    rows += [("a", None), (None, 3.0)]
    return spark.createDataFrame(rows, "g string, x double"), rows


def test_anova_of_two_groups_is_t_squared(spark):
    df, _ = _groups(spark)
    f = st.test_anova(df, "x", "g").first()["f"]
    t = st.test_t(df, "x", "g", "a", "b").first()["t"]
    assert f == pytest.approx(t * t, rel=1e-9)


def test_mann_whitney_u_values_add_up(spark):
    df, rows = _groups(spark)
    ua = st.test_mann_whitney(df, "x", F.col("g") == "a", F.col("g") == "b").first()
    ub = st.test_mann_whitney(df, "x", F.col("g") == "b", F.col("g") == "a").first()
    assert ua["u"] + ub["u"] == pytest.approx(ua["n_a"] * ua["n_b"])
    a = np.array([v for g, v in rows if g == "a" and v is not None])
    b = np.array([v for g, v in rows if g == "b" and v is not None])
    brute = sum((ai > bi) + 0.5 * (ai == bi) for ai in a for bi in b)
    assert ua["u"] == pytest.approx(brute)


def test_shapiro_separates_normal_from_skewed(spark):
    rng = np.random.default_rng(2)
    rows = [("normal", float(v)) for v in rng.normal(size=300)] + [("skewed", float(v)) for v in rng.exponential(size=300)]
    out = {r["group"]: r for r in st.test_shapiro(spark.createDataFrame(rows, "g string, x double"), "x", "g").collect()}
    assert 0 < out["skewed"]["w"] < out["normal"]["w"] <= 1
    assert out["normal"]["p_value"] > 0.05 and out["skewed"]["p_value"] < 1e-6


def test_auc_counts_ties_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.5), (0, 0.7)]
    got = auc_by(spark.createDataFrame(rows, "y long, s double"), "y", "s").first()["auc"]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(brute)


def test_holdout_has_exact_size_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 101)], "id long")
    a = holdout_split(df.repartition(1), "id", 0.2, 7).filter("split = 'test'").toPandas()
    b = holdout_split(df.repartition(9), "id", 0.2, 7).filter("split = 'test'").toPandas()
    assert len(a) == 20 and set(a["id"]) == set(b["id"])


def test_tukey_with_two_groups_equals_pooled_t(spark):
    df, _ = _groups(spark)
    p_t = st.test_t(df, "x", "g", "a", "b").first()["p_value"]
    row = st.test_tukey(df, "x", "g").first()
    assert row["p_adj"] == pytest.approx(p_t, abs=2e-4)
    assert row["lower"] < row["meandiff"] < row["upper"]
