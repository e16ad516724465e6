"""Percentiles against NumPy, on columns made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lodestar.functions.quantiles import column_percentiles, group_percentiles

PS = [0.0, 0.01, 0.25, 0.333, 0.5, 0.9, 0.999, 1.0]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(14)
    n = 20_001
    pdf = pd.DataFrame({"unique": rng.normal(size=n), "two values": rng.integers(0, 2, n).astype(float), "even.split": (np.arange(n) % 2).astype(float),
                        "long tail": np.exp(rng.normal(0, 6, n)), "mostly zero": np.where(rng.random(n) < 0.97, 0, rng.normal(size=n)),
                        "few": np.where(np.arange(n) < 5, np.arange(n), np.nan), "g": rng.choice(["a", "b", "c"], n, p=[0.9, 0.099, 0.001])})
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    return df.repartition(4).persist(), pdf


@pytest.mark.parametrize("most_values", [1_000_000, 40])
def test_columns_equal_numpy_however_few_values_a_task_counts(table, most_values):
    df, pdf = table
    cols = [c for c in pdf if c != "g"]
    found = column_percentiles(df.withColumn("none", df["few"] + None), [*cols, "none"], PS, most_values)
    assert found.pop("none") == [None] * len(PS)
    for c in cols:
        assert found[c] == pytest.approx(np.quantile(pdf[c].dropna(), PS), rel=1e-12, abs=1e-15), c


@pytest.mark.parametrize("column", ["unique", "two values", "mostly zero", "few"])
def test_groups_equal_numpy(table, column):
    df, pdf = table
    found = {r.g: r.percentiles for r in group_percentiles(df, ["g"], column, PS).collect()}
    expected = {g: np.quantile(x.dropna(), PS) for g, x in pdf.groupby("g")[column] if x.notna().any()}
    assert set(found) == set(expected)
    for g in expected:
        assert found[g] == pytest.approx(expected[g], rel=1e-12, abs=1e-15), g
