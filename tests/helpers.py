"""Comparison helpers for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd


def normalised(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype.kind == "f":
            out[c] = out[c].round(6)
        elif out[c].dtype.kind == "O":
            out[c] = out[c].astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    expected = expected[list(got.columns)]
    a, b = normalised(got), normalised(expected)
    assert a.shape == b.shape, (a.shape, b.shape)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiu" and y.dtype.kind in "fiu":
            assert np.allclose(x.astype(float), y.astype(float), rtol=1e-6, atol=1e-6, equal_nan=True), c
        else:
            assert (x.astype(str).values == y.astype(str).values).all(), c
