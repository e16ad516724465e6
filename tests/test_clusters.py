"""Stable k-means partitions, on points made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from lodestar.operators import cluster as cl


def test_partitions_of_several_sizes_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 0.4, (150, 2)) for c in ((0, 0), (2, 0), (1, 2))])
    df = spark.createDataFrame(x.tolist(), "a double, b double")
    passes, one_pass = [], cl._cluster_sums
    monkeypatch.setattr(cl, "_cluster_sums", lambda *args: passes.append(len(args[2])) or one_pass(*args))

    def plain(centres):
        for steps in range(1, 1000):
            nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            new = np.array([x[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
            if np.allclose(new, centres, rtol=0, atol=1e-12):
                return centres, ((x - centres[nearest]) ** 2).sum(), steps
            centres = new

    starts = [x[:2], x[:5], np.vstack([x[100:103], [[50.0, 50.0]]])]
    expected = [plain(start) for start in starts]
    for (centres, inertia), (wanted, least, _) in zip(cl.lloyd_each(df, ["a", "b"], starts), expected):
        assert centres == pytest.approx(wanted) and inertia == pytest.approx(least)
    assert passes[0] == 3 and len(passes) == max(steps for *_, steps in expected)
