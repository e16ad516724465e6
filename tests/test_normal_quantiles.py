"""The vectorised inverse normal against the standard library."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np

from lodestar.functions.distributions import norm_ppf_array


def test_inverse_normal_matches_the_standard_library():
    p = np.concatenate([10.0 ** -np.arange(1, 300), np.linspace(0.001, 0.999, 999), 1 - 10.0 ** -np.arange(1, 16)])
    want = np.array([NormalDist().inv_cdf(float(v)) for v in p])
    assert np.allclose(norm_ppf_array(p), want, rtol=1e-12, atol=1e-14)
