"""Tail probabilities and quantiles of the sampling distributions used by the
statistical tests.

These run on the Spark driver on already-aggregated numbers (a handful of
statistics per test or group), except ``norm_ppf_array``, which takes whole
columns. They are built on
``math.lgamma`` and ``math.erfc`` with standard continued-fraction and series
expansions (Numerical Recipes style) and, for the studentized range, direct
numerical integration.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-15
_TINY = 1e-300


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_sf(x: float) -> float:
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    """Inverse standard normal CDF (Acklam's rational approximation refined
    by one Newton step)."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    elif p <= 1 - lo:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
            (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    else:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    e = norm_cdf(x) - p
    u = e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x - u / (1 + x * u / 2)


# Wichura's algorithm AS 241 (1988): numerator and denominator coefficients, by
# rising power, for the centre, the tails and the far tails.
_PPF_CENTRE = (
    [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
     4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3],
    [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
     2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3])
_PPF_TAIL = (
    [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
     1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4],
    [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
     1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9])
_PPF_FAR = (
    [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
     2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7],
    [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
     7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15])


def norm_ppf_array(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF of many probabilities strictly between 0 and 1."""
    def ratio(parts: tuple, x: np.ndarray) -> np.ndarray:
        return np.polynomial.polynomial.polyval(x, parts[0]) / np.polynomial.polynomial.polyval(x, parts[1])

    q = p - 0.5
    r = np.sqrt(-np.log(np.minimum(p, 1 - p)))
    tail = np.sign(q) * np.where(r <= 5, ratio(_PPF_TAIL, r - 1.6), ratio(_PPF_FAR, r - 5))
    return np.where(np.abs(q) <= 0.425, q * ratio(_PPF_CENTRE, 0.180625 - q * q), tail)


#: Ranks this close to either end are scored one by one.
_SCORED_RANKS = 1000


def normal_score_sums(first: np.ndarray, last: np.ndarray, n: np.ndarray, power: int = 1) -> np.ndarray:
    """Sum over the ranks ``first`` to ``last`` among ``n`` of their normal scores (the
    inverse normal CDF of ``(rank - 3/8) / (n + 1/4)``) or, with ``power=2``, of their squares.

    A long stretch of ranks away from the ends is integrated by the midpoint rule and its
    first correction, so a value that occurs a billion times costs as much as a rare one.
    """
    first, last, n = (np.asarray(v, np.int64) for v in (first, last, n))
    lo, hi = np.maximum(first, _SCORED_RANKS + 1), np.minimum(last, n - _SCORED_RANKS)
    long = hi - lo >= _SCORED_RANKS
    lo, hi = np.where(long, lo, last + 1), np.where(long, hi, last)
    out = np.zeros(len(n))
    for start, stop in ((first, lo - 1), (hi + 1, last)):
        count = stop - start + 1
        row = np.repeat(np.arange(len(n)), count)
        rank = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - start, count)
        out += np.bincount(row, norm_ppf_array((rank - 0.375) / (n[row] + 0.25)) ** power, len(n))
    if long.any():
        size = n[long] + 0.25
        p = np.stack([lo[long] - 0.875, hi[long] + 0.125]) / size
        z = norm_ppf_array(p)
        density = np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        integral, slope = (-density, 1 / density) if power == 1 else (p - z * density, 2 * z / density)
        out[long] += size * (integral[1] - integral[0]) - (slope[1] - slope[0]) / (24 * size)
    return out


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 1000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    bt = math.exp(lbt)
    if x < (a + 1.0) / (a + b + 2.0):
        return bt * _betacf(a, b, x) / a
    return 1.0 - bt * _betacf(b, a, 1.0 - x) / b


def t_sf(t: float, df: float) -> float:
    """Upper tail P(T > t) of Student's t."""
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return tail if t > 0 else 1.0 - tail


def t_two_sided(t: float, df: float) -> float:
    return min(1.0, 2.0 * t_sf(abs(t), df))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the CDF."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2
        if 1.0 - t_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f) of the F distribution."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def gammainc_upper(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, s = a, 1.0 / a
        d = s
        for _ in range(10000):
            ap += 1.0
            d *= x / ap
            s += d
            if abs(d) < abs(s) * _EPS:
                break
        return 1.0 - s * math.exp(-x + a * math.log(x) - gln)
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_sf(x: float, df: float) -> float:
    return gammainc_upper(df / 2.0, x / 2.0)


# Gauss-Legendre nodes for the studentized range integrals.
_GL_X, _GL_W = np.polynomial.legendre.leggauss(64)


def _range_cdf_unit(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals < w), for an array of w."""
    z_lo, z_hi = -8.0, 8.0
    z = 0.5 * (z_hi - z_lo) * _GL_X + 0.5 * (z_hi + z_lo)
    wz = 0.5 * (z_hi - z_lo) * _GL_W
    from math import erf
    phi = np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    cdf = np.vectorize(lambda v: 0.5 * (1 + erf(v / math.sqrt(2))))
    big_phi = cdf(z)
    out = []
    for wi in np.atleast_1d(w):
        inner = np.clip(big_phi - cdf(z - wi), 0.0, 1.0) ** (k - 1)
        out.append(k * float(np.sum(wz * phi * inner)))
    return np.clip(np.array(out), 0.0, 1.0)


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """P(Q < q) for the studentized range with ``k`` groups and ``df``
    degrees of freedom, integrating over the distribution of s."""
    if q <= 0:
        return 0.0
    if df > 5000:
        return float(_range_cdf_unit(np.array([q]), k)[0])
    # s = sqrt(chi2_df / df); integrate on u = log(s) for a smooth integrand.
    # log(s) has a spread of about 1/sqrt(2 df), so the range narrows with df.
    spread = 10.0 / math.sqrt(2.0 * df)
    u_lo, u_hi = -min(4.0, spread), min(2.0, spread)
    u = 0.5 * (u_hi - u_lo) * _GL_X + 0.5 * (u_hi + u_lo)
    wu = 0.5 * (u_hi - u_lo) * _GL_W
    s = np.exp(u)
    log_f = (math.log(2) + (df / 2) * math.log(df / 2) - math.lgamma(df / 2)
             + (df - 1) * np.log(s) - df * s * s / 2)
    dens = np.exp(log_f) * s  # density of s times ds/du
    return float(np.clip(np.sum(wu * dens * _range_cdf_unit(q * s, k)), 0.0, 1.0))


def studentized_range_sf(q: float, k: int, df: float) -> float:
    return max(0.0, 1.0 - studentized_range_cdf(q, k, df))


def studentized_range_ppf(p: float, k: int, df: float) -> float:
    lo, hi = 0.0, 50.0
    for _ in range(60):
        mid = (lo + hi) / 2
        if studentized_range_cdf(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
