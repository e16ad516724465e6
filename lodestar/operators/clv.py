"""Customer lifetime value models: BG/NBD purchase counts (Fader, Hardie and
Lee, 2005) and gamma-gamma order values (Fader and Hardie, 2013).

Fitting maximises the mean log-likelihood minus ``penalizer * sum(params^2)``
over the log-parameters with Newton steps. A Spark job adds up the likelihood
and its slopes at many parameter points at once, over the customer summary
grouped to distinct ``(x, t_x, T)`` (or ``(x, m)``) rows with a weight: one job
gives a point's neighbourhood and so the curvature, the next tries several step
lengths. The log-gamma terms of both likelihoods depend only on the purchase
count ``x``, so they come from a frequency histogram (one row per distinct
count). Time is scaled by ``10 / max(T)`` while fitting, and the scale parameter
is mapped back afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def digamma(x: float) -> float:
    result = 0.0
    while x < 6.0:
        result -= 1.0 / x
        x += 1.0
    f = 1.0 / (x * x)
    return result + math.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))


def minimise(evaluate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], x: np.ndarray,
             max_steps: int = 100, tolerance: float = 1e-7, width: float = 1e-4) -> np.ndarray:
    """The point where the slope is flatter than ``tolerance`` in every direction.

    ``evaluate`` takes points, one per row, and gives their values and slopes."""
    around = width * np.concatenate([np.zeros((1, len(x))), np.eye(len(x)), -np.eye(len(x))])
    for _ in range(max_steps):
        _, slopes = evaluate(x + around)
        slope = slopes[0]
        if np.abs(slope).max() < tolerance:
            return x
        curvature = (slopes[1:len(x) + 1] - slopes[len(x) + 1:]) / (2 * width)
        bend, axes = np.linalg.eigh((curvature + curvature.T) / 2)
        step = -axes @ ((axes.T @ slope) / np.maximum(np.abs(bend), 1e-8))
        step *= min(1.0, 3 / np.abs(step).max())
        tried = x + step * 0.5 ** np.arange(12)[:, None]
        values, _ = evaluate(tried)
        x = tried[np.nanargmin(values)]
    raise ArithmeticError(f"no optimum after {max_steps} steps; the slope is {slope}")


def weighted_sums(rows: DataFrame, terms: Callable[..., np.ndarray]) -> np.ndarray:
    """Sum over all rows of ``terms(*columns)``, an array that doesn't depend on their number.
    Every task sends one such array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(*[c.to_numpy(zero_copy_only=False) for c in batch.columns]) for batch in batches)
        yield pa.record_batch({"total": pa.array([np.ravel(total).tolist()], pa.list_(pa.float64()))})

    parts = [np.array(r["total"]) for r in rows.mapInArrow(run, "total array<double>").collect()]
    return sum(p for p in parts if len(p) > 1)


@dataclass
class BetaGeo:
    r: float
    alpha: float
    a: float
    b: float


def _bgnbd_terms(x: np.ndarray, tx: np.ndarray, age: np.ndarray, w: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Weighted sums of the non-gamma part of the BG/NBD log-likelihood and of its
    derivatives in (r, alpha, a, b), for each point."""
    out = []
    for r, alpha, a, b in points:
        bought = x > 0
        before = np.where(bought, b + x - 1, 1.0)
        active = -(r + x) * np.log(alpha + age)
        gone = np.where(bought, np.log(a) - np.log(before) - (r + x) * np.log(alpha + tx), -np.inf)
        likelihood = np.logaddexp(active, gone)
        is_active, is_gone = np.exp(active - likelihood), np.exp(gone - likelihood)
        out.append([w @ term for term in (
            likelihood, -is_active * np.log(alpha + age) - is_gone * np.log(alpha + tx),
            -(r + x) * (is_active / (alpha + age) + is_gone / (alpha + tx)), is_gone / a, -is_gone / before)])
    return np.array(out)


def fit_bgnbd(summary: DataFrame, frequency: str = "frequency", recency: str = "recency", age: str = "t",
              penalizer: float = 0.001) -> BetaGeo:
    """Penalised maximum-likelihood BG/NBD parameters (r, alpha, a, b)."""
    t_max = summary.agg(F.max(age)).first()[0] or 1.0
    scale = 10.0 / t_max
    grouped = (summary.groupBy(F.col(frequency).cast("double").alias("x"),
                               (F.col(recency) * scale).alias("tx"), (F.col(age) * scale).alias("T"))
                      .agg(F.count(F.lit(1)).cast("double").alias("w")))
    checkpointed = grouped.checkpoint(eager=True)
    hist = {r["x"]: r["w"] for r in checkpointed.groupBy("x").agg(F.sum("w").alias("w")).collect()}
    total = sum(hist.values())

    def evaluate(thetas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.exp(thetas)
        sums = weighted_sums(checkpointed, lambda *columns: _bgnbd_terms(*columns, points)).reshape(-1, 5)
        for (r, alpha, a, b), total_terms in zip(points, sums):
            for x, w in hist.items():
                total_terms += w * np.array([
                    math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
                    + math.lgamma(a + b) + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x),
                    digamma(r + x) - digamma(r) + math.log(alpha), r / alpha, digamma(a + b) - digamma(a + b + x),
                    digamma(a + b) + digamma(b + x) - digamma(b) - digamma(a + b + x)])
        return _penalised(sums / total, points, penalizer)

    theta = minimise(evaluate, np.zeros(4))
    r, alpha, a, b = np.exp(theta)
    return BetaGeo(float(r), float(alpha / scale), float(a), float(b))


def _penalised(mean_terms: np.ndarray, points: np.ndarray, penalizer: float) -> tuple[np.ndarray, np.ndarray]:
    """Values to minimise and their slopes in the log-parameters, from the mean log-likelihood
    and its derivatives in the parameters."""
    values = penalizer * (points ** 2).sum(axis=1) - mean_terms[:, 0]
    return values, (2 * penalizer * points - mean_terms[:, 1:]) * points


def _hyp2f1(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray, terms: int = 1_000_000) -> np.ndarray:
    """Hypergeometric series, summed until it no longer changes."""
    total = np.ones_like(z)
    term = np.ones_like(z)
    for n in range(terms):
        term = term * (a + n) * (b + n) / ((c + n) * (n + 1)) * z
        total = total + term
        if np.all(np.abs(term) < 1e-14 * np.abs(total)):
            return total
    raise ArithmeticError(f"hypergeometric series did not converge in {terms} terms")


def expected_purchases(model: BetaGeo, t: float, frequency: str = "frequency", recency: str = "recency",
                       age: str = "t") -> Column:
    """Conditional expected number of purchases in the next ``t`` periods."""
    r, alpha, a, b = model.r, model.alpha, model.a, model.b

    @F.pandas_udf(T.DoubleType())
    def expected(x: pd.Series, tx: pd.Series, big_t: pd.Series) -> pd.Series:
        x, tx, big_t = (s.to_numpy(dtype="float64") for s in (x, tx, big_t))
        z = t / (alpha + big_t + t)
        # Euler's transformation of the series in (r + x, b + x): its terms stay small for any count x.
        hyp = _hyp2f1(np.full_like(x, a + b - 1 - r), np.full_like(x, a - 1), a + b + x - 1, z)
        first = (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (a - 1) * hyp)
        with np.errstate(over="ignore"):  # a customer who surely left: nothing more is expected
            second = 1 + np.where(x > 0, a / (b + x - 1) * ((alpha + big_t) / (alpha + tx)) ** (r + x), 0.0)
        return pd.Series(first / second)

    return expected(F.col(frequency).cast("double"), F.col(recency).cast("double"), F.col(age).cast("double"))


def expected_repeat_counts(ages: DataFrame, model: BetaGeo, highest: int, age: str = "t",
                           customers: str = "customers") -> DataFrame:
    """(frequency, expected): how many of the repeat ``customers`` of each age have made 2, 3, ...
    ``highest`` purchases by the model, given that all of them made at least two.

    Counts are taken in blocks, so memory doesn't grow with ``highest``."""
    r, alpha, a, b = model.r, model.alpha, model.a, model.b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            big_t, n = (c.to_numpy(zero_copy_only=False).astype("float64")[:, None] for c in batch.columns)
            base, ratio = (alpha / (alpha + big_t)) ** r, big_t / (alpha + big_t)
            once = b / (a + b) * (r * base * ratio + a / b * (1 - base))
            repeats = 1 - base - once
            # Of the count before the block: log weights of the two distributions, share of lower counts.
            log_coef, log_stay, below = math.log(r), math.log(b / (a + b)), base * (1 + r * ratio)
            step = max(200_000 // len(n), 1)
            for start in range(2, highest + 1, step):
                x = np.arange(start, min(start + step, highest + 1), dtype="float64")
                coef = log_coef + np.cumsum(np.log((r + x - 1) / x))
                stay = log_stay + np.cumsum(np.log((b + x - 1) / (a + b + x - 1)))
                bought = base * np.exp(coef) * ratio ** x
                reached = below + np.cumsum(bought, axis=1)
                more = np.maximum(1 - (reached - bought), 0.0)
                p = np.exp(stay) * (bought + a / (b + x - 1) * more)
                # A customer first seen on the last day has no time for more than the two purchases.
                share = np.where(repeats > 0, p / np.where(repeats > 0, repeats, 1.0), x == 2)
                yield pa.record_batch({"frequency": pa.array(x.astype("int32")), "expected": (n * share).sum(axis=0)})
                log_coef, log_stay, below = coef[-1], stay[-1], reached[:, -1:]

    parts = ages.select(age, customers).mapInArrow(run, "frequency int, expected double")
    return parts.groupBy("frequency").agg(F.sum("expected").alias("expected"))


@dataclass
class GammaGamma:
    p: float
    q: float
    v: float


def _gamma_gamma_terms(x: np.ndarray, m: np.ndarray, w: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Weighted sums of the non-gamma part of the gamma-gamma log-likelihood and of its
    derivatives in (p, q, v), for each point."""
    out = []
    for p, q, v in points:
        scale = np.log(v + x * m)
        own = x * (np.log(m) + np.log(x) - scale)
        out.append([w @ term for term in (p * own - np.log(m) - q * scale, own, -scale, -(p * x + q) / (v + x * m))])
    return np.array(out)


def fit_gamma_gamma(summary: DataFrame, frequency: str = "frequency", monetary: str = "monetary",
                    penalizer: float = 0.01) -> GammaGamma:
    """Penalised maximum-likelihood gamma-gamma parameters (p, q, v)."""
    data = summary.filter((F.col(frequency) > 0) & (F.col(monetary) > 0)).select(
        F.col(frequency).cast("double").alias("x"), F.col(monetary).cast("double").alias("m"))
    grouped = data.groupBy("x", "m").agg(F.count(F.lit(1)).cast("double").alias("w")).checkpoint(eager=True)
    hist = {r["x"]: r["w"] for r in grouped.groupBy("x").agg(F.sum("w").alias("w")).collect()}
    total = sum(hist.values())

    def evaluate(thetas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.exp(thetas)
        sums = weighted_sums(grouped, lambda *columns: _gamma_gamma_terms(*columns, points)).reshape(-1, 4)
        for (p, q, v), total_terms in zip(points, sums):
            for x, w in hist.items():
                total_terms += w * np.array([
                    math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v), x * (digamma(p * x + q) - digamma(p * x)),
                    digamma(p * x + q) - digamma(q) + math.log(v), q / v])
        return _penalised(sums / total, points, penalizer)

    theta = minimise(evaluate, np.zeros(3))
    p, q, v = np.exp(theta)
    return GammaGamma(float(p), float(q), float(v))
