"""L2-regularised logistic regression by Newton's method on Spark aggregates.

Objective: ``0.5 ||w||^2 + C * sum_i logloss_i`` with an unpenalised
intercept. Each Newton step is one distributed aggregate of the gradient,
the Hessian (``(p + 1)^2`` sums) and the objective; the ``(p + 1)``-sized
linear system is solved on the driver. Newton steps do not depend on the
feature scale, so raw measurements converge as fast as standardised ones,
and the optimum is reached to machine precision in a few passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.columns import quoted


def _softplus(z: Column) -> Column:
    return F.when(z > 0, z + F.log1p(F.exp(-z))).otherwise(F.log1p(F.exp(z)))


@dataclass
class LogisticModel:
    features: list[str]
    intercept: float
    coefficients: np.ndarray

    def margin(self) -> Column:
        z = F.lit(self.intercept)
        for f, w in zip(self.features, self.coefficients):
            z = z + quoted(f).cast("double") * F.lit(float(w))
        return z

    def transform(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        p = 1.0 / (1.0 + F.exp(-self.margin()))
        return df.withColumn("probability", p).withColumn("prediction", (p >= threshold).cast("long"))


def fit_logistic(df: DataFrame, features: list[str], label: str, c: float = 1.0,
                 tol: float = 1e-10, max_iter: int = 100) -> LogisticModel:
    d = len(features) + 1
    xs = [F.lit(1.0)] + [quoted(f).cast("double") for f in features]
    y = quoted(label).cast("double")
    theta = np.zeros(d)
    obj_prev = None
    for _ in range(max_iter):
        z = sum((x * F.lit(float(t)) for x, t in zip(xs, theta)), F.lit(0.0))
        p = 1.0 / (1.0 + F.exp(-z))
        r, wgt = p - y, p * (1.0 - p)
        aggs = [F.sum(_softplus(z) - y * z).alias("loss")]
        aggs += [F.sum(r * xs[j]).alias(f"g{j}") for j in range(d)]
        aggs += [F.sum(wgt * xs[j] * xs[k]).alias(f"h{j}_{k}") for j in range(d) for k in range(j, d)]
        row = df.agg(*aggs).first()
        grad = np.array([row[f"g{j}"] for j in range(d)]) * c
        hess = np.zeros((d, d))
        for j in range(d):
            for k in range(j, d):
                hess[j, k] = hess[k, j] = row[f"h{j}_{k}"] * c
        penal = np.ones(d)
        penal[0] = 0.0
        grad += penal * theta
        hess += np.diag(penal)
        obj = c * row["loss"] + 0.5 * float(theta[1:] @ theta[1:])
        step = np.linalg.solve(hess, grad)
        theta = theta - step
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(theta))):
            break
        if obj_prev is not None and abs(obj_prev - obj) <= 1e-15 * max(1.0, abs(obj)):
            break
        obj_prev = obj
    return LogisticModel(features, float(theta[0]), theta[1:].copy())
