"""Clustering and principal components.

- k-means: MLlib's spread-out first centres, then Lloyd passes in Spark until the
  partition is stable (every row at its nearest centre, every centre the
  mean of its rows), and clusters renumbered by their centres so the labels
  do not depend on the random start.
- Elbow: inertia curve and the Kneedle knee (Satopaa et al., 2011).
- PCA: eigen-decomposition of the covariance matrix from one scan
  (``functions.moments``); scores are column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.columns import quoted
from lodestar.functions.moments import pairwise_moments
from lodestar.operators import models as mo


def nearest_centre(features: list[str], centres: np.ndarray) -> Column:
    """0-based index of the nearest centre (ties to the lower index)."""
    cands = []
    for i, c in enumerate(centres):
        d2 = sum(((quoted(f).cast("double") - F.lit(float(v))) ** 2 for f, v in zip(features, c)), F.lit(0.0))
        cands.append(F.struct(d2.alias("d2"), F.lit(i).alias("i")))
    return F.array_min(F.array(*cands))


def _cluster_sums(df: DataFrame, features: list[str], starts: list[np.ndarray]) -> list[np.ndarray]:
    """For each set of centres: rows, sum of squared distances and sum of every feature per
    nearest centre. One pass serves all sets, and every task sends one array."""
    ends = np.cumsum([len(c) for c in starts])
    centres = np.concatenate(starts)
    width = len(features) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), width))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            far = (centres ** 2).sum(axis=1) - 2 * x @ centres.T
            for end, own in zip(ends, starts):
                first = end - len(own)
                nearest = far[:, first:end].argmin(axis=1)
                squares = ((x - own[nearest]) ** 2).sum(axis=1)
                for j, values in enumerate([None, squares, *x.T]):
                    total[first:end, j] += np.bincount(nearest, values, len(own))
        yield pa.record_batch({"total": pa.array([total.ravel().tolist()], pa.list_(pa.float64()))})

    vectors = df.select(*[quoted(f).cast("double").alias(f"x{j}") for j, f in enumerate(features)])
    parts = vectors.mapInArrow(run, "total array<double>").collect()
    total = sum((np.array(r["total"]) for r in parts), np.zeros(centres.shape[0] * width)).reshape(-1, width)
    return np.split(total, ends[:-1])


def lloyd_each(df: DataFrame, features: list[str], starts: list[np.ndarray],
               max_iter: int = 10_000) -> list[tuple[np.ndarray, float]]:
    """Lloyd passes from each set of centres until none of its centres moves; centres and
    inertia per set. All sets that still move share a pass over the rows."""
    done: dict[int, tuple[np.ndarray, float]] = {}
    moving = dict(enumerate(starts))
    for _ in range(max_iter):
        if not moving:
            break
        for i, sums in zip(list(moving), _cluster_sums(df, features, list(moving.values()))):
            centres, n = moving[i], sums[:, :1]
            new = np.where(n > 0, sums[:, 2:] / np.maximum(n, 1), centres)
            if np.allclose(new, centres, rtol=0, atol=1e-12):
                done[i] = moving.pop(i), float(sums[:, 1].sum())
            else:
                moving[i] = new
    if moving:
        raise ArithmeticError(f"cluster centres still move after {max_iter} passes")
    return [done[i] for i in range(len(starts))]


def lloyd(df: DataFrame, features: list[str], centres: np.ndarray, max_iter: int = 10_000) -> tuple[np.ndarray, float]:
    """Lloyd passes until no centre moves; returns centres and inertia."""
    return lloyd_each(df, features, [centres], max_iter)[0]


def canonical_order(centres: np.ndarray) -> np.ndarray:
    """Centres sorted by first coordinate, then the next ones."""
    order = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
    return centres[order]


def kmeans_each(df: DataFrame, features: list[str], ks: list[int], seed: int = 1) -> list[tuple[np.ndarray, float]]:
    """Centres and inertia of a stable partition for every number of clusters in ``ks``.

    MLlib chooses the first centres; the passes to the stable partition are shared by all ``ks``."""
    def start(k: int) -> np.ndarray:
        model = mo.fit(KMeans(k=k, seed=seed, maxIter=1), df, features)
        return np.array([np.asarray(c) for c in model.stages[-1].clusterCenters()])

    starts = mo.in_parallel([lambda k=k: start(k) for k in ks], workers=4)
    return [(canonical_order(centres), inertia) for centres, inertia in lloyd_each(df, features, starts)]


def kmeans(df: DataFrame, features: list[str], k: int, seed: int = 1) -> tuple[np.ndarray, float]:
    return kmeans_each(df, features, [k], seed)[0]


def assign(df: DataFrame, features: list[str], centres: np.ndarray, name: str = "cluster") -> DataFrame:
    """1-based cluster of the nearest centre."""
    return df.withColumn(name, (nearest_centre(features, centres)["i"] + 1).cast("int"))


def total_sum_of_squares(df: DataFrame, features: list[str]) -> float:
    row = df.agg(*[(F.var_pop(quoted(f)) * F.count(quoted(f))).alias(f"s{i}") for i, f in enumerate(features)]).first()
    return float(sum(row[f"s{i}"] or 0.0 for i in range(len(features))))


def kneedle(xs: list[float], ys: list[float]) -> float | None:
    """Knee of a convex decreasing curve: the x maximising the normalised
    difference curve."""
    x, y = np.asarray(xs, float), np.asarray(ys, float)
    if len(x) < 3 or y.max() == y.min():
        return None
    xn = (x - x.min()) / (x.max() - x.min())
    yn = (y - y.min()) / (y.max() - y.min())
    diff = (yn.max() - yn) - xn
    return float(x[int(np.argmax(diff))])


def pca(df: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of the
    covariance matrix; each vector's largest-magnitude loading is positive."""
    mom = pairwise_moments(df, features, complete_rows=True).collect()
    p = len(features)
    cov = np.zeros((p, p))
    n = 1
    for r in mom:
        cov[r["a"], r["b"]] = r["c"]
        n = max(n, int(r["n"]))
    cov = cov / n
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(p):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return np.clip(vals, 0.0, None), vecs


def scores(features: list[str], vecs: np.ndarray, components: int) -> dict[str, Column]:
    return {f"pc{k + 1}": sum((quoted(f).cast("double") * F.lit(float(vecs[j, k]))
                               for j, f in enumerate(features)), F.lit(0.0))
            for k in range(components)}
