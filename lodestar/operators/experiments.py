"""Two-arm test reports for many experiments at once.

The number of Spark jobs doesn't depend on the number of experiments, and no task holds
one experiment: events are counted per distinct value, and ranks, medians and order
statistics follow from running totals of these counts. One row per experiment is left
for the tail probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import distributions as dist
from lodestar.functions.columns import quoted
from lodestar.functions.distributions import normal_score_sums
from lodestar.functions.ranking import with_row_number, with_running_sums
from lodestar.operators import stats
from lodestar.session import checkpoint

ARMS = ("a", "b")
_REPORT = "e string, n_a bigint, n_b bigint, shapiro_p_a double, shapiro_p_b double, levene_p double, " \
          "test string, statistic double, p_value double, reject boolean"

_DECISION = "e string, users_a bigint, users_b bigint, crossed bigint, split_p double, difference double, low double, high double, p_value double"
#: Ranks that one window goes through.
_RANGE = 100_000


@F.pandas_udf(T.DoubleType())
def _score_sum(first: pd.Series, last: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(normal_score_sums(first, last, n))


def _moments(value: Column, arm: str, name: str) -> list[Column]:
    """Size, mean, sample variance and extremes of ``value`` over one arm."""
    own = F.when(F.col("arm") == arm, value)
    return [f(own).alias(f"{name}{k}_{arm}") for k, f in
            (("n", F.count), ("mean", F.avg), ("var", F.var_samp), ("min", F.min), ("max", F.max))]


def _ranks(arm: str) -> tuple[Column, Column]:
    """First and last rank of a distinct value within one arm of its experiment."""
    before = F.col(f"{arm}_before") - F.col(f"{arm}_first")
    return before + 1, before + F.col(arm)


def _order_statistics(arm: str) -> list[Column]:
    """What the normality test and the median need of an experiment's distinct values."""
    n, (first, last) = F.col(f"n_{arm}"), _ranks(arm)
    at = lambda rank: F.max(F.when((first <= rank) & (rank <= last), F.col("x")))
    middle = (at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2
    return [F.sum((F.col("x") - F.col(f"mean_{arm}")) * F.col(f"score_{arm}")).alias(f"scored_{arm}"), middle.alias(f"median_{arm}"),
            at(F.lit(1)).alias(f"x1_{arm}"), at(F.lit(2)).alias(f"x2_{arm}"), at(n - 1).alias(f"xn1_{arm}"), at(n).alias(f"xn_{arm}")]


def _report(r, alpha: float) -> tuple:
    """The columns after ``n_b`` for one experiment."""
    if any(r[f"n_{g}"] < 3 or r[f"min_{g}"] == r[f"max_{g}"] for g in ARMS):
        return (None,) * 7
    normal = {}
    for g in ARMS:
        n = int(r[f"n_{g}"])
        squares = float(normal_score_sums([1], [n], [n], power=2)[0])
        normal[g] = stats.shapiro_from_sums(n, squares, *[r[f"{k}_{g}"] for k in ("scored", "x1", "x2", "xn1", "xn")], r[f"var_{g}"] * (n - 1))[1]
    na, nb = int(r["n_a"]), int(r["n_b"])
    # Equal distances have an exact mean and no variance, whatever the rounding of their sum.
    za, zb = (r[f"zmin_{g}"] if r[f"zmin_{g}"] == r[f"zmax_{g}"] else r[f"zmean_{g}"] for g in ARMS)
    within = sum(0.0 if r[f"zmin_{g}"] == r[f"zmax_{g}"] else r[f"zvar_{g}"] * (r[f"n_{g}"] - 1) for g in ARMS)
    levene = stats.f_and_p(2, na + nb, na * nb / (na + nb) * (za - zb) ** 2, within)[1]
    if min(normal.values()) >= alpha:
        equal = levene is not None and levene >= alpha
        found = stats.t_from_moments(na, nb, *[r[f"{k}_{g}"] for k in ("mean", "var") for g in ARMS], equal)
        test, statistic = ("student_t" if equal else "welch_t"), found["t"]
    else:
        found = stats.u_from_ranks(r["ranks_a"], na, nb, r["ties"])
        test, statistic = "mann_whitney", found["u"]
    return normal["a"], normal["b"], levene, test, statistic, found["p_value"], found["p_value"] < alpha


def arm_reports(events: DataFrame, by: str, arm: str, metric: str, a: str, b: str, alpha: float = stats.ALPHA) -> DataFrame:
    """For each value of ``by``: does ``metric`` differ between the arms ``a`` and ``b``?

    As ``stats.ab_test_report``: Student's or Welch's t test where both arms look normal,
    the Mann-Whitney test elsewhere. Events of other arms or without a metric don't count;
    an experiment that has only such events is listed with empty arms. An arm with fewer
    than three values, or with equal ones only, leaves all columns after ``n_b`` null.
    Events without ``by`` belong to no experiment.
    """
    value = quoted(metric).cast("double")
    own_arm = F.when(value.isNotNull(), F.when(quoted(arm) == a, "a").when(quoted(arm) == b, "b"))
    data = checkpoint(events.filter(quoted(by).isNotNull()).select(quoted(by).alias("e"), own_arm.alias("arm"), value.alias("x")))
    moments = data.groupBy("e").agg(*[m for g in ARMS for m in _moments(F.col("x"), g, "")])
    counts = data.filter("arm IS NOT NULL").groupBy("e", "x").agg(*[F.count_if(F.col("arm") == g).alias(g) for g in ARMS])
    ranked = checkpoint(with_running_sums(counts, ["e", "x"], {f"{g}_before": g for g in ARMS}))
    firsts = ranked.groupBy("e").agg(*[F.min(f"{g}_before").alias(f"{g}_first") for g in ARMS])
    moments = checkpoint(moments.join(firsts, "e", "left"))
    same = F.col("a") + F.col("b")
    rank = F.col("a_before") + F.col("b_before") - F.col("a_first") - F.col("b_first") + (same + 1) / 2
    scored = ranked.join(moments, "e").withColumns({f"score_{g}": _score_sum(*_ranks(g), f"n_{g}") for g in ARMS})
    orders = checkpoint(scored.groupBy("e").agg(
        *[c for g in ARMS for c in _order_statistics(g)], F.sum(F.col("a") * rank).alias("ranks_a"),
        F.sum(F.pow(same.cast("double"), 3) - same).alias("ties")))
    distance = F.abs(F.col("x") - F.when(F.col("arm") == "a", F.col("median_a")).otherwise(F.col("median_b")))
    spread = data.join(orders.select("e", "median_a", "median_b"), "e").groupBy("e").agg(*[m for g in ARMS for m in _moments(distance, g, "z")])

    def report(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(r["e"], int(r["n_a"]), int(r["n_b"]), *_report(r, alpha)) for r in part.to_dict("records")]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _REPORT.split(", ")], dtype=object)

    joined = moments.join(orders, "e", "left").join(spread, "e", "left")
    return joined.mapInPandas(report, _REPORT).withColumnRenamed("e", by)


def _decision(r: dict, level: float) -> tuple:
    """(split_p, difference, low, high, p_value) of one experiment."""
    na, nb = int(r["users_a"]), int(r["users_b"])
    split = dist.chi2_sf((na - nb) ** 2 / (na + nb), 1) if na + nb else None
    if not na or not nb:
        return split, None, None, None, None
    difference = r["mean_b"] - r["mean_a"]
    if min(na, nb) < 2 or all(r[f"min_{g}"] == r[f"max_{g}"] for g in ARMS):
        return split, difference, None, None, None
    # Equal values have no variance, whatever the rounding of their mean.
    va, vb = (0.0 if r[f"min_{g}"] == r[f"max_{g}"] else r[f"var_{g}"] for g in ARMS)
    found = stats.t_from_moments(nb, na, r["mean_b"], r["mean_a"], vb, va, equal_var=False)
    half = dist.t_ppf((1 + level) / 2, found["df"]) * math.sqrt(va / na + vb / nb)
    return split, difference, difference - half, difference + half, found["p_value"]


def benjamini_hochberg(df: DataFrame, p: str, key: str) -> DataFrame:
    """(key, adjusted_p) of all rows with a p-value: the least of ``p * n / rank`` over the
    row's own rank and higher ones. The minimum runs over ranges of ranks, not one window."""
    ranked = with_row_number(df.filter(F.col(p).isNotNull()).select(key, F.col(p).alias("_p")), [-F.col("_p"), F.col(key)], "_from_top")
    ranked = checkpoint(ranked)
    n = ranked.count()
    scaled = ranked.withColumn("_scaled", F.least(F.col("_p") * n / (n - F.col("_from_top") + 1), F.lit(1.0))) \
        .withColumn("_range", F.floor(F.col("_from_top") / _RANGE))
    above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = scaled.groupBy("_range").agg(F.min("_scaled").alias("_least")).select("_range", F.min("_least").over(above).alias("_above"))
    own = F.min("_scaled").over(Window.partitionBy("_range").orderBy("_from_top"))
    return scaled.join(ranges, "_range").select(key, F.least(own, "_above").alias("adjusted_p"))


def scorecard(events: DataFrame, by: str, arm: str, user: str, metric: str, a: str, b: str, alpha: float = stats.ALPHA) -> DataFrame:
    """For each value of ``by``: by how much does ``b`` change the mean ``metric`` per user
    over ``a``, and is that more than chance when so many experiments are judged at once?

    A user counts with the mean of their values, and not at all if seen in both arms. Events of
    other arms or without a finite metric don't count. ``significant`` holds false discoveries
    among all experiments to ``alpha`` (Benjamini and Hochberg).
    """
    value = quoted(metric).cast("double")
    own_arm = F.when(quoted(arm) == a, "a").when(quoted(arm) == b, "b")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    users = events.filter(quoted(by).isNotNull() & finite & own_arm.isNotNull()) \
        .groupBy(quoted(by).alias("e"), quoted(user).alias("user")).agg(F.min(own_arm).alias("arm"), F.max(own_arm).alias("other"), F.avg(value).alias("x"))
    single = F.when(F.col("arm") == F.col("other"), F.col("x"))
    arms = users.groupBy("e").agg(F.count_if(F.col("arm") != F.col("other")).alias("crossed"), *[m for g in ARMS for m in _moments(single, g, "")]) \
        .withColumnsRenamed({f"n_{g}": f"users_{g}" for g in ARMS})

    def decide(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(r["e"], r["users_a"], r["users_b"], r["crossed"], *_decision(r, 1 - alpha)) for r in part.to_dict("records")]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _DECISION.split(", ")], dtype=object)

    decided = checkpoint(arms.mapInPandas(decide, _DECISION))
    return decided.join(benjamini_hochberg(decided, "p_value", "e"), "e", "left") \
        .withColumn("significant", F.col("adjusted_p") < alpha).withColumnRenamed("e", by)
