"""Hypothesis tests as Spark reductions.

Spark reduces the data to per-group moments, counts per distinct value or
rank sums; only those few numbers (one row per group) reach the driver,
where the tail probability is computed with ``functions.distributions``.
Ranks are never computed with a global window: ties only need the number of
rows below each distinct value, which is a running sum over the distinct
values (``functions.ranking``).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import distributions as dist
from lodestar.functions.columns import quoted
from lodestar.functions.quantiles import group_percentiles
from lodestar.functions.ranking import with_row_number, with_running_sum

ALPHA = 0.05


def _metric(df: DataFrame, metric: str, group: str | Column | None = None) -> DataFrame:
    cols = [quoted(metric).cast("double").alias("x")]
    if group is not None:
        g = quoted(group) if isinstance(group, str) else group
        cols.append(g.cast("string").alias("g"))
    out = df.select(*cols).filter(F.col("x").isNotNull())
    if group is not None:
        out = out.filter(F.col("g").isNotNull())
    return out


def group_moments(data: DataFrame) -> list:
    """``(g, n, mean, ss)`` per group, ``ss`` the sum of squared deviations."""
    rows = data.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                                 (F.var_pop("x") * F.count(F.lit(1))).alias("ss")).collect()
    return sorted(rows, key=lambda r: r["g"])


def _anova_numbers(groups: list) -> tuple[int, int, float, float]:
    k = len(groups)
    n = sum(r["n"] for r in groups)
    grand = sum(r["n"] * r["mean"] for r in groups) / n if n else float("nan")
    ssb = sum(r["n"] * (r["mean"] - grand) ** 2 for r in groups)
    ssw = sum(r["ss"] for r in groups)
    return k, n, ssb, ssw


def f_and_p(k: int, n: int, ssb: float, ssw: float) -> tuple[float | None, float | None]:
    if k < 2 or n <= k:
        return None, None
    if ssw == 0:
        return (math.inf if ssb > 0 else None), (0.0 if ssb > 0 else None)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    return f, dist.f_sf(f, k - 1, n - k)


def test_anova(df: DataFrame, metric: str, group: str) -> DataFrame:
    """One-way ANOVA: F of between over within mean squares."""
    k, n, ssb, ssw = _anova_numbers(group_moments(_metric(df, metric, group)))
    f, p = f_and_p(k, n, ssb, ssw)
    return df.sparkSession.createDataFrame([(k, n, f, p)], "groups bigint, n bigint, f double, p_value double")


def levene_numbers(df: DataFrame, metric: str, group: str | Column) -> tuple[int, int, float | None, float | None]:
    data = _metric(df, metric, group)
    med = group_percentiles(data, ["g"], "x", [0.5]).select("g", F.col("percentiles")[0].alias("_med"))
    z = data.join(med, "g").select("g", F.abs(F.col("x") - F.col("_med")).alias("x"))
    k, n, ssb, ssw = _anova_numbers(group_moments(z))
    f, p = f_and_p(k, n, ssb, ssw)
    return k, n, f, p


def test_levene(df: DataFrame, metric: str, group: str, alpha: float = ALPHA) -> DataFrame:
    """Levene test of equal variances, centred on group medians."""
    k, n, f, p = levene_numbers(df, metric, group)
    return df.sparkSession.createDataFrame(
        [(k, n, f, p, None if p is None else p >= alpha)],
        "groups bigint, n bigint, statistic double, p_value double, equal_variance boolean")


def t_numbers(df: DataFrame, metric: str, group: str | Column, a: str, b: str,
              equal_var: bool = True) -> dict:
    data = _metric(df, metric, group).filter(F.col("g").isin(a, b))
    row = data.agg(*[e for label in (a, b) for e in (
        F.count(F.when(F.col("g") == label, F.col("x"))).alias(f"n_{label}"),
        F.avg(F.when(F.col("g") == label, F.col("x"))).alias(f"m_{label}"),
        F.var_samp(F.when(F.col("g") == label, F.col("x"))).alias(f"v_{label}"))]).first()
    return t_from_moments(*[row[f"{k}_{g}"] for k in "nmv" for g in (a, b)], equal_var)


def t_from_moments(na: int, nb: int, ma: float, mb: float, va: float, vb: float, equal_var: bool) -> dict:
    """t test from the counts, means and sample variances of both groups."""
    t = dfree = p = None
    if na >= 2 and nb >= 2:
        if equal_var:
            dfree = na + nb - 2
            sp2 = ((na - 1) * va + (nb - 1) * vb) / dfree
            se = math.sqrt(sp2 * (1 / na + 1 / nb))
        else:
            qa, qb = va / na, vb / nb
            se = math.sqrt(qa + qb)
            dfree = (qa + qb) ** 2 / (qa * qa / (na - 1) + qb * qb / (nb - 1)) if qa + qb > 0 else None
        if se > 0 and dfree:
            t = (ma - mb) / se
            p = dist.t_two_sided(t, dfree)
    return {"n_a": na, "n_b": nb, "mean_a": ma, "mean_b": mb, "t": t,
            "df": float(dfree) if dfree is not None else None, "p_value": p}


def test_t(df: DataFrame, metric: str, group: str, a: str, b: str, equal_var: bool = True) -> DataFrame:
    """Two-sample t test (pooled, or Welch when ``equal_var`` is false)."""
    r = t_numbers(df, metric, group, a, b, equal_var)
    return df.sparkSession.createDataFrame(
        [(r["n_a"], r["n_b"], r["mean_a"], r["mean_b"], r["t"], r["df"], r["p_value"])],
        "n_a bigint, n_b bigint, mean_a double, mean_b double, t double, df double, p_value double")


def rank_sums(data: DataFrame) -> tuple[dict, dict, float, int]:
    """Average-rank sums per group of the pooled values.

    Returns ``(rank_sum, n)`` per group, the tie term ``sum(t^3 - t)`` and N.
    Works from counts per distinct value and their running total, so no
    window ever holds all rows.
    """
    per = data.groupBy("x", "g").agg(F.count(F.lit(1)).alias("c"))
    per_value = per.groupBy("x").agg(F.sum("c").alias("t"))
    ranked = with_running_sum(per_value, [F.col("x")], "t", "_before", inclusive=False)
    ranked = ranked.withColumn("avg_rank", F.col("_before") + (F.col("t") + 1) / 2.0)
    sums = (per.join(ranked.select("x", "avg_rank"), "x")
               .groupBy("g").agg(F.sum(F.col("c") * F.col("avg_rank")).alias("r"),
                                 F.sum("c").alias("n")).collect())
    ties = per_value.agg(F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tt"),
                         F.sum("t").alias("n")).first()
    return ({r["g"]: r["r"] for r in sums}, {r["g"]: r["n"] for r in sums},
            float(ties["tt"] or 0.0), int(ties["n"] or 0))


def mann_whitney_numbers(df: DataFrame, metric: str, group: Column) -> dict:
    """U of group 'a' against 'b' with the tie- and continuity-corrected normal p."""
    r, n, tie, _ = rank_sums(_metric(df, metric, group).filter(F.col("g").isin("a", "b")))
    return u_from_ranks(r.get("a"), n.get("a", 0), n.get("b", 0), tie)


def u_from_ranks(rank_sum: float | None, na: int, nb: int, tie: float) -> dict:
    """Mann-Whitney U from the rank sum of the first group and the tie term."""
    total = na + nb
    u = p = None
    if na and nb:
        u = rank_sum - na * (na + 1) / 2.0
        big_u = max(u, na * nb - u)
        mu = na * nb / 2.0
        var = na * nb / 12.0 * ((total + 1) - tie / (total * (total - 1)))
        if var > 0:
            z = (big_u - mu - 0.5) / math.sqrt(var)
            p = min(1.0, 2.0 * dist.norm_sf(z))
        else:
            p = 1.0
    return {"n_a": na, "n_b": nb, "u": u, "p_value": p}


def test_mann_whitney(df: DataFrame, metric: str, in_a: Column, in_b: Column) -> DataFrame:
    """Mann-Whitney U of rows matching ``in_a`` against rows matching ``in_b``."""
    group = F.when(in_a, F.lit("a")).when(in_b, F.lit("b"))
    r = mann_whitney_numbers(df, metric, group)
    return df.sparkSession.createDataFrame([(r["n_a"], r["n_b"], r["u"], r["p_value"])],
                                           "n_a bigint, n_b bigint, u double, p_value double")


def test_kruskal(df: DataFrame, metric: str, group: str) -> DataFrame:
    """Kruskal-Wallis H with the tie correction."""
    r, n, tie, total = rank_sums(_metric(df, metric, group))
    k = len(n)
    h = p = None
    if k >= 2 and total > 1:
        h = 12.0 / (total * (total + 1)) * sum(r[g] ** 2 / n[g] for g in n) - 3 * (total + 1)
        corr = 1 - tie / (total ** 3 - total)
        h = h / corr if corr > 0 else None
        p = dist.chi2_sf(h, k - 1) if h is not None else None
    return df.sparkSession.createDataFrame([(k, total, h, p)], "groups bigint, n bigint, h double, p_value double")


def proportions_numbers(s1: int, n1: int, s2: int, n2: int) -> tuple[float | None, float | None]:
    if not n1 or not n2:
        return None, None
    p = (s1 + s2) / (n1 + n2)
    se = math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
    if se == 0:
        return None, None
    z = (s1 / n1 - s2 / n2) / se
    return z, 2 * dist.norm_sf(abs(z))


def test_proportions(df: DataFrame, success: str, first: Column, second: Column) -> DataFrame:
    """Pooled two-sample z test of success rates."""
    row = df.agg(F.sum(F.when(first, quoted(success))).alias("s1"), F.count_if(first).alias("n1"),
                 F.sum(F.when(second, quoted(success))).alias("s2"), F.count_if(second).alias("n2")).first()
    s1, n1, s2, n2 = (int(row[k] or 0) for k in ("s1", "n1", "s2", "n2"))
    z, p = proportions_numbers(s1, n1, s2, n2)
    return df.sparkSession.createDataFrame(
        [(s1, n1, s2, n2, z, p)],
        "successes_1 bigint, nobs_1 bigint, successes_2 bigint, nobs_2 bigint, z double, p_value double")


def mean_interval(df: DataFrame, cols: list[str], level: float = 0.95) -> DataFrame:
    """t-based confidence interval of the mean of each column."""
    row = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.count(quoted(c)).alias(f"n{i}"), F.avg(quoted(c)).alias(f"m{i}"),
        F.stddev_samp(quoted(c)).alias(f"s{i}"))]).first()
    out = []
    for i, c in enumerate(cols):
        n, m, s = row[f"n{i}"], row[f"m{i}"], row[f"s{i}"]
        lo = hi = None
        if n >= 2:
            half = dist.t_ppf(1 - (1 - level) / 2, n - 1) * s / math.sqrt(n)
            lo, hi = m - half, m + half
        out.append((c, n, m, s if n >= 2 else None, lo, hi))
    return df.sparkSession.createDataFrame(
        out, "column string, n bigint, mean double, std double, lower double, upper double")


def test_tukey(df: DataFrame, metric: str, group: str, alpha: float = ALPHA) -> DataFrame:
    """Tukey HSD for every pair of groups (group1 < group2 in text order)."""
    groups = group_moments(_metric(df, metric, group))
    k, n, _, ssw = _anova_numbers(groups)
    rows = []
    if k >= 2 and n > k:
        dfw = n - k
        mse = ssw / dfw
        q_crit = dist.studentized_range_ppf(1 - alpha, k, dfw)
        for i in range(k):
            for j in range(i + 1, k):
                g1, g2 = groups[i], groups[j]
                diff = g2["mean"] - g1["mean"]
                se = math.sqrt(mse / 2 * (1 / g1["n"] + 1 / g2["n"]))
                p = dist.studentized_range_sf(abs(diff) / se, k, dfw) if se > 0 else None
                rows.append((g1["g"], g2["g"], diff, p, diff - q_crit * se, diff + q_crit * se,
                             None if p is None else p < alpha))
    return df.sparkSession.createDataFrame(
        rows, "group1 string, group2 string, meandiff double, p_adj double, lower double, "
              "upper double, reject boolean")


# --- Shapiro-Wilk (Royston 1995, algorithm AS R94) -------------------------

# Polynomial coefficients of AS R94: the two largest weights (c1, c2) and
# the normalising transformation of W for 4..11 and 12+ observations.
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_G = [-2.273, 0.459]
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]


def _poly(c: list[float], x: float) -> float:
    return sum(ci * x ** i for i, ci in enumerate(c))


@F.pandas_udf(T.DoubleType())
def _normal_score(i: pd.Series, n: pd.Series) -> pd.Series:
    """m_i = inverse normal CDF of (i - 3/8) / (n + 1/4), vectorised."""
    p = (i.to_numpy(dtype="float64") - 0.375) / (n.to_numpy(dtype="float64") + 0.25)
    return pd.Series(dist.norm_ppf_array(p))


def shapiro_from_sums(n: int, mm: float, smx: float, x1: float, x2: float, xn1: float, xn: float,
                      ss: float) -> tuple[float | None, float | None]:
    """W and its p-value from per-group sums: ``mm = sum m_i^2``,
    ``smx = sum m_i x_(i)``, the two smallest and two largest values and the
    centred sum of squares."""
    if n < 3 or ss <= 0:
        return None, None
    if n == 3:
        w = 0.5 * (xn - x1) ** 2 / ss
        w = min(max(w, 0.75), 1.0)
        p = 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, min(1.0, p))
    u = 1 / math.sqrt(n)
    m_n = dist.norm_ppf((n - 0.375) / (n + 0.25))
    a_n = m_n / math.sqrt(mm) + _poly(SW_C1, u)
    if n > 5:
        m_n1 = dist.norm_ppf((n - 1 - 0.375) / (n + 0.25))
        a_n1 = m_n1 / math.sqrt(mm) + _poly(SW_C2, u)
        phi = (mm - 2 * m_n ** 2 - 2 * m_n1 ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
        middle = smx - m_n * (xn - x1) - m_n1 * (xn1 - x2)
        num = a_n * (xn - x1) + a_n1 * (xn1 - x2) + middle / math.sqrt(phi)
    else:
        phi = (mm - 2 * m_n ** 2) / (1 - 2 * a_n ** 2)
        middle = smx - m_n * (xn - x1)
        num = a_n * (xn - x1) + middle / math.sqrt(phi)
    w = min(num * num / ss, 1.0)
    y = math.log1p(-w) if w < 1 else -math.inf
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        m, s = _poly(SW_C3, n), math.exp(_poly(SW_C4, n))
    else:
        ln = math.log(n)
        m, s = _poly(SW_C5, ln), math.exp(_poly(SW_C6, ln))
    if y == -math.inf:
        return w, 1.0
    return w, dist.norm_sf((y - m) / s)


def shapiro_groups(df: DataFrame, metric: str, group: str | Column) -> list[tuple]:
    """``(group, n, w, p)`` per group with at least three values."""
    data = _metric(df, metric, group)
    sizes = data.groupBy("g").agg(F.count(F.lit(1)).alias("n"), (F.var_pop("x") * F.count(F.lit(1))).alias("ss"))
    # Position inside the group = global position in (g, x) order minus the
    # rows of earlier groups; no window holds a whole group.
    ranked = with_row_number(data, [F.col("g"), F.col("x")], "_pos")
    offsets = with_running_sum(sizes.select("g", "n"), [F.col("g")], "n", "_off", inclusive=False)
    j = ranked.join(offsets.select("g", "n", "_off"), "g")
    j = j.withColumn("i", F.col("_pos") - F.col("_off")).withColumn("m", _normal_score(F.col("i"), F.col("n")))
    agg = j.groupBy("g").agg(
        F.sum(F.col("m") * F.col("m")).alias("mm"), F.sum(F.col("m") * F.col("x")).alias("smx"),
        F.max(F.when(F.col("i") == 1, F.col("x"))).alias("x1"),
        F.max(F.when(F.col("i") == 2, F.col("x"))).alias("x2"),
        F.max(F.when(F.col("i") == F.col("n") - 1, F.col("x"))).alias("xn1"),
        F.max(F.when(F.col("i") == F.col("n"), F.col("x"))).alias("xn"))
    rows = agg.join(sizes, "g").collect()
    out = []
    for r in sorted(rows, key=lambda r: r["g"]):
        if r["n"] < 3:
            continue
        w, p = shapiro_from_sums(r["n"], r["mm"], r["smx"], r["x1"], r["x2"], r["xn1"], r["xn"], r["ss"])
        out.append((r["g"], r["n"], w, p))
    return out


def test_shapiro(df: DataFrame, metric: str, group: str, alpha: float = ALPHA) -> DataFrame:
    """Shapiro-Wilk W and p per group (normal = p >= alpha)."""
    rows = [(g, n, w, p, None if p is None else p >= alpha) for g, n, w, p in shapiro_groups(df, metric, group)]
    return df.sparkSession.createDataFrame(
        rows, "group string, n bigint, w double, p_value double, normal boolean")


def ab_test_report(df: DataFrame, metric: str, group: str, a: str, b: str,
                   alpha: float = ALPHA) -> DataFrame:
    """Normality per arm, then Student or Welch t (equal or unequal
    variances) when both arms look normal, else Mann-Whitney."""
    sub = df.filter(quoted(group).isin(a, b))
    sw = {g: p for g, n, w, p in shapiro_groups(sub, metric, group)}
    pa, pb = sw.get(a), sw.get(b)
    _, _, _, lev_p = levene_numbers(sub, metric, group)
    normal = pa is not None and pb is not None and pa >= alpha and pb >= alpha
    if normal:
        equal = lev_p is not None and lev_p >= alpha
        r = t_numbers(sub, metric, group, a, b, equal_var=equal)
        test, stat, p = ("student_t" if equal else "welch_t"), r["t"], r["p_value"]
    else:
        g = F.when(quoted(group) == a, F.lit("a")).when(quoted(group) == b, F.lit("b"))
        r = mann_whitney_numbers(sub, metric, g)
        test, stat, p = "mann_whitney", r["u"], r["p_value"]
    return df.sparkSession.createDataFrame(
        [(pa, pb, lev_p, test, stat, p, None if p is None else p < alpha)],
        "shapiro_p_a double, shapiro_p_b double, levene_p double, test string, statistic double, "
        "p_value double, reject boolean")


def resample_means(df: DataFrame, metric: str, key: str, replicates: int = 10, size: int = 100,
                   seed: int = 42) -> DataFrame:
    """Means of ``replicates`` samples of ``size`` values drawn with
    replacement. Eligible rows are numbered in ``key`` order (distributed);
    draw ``j`` of replicate ``r`` picks the row numbered from a hash of
    ``(seed, r, j)``, so the draws depend only on the seed and the data."""
    rows = with_row_number(df.select(quoted(key).alias("_k"), quoted(metric).cast("double").alias("x"))
                             .filter(F.col("x").isNotNull()), [F.col("_k")], "_idx")
    n = rows.count()
    spark = df.sparkSession
    draws = spark.range(replicates * size).select(
        (F.col("id") / size).cast("int").alias("replicate"), F.col("id").alias("_d"))
    h = F.xxhash64(F.lit(seed), F.col("_d"))
    draws = draws.withColumn("_idx", F.pmod(h, F.lit(max(n, 1))) + 1)
    picked = draws.join(rows.select("_idx", "x"), "_idx")
    return picked.groupBy((F.col("replicate") + 1).cast("int").alias("replicate")).agg(
        F.count(F.lit(1)).alias("draws"), F.avg("x").alias("mean"))
