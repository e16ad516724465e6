"""Exact percentiles with linear interpolation, and quantile binning.

A percentile lies between two order statistics (position ``p * (n - 1)``), which is
the usual definition of a sample quantile and that of Spark's ``percentile``. That
aggregate holds a count for each distinct value in one task, so it only serves columns
with at most ``MOST_VALUES`` values. In longer ones, approximate percentiles first
bracket each order statistic, and only values between the brackets are counted.
Percentiles per group come from running totals of the counts per distinct value. No
task ever holds a column or a group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import quoted
from lodestar.functions.ranking import with_row_number, with_running_sums
from lodestar.session import checkpoint

#: Values that one task may count.
MOST_VALUES = 1_000_000
_ACCURACY = 10_000


def _interpolated(position: float, low: float, high: float) -> float:
    """Between the order statistics around ``position``."""
    below = math.floor(position)
    return low if position == below else (below + 1 - position) * low + (position - below) * high


def column_percentiles(df: DataFrame, cols: list[str], ps: list[float],
                       most_values: int = MOST_VALUES) -> dict[str, list[float | None]]:
    """Percentiles of several columns at once; nulls are skipped.

    Returns ``{column: [value per p]}``; an all-null column gives ``None``s.
    """
    if not cols:
        return {}
    sizes = df.agg(*[F.count(quoted(c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    n = dict(zip(cols, sizes))
    short = [c for c in cols if n[c] <= most_values]
    out: dict[str, list[float | None]] = {}
    if short:
        row = df.agg(*[F.percentile(quoted(c).cast("double"), ps).alias(f"p{i}") for i, c in enumerate(short)]).first()
        out = {c: list(v) if v is not None else [None] * len(ps) for c, v in zip(short, row)}
    ranks = {(c, k) for c in cols if c not in out for p in ps for k in (math.floor(p * (n[c] - 1)), math.ceil(p * (n[c] - 1)))}
    found = order_statistics(df, sorted(ranks), n, most_values)
    for c in set(cols) - set(out):
        positions = [p * (n[c] - 1) for p in ps]
        out[c] = [_interpolated(x, found[c, math.floor(x)], found[c, math.ceil(x)]) for x in positions]
    return out


def order_statistics(df: DataFrame, ranks: list[tuple[str, int]], n: dict[str, int], most_values: int) -> dict[tuple[str, int], float]:
    """The value at each (column, 0-based rank) among the column's ``n`` values.

    Each scan narrows all ranks at once: approximate percentiles bracket a rank to a few
    ten-thousandths of the values still in question, and a second aggregate counts how many
    lie below and between. What is left is counted value by value.
    """
    if not ranks:
        return {}
    brackets = [(-math.inf, math.inf, 0, n[c]) for c, _ in ranks]  # low, high, values below, values between
    inside = lambda i: quoted(ranks[i][0]).cast("double").between(*map(F.lit, brackets[i][:2]))
    value = lambda i: F.when(inside(i), quoted(ranks[i][0]).cast("double"))
    wide = list(range(len(ranks)))
    while wide := [i for i in wide if brackets[i][3] > most_values and brackets[i][0] < brackets[i][1]]:
        share = {i: (ranks[i][1] - brackets[i][2]) / brackets[i][3] for i in wide}
        guess = df.agg(*[F.percentile_approx(value(i), [max(share[i] - 3 / _ACCURACY, 0.0), min(share[i] + 3 / _ACCURACY, 1.0)], _ACCURACY)
                         for i in wide]).first()
        count = df.agg(*[c for i, (low, high) in zip(wide, guess) for c in (
            F.count_if(quoted(ranks[i][0]).cast("double") < low), F.count_if(quoted(ranks[i][0]).cast("double").between(low, high)))]).first()
        narrowed = []
        for at, (i, (low, high)) in enumerate(zip(wide, guess)):
            below, between = count[2 * at:2 * at + 2]
            if below <= ranks[i][1] < below + between and between < brackets[i][3]:
                brackets[i] = (low, high, below, between)
                narrowed.append(i)
        wide = narrowed
    left = F.array(*[F.struct(F.lit(i).alias("i"), value(i).alias("x")) for i in range(len(ranks))])
    counts = df.select(F.explode(F.filter(left, lambda v: v["x"].isNotNull())).alias("v")).groupBy("v.i", "v.x").count()
    wanted = F.array(*[F.lit(k - below) for (_, k), (_, _, below, _) in zip(ranks, brackets)])[F.col("i")]
    upto = F.sum("count").over(Window.partitionBy("i").orderBy("x"))
    rows = counts.withColumn("upto", upto).filter(F.col("upto") > wanted).groupBy("i").agg(F.min("x").alias("x")).collect()
    return {ranks[r["i"]]: r["x"] for r in rows}


def group_percentiles(df: DataFrame, by: list[str], col: str, ps: list[float]) -> DataFrame:
    """(by..., percentiles) of the non-null values of ``col`` in every group, as an array.
    Rows with a null in ``by`` are left out."""
    values = df.select(*[quoted(c) for c in by], quoted(col).cast("double").alias("_x")).dropna()
    ranked = checkpoint(with_running_sums(values.groupBy(*by, "_x").agg(F.count("*").alias("_n")), [*by, "_x"], {"_before": "_n"}))
    sizes = ranked.groupBy(*by).agg(F.sum("_n").alias("_size"), F.min("_before").alias("_start"))
    first = F.col("_before") - F.col("_start")
    at = lambda rank: F.max(F.when((first <= rank) & (rank < first + F.col("_n")), F.col("_x")))

    def percentile(p: float) -> Column:
        position = F.lit(p) * (F.col("_size") - 1)
        low, part = at(F.floor(position)), F.max(position - F.floor(position))
        return F.when(part == 0, low).otherwise((1 - part) * low + part * at(F.ceil(position)))

    return ranked.join(sizes, by).groupBy(*by).agg(F.array(*map(percentile, ps)).alias("percentiles"))


def quantile_edges(df: DataFrame, col: str, q: int) -> list[float]:
    """Edges e_0..e_q at the 0, 1/q, ..., 1 percentiles of the non-null values."""
    ps = [i / q for i in range(q + 1)]
    return column_percentiles(df, [col], ps)[col]


def check_distinct_edges(edges: list[float], what: str) -> None:
    if any(e is None for e in edges):
        raise ValueError(f"{what}: no non-null values to cut into bins")
    for a, b in zip(edges, edges[1:]):
        if not a < b:
            raise ValueError(f"{what}: bin edges must be unique, got {edges}")


def bin_by_edges(x: str | Column, edges: list[float]) -> Column:
    """1-based quantile bin: 1 + number of inner edges strictly below ``x``.

    Bins are right-closed, the minimum falls in bin 1 and equal values always
    share a bin. A null ``x`` gives null.
    """
    c = F.col(x) if isinstance(x, str) else x
    inner = edges[1:-1]
    total = F.lit(1)
    for e in inner:
        total = total + F.when(c > F.lit(float(e)), 1).otherwise(0)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(total.cast("int"))


def edge_of_bin(b: str | Column, edges: list[float], upper: bool) -> Column:
    """Lower (``upper=False``) or upper edge of a 1-based bin index."""
    bc = F.col(b) if isinstance(b, str) else b
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.when(bc.isNull(), F.lit(None).cast("double")).otherwise(
        F.element_at(arr, bc + (1 if upper else 0)))


def right_closed_bin(x: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the right-closed bin ``(e_i, e_{i+1}]`` holding ``x``.

    The lowest edge itself, values outside ``(e_0, e_last]`` and nulls give null.
    """
    c = F.col(x) if isinstance(x, str) else x
    expr = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges, edges[1:], labels))):
        expr = F.when((c > F.lit(lo)) & (c <= F.lit(hi)), F.lit(label)).otherwise(expr)
    return expr


def ranked_percentiles(df: DataFrame, col: str, ps: list[float]) -> list[float | None]:
    """Exact percentiles (same interpolation as ``percentile``) for columns
    with about one distinct value per row, such as spend per customer.

    Values are numbered in sorted order by the distributed ranking, and only
    the two order statistics around each position ``p * (n - 1)`` are
    fetched, so no task holds all distinct values.
    """
    vals = df.select(F.col(col).cast("double").alias("_q")).filter(F.col("_q").isNotNull())
    n = vals.count()
    if n == 0:
        return [None] * len(ps)
    need = set()
    for p in ps:
        pos = (n - 1) * p
        need.update({math.floor(pos) + 1, math.ceil(pos) + 1})
    ranked = with_row_number(vals, [F.col("_q")], "_r")
    got = {r["_r"]: r["_q"] for r in ranked.filter(F.col("_r").isin(sorted(need))).collect()}
    out = []
    for p in ps:
        pos = (n - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = got[lo + 1], got[hi + 1]
        out.append(a if lo == hi else (hi - pos) * a + (pos - lo) * b)
    return out
