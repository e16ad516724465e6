"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% standard normal quantile, used by the Wilson lower bound.
Z_95 = 1.959963984540054


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """Column by name, safe for names with spaces, dots or a leading digit."""
    return F.col(f"`{name}`")


def guarded_corr(x: str | Column, y: str | Column) -> list[Column]:
    """Aggregate expressions for Pearson correlation over complete pairs.

    Returns ``[n, corr]``. The correlation is null (never an error or NaN)
    when fewer than two complete pairs exist or either side is constant over
    them; constants are detected with ``min = max`` because floating-point
    moments of a constant column can carry rounding noise.
    """
    xc, yc = col_(x).cast("double"), col_(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xb = F.when(both, xc)
    yb = F.when(both, yc)
    n = F.count(xb)
    varying = (F.min(xb) < F.max(xb)) & (F.min(yb) < F.max(yb))
    r = F.try_divide(F.regr_sxy(yb, xb), F.sqrt(F.regr_sxx(yb, xb) * F.regr_syy(yb, xb)))
    r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    corr = F.when((n >= 2) & varying, r)
    return [n, corr]


def wilson_lower_bound(up: str | Column, n: str | Column, z: float = Z_95) -> Column:
    """Wilson score interval lower bound for ``up`` successes of ``n`` votes.

    Exactly 0 when there are no up votes (including no votes at all).
    """
    u, t = col_(up).cast("double"), col_(n).cast("double")
    p = F.try_divide(u, t)
    z2 = z * z
    bound = (p + F.lit(z2) / (2 * t) - F.lit(z) * F.sqrt((p * (1 - p) + F.lit(z2) / (4 * t)) / t)) \
        / (1 + F.lit(z2) / t)
    return F.when((u <= 0) | (t <= 0), F.lit(0.0)).otherwise(F.greatest(bound, F.lit(0.0)))


def no_nulls(cols: list[str]) -> Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & quoted(c).isNotNull()
    return cond


def numeric_text(c: str | Column) -> Column:
    """A value as text, numbers in their shortest decimal form ('60', '2.0')."""
    return col_(c).cast("string")
