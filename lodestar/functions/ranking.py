"""Global ranks and running totals without an unpartitioned window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task. These helpers give the same answers with the work spread out: rows
are put into ordered buckets by comparing the sort key with a few boundary
keys (taken from a small sample, fixed on the driver), each bucket is
numbered or summed by a window partitioned by the bucket, and each bucket
learns its offset from a tiny table of per-bucket counts or sums (one row
per bucket, so its broadcast size is bounded by the bucket count).

The bucket of a row is a deterministic function of its key, so the answer
is exact whatever boundaries the sample gives; the sample only balances the
buckets. Sort keys that include a unique column (an id) also split a heavy
key value across buckets. Order is ascending on every key column; negate a
numeric column to rank it descending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import checkpoint

_SAMPLE_PER_BUCKET = 20
# Up to this many groups (one small row each) travel to the rows; more are joined by a shuffle.
_BROADCAST_GROUPS = 100_000


def _cols(order_cols: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def _buckets(df: DataFrame, order_cols: list, num_partitions: int | None) -> tuple[DataFrame, list[str]]:
    """``df`` with sort-key columns ``_rk_k0..`` and an ordered ``_rk_bucket``."""
    n_buckets = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = _cols(order_cols)
    keys = [f"_rk_k{i}" for i in range(len(cols))]
    keyed = df.withColumns({k: c for k, c in zip(keys, cols)})
    n = keyed.count()
    bounds: list[tuple] = []
    if n > 0 and n_buckets > 1:
        fraction = min(1.0, _SAMPLE_PER_BUCKET * n_buckets / n)
        sample = [tuple(r) for r in keyed.select(*keys).sample(False, fraction, seed=17).dropna().collect()]
        sample.sort()
        picks = {sample[int(len(sample) * i / n_buckets)] for i in range(1, n_buckets)} if sample else set()
        bounds = sorted(picks)
    return keyed.withColumn("_rk_bucket", _search(keys, bounds, 0, len(bounds))), keys


def _search(keys: list[str], bounds: list[tuple], lo: int, hi: int) -> Column:
    """Number of bounds below the key, by binary search: the expression is only
    as deep as the logarithm of the number of buckets."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(_greater(keys, bounds[mid]), _search(keys, bounds, mid + 1, hi)).otherwise(_search(keys, bounds, lo, mid))


def _greater(keys: list[str], bound: tuple) -> Column:
    """Lexicographic ``(k0, k1, ...) > bound``; a null key sorts first."""
    expr = F.lit(False)
    for k, v in reversed(list(zip(keys, bound))):
        c = F.col(k)
        expr = F.coalesce(c > F.lit(v), F.lit(False)) | (F.coalesce(c == F.lit(v), F.lit(False)) & expr)
    return expr


def _offsets(keyed: DataFrame, value: Column, name: str) -> DataFrame:
    totals = keyed.groupBy("_rk_bucket").agg(F.sum(value).alias("_rk_t"))
    before = Window.orderBy("_rk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_rk_bucket", F.coalesce(F.sum("_rk_t").over(before), F.lit(0)).alias(name))


def with_row_number(df: DataFrame, order_cols: list, name: str = "row_number",
                    num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the ascending order
    ``order_cols``. Ties get distinct but arbitrary positions, so include a
    key column for a reproducible order."""
    keyed, keys = _buckets(df, order_cols, num_partitions)
    offsets = _offsets(keyed, F.lit(1), "_rk_off")
    inner = Window.partitionBy("_rk_bucket").orderBy(*keys)
    out = keyed.join(F.broadcast(offsets), "_rk_bucket").withColumn(
        name, (F.col("_rk_off") + F.row_number().over(inner)).cast("long"))
    return out.drop("_rk_bucket", "_rk_off", *keys)


def with_running_sum(df: DataFrame, order_cols: list, value: str | Column,
                     name: str = "running_sum", inclusive: bool = True,
                     num_partitions: int | None = None) -> DataFrame:
    """Add the running total of ``value`` in the ascending order
    ``order_cols``, which should identify rows uniquely (for example a value
    column after aggregating counts per distinct value). ``inclusive=False``
    gives the total of the rows strictly before."""
    v = F.col(value) if isinstance(value, str) else value
    keyed, keys = _buckets(df.withColumn("_rk_v", v), order_cols, num_partitions)
    offsets = _offsets(keyed, F.col("_rk_v"), "_rk_off")
    frame_end = 0 if inclusive else -1
    inner = Window.partitionBy("_rk_bucket").orderBy(*keys).rowsBetween(Window.unboundedPreceding, frame_end)
    out = keyed.join(F.broadcast(offsets), "_rk_bucket").withColumn(
        name, F.col("_rk_off") + F.coalesce(F.sum("_rk_v").over(inner), F.lit(0)))
    return out.drop("_rk_bucket", "_rk_off", "_rk_v", *keys)


def with_running_sums(df: DataFrame, order_cols: list[str], sums: dict[str, str],
                      num_partitions: int | None = None) -> DataFrame:
    """Add several running totals at once, each of the rows strictly before:
    ``sums`` names the new columns and the columns that they add up. The order
    must identify rows uniquely."""
    keyed, keys = _buckets(df, order_cols, num_partitions)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, w: F.coalesce(F.sum(c).over(before(w)), F.lit(0))
    per_bucket = keyed.groupBy("_rk_bucket").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    offsets = per_bucket.select("_rk_bucket", *[total(name, Window.orderBy("_rk_bucket")).alias(f"_rk_{name}") for name in sums])
    inner = Window.partitionBy("_rk_bucket").orderBy(*keys)
    return keyed.join(F.broadcast(offsets), "_rk_bucket").select(
        *df.columns, *[(F.col(f"_rk_{name}") + total(c, inner)).alias(name) for name, c in sums.items()])


def with_group_position(df: DataFrame, group_cols: list[str], order_cols: list,
                        name: str = "position", size_name: str = "group_size") -> DataFrame:
    """1-based position of each row inside its group in ``order_cols`` order,
    plus the group size, without a window that holds a whole group: the
    global position in (group, order) order minus the rows of earlier groups.
    """
    sizes = checkpoint(df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(size_name)))
    offsets = with_running_sum(sizes, [F.col(c) for c in group_cols], size_name, "_grp_off",
                               inclusive=False)
    ranked = with_row_number(df, [F.col(c) for c in group_cols] + list(order_cols), "_grp_pos")
    offsets = offsets.select(*group_cols, size_name, "_grp_off")
    if sizes.count() <= _BROADCAST_GROUPS:
        offsets = F.broadcast(offsets)  # few groups are large ones: their rows stay spread out
    out = ranked.join(offsets, group_cols)
    return out.withColumn(name, F.col("_grp_pos") - F.col("_grp_off")).drop("_grp_pos", "_grp_off")
