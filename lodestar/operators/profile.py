"""Table profiling: column roles, summaries, correlations, histograms.

Every profile is one wide aggregate whose single output row is turned into one
row per column inside Spark (``explode`` of an array of per-column structs), so
the number of scans does not grow with the number of columns. Only percentiles,
a few numbers per column, pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.columns import quoted
from lodestar.functions.moments import pairwise_correlation
from lodestar.functions.quantiles import column_percentiles, group_percentiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, exclude: tuple = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: tuple = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def rows_of(structs: list[Column]) -> Column:
    """Explode one struct per column into rows (the aggregate's unpivot)."""
    return F.explode(F.array(*structs)).alias("r")


def long_values(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """Unpivot ``cols`` to ``(column, value)`` with values as text, nulls kept."""
    structs = [F.struct(F.lit(c).alias("column"), quoted(c).cast("string").alias("value"))
               for c in cols]
    return df.select(*[quoted(k) for k in keep], rows_of(structs)).select(*keep, "r.column", "r.value")


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20,
                 exclude: tuple = ()) -> DataFrame:
    """Role of each column: text with more than ``car_th`` distinct values is
    'cardinal', other text 'categorical'; numbers with fewer than ``cat_th``
    distinct values are 'categorical', the rest 'numeric'."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    agg = df.agg(*[F.count_distinct(quoted(f.name)).alias(f"d{i}") for i, f in enumerate(fields)])
    structs = []
    for i, f in enumerate(fields):
        d = F.col(f"d{i}")
        if isinstance(f.dataType, T.StringType):
            role = F.when(d > car_th, "cardinal").otherwise("categorical")
        else:
            role = F.when(d < cat_th, "categorical").otherwise("numeric")
        structs.append(F.struct(F.lit(f.name).alias("column"),
                                F.lit(f.dataType.simpleString()).alias("type"),
                                d.cast("long").alias("distinct"), role.alias("role")))
    return agg.select(rows_of(structs)).select("r.*")


def roles_by_name(roles: DataFrame) -> dict[str, str]:
    """Small lookup of column name to role (one row per column)."""
    return {r["column"]: r["role"] for r in roles.collect()}


def profile_table(df: DataFrame, ps: tuple = (0.0, 0.05, 0.5, 0.95, 0.99, 1.0)) -> DataFrame:
    """Type, row count, null count and percentiles of every column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(quoted(f.name).isNull()).alias(f"n{i}"))
    agg = df.agg(*aggs)
    percentiles = column_percentiles(df, numeric_columns(df), list(ps))
    structs = []
    for i, f in enumerate(df.schema.fields):
        q = F.array(*map(F.lit, percentiles.get(f.name, [None] * len(ps)))).cast("array<double>")
        structs.append(F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                                F.lit(f.dataType.simpleString()).alias("type"),
                                F.col(f"n{i}").alias("nulls"), q.alias("q")))
    out = agg.select("rows", rows_of(structs))
    names = ["q00", "q05", "q50", "q95", "q99", "q100"]
    return out.select("r.column", "r.position", "r.type", "rows", "r.nulls",
                      *[F.col("r.q")[j].alias(n) for j, n in enumerate(names)])


def category_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count and percentage of all rows (nulls in the denominator) per value."""
    total = df.count()
    long = long_values(df, cols).filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("ratio", F.col("count") * 100.0 / F.lit(total))


def rare_report(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Count, share of all rows (0 to 1) and target mean per categorical value."""
    total = df.count()
    long = long_values(df, cols, keep=[target]).filter(F.col("value").isNotNull())
    agg = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"),
                                              F.avg(target).alias("target_mean"))
    return agg.select("column", "value", "count", (F.col("count") / F.lit(float(total))).alias("ratio"),
                      "target_mean")


NUMERIC_SUMMARY_PS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)


def numeric_summary(df: DataFrame, cols: list[str], ps: tuple = NUMERIC_SUMMARY_PS) -> DataFrame:
    """Count, mean, sample std, extremes and a ladder of percentiles."""
    aggs = []
    for i, c in enumerate(cols):
        x = quoted(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    agg = df.agg(*aggs)
    percentiles = column_percentiles(df, cols, list(ps))
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("count"),
                        F.col(f"m{i}").alias("mean"),
                        F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("std"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                        F.array(*map(F.lit, percentiles[c])).cast("array<double>").alias("p")) for i, c in enumerate(cols)]
    names = [f"p{int(round(p * 100)):02d}" for p in ps]
    return agg.select(rows_of(structs)).select(
        "r.column", "r.count", "r.mean", "r.std", "r.min",
        *[F.col("r.p")[j].alias(n) for j, n in enumerate(names)], "r.max")


def target_by_category(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Target count, mean and median per categorical value, the last two
    rounded half-to-even to whole numbers; rows without a target skipped."""
    long = long_values(df.filter(quoted(target).isNotNull()), cols, keep=[target]) \
        .filter(F.col("value").isNotNull())
    means = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"), F.bround(F.avg(target), 0).alias("target_mean"))
    medians = group_percentiles(long, ["column", "value"], target, [0.5])
    return means.join(medians, ["column", "value"]).select(
        "column", "value", "count", "target_mean", F.bround(F.col("percentiles")[0], 0).alias("target_median"))


def numeric_by_target(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Mean of each numeric column per target class, with the class size."""
    structs = [F.struct(F.lit(c).alias("column"), F.avg(quoted(c)).alias("mean")) for c in cols]
    agg = df.groupBy(target).agg(F.count(F.lit(1)).alias("rows"), F.array(*structs).alias("a"))
    return agg.select(target, "rows", F.explode("a").alias("r")).select(
        target, "r.column", "rows", "r.mean")


def variation_ranking(df: DataFrame, cols: list[str], threshold: float = 35.0) -> DataFrame:
    """Coefficient of variation ``100 * std / mean`` per column, ranked."""
    aggs = []
    for i, c in enumerate(cols):
        x = quoted(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    agg = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        cv = F.when((F.col(f"c{i}") >= 2) & (F.col(f"m{i}") != 0),
                    F.lit(100.0) * F.col(f"s{i}") / F.col(f"m{i}"))
        structs.append(F.struct(F.lit(c).alias("column"), cv.alias("cv")))
    out = agg.select(rows_of(structs)).select("r.column", "r.cv")
    out = out.withColumn("dispersed", F.coalesce(F.col("cv") > threshold, F.lit(False)))
    # One row per column: ranking this small table in one task is fine.
    w = Window.orderBy(F.col("cv").desc_nulls_last(), F.col("column").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair of columns
    (diagonal included), from one scan (see ``functions.moments``)."""
    return pairwise_correlation(df, cols)


def correlated_columns(matrix: DataFrame, cols: list[str], corr_th: float = 0.70) -> DataFrame:
    """Columns whose |corr| with some earlier column exceeds ``corr_th``, with
    the strongest such partner (ties to the earliest)."""
    pos = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    m = (matrix.withColumn("pa", pos[F.col("col_a")]).withColumn("pb", pos[F.col("col_b")])
               .filter((F.col("pa") < F.col("pb")) & (F.abs("corr") > corr_th)))
    w = Window.partitionBy("col_b").orderBy(F.abs("corr").desc(), F.col("pa").asc())
    best = m.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1)
    return best.select(F.col("col_b").alias("column"), F.col("col_a").alias("partner"),
                       F.abs("corr").alias("abs_corr"))


def target_correlations(matrix: DataFrame, target: str, k: int = 10) -> DataFrame:
    """The ``k`` columns most correlated with ``target`` by |corr|."""
    t = matrix.filter((F.col("col_b") == target) & F.col("corr").isNotNull())
    top = t.orderBy(F.abs("corr").desc(), F.col("col_a").asc()).limit(k)
    w = Window.orderBy(F.abs("corr").desc(), F.col("col_a").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("col_a").alias("column"), "corr")


def histogram(df: DataFrame, col: str, bins: int = 20, log: bool = False) -> DataFrame:
    """Equal-width histogram over [min, max]; the maximum falls in the last bin.

    Empty bins are included; counts sum to the non-null count.
    """
    x = quoted(col).cast("double")
    if log:
        x = F.log1p(x)
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    row = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).first()
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if row["mn"] is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lo"),
                               F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("count"))
    mn, mx = float(row["mn"]), float(row["mx"])
    width = (mx - mn) / bins
    if width == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col("x") - F.lit(mn)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    lo = F.lit(mn) + (F.col("bin") - 1) * F.lit(width)
    hi = F.when(F.col("bin") == bins, F.lit(mx)).otherwise(F.lit(mn) + F.col("bin") * F.lit(width))
    return (all_bins.join(counts, "bin", "left")
                    .select("bin", lo.alias("lo"), hi.alias("hi"),
                            F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_summary(df: DataFrame, metric: str, group: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of ``metric`` per group."""
    data = df.select(F.col(group).cast("string").alias("group"), quoted(metric).cast("double").alias("x")) \
             .filter(F.col("x").isNotNull() & F.col("group").isNotNull())
    q = group_percentiles(data, ["group"], "x", [0.25, 0.5, 0.75])
    q = q.select("group", *[F.col("percentiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")) \
         .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")) \
         .withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    j = data.join(q, "group", "left")
    inside = (F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi"))
    agg = j.groupBy("group", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    return agg.select("group", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
