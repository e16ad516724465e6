"""Missing-value reports and imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import quoted
from lodestar.functions.moments import pairwise_correlation
from lodestar.functions.quantiles import column_percentiles, group_percentiles
from lodestar.operators.profile import is_numeric, rows_of


def null_counts(df: DataFrame) -> dict[str, int]:
    """Null count per column from one aggregate (a small per-column summary)."""
    row = df.agg(*[F.count_if(quoted(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    return {c: row[f"n{i}"] for i, c in enumerate(df.columns)}


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with nulls: count, percentage (2 decimals, half-even) and rank."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(quoted(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n_miss"))
               for i, c in enumerate(df.columns)]
    long = agg.select("rows", rows_of(structs)).select("rows", "r.*").filter(F.col("n_miss") > 0)
    out = long.withColumn("ratio", F.bround(F.col("n_miss") * 100.0 / F.col("rows"), 2))
    # One row per column: ranking this small table in one task is fine.
    w = Window.orderBy(F.col("n_miss").desc(), F.col("column").asc())
    return out.select("column", "n_miss", "ratio", F.row_number().over(w).cast("int").alias("rank"))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Row count per combination of null columns (schema order, comma-joined)."""
    names = [F.when(quoted(c).isNull(), F.lit(c)) for c in df.columns]
    nulls = sum((F.when(quoted(c).isNull(), 1).otherwise(0) for c in df.columns), F.lit(0))
    pat = df.select(F.concat_ws(",", *names).alias("pattern"), nulls.cast("int").alias("nulls"))
    return pat.groupBy("pattern", "nulls").agg(F.count(F.lit(1)).alias("rows"))


def missing_correlation(df: DataFrame) -> DataFrame:
    """Correlation of null flags for every ordered pair of distinct columns
    that are null in some rows but not in all."""
    counts, total = null_counts(df), df.count()
    cols = [c for c in df.columns if 0 < counts[c] < total]
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, corr double")
    flags = df.select(*[quoted(c).isNull().cast("int").alias(c) for c in cols])
    corr = pairwise_correlation(flags, cols)
    return corr.filter(F.col("col_a") != F.col("col_b")).select("col_a", "col_b", "corr")


def missing_vs_target(df: DataFrame, target: str) -> DataFrame:
    """Target mean and row count with and without a null, per column with nulls."""
    counts = null_counts(df)
    cols = [c for c in df.columns if counts[c] > 0]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column string, na_flag int, count bigint, target_mean double")
    structs = [F.struct(F.lit(c).alias("column"), quoted(c).isNull().cast("int").alias("na_flag"))
               for c in cols]
    long = df.select(quoted(target).alias("_t"), rows_of(structs)).select("_t", "r.*")
    return long.groupBy("column", "na_flag").agg(F.count(F.lit(1)).alias("count"),
                                                 F.avg("_t").alias("target_mean"))


def fill_constants(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls by fixed values; no statistic, so each row stands alone.

    A numeric column filled with a number becomes double."""
    exprs = {}
    for c, v in values.items():
        if is_numeric(df.schema[c].dataType) and isinstance(v, (int, float)):
            exprs[c] = F.coalesce(quoted(c).cast("double"), F.lit(float(v)))
        else:
            exprs[c] = F.coalesce(quoted(c), F.lit(v))
    return df.withColumns(exprs)


def mode_values(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column, ties to the smallest value."""
    if not cols:
        return {}
    row = df.agg(*[F.mode(quoted(c), deterministic=True).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def distinct_with_null(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Distinct values per column, a null counted as one more value."""
    if not cols:
        return {}
    row = df.agg(*[(F.count_distinct(quoted(c)) + F.max(quoted(c).isNull().cast("int"))).alias(f"d{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: row[f"d{i}"] for i, c in enumerate(cols)}


def numeric_fill_values(df: DataFrame, cols: list[str], method: str = "mean") -> dict[str, float | None]:
    if not cols:
        return {}
    if method == "median":
        return {c: v[0] for c, v in column_percentiles(df, cols, [0.5]).items()}
    row = df.agg(*[F.avg(quoted(c)).alias(f"a{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"a{i}"] for i, c in enumerate(cols)}


def impute_statistic(df: DataFrame, num_cols: list[str], text_cols: list[str],
                     num_method: str = "mean", cat_max: int = 10) -> DataFrame:
    """Numbers get their mean or median; text with at most ``cat_max``
    distinct values (null counted) gets its mode; other text keeps nulls."""
    stats = numeric_fill_values(df, num_cols, num_method)
    card = distinct_with_null(df, text_cols)
    eligible = [c for c in text_cols if card[c] <= cat_max]
    modes = mode_values(df, eligible)
    exprs = {}
    for c in num_cols:
        v = stats[c]
        x = quoted(c).cast("double")
        exprs[c] = F.coalesce(x, F.lit(v).cast("double")) if v is not None else x
    for c in eligible:
        if modes[c] is not None:
            exprs[c] = F.coalesce(quoted(c), F.lit(modes[c]))
    return df.withColumns(exprs)


def group_statistic(df: DataFrame, col: str, group: str, method: str = "mean") -> DataFrame:
    """Mean or median of ``col`` per non-null group value."""
    if method == "median":
        return group_percentiles(df, [group], col, [0.5]).select(group, F.col("percentiles")[0].alias("_fill"))
    return df.filter(quoted(group).isNotNull()).groupBy(group).agg(F.avg(quoted(col).cast("double")).alias("_fill"))


def impute_by_group(df: DataFrame, col: str, group: str, method: str = "mean") -> DataFrame:
    """Fill nulls of ``col`` with its group's statistic; a null group or a
    group without values stays null. Adds ``filled``."""
    stats = group_statistic(df, col, group, method)
    j = df.join(stats, group, "left")
    return (j.withColumn("filled", quoted(col).isNull() & F.col("_fill").isNotNull())
             .withColumn(col, F.coalesce(quoted(col).cast("double"), F.col("_fill")))
             .drop("_fill"))
