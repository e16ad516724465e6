"""Data-cleaning jobs: missing-value reports, imputation and outliers on the
passenger manifest and the home-sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import missing as mi
from lodestar.operators import outliers as ou
from lodestar.operators.profile import numeric_columns, text_columns
from lodestar.sources import SCHEMAS, read_table

OUTLIER_COLUMNS = ["age", "fare"]
# Home features whose null means the feature is absent ('No').
NONE_COLUMNS = ["alley", "bsmt_qual", "fireplace_qu", "garage_type", "pool_qc", "fence", "misc_feature"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "home_sales")


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-sales columns with nulls: count, percentage, rank."""
    return mi.missing_report(homes(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each combination of null home-sales columns occurs."""
    return mi.missing_patterns(homes(spark, data_dir)).select("pattern", "nulls", "rows")


def missing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between the null flags of home-sales columns."""
    return mi.missing_correlation(homes(spark, data_dir))


def missing_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate with and without a null, per passenger column with nulls."""
    return mi.missing_vs_target(passengers(spark, data_dir), "survived")


def outlier_bounds(spark: SparkSession, data_dir: str, q_lo: float = 0.25, q_hi: float = 0.75) -> DataFrame:
    """Fences and outlier counts of passenger age and fare."""
    return ou.outlier_bounds(passengers(spark, data_dir), OUTLIER_COLUMNS, q_lo, q_hi)


def outlier_rows(spark: SparkSession, data_dir: str, q_lo: float = 0.25, q_hi: float = 0.75) -> DataFrame:
    """Passengers with an age or fare outside its fences."""
    return ou.outlier_rows(passengers(spark, data_dir), "passenger_id", OUTLIER_COLUMNS, q_lo, q_hi)


def outlier_remove(spark: SparkSession, data_dir: str, q_lo: float = 0.25, q_hi: float = 0.75) -> DataFrame:
    """Passengers within the fences of both age and fare (nulls kept)."""
    return ou.outlier_remove(passengers(spark, data_dir), OUTLIER_COLUMNS, q_lo, q_hi)


def outlier_cap(spark: SparkSession, data_dir: str, q_lo: float = 0.25, q_hi: float = 0.75,
                upper_only: bool = False) -> DataFrame:
    """Passengers with age and fare clamped to their fences."""
    return ou.outlier_cap(passengers(spark, data_dir), OUTLIER_COLUMNS, q_lo, q_hi, upper_only)


def impute_constant(spark: SparkSession, data_dir: str, age_fill: float = 0.0,
                    text_fill: str = "missing") -> DataFrame:
    """Fixed fills: 0 for age, 'missing' for embarked and cabin."""
    df = mi.fill_constants(passengers(spark, data_dir),
                           {"age": age_fill, "embarked": text_fill, "cabin": text_fill})
    return df.select("passenger_id", "age", "embarked", "cabin")


def impute_statistic(spark: SparkSession, data_dir: str, num_method: str = "mean",
                     cat_max: int = 10) -> DataFrame:
    """Mean (or median) for numbers, mode for low-cardinality text."""
    df = passengers(spark, data_dir)
    nums = [c for c in numeric_columns(df) if c != "passenger_id"]
    # Only columns with nulls change; filling the others would just cast them.
    counts = mi.null_counts(df)
    nums = [c for c in nums if counts[c] > 0]
    return mi.impute_statistic(df, nums, text_columns(df), num_method, cat_max)


def impute_by_group(spark: SparkSession, data_dir: str, column: str = "age", group: str = "sex",
                    method: str = "mean") -> DataFrame:
    """Missing ages filled with the mean age of the passenger's sex."""
    df = mi.impute_by_group(passengers(spark, data_dir), column, group, method)
    return df.select("passenger_id", group, column, "filled")


def impute_auto_frame(df: DataFrame, target: str = "sale_price", key: str = "id",
                      cat_length: int = 20, none_columns: list[str] = NONE_COLUMNS) -> DataFrame:
    """'No' for absent features, then mode for short text and median for numbers."""
    step = df.withColumns({c: F.coalesce(F.col(c), F.lit("No")) for c in none_columns if c in df.columns})
    card = mi.distinct_with_null(step, text_columns(step))
    texts = [c for c, d in card.items() if d <= cat_length]
    nums = [c for c in numeric_columns(step) if c not in (target, key)]
    medians = mi.numeric_fill_values(step, nums, "median")
    modes = mi.mode_values(step, texts)
    exprs = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")) for c in nums}
    exprs.update({c: F.coalesce(F.col(c), F.lit(modes[c])) for c in texts if modes[c] is not None})
    return step.withColumns(exprs)


def impute_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible home-sales column filled in one pass, target untouched."""
    return impute_auto_frame(homes(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, generated from the declared schema.

_HOME = [(f.name, f.dataType.simpleString()) for f in SCHEMAS["home_sales"].fields]
_PASS = [(f.name, f.dataType.simpleString()) for f in SCHEMAS["passengers"].fields]

MISSING_REPORT_SQL = """
WITH n AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS n_miss, count(*) AS rows FROM home_sales"
    for c, _ in _HOME) + """)
SELECT "column", n_miss, round_even(n_miss * 100.0 / rows, 2) AS ratio,
       CAST(row_number() OVER (ORDER BY n_miss DESC, "column") AS INTEGER) AS rank
FROM n WHERE n_miss > 0
"""

MISSING_PATTERNS_SQL = """
SELECT pattern, CAST(nulls AS INTEGER) AS nulls, count(*) AS rows FROM (
  SELECT concat_ws(',', """ + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c, _ in _HOME) + """) AS pattern,
         """ + " + ".join(f"({c} IS NULL)::INT" for c, _ in _HOME) + """ AS nulls
  FROM home_sales) GROUP BY 1, 2
"""

MISSING_VS_TARGET_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", ({c} IS NULL)::INT AS na_flag, count(*) AS count, avg(survived) AS target_mean "
    f"FROM passengers WHERE (SELECT count(*) - count({c}) FROM passengers) > 0 GROUP BY 2"
    for c, _ in _PASS)

_OUT_SQL = """
  SELECT '{c}' AS "column", q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up
  FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM passengers)
"""
_FENCES_SQL = " UNION ALL ".join(_OUT_SQL.format(c=c) for c in OUTLIER_COLUMNS)

OUTLIER_BOUNDS_SQL = f"""
WITH f AS ({_FENCES_SQL})
SELECT f."column", low, up, o AS outliers, o > 0 AS has_outliers FROM f JOIN (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} < (SELECT low FROM f WHERE \"column\" = '{c}') "
    f"OR {c} > (SELECT up FROM f WHERE \"column\" = '{c}')) AS o FROM passengers" for c in OUTLIER_COLUMNS) \
    + ') USING ("column")'

OUTLIER_ROWS_SQL = f"""
WITH f AS ({_FENCES_SQL})
""" + " UNION ALL ".join(
    f"SELECT passenger_id, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM passengers "
    f"WHERE {c} < (SELECT low FROM f WHERE \"column\" = '{c}') OR {c} > (SELECT up FROM f WHERE \"column\" = '{c}')"
    for c in OUTLIER_COLUMNS)

OUTLIER_REMOVE_SQL = f"""
WITH f AS ({_FENCES_SQL})
SELECT * FROM passengers WHERE """ + " AND ".join(
    f"({c} IS NULL OR {c} BETWEEN (SELECT low FROM f WHERE \"column\" = '{c}') "
    f"AND (SELECT up FROM f WHERE \"column\" = '{c}'))" for c in OUTLIER_COLUMNS)

OUTLIER_CAP_SQL = f"""
WITH f AS ({_FENCES_SQL})
SELECT * REPLACE (""" + ", ".join(
    f"CASE WHEN {c} > (SELECT up FROM f WHERE \"column\" = '{c}') THEN (SELECT up FROM f WHERE \"column\" = '{c}') "
    f"WHEN {c} < (SELECT low FROM f WHERE \"column\" = '{c}') THEN (SELECT low FROM f WHERE \"column\" = '{c}') "
    f"ELSE CAST({c} AS DOUBLE) END AS {c}" for c in OUTLIER_COLUMNS) + ") FROM passengers"

IMPUTE_CONSTANT_SQL = """
SELECT passenger_id, coalesce(age, 0.0) AS age, coalesce(embarked, 'missing') AS embarked,
       coalesce(cabin, 'missing') AS cabin FROM passengers
"""

IMPUTE_BY_GROUP_SQL = """
WITH g AS (SELECT sex, avg(age) AS m FROM passengers WHERE sex IS NOT NULL GROUP BY sex)
SELECT passenger_id, p.sex, coalesce(age, g.m) AS age, (age IS NULL AND g.m IS NOT NULL) AS filled
FROM passengers p LEFT JOIN g ON p.sex = g.sex
"""
