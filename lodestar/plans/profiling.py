"""Profiling jobs: home sales (roles, summaries, correlations), patients
(class means, histogram) and restaurant bills (box-plot figures)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import profile as pr
from lodestar.sources import SCHEMAS, read_table

HOME_TARGET = "sale_price"
HOME_KEY = "id"


def homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "home_sales")


def home_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.column_roles(homes(spark, data_dir), exclude=(HOME_KEY,))


def columns_with_role(spark: SparkSession, data_dir: str, role: str) -> list[str]:
    roles = pr.roles_by_name(home_roles(spark, data_dir))
    return [c for c in homes(spark, data_dir).columns if roles.get(c) == role]


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per column of home_sales."""
    return pr.profile_table(homes(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical, numeric or cardinal role of each home_sales column."""
    return home_roles(spark, data_dir)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of every value of the categorical columns."""
    cols = columns_with_role(spark, data_dir, "categorical")
    return pr.category_summary(homes(spark, data_dir), cols)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, extremes and percentiles of the numeric columns."""
    cols = columns_with_role(spark, data_dir, "numeric")
    return pr.numeric_summary(homes(spark, data_dir), cols)


def target_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale price count, mean and median per categorical value."""
    cols = columns_with_role(spark, data_dir, "categorical")
    return pr.target_by_category(homes(spark, data_dir), cols, HOME_TARGET)


def rare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and mean sale price per categorical value."""
    cols = columns_with_role(spark, data_dir, "categorical")
    return pr.rare_report(homes(spark, data_dir), cols, HOME_TARGET)


def variation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns ranked by coefficient of variation."""
    cols = columns_with_role(spark, data_dir, "numeric")
    return pr.variation_ranking(homes(spark, data_dir), cols).select("column", "cv", "dispersed", "rank")


def home_numeric_columns(df: DataFrame) -> list[str]:
    return pr.numeric_columns(df, exclude=(HOME_KEY,))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of all numeric home_sales columns."""
    df = homes(spark, data_dir)
    return pr.correlation_matrix(df, home_numeric_columns(df))


def correlated_columns(spark: SparkSession, data_dir: str, corr_th: float = 0.70) -> DataFrame:
    """Numeric columns highly correlated with an earlier column."""
    df = homes(spark, data_dir)
    cols = home_numeric_columns(df)
    return pr.correlated_columns(pr.correlation_matrix(df, cols), cols, corr_th)


def target_correlations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The columns most correlated with sale price."""
    df = homes(spark, data_dir)
    return pr.target_correlations(pr.correlation_matrix(df, home_numeric_columns(df)), HOME_TARGET, k)


PATIENT_FEATURES = [c.name for c in SCHEMAS["patients"].fields if c.name not in ("patient_id", "outcome")]


def numeric_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each patient measurement per outcome class."""
    df = read_table(spark, data_dir, "patients")
    return pr.numeric_by_target(df, PATIENT_FEATURES, "outcome")


def histogram(spark: SparkSession, data_dir: str, column: str = "glucose", bins: int = 20,
              log: bool = False) -> DataFrame:
    """Equal-width histogram of a patient measurement."""
    return pr.histogram(read_table(spark, data_dir, "patients"), column, bins, log)


def box_summary(spark: SparkSession, data_dir: str, metric: str = "total_bill",
                group: str = "day") -> DataFrame:
    """Box-plot figures of the bill per day."""
    return pr.box_summary(read_table(spark, data_dir, "restaurant_bills"), metric, group)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, generated from the declared schema.

def _fields(table: str, exclude: tuple = ()) -> list[tuple[str, str]]:
    out = []
    for f in SCHEMAS[table].fields:
        if f.name in exclude:
            continue
        out.append((f.name, f.dataType.simpleString()))
    return out


_HOME_FIELDS = _fields("home_sales", (HOME_KEY,))
_ROLES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count(DISTINCT {c}) AS \"distinct\", "
    + (f"CASE WHEN count(DISTINCT {c}) > 20 THEN 'cardinal' ELSE 'categorical' END"
       if t == "string" else
       f"CASE WHEN count(DISTINCT {c}) < 10 THEN 'categorical' ELSE 'numeric' END")
    + " AS role FROM home_sales" for c, t in _HOME_FIELDS)
_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, sale_price AS _t FROM home_sales"
    for c, _ in _HOME_FIELDS)

COLUMN_ROLES_SQL = _ROLES_SQL

CATEGORY_SUMMARY_SQL = f"""
WITH roles AS ({_ROLES_SQL}), long AS ({_LONG_SQL})
SELECT "column", value, count(*) AS count, count(*) * 100.0 / (SELECT count(*) FROM home_sales) AS ratio
FROM long WHERE value IS NOT NULL
  AND "column" IN (SELECT "column" FROM roles WHERE role = 'categorical')
GROUP BY 1, 2
"""

RARE_REPORT_SQL = f"""
WITH roles AS ({_ROLES_SQL}), long AS ({_LONG_SQL})
SELECT "column", value, count(*) AS count, count(*) * 1.0 / (SELECT count(*) FROM home_sales) AS ratio,
       avg(_t) AS target_mean
FROM long WHERE value IS NOT NULL
  AND "column" IN (SELECT "column" FROM roles WHERE role = 'categorical')
GROUP BY 1, 2
"""

TARGET_BY_CATEGORY_SQL = f"""
WITH roles AS ({_ROLES_SQL}), long AS ({_LONG_SQL})
SELECT "column", value, count(*) AS count, round_even(avg(_t), 0) AS target_mean,
       round_even(quantile_cont(_t, 0.5), 0) AS target_median
FROM long WHERE value IS NOT NULL AND _t IS NOT NULL
  AND "column" IN (SELECT "column" FROM roles WHERE role = 'categorical')
GROUP BY 1, 2
"""

_NUM_PS = [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]
NUMERIC_SUMMARY_SQL = f"""
WITH roles AS ({_ROLES_SQL}), s AS (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, "
    + ", ".join(f"quantile_cont({c}, {p}) AS p{int(round(p * 100)):02d}" for p in _NUM_PS)
    + f", CAST(max({c}) AS DOUBLE) AS max FROM home_sales" for c, t in _HOME_FIELDS if t != "string") + """
)
SELECT * FROM s WHERE "column" IN (SELECT "column" FROM roles WHERE role = 'numeric')
"""

VARIATION_RANKING_SQL = f"""
WITH roles AS ({_ROLES_SQL}), s AS (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CASE WHEN count({c}) >= 2 AND avg({c}) <> 0 "
    f"THEN 100 * stddev_samp({c}) / avg({c}) END AS cv FROM home_sales"
    for c, t in _HOME_FIELDS if t != "string") + """
), k AS (SELECT * FROM s WHERE "column" IN (SELECT "column" FROM roles WHERE role = 'numeric'))
SELECT "column", cv, coalesce(cv > 35, false) AS dispersed,
       CAST(row_number() OVER (ORDER BY cv DESC NULLS LAST, "column") AS INTEGER) AS rank
FROM k
"""

_ALL_FIELDS = _fields("home_sales")
PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{t}' AS type, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, "
    + (", ".join(f"quantile_cont({c}, {p}) AS {n}" for p, n in
                 [(0.0, "q00"), (0.05, "q05"), (0.5, "q50"), (0.95, "q95"), (0.99, "q99"), (1.0, "q100")])
       if t != "string" else
       ", ".join(f"NULL::DOUBLE AS {n}" for n in ["q00", "q05", "q50", "q95", "q99", "q100"]))
    + " FROM home_sales" for i, (c, t) in enumerate(_ALL_FIELDS))

_NUM_COLS = [c for c, t in _HOME_FIELDS if t != "string"]
_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND min({a}) FILTER (WHERE {b} IS NOT NULL) < max({a}) FILTER (WHERE {b} IS NOT NULL) "
    f"AND min({b}) FILTER (WHERE {a} IS NOT NULL) < max({b}) FILTER (WHERE {a} IS NOT NULL) "
    f"THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS corr FROM home_sales"
    for a in _NUM_COLS for b in _NUM_COLS)

CORRELATION_MATRIX_SQL = _PAIRS_SQL

_POS_SQL = " UNION ALL ".join(f"SELECT '{c}' AS c, {i} AS p" for i, c in enumerate(_NUM_COLS))
CORRELATED_COLUMNS_SQL = f"""
WITH m AS ({_PAIRS_SQL}), pos AS ({_POS_SQL}),
q AS (SELECT m.*, pa.p AS pa FROM m JOIN pos pa ON pa.c = m.col_a JOIN pos pb ON pb.c = m.col_b
      WHERE pa.p < pb.p AND abs(corr) > 0.7),
r AS (SELECT *, row_number() OVER (PARTITION BY col_b ORDER BY abs(corr) DESC, pa) AS k FROM q)
SELECT col_b AS "column", col_a AS partner, abs(corr) AS abs_corr FROM r WHERE k = 1
"""

TARGET_CORRELATIONS_SQL = f"""
WITH m AS ({_PAIRS_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(corr) DESC, col_a) AS INTEGER) AS rank, col_a AS "column", corr
FROM m WHERE col_b = 'sale_price' AND corr IS NOT NULL
ORDER BY abs(corr) DESC, col_a LIMIT 10
"""

NUMERIC_BY_TARGET_SQL = " UNION ALL ".join(
    f"SELECT outcome, '{c}' AS \"column\", count(*) AS rows, avg({c}) AS mean FROM patients GROUP BY outcome"
    for c in PATIENT_FEATURES)

HISTOGRAM_SQL = """
WITH s AS (SELECT min(glucose)::DOUBLE AS mn, max(glucose)::DOUBLE AS mx FROM patients),
b AS (SELECT least(CAST(floor((glucose - mn) / ((mx - mn) / 20)) AS INTEGER) + 1, 20) AS bin
      FROM patients, s WHERE glucose IS NOT NULL),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin),
a AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT a.bin, mn + (a.bin - 1) * (mx - mn) / 20 AS lo,
       CASE WHEN a.bin = 20 THEN mx ELSE mn + a.bin * (mx - mn) / 20 END AS hi,
       coalesce(c.count, 0) AS count
FROM a LEFT JOIN c USING (bin), s
"""

BOX_SUMMARY_SQL = """
WITH d AS (SELECT CAST(day AS VARCHAR) AS "group", total_bill AS x FROM restaurant_bills
           WHERE total_bill IS NOT NULL AND day IS NOT NULL),
q AS (SELECT "group", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM d GROUP BY 1)
SELECT "group", q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM d JOIN q USING ("group") GROUP BY "group", q1, median, q3
"""
