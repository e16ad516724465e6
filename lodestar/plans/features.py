"""Encoding, scaling, binning and feature-derivation jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.quantiles import bin_by_edges, check_distinct_edges, edge_of_bin, quantile_edges
from lodestar.operators import encode as en
from lodestar.operators import features as fe
from lodestar.operators import stats as st
from lodestar.operators.profile import text_columns
from lodestar.plans.profiling import PATIENT_FEATURES
from lodestar.sources import read_table

COURSE_AS_OF = date(2024, 1, 1)


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def encode_label(spark: SparkSession, data_dir: str, decode_table: str | None = None) -> DataFrame:
    """Two-valued passenger text columns as 0/1 codes in sorted value order.

    The value-to-code mapping is kept on the fitted encoder and, when
    ``decode_table`` is given, written there for decoding.
    """
    df = passengers(spark, data_dir)
    cols = en.two_valued_text_columns(df)
    encoder = en.LabelEncoder.fit(df, cols)
    if decode_table:
        encoder.table(spark).write.mode("overwrite").parquet(decode_table)
    return encoder.transform(df).select("passenger_id", *cols)


def encode_one_hot(spark: SparkSession, data_dir: str, cols: tuple = ("pclass", "embarked"),
                   drop_first: bool = True) -> DataFrame:
    """One-hot flags of passenger class and port, first level dropped."""
    df = passengers(spark, data_dir).select("passenger_id", *cols)
    encoder = en.OneHotEncoder.fit(df, list(cols), drop_first)
    return encoder.transform(df).select("passenger_id", *encoder.output_columns())


def encode_rare(spark: SparkSession, data_dir: str, rare_perc: float = 0.01) -> DataFrame:
    """Home-sales text levels under 1% of rows replaced by 'Rare'."""
    df = read_table(spark, data_dir, "home_sales")
    encoder = en.RareEncoder.fit(df, text_columns(df), rare_perc)
    return encoder.transform(df)


def near_constant_columns(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Two-valued home-sales columns whose rarer value is under 1% of rows."""
    return en.near_constant_columns(read_table(spark, data_dir, "home_sales"), threshold)


def _scaled(df: DataFrame, scaler) -> DataFrame:
    return scaler.transform(df).select("patient_id", "outcome", *PATIENT_FEATURES)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient measurements standardized with the population std."""
    df = patients(spark, data_dir)
    return _scaled(df, en.StandardScaler.fit(df, PATIENT_FEATURES))


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient measurements centred on the median and divided by the IQR."""
    df = patients(spark, data_dir)
    return _scaled(df, en.RobustScaler.fit(df, PATIENT_FEATURES))


def scale_min_max(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Patient measurements rescaled into [lo, hi]."""
    df = patients(spark, data_dir)
    return _scaled(df, en.MinMaxScaler.fit(df, PATIENT_FEATURES, lo, hi))


def bin_quantile(spark: SparkSession, data_dir: str, column: str = "age", q: int = 5) -> DataFrame:
    """Passenger ages cut into ``q`` equal-frequency bins with their edges."""
    df = passengers(spark, data_dir)
    edges = quantile_edges(df, column, q)
    check_distinct_edges(edges, column)
    b = bin_by_edges(column, edges)
    return df.select("passenger_id", F.col(column).cast("double").alias(column), b.alias("bin")) \
             .withColumn("lo", edge_of_bin("bin", edges, upper=False)) \
             .withColumn("hi", edge_of_bin("bin", edges, upper=True))


def feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name length, word count, 'Dr' words and title of every passenger."""
    df = fe.with_name_features(passengers(spark, data_dir))
    return df.select("passenger_id", "name_count", "name_word_count", "name_dr", "title")


def feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabin-present and travelling-alone flags, each with a survival z test."""
    df = fe.passenger_flags(passengers(spark, data_dir))
    parts = []
    for flag, first, second in (("cabin_bool", F.col("cabin_bool") == 1, F.col("cabin_bool") == 0),
                                ("is_alone", F.col("is_alone") == "YES", F.col("is_alone") == "NO")):
        parts.append(st.test_proportions(df, "survived", first, second)
                       .select(F.lit(flag).alias("flag"), "*"))
    return parts[0].unionByName(parts[1])


def feature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age times class, family size and age bands of every passenger."""
    df = fe.passenger_bands(passengers(spark, data_dir))
    return df.select("passenger_id", "age_pclass", "family_size", "sex_cat", "age_cat")


HOME_INTERACTION_COLUMNS = ["total_sq_feet", "garage_grliv", "lot_ratio", "garage_lot_ratio",
                            "mas_vnr_ratio", "overall_grade", "restoration", "house_age",
                            "restoration_age", "garage_age", "garage_restoration_age", "garage_sold"]


def home_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named area sums, ratios, quality products and ages of every home."""
    df = fe.home_interactions(read_table(spark, data_dir, "home_sales"))
    return df.select("id", *HOME_INTERACTION_COLUMNS)


def home_quality_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five quality grades of every home added up; missing grades add nothing."""
    grades = [F.col("overall_qual"), F.col("overall_cond"),
              *[fe.quality_points(c) for c in ("exter_qual", "kitchen_qual", "fireplace_qu")]]
    return read_table(spark, data_dir, "home_sales").select("id", fe.row_sum(*grades).cast("long").alias("total_qual"))


def course_date_features(spark: SparkSession, data_dir: str, as_of: date = COURSE_AS_OF) -> DataFrame:
    """Parsed review time, its parts and calendar differences to ``as_of``."""
    df = fe.date_features(read_table(spark, data_dir, "course_reviews"), "timestamp", as_of)
    return df.select("review_id", "ts", "year", "month", "day_name", "year_diff", "month_diff")


# DuckDB statements of the same results.
HOME_QUALITY_TOTAL_SQL = "SELECT id, coalesce(overall_qual, 0) + coalesce(overall_cond, 0) + " + " + ".join(
    f"CASE {c} WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 ELSE 0 END"
    for c in ("exter_qual", "kitchen_qual", "fireplace_qu")) + " AS total_qual FROM home_sales"

ENCODE_LABEL_SQL = """
SELECT passenger_id, CASE WHEN sex = (SELECT min(sex) FROM passengers) THEN 0
                          WHEN sex IS NOT NULL THEN 1 END AS sex FROM passengers
"""

ENCODE_ONE_HOT_SQL = """
SELECT passenger_id, coalesce((pclass = 2)::INT, 0) AS pclass_2, coalesce((pclass = 3)::INT, 0) AS pclass_3,
       coalesce((embarked = 'Q')::INT, 0) AS embarked_Q, coalesce((embarked = 'S')::INT, 0) AS embarked_S
FROM passengers
"""

BIN_QUANTILE_SQL = """
WITH e AS (SELECT quantile_cont(age, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM passengers),
b AS (SELECT passenger_id, age, CASE WHEN age IS NOT NULL THEN
        1 + (age > q[2])::INT + (age > q[3])::INT + (age > q[4])::INT + (age > q[5])::INT END AS bin, q
      FROM passengers, e)
SELECT passenger_id, age, CAST(bin AS INTEGER) AS bin, q[bin] AS lo, q[bin + 1] AS hi FROM b
"""

FEATURE_TEXT_SQL = """
SELECT passenger_id, CAST(length(name) AS INTEGER) AS name_count,
  CAST(len(string_split(name, ' ')) AS INTEGER) AS name_word_count,
  CAST(len(list_filter(regexp_split_to_array(name, '\\s+'), lambda w: starts_with(w, 'Dr'))) AS INTEGER) AS name_dr,
  nullif(regexp_extract(name, ' ([A-Za-z]+)\\.', 1), '') AS title
FROM passengers
"""

FEATURE_BANDS_SQL = """
SELECT passenger_id, age * pclass AS age_pclass, sib_sp + parch + 1 AS family_size,
  CASE WHEN sex IN ('male', 'female') AND age IS NOT NULL THEN
    (CASE WHEN age <= 21 THEN 'young' WHEN age < 50 THEN 'mature' ELSE 'senior' END) || sex END AS sex_cat,
  CASE WHEN age < 18 THEN 'young' WHEN age < 56 THEN 'mature' WHEN age >= 56 THEN 'senior' END AS age_cat
FROM passengers
"""

HOME_INTERACTIONS_SQL = """
SELECT id, CAST(gr_liv_area + total_bsmt_sf AS DOUBLE) AS total_sq_feet,
  CAST(garage_area * gr_liv_area AS DOUBLE) AS garage_grliv,
  CASE WHEN lot_area <> 0 THEN gr_liv_area / lot_area END AS lot_ratio,
  CASE WHEN lot_area <> 0 THEN garage_area / lot_area END AS garage_lot_ratio,
  CASE WHEN gr_liv_area + total_bsmt_sf <> 0 THEN mas_vnr_area / (gr_liv_area + total_bsmt_sf) END AS mas_vnr_ratio,
  overall_qual * overall_cond AS overall_grade, year_remod_add - year_built AS restoration,
  yr_sold - year_built AS house_age, yr_sold - year_remod_add AS restoration_age,
  garage_yr_blt - year_built AS garage_age, abs(garage_yr_blt - year_remod_add) AS garage_restoration_age,
  yr_sold - garage_yr_blt AS garage_sold
FROM home_sales
"""

COURSE_DATE_FEATURES_SQL = """
WITH p AS (SELECT review_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS ts FROM course_reviews)
SELECT review_id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  dayname(ts) AS day_name, CAST(2024 - year(ts) AS INTEGER) AS year_diff,
  CAST(12 * (2024 - year(ts)) + 1 - month(ts) AS INTEGER) AS month_diff
FROM p
"""

SCALE_MIN_MAX_SQL = "SELECT patient_id, outcome, " + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 ELSE "
    f"({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    for c in PATIENT_FEATURES) + " FROM patients"

SCALE_STANDARD_SQL = "SELECT patient_id, outcome, " + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 ELSE "
    f"({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in PATIENT_FEATURES) + " FROM patients"

SCALE_ROBUST_SQL = "WITH q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS m_{c}, CASE WHEN quantile_cont({c}, 0.75) = quantile_cont({c}, 0.25) THEN 1.0 "
    f"ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS r_{c}" for c in PATIENT_FEATURES) \
    + " FROM patients) SELECT patient_id, outcome, " + ", ".join(
    f"({c} - m_{c}) / r_{c} AS {c}" for c in PATIENT_FEATURES) + " FROM patients, q"
